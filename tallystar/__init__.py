"""Load developer-survey exports into a star schema and analyse them on Apache Spark."""
