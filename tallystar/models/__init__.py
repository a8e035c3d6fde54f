"""Models trained on survey responses and evaluated on a holdout set."""
