"""The five standard reports, their variants and the CSV exports."""
