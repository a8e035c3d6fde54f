"""Exact analyses of salaries, answers and technologies."""
