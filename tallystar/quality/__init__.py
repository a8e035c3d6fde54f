"""Constraint checks, load verification and data profiles."""
