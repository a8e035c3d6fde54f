"""Helpers for logging DataFrame rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame


def log_rows(logger: logging.Logger, level: int, template: str, df: DataFrame) -> None:
    """Log each row using a ``str.format`` template, fetching one partition at a time."""
    if logger.isEnabledFor(level):
        for row in df.toLocalIterator():
            logger.log(level, template.format(**row.asDict()))
