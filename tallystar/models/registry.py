"""Model registry that stores trained models and their holdout metrics as tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tallystar.schema import Table
from tallystar.sources.store import TableStore

log = logging.getLogger(__name__)


def save_model(store: TableStore, name: str, model: DataFrame) -> DataFrame:
    """Save the model, overwriting any previous version, and return the stored table."""
    return store.save(Table(f"{name}_model", model.schema), model)


def load_model(store: TableStore, name: str) -> DataFrame:
    """Load the latest saved model for scoring new responses."""
    return store.read(store.describe(f"{name}_model"))


def record_run(store: TableStore, name: str, metrics: DataFrame) -> None:
    """Save and log a single-row table of holdout metrics."""
    saved_metrics = store.save(Table(f"{name}_quality", metrics.schema), metrics)
    log.info("Held-out results of %s: %s", name, saved_metrics.first().asDict())
