"""Weighted source mixing by systematic sampling, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.columns import pack_columns, unpack_columns
from tallystar.llm.running_totals import with_running_total
from tallystar.operators.joins import lookup_join
from tallystar.operators.numbering import add_row_numbers
from tallystar.sources.scratch import materialize

# Expected copy counts are decimals so that their prefix sums are exact and independent of partitioning.
_COPIES_TYPE = "decimal(18,12)"
_SIZE_CLASSES_PER_DOUBLING = 16


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    key: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's sampled number of ``copies``, its ``size``, and its ``source_size`` and ``target``.

    A fraction ``share`` of the total size is allocated across sources according to ``weights``, a table of
    ``source`` and ``weight``. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. A document's expected copy count is ``target / source_size``. The running total of these
    counts, starting from a random offset per source, gives each document an interval, and the document is sampled
    once per integer in that interval. Documents are stratified by size, so a source misses its target by about one
    document. Within a stratum, they are ordered by a hash of ``key`` and ``seed``.

    A null source is treated like any other. A source with no positive weight or a size of 0 has a target of 0, and
    multiple weights for a source are summed. A null or negative size counts as 0. Duplicate rows are separate
    documents. Empty input produces empty output. Existing columns with the same names as the four output columns are
    overwritten.
    """
    size = F.greatest(size.cast("long"), F.lit(0))
    packed = materialize(
        pack_columns(
            docs, source=F.col("source"), size=size, draw=F.xxhash64(F.lit(seed), key)
        )
    )
    sources = _compute_target_sizes(packed, weights, share, max_epochs).withColumns(
        {
            "expected": F.zeroifnull(F.try_divide("target", "source_size")).cast(
                _COPIES_TYPE
            ),
            "offset": (
                F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**9)) / 10**9
            ).cast(_COPIES_TYPE),
            "source_no": F.monotonically_increasing_id(),
        }
    )
    joined = lookup_join(packed, materialize(sources), ["source"], nulls_match=True)
    size_class = F.floor(F.log2(F.col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING)
    cumulative = with_running_total(
        joined, "source_no", F.col("expected"), "reached", stratum=size_class
    )
    interval_end = F.col("offset") + F.col("reached")
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast(
        "int"
    )
    return unpack_columns(
        cumulative,
        **{name: F.col(name) for name in ("size", "source_size", "target")},
        copies=copies,
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Explode a mix plan into one row per sampled copy, with a zero-based ``copy`` index."""
    return plan.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources in code-point order, with the null source last."""
    numbered = add_row_numbers(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "number"
    )
    return numbered.select(
        "source",
        F.lit(list(weights))[(F.col("number") - 1) % len(weights)].alias("weight"),
    )


def _compute_target_sizes(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the size per unit weight until uncapped sources use up the budget."""
    sizes = docs.select("source", "size", F.lit(0.0).alias("weight"))
    weight_rows = weights.select(
        "source", F.lit(0), F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    )
    totals = [F.sum("size").alias("source_size"), F.sum("weight").alias("weight")]
    sources = materialize(sizes.union(weight_rows).groupBy("source").agg(*totals))
    max_target = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale > max_target
        remaining_budget = F.sum("source_size") * share - F.zeroifnull(
            F.sum(F.when(is_capped, max_target))
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(F.col("weight") * scale, max_target.cast("double"))
            )
        scale = next_scale
