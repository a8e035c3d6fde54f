"""Item counts, co-occurrence counts and frequent itemsets for multi-select answers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.lists import SEPARATOR, distinct_items, item_set
from tallystar.operators.joins import lookup_join, get_shuffle_partitions
from tallystar.operators.top import top_rows
from tallystar.sources.scratch import materialize

# Answers longer than this are split into blocks of items and repartitioned to spread pair generation across tasks.
LONG_ANSWER_BYTES = 512
PAIRING_BLOCK_SIZE = 32

_LEVELS_PER_CHECKPOINT = 4


def explode_mentions(df: DataFrame, answer_col: str, item_col: str) -> DataFrame:
    """Explode a delimited answer into one row per non-empty item, keeping duplicates and trimming ASCII spaces."""
    exploded = df.withColumn(item_col, F.explode(F.split(answer_col, SEPARATOR)))
    return exploded.withColumn(item_col, F.trim(item_col)).filter(F.col(item_col) != "")


def count_mentions(
    df: DataFrame,
    group_cols: Sequence[str],
    answer_col: str,
    item_col: str,
    count_col: str,
) -> DataFrame:
    """Count the mentions of each item per group. Only partial counts are shuffled."""
    return (
        explode_mentions(df, answer_col, item_col)
        .groupBy(*group_cols, item_col)
        .agg(F.count("*").alias(count_col))
    )


def count_users(
    df: DataFrame, group_cols: Sequence[str], answer_col: str, item_col: str
) -> DataFrame:
    """Count the rows per group that mention each item at least once, as ``users``.

    ``firsts`` counts each row under only one of its items, so it sums to the number of rows with any item.
    """
    return (
        df.select(
            *group_cols, F.posexplode(distinct_items(answer_col)).alias("_at", item_col)
        )
        .groupBy(*group_cols, item_col)
        .agg(F.count("*").alias("users"), F.count_if(F.col("_at") == 0).alias("firsts"))
    )


def top_items(
    counts: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    count_col: str,
    k: int,
    collation: str | None = None,
) -> DataFrame:
    """Return the top ``k`` items per group by count, ranked in ``<item_col>_rank``.

    Ties are broken by ``collation`` if given ("en" sorts 'Perl' before 'PHP'), then by code point.
    """
    tiebreakers = (
        [F.collate(F.col(item_col), collation), item_col] if collation else [item_col]
    )
    return top_rows(
        counts, group_cols, [F.desc(count_col), *tiebreakers], k, f"{item_col}_rank"
    )


def count_pairs(
    answers: DataFrame, left: Column, right: Column | None = None
) -> DataFrame:
    """Return the co-occurrence ``count`` of each ``left_item`` and ``right_item`` from two array columns.

    ``answers`` must contain only the string columns the arrays are derived from. Without ``right``, the items of
    ``left`` are paired with each other, smaller item first. Pairs never span rows and are pre-aggregated before
    the shuffle. Identical long answers are paired only once, with the work spread across tasks.
    """
    is_long = (
        sum(F.zeroifnull(F.octet_length(name)) for name in answers.columns)
        > LONG_ANSWER_BYTES
    )

    def select_arrays(df: DataFrame) -> DataFrame:
        if right is None:
            return df.select(left.alias("left")).withColumn("right", F.col("left"))
        return df.select(left.alias("left"), right.alias("right"))

    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size("left"), F.lit(1)), F.lit(PAIRING_BLOCK_SIZE)
    )
    blocks = (
        select_arrays(answers.filter(is_long))
        .groupBy("left", "right")
        .count()
        .withColumn("start", F.explode(block_starts))
        .select(
            F.slice("left", F.col("start"), PAIRING_BLOCK_SIZE).alias("left"),
            "right",
            "count",
        )
        .repartition(get_shuffle_partitions(answers), "left", "right")
    )
    short_answers = select_arrays(answers.filter(~is_long)).withColumn(
        "count", F.lit(1)
    )
    left_item = F.col("left_item")
    right_item = F.col("right_item")
    is_pair = (
        left_item < right_item
        if right is None
        else left_item.isNotNull() & right_item.isNotNull()
    )
    return _sum_pairs(
        _count_cooccurrences(short_answers, is_pair).union(
            _count_cooccurrences(blocks, is_pair)
        )
    )


def _count_cooccurrences(arrays: DataFrame, is_pair: Column) -> DataFrame:
    # Use explode_outer: with explode, Spark infers a filter that evaluates each array a second time.
    exploded = arrays.select(
        F.explode_outer("left").alias("left_item"), "right", "count"
    )
    return _sum_pairs(
        exploded.select(
            "left_item", F.explode_outer("right").alias("right_item"), "count"
        ).filter(is_pair)
    )


def _sum_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("left_item", "right_item").agg(F.sum("count").alias("count"))


def find_frequent_itemsets(
    df: DataFrame, answer_col: str, frequent_items: Sequence[str], needed: int
) -> DataFrame:
    """Return each ``item_set`` of two or more ``frequent_items`` whose support, ``users``, is at least ``needed``.

    Identical answers are aggregated into one weighted basket. Each basket's frequent itemsets are then extended
    by one subsequent item per level, which prunes any candidate with an infrequent prefix.
    """
    basket_items = F.filter(
        item_set(answer_col), lambda item: item.isin(list(frequent_items))
    )
    baskets = materialize(
        df.groupBy(basket_items.alias("rest")).agg(F.count("*").alias("users"))
    )
    prefixes = _extend_itemsets(
        baskets.withColumn("item_set", F.lit(None).cast("string"))
    )
    support = F.sum("users").alias("users")
    levels: list[DataFrame] = []
    while True:
        candidates = _extend_itemsets(prefixes)
        levels.append(
            materialize(
                candidates.groupBy("item_set")
                .agg(support)
                .filter(F.col("users") >= needed)
            )
        )
        if levels[-1].isEmpty():
            return reduce(DataFrame.union, levels)
        prefixes = lookup_join(candidates, levels[-1], ["item_set"], "left_semi")
        if len(levels) % _LEVELS_PER_CHECKPOINT == 0:
            prefixes = materialize(prefixes.groupBy("item_set", "rest").agg(support))


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    return prefixes.select("*", F.posexplode("rest").alias("at", "item")).select(
        F.concat_ws(SEPARATOR, "item_set", "item").alias("item_set"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        "users",
    )
