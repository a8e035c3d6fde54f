"""Test corpus builders and reference implementations for the operators. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "node",
    "digest",
    "draw",
    "found",
    "lines",
    "spans",
    "kept",
    "_lane",
    "a.b",
)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_dataframe(spark, "doc_id long, text string", rows)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    row = result.first().asDict()
    assert len(result.columns) == len(row)
    assert all(
        row[name] == name
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: Random, count: int, alphabet: str = ascii_lowercase) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def apply_random_edits(rng: Random, words: Sequence[str], num_edits: int) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        (edited[index],) = random_words(rng, 1)
    return edited


def connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return each node's connected component, using brute-force pairwise comparison."""
    components = [{node} for node in range(num_nodes)]
    for left, right in combinations(range(num_nodes), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def similar(left: set, right: set, min_jaccard_percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= min_jaccard_percent * len(
        left | right
    )


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
