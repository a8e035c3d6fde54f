"""Cluster similar sets into connected components from MinHash buckets, using only DataFrame functions.

Any two sets that share a bucket and meet the similarity threshold end up in the same component, without generating
all pairs of a large bucket. Candidate pairs are verified in three rounds, each of which considers only sets that are
still in different components:

1. Compare each set with the smallest node in its buckets and with any caller-supplied candidates. This connects most
   of a near-duplicate cluster with a few comparisons per set.
2. Compare all pairs within small buckets. For large buckets, build a prefix index on the rarest elements and compare
   each set with the pivot (the most central set) of each of its prefix elements.
3. Compare the remaining pairs that pass the prefix filter, which has no false negatives (Xiao et al., 2008).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.components import with_root
from tallystar.operators.graphs import connected_components
from tallystar.operators.joins import is_empty, lookup_join
from tallystar.sources.scratch import materialize, self_contained

# Buckets with more members than this use the prefix index. Affects performance only, not the result.
LARGE_BUCKET_THRESHOLD = 8
PAIRS_PER_LANE = 64
# Approximate length of the arrays that are sorted to detect bucket collisions.
BUCKETS_PER_SLICE = 2**18

_ENTRY_COLUMNS = ("node", "root", "size", "reach")
_HOLDER_BITS = 23


@dataclass(frozen=True)
class SetTable:
    """Sets stored as materialized ``rows`` of ``node`` and ``content``.

    ``elements`` converts the content to an array of longs. ``repeats`` indicates that the array may contain duplicates.
    """

    rows: DataFrame
    elements: Callable[[Column], Column]
    repeats: bool = False

    def distinct(self, elements: Column) -> Column:
        return F.array_distinct(elements) if self.repeats else elements


@self_contained
def shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep ``(node, bucket)`` entries that share a bucket, adding its ``members`` count and smallest node ``first``."""
    colliding_entries = materialize(
        lookup_join(entries, materialize(_find_colliding_buckets(entries)), ["bucket"])
    )
    bucket_stats = colliding_entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("node").alias("first")
    )
    return lookup_join(colliding_entries, materialize(bucket_stats), ["bucket"])


def _find_colliding_buckets(entries: DataFrame) -> DataFrame:
    """Return each ``bucket`` that has more than one entry.

    Most buckets occur once, so a grouped count would shuffle one row per bucket. Instead, buckets are shuffled as
    arrays and sorted to make duplicates adjacent.
    """
    merged = (
        _collect_bucket_slices(entries)
        .groupBy("slice")
        .agg(F.sort_array(F.flatten(F.collect_list("buckets"))).alias("buckets"))
    )
    buckets = F.col("buckets")
    second_occurrences = F.filter(
        buckets,
        lambda bucket, i: _equals_element_at(bucket, buckets, i - 1)
        & ~_equals_element_at(bucket, buckets, i - 2),
    )
    return merged.select(F.explode(second_occurrences).alias("bucket"))


def _equals_element_at(item: Column, items: Column, position: Column) -> Column:
    return F.equal_null(item, F.get(items, position))


def _collect_bucket_slices(entries: DataFrame) -> DataFrame:
    """Collect a ``buckets`` array per partition and ``slice``. Buckets are hashes, so only large buckets cause skew.

    Arrays well above the expected size keep at most two copies of each bucket, which is enough to detect a collision.
    """
    partition_id = F.spark_partition_id().cast("long")
    num_entries, max_partition_id = (
        entries.select(partition_id.alias("partition"))
        .agg(F.count("*"), F.max("partition"))
        .first()
    )
    num_slices = num_entries // BUCKETS_PER_SLICE + 1
    expected_size = BUCKETS_PER_SLICE // ((max_partition_id or 0) + 1)
    chunks = entries.groupBy(
        (partition_id * num_slices + F.pmod("bucket", F.lit(num_slices))).alias("piece")
    )
    chunks = chunks.agg(F.collect_list("bucket").alias("buckets"))

    def cap_duplicates(sorted_buckets: Column) -> Column:
        return F.filter(
            sorted_buckets,
            lambda bucket, i: ~_equals_element_at(bucket, sorted_buckets, i - 2),
        )

    capped = F.transform(F.array(F.sort_array("buckets")), cap_duplicates)[0]
    buckets = F.when(F.size("buckets") > 2 * expected_size, capped).otherwise(
        F.col("buckets")
    )
    return chunks.select(
        (F.col("piece") % num_slices).alias("slice"), buckets.alias("buckets")
    )


@self_contained
def similar_components(
    sets: SetTable, buckets: DataFrame, percent: int, proposals: DataFrame | None = None
) -> DataFrame:
    """Link sets with Jaccard similarity of at least ``percent`` and return the ``root`` of each non-root ``node``."""
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent")
    linker = _ComponentLinker(sets, percent)
    initial_pairs = buckets.groupBy("node").agg(F.min("first"))
    linker.try_pairs(
        initial_pairs if proposals is None else initial_pairs.union(proposals)
    )
    unresolved_buckets = _find_multi_component_buckets(buckets, linker.roots)
    large_bucket_nodes = materialize(
        unresolved_buckets.filter(F.col("members") > LARGE_BUCKET_THRESHOLD)
        .groupBy("node")
        .agg(F.min("bucket").alias("bucket"))
    )
    if is_empty(large_bucket_nodes):
        linker.try_pairs(_small_bucket_pairs(unresolved_buckets))
    else:
        index = _build_prefix_index(large_bucket_nodes, sets, percent)
        linker.try_pairs(
            _small_bucket_pairs(unresolved_buckets).union(
                _generate_pivot_pairs(index, linker.roots)
            )
        )
        linker.try_pairs(_generate_remaining_pairs(index, linker.roots))
    return linker.roots


class _ComponentLinker:
    """Union-find that updates ``roots`` as candidate pairs are verified. Each pair is compared at most once."""

    def __init__(self, sets: SetTable, percent: int):
        self._sets, self._percent = sets, percent
        self._tried: list[DataFrame] = []
        self.roots = sets.rows.select("node", F.col("node").alias("root")).limit(0)

    def try_pairs(self, candidates: DataFrame) -> None:
        """Verify candidate pairs (two node columns) on their full sets and link those that meet the threshold."""
        endpoints = F.least(*candidates.columns).alias("one"), F.greatest(
            *candidates.columns
        ).alias("other")
        pairs = (
            candidates.select(*endpoints)
            .filter(F.col("one") != F.col("other"))
            .distinct()
        )
        for previous_pairs in self._tried:
            pairs = lookup_join(pairs, previous_pairs, ["one", "other"], "left_anti")
        if is_empty(pairs := materialize(pairs)):
            return
        self._tried.append(compared := self._compare(pairs))
        self.roots = connected_components(
            self.roots.union(compared.filter("similar").drop("similar"))
        )

    @self_contained
    def _compare(self, pairs: DataFrame) -> DataFrame:
        """Flag the pairs that meet the similarity threshold, shuffling only the sets they reference.

        The joins are salted by ``lane`` to avoid skew: a set that appears in many pairs is replicated across lanes.
        The set on the side joined last is built once per lane rather than once per pair.
        """
        endpoints = pairs.select(
            F.posexplode(F.array("one", "other")).alias("end", "node")
        )
        salt_counts = materialize(
            endpoints.groupBy("end", "node").agg(
                F.ceil(F.count("*") / PAIRS_PER_LANE).alias("lanes")
            )
        )
        salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
        contents = lookup_join(self._sets.rows, salt_counts, ["node"])
        left_df, right_df = (
            contents.filter(F.col("end") == side).select("node", salt, "content")
            for side in (0, 1)
        )
        distinct_elements = self._sets.distinct(self._sets.elements(F.col("content")))
        left_df = left_df.repartition("node", "lane").select(
            "node", "lane", distinct_elements.alias("one_set")
        )
        for side, node_col, side_df in ((1, "other", right_df), (0, "one", left_df)):
            pairs = lookup_join(
                pairs.withColumn("node", F.col(node_col)), salt_counts, ["node"]
            ).filter(F.col("end") == side)
            pairs = pairs.withColumn(
                "lane", F.pmod(F.xxhash64("one", "other"), "lanes")
            ).drop("end", "lanes")
            pairs = pairs.join(side_df.hint("merge"), ["node", "lane"])
        pairs = pairs.withColumn("other_set", self._sets.elements(F.col("content")))
        left_set = F.col("one_set")
        right_set = F.col("other_set")
        pairs = pairs.withColumn(
            "union", F.size(F.array_union(left_set, right_set)).cast("long")
        )
        # Duplicate elements can only inflate the similarity, so deduplicate only for pairs that pass the first check.
        is_similar = self._overlap_enough(left_set, right_set) & self._overlap_enough(
            left_set, self._sets.distinct(right_set)
        )
        return pairs.select("one", "other", is_similar.alias("similar"))

    def _overlap_enough(self, one: Column, other: Column) -> Column:
        """Check the Jaccard threshold. The intersection size is the sum of both sizes minus the ``union`` size."""
        return (F.size(one).cast("long") + F.size(other)) * 100 >= F.col("union") * (
            100 + self._percent
        )


@self_contained
def _find_multi_component_buckets(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span more than one component, each with its ``root``."""
    members = with_root(buckets.select("bucket", "node", "members"), roots)
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("divided")
    )
    return lookup_join(
        members, materialize(bucket_flags.filter("divided").drop("divided")), ["bucket"]
    )


def _small_bucket_pairs(unresolved_buckets: DataFrame) -> DataFrame:
    small_buckets = unresolved_buckets.filter(
        F.col("members") <= LARGE_BUCKET_THRESHOLD
    ).groupBy("bucket")
    small_buckets = small_buckets.agg(
        F.collect_list(F.struct("node", "root")).alias("few")
    )
    pairs = small_buckets.withColumn("one", F.explode("few")).withColumn(
        "other", F.explode("few")
    )
    pairs = pairs.filter(F.col("one.root") < F.col("other.root"))
    return pairs.select(
        F.col("one.node").alias("one"), F.col("other.node").alias("other")
    )


@self_contained
def _build_prefix_index(nodes: DataFrame, sets: SetTable, percent: int) -> DataFrame:
    """Index each set by every ``element`` that could be the rarest one it shares with a similar set.

    The rest of the intersection must then come from more frequent elements, which gives ``reach``, an upper bound on
    the other set's size. Elements that occur in exactly the same sets are collapsed into one representative. Nodes are
    range-partitioned by ``bucket`` so that most element counts are aggregated map-side, before the shuffle.
    """
    candidate_sets = lookup_join(sets.rows, nodes, ["node"]).repartitionByRange(
        "bucket", "node"
    )
    candidate_sets = materialize(
        candidate_sets.select(
            "node", sets.distinct(sets.elements(F.col("content"))).alias("elements")
        )
    )
    size = F.size("elements").cast("long").alias("size")
    entries = (
        candidate_sets.select("node", size, "elements")
        .withColumn("element", F.explode("elements"))
        .drop("elements")
    )
    element_stats = entries.groupBy("element").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("by")
    )
    equivalent_elements = element_stats.filter(F.col("holders") > 1).groupBy(
        "holders", "by"
    )
    representatives = materialize(
        equivalent_elements.agg(
            F.min("element").alias("element"), F.count("*").alias("weight")
        ).drop("by")
    )
    ranks = F.explode(
        F.array_repeat(
            _rank(F.col("holders"), F.col("element")), F.col("weight").cast("int")
        )
    )
    ranked = lookup_join(entries, representatives, ["element"]).select(
        "node", "size", ranks.alias("rank")
    )
    sorted_ranks = F.sort_array(F.collect_list("rank")).alias("ranks")
    ranked = ranked.groupBy("node").agg(F.max("size").alias("size"), sorted_ranks)
    max_mismatches = F.size("ranks") - F.ceil(F.col("size") * percent / 100)
    prefix = F.slice("ranks", 1, F.greatest(max_mismatches + 1, F.lit(0)).cast("int"))
    first_occurrences = F.transform(
        prefix,
        lambda rank, i: F.when(~_equals_element_at(rank, F.col("ranks"), i - 1), rank),
    )
    index = ranked.select(
        "node",
        "size",
        F.size("ranks").alias("shared"),
        F.posexplode(first_occurrences).alias("at", "element"),
    )
    max_match_size = F.floor(
        (F.col("shared") - F.col("at")).cast("long") * (100 + percent) / percent
    ) - F.col("size")
    return index.filter(F.isnotnull("element")).select(
        "element", "node", "size", max_match_size.alias("reach")
    )


def _rank(frequency: Column, element: Column) -> Column:
    """Encode an element as a long that sorts by ascending frequency. Hash collisions only add extra candidates."""
    frequency_bits = F.shiftleft(
        F.least(frequency, F.lit(2**_HOLDER_BITS - 1)), 63 - _HOLDER_BITS
    )
    return frequency_bits.bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(element), _HOLDER_BITS + 1)
    )


def _may_be_similar(one: str, other: str) -> Column:
    """Check that two entries for the same element are in different components and within each other's size bound."""
    a, b = F.col(one), F.col(other)
    return (
        (a["root"] != b["root"]) & (a["size"] <= b["reach"]) & (b["size"] <= a["reach"])
    )


def _get_entries_with_roots(index: DataFrame, roots: DataFrame) -> DataFrame:
    return with_root(index, roots).select(
        "element", F.struct(*_ENTRY_COLUMNS).alias("entry")
    )


def _generate_pivot_pairs(index: DataFrame, roots: DataFrame) -> DataFrame:
    """Pair each entry with its element's pivot, the entry with the highest ratio of ``reach`` to ``size``."""
    entries = _get_entries_with_roots(index, roots)
    centrality = F.col("entry.reach") / F.col("entry.size")
    pivot = F.struct(
        *(F.max_by(f"entry.{name}", centrality).alias(name) for name in _ENTRY_COLUMNS)
    )
    pivots = materialize(entries.groupBy("element").agg(pivot.alias("centre")))
    pairs = lookup_join(entries, pivots, ["element"]).filter(
        _may_be_similar("entry", "centre")
    )
    return pairs.select(
        F.col("entry.node").alias("one"), F.col("centre.node").alias("other")
    )


def _generate_remaining_pairs(index: DataFrame, roots: DataFrame) -> DataFrame:
    """Return all pairs that pass the prefix filter. Each has a node outside its element's largest component."""
    entries = _get_entries_with_roots(index, roots)
    bounds = entries.groupBy("element", F.col("entry.root").alias("root")).agg(
        F.count("*").alias("entries"),
        F.min("entry.size").alias("size"),
        F.max("entry.reach").alias("reach"),
    )
    bounds = bounds.groupBy("element").agg(
        F.max_by("root", "entries").alias("largest"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    within_bounds = (F.col("entry.size") <= F.col("reach")) & (
        F.col("size") <= F.col("entry.reach")
    )
    within_bounds = materialize(
        lookup_join(entries, materialize(bounds), ["element"]).filter(within_bounds)
    )
    probe_entries = within_bounds.filter(F.col("entry.root") != F.col("largest"))
    probe_entries = materialize(
        probe_entries.select("element", F.col("entry").alias("outsider"))
    )
    pairs = lookup_join(within_bounds, probe_entries, ["element"]).filter(
        _may_be_similar("entry", "outsider")
    )
    return pairs.select(
        F.col("entry.node").alias("one"), F.col("outsider.node").alias("other")
    )
