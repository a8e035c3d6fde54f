"""Corpus-wide removal of exact and near-duplicate lines, using only DataFrame functions.

Identical lines are deduplicated first. Each distinct line gets a MinHash signature of its character shingles, lines
that share an LSH bucket are compared by exact Jaccard similarity, and union-find clusters the similar ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.columns import document_key, has_words, pack_columns, unpack_columns
from tallystar.llm.components import with_root
from tallystar.llm.set_similarity import SetTable, shared_buckets, similar_components
from tallystar.operators.joins import lookup_join, get_shuffle_partitions
from tallystar.sources.scratch import materialize, self_contained
from tallystar.sources.sizes import input_bytes

SHINGLE_CHARS = 8
# With four rows per band, lines match in at least one band with probability 99.5% at similarity 0.8, and 99.998% at 0.9.
BANDS = 10

# UTF-32 is fixed-width, so a shingle can be sliced by byte offset without scanning the line.
_CHAR_BYTES = 4

# By default, Spark's fast hash map holds only a task's first 65,536 groups, and the rest cost far more to aggregate.
# Computing signatures creates one group per line and band.
_FAST_MAP_CAPACITY_KEY = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_FAST_MAP_CAPACITY_BITS = 20
# The fast hash map is also limited to one memory page, which holds the groups for a few megabytes of lines.
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_TASK_BYTES = 4 * 2**20
_MAX_PARTITIONS = 2**15

# Intermediate tables hold mostly unique hashes, so neither dictionary encoding nor partial aggregation shrinks them.
_HASH_DATA_CONF = {
    "parquet.enable.dictionary": False,
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": False,
}


def remove_duplicate_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep only the first line of each cluster of similar lines in ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds. Two lines are similar if their sets of eight-character shingles have a Jaccard
    similarity of at least ``percent``; a shorter line is a single shingle. Lines and shingles are identified by
    64-bit hashes. The first line is the earliest one in the document with the smallest ``doc_id``. Null ids sort
    last, and a hash of the text breaks ties between equal ids.

    Lines without words are always kept. A null text stays null and has no lines. Duplicate rows count as one
    document and get the same result. Empty input produces empty output. Existing ``n_lines`` and ``n_removed``
    columns are overwritten.
    """
    with _temporary_conf_defaults(docs.sparkSession, _HASH_DATA_CONF):
        removals = _find_lines_to_remove(
            docs.select(document_key().alias("key"), "text"), percent
        )
    joined = lookup_join(
        pack_columns(docs, key=document_key()), removals, ["key"], "left"
    )
    joined = joined.withColumn("lines", F.split("row.text", "\n"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "positions"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col("lines")[position]), "\n"
    )
    return unpack_columns(
        joined,
        text=F.when(F.isnull("positions"), F.col("row.text")).otherwise(
            deduplicated_text
        ),
        n_lines=F.zeroifnull(F.array_size("lines")).cast("long"),
        n_removed=F.zeroifnull(F.array_size("positions")).cast("long"),
    )


@self_contained
def _find_lines_to_remove(texts: DataFrame, percent: int) -> DataFrame:
    """Return the ``positions`` of the duplicate lines to remove for each document ``key``."""
    lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("position", "line")
    ).filter(has_words("line"))
    lines = lines.withColumn("node", F.xxhash64("line"))
    with _high_cardinality_agg_conf(lines):
        line_buckets = materialize(_compute_lsh_buckets(lines))
    buckets = shared_buckets(
        line_buckets.select("node", F.shiftright("marked", 1).alias("bucket"))
    )
    exact_duplicates = line_buckets.filter(_get_flag_bit("marked") == 1).select(
        "node", F.lit(False).alias("suspect")
    )
    candidates = exact_duplicates.union(buckets.select("node", F.lit(True)))
    matched = lookup_join(
        lines,
        materialize(
            candidates.groupBy("node").agg(F.bool_or("suspect").alias("suspect"))
        ),
        ["node"],
    )
    content = F.when(F.col("suspect"), F.col("line")).alias("content")
    occurrences = materialize(
        matched.select("node", F.struct("key", "position").alias("place"), content)
    )
    contents = materialize(
        occurrences.select("node", "content").filter(F.isnotnull("content")).distinct()
    )
    roots = similar_components(
        SetTable(contents, _shingle_hashes, repeats=True), buckets, percent
    )
    clustered = with_root(occurrences.drop("content"), roots)
    first_occurrences = materialize(
        clustered.groupBy("root").agg(F.min("place").alias("first"))
    )
    duplicates = lookup_join(clustered, first_occurrences, ["root"]).filter(
        F.col("place") != F.col("first")
    )
    return duplicates.groupBy("place.key").agg(
        F.collect_set("place.position").alias("positions")
    )


def _high_cardinality_agg_conf(lines: DataFrame) -> AbstractContextManager[None]:
    """Temporarily enlarge the fast hash map, and size partitions so that each task's groups fit in it."""
    settings = {
        _FAST_MAP_CAPACITY_KEY: _FAST_MAP_CAPACITY_BITS,
        _PARTITION_SIZE_KEY: _TASK_BYTES,
    }
    # Input that is not file-backed is treated as unbounded and keeps the session's partition count.
    if (
        get_shuffle_partitions(lines)
        < (n_partitions := input_bytes(lines) // _TASK_BYTES)
        <= _MAX_PARTITIONS
    ):
        settings[_INITIAL_PARTITIONS_KEY] = n_partitions
    return _temporary_conf_defaults(lines.sparkSession, settings)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> Iterator[None]:
    """Temporarily apply the settings that the caller has not set explicitly. None of them affects results."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _compute_lsh_buckets(lines: DataFrame) -> DataFrame:
    """Return each distinct line's ``node`` and its bucket per band, packed with an exact-duplicate flag in ``marked``.

    Uses one-permutation hashing (Li et al., 2012): a shingle's hash selects one row of one band, and the signature
    holds the minimum hash per row. An empty row is filled from the same band, and an empty band has no bucket.

    Shingles are exploded and aggregated rather than processed as an array, because only the aggregation supports
    codegen. They are never shuffled, since the lines are already partitioned by node. Lines are sorted longest
    first so that the groups with the most shingles land in the fast hash map.
    """
    distinct_lines = lines.groupBy("node").agg(
        F.first("line").alias("line"), (F.count("*") > 1).alias("repeated")
    )
    longest_first = distinct_lines.sortWithinPartitions(F.octet_length("line").desc())
    encoded = longest_first.withColumn("wide", F.encode("line", "UTF-32"))
    shingles = encoded.withColumn(
        "start", F.explode_outer(_shingle_starts(F.col("wide")))
    )
    shingles = shingles.select(
        "node", "repeated", _shingle_hash(F.col("wide"), F.col("start")).alias("hash")
    )
    # XORing the two leading bits makes each quarter of the hash range sort first in turn.
    min_hashes = [
        F.min(F.col("hash").bitwiseXOR(mask * 2**62)) for mask in (-2, -1, 0, 1)
    ]
    band = _append_flag_bit(
        F.col("hash").bitwiseAND(2**31 - 1) % BANDS, F.col("repeated")
    )
    bands = shingles.groupBy("node", band.alias("band")).agg(
        F.xxhash64(*min_hashes).alias("bucket")
    )
    return bands.select(
        "node", _append_flag_bit(F.col("bucket"), _get_flag_bit("band")).alias("marked")
    )


def _append_flag_bit(value: Column, flag: Column) -> Column:
    """Append a flag bit to a long, which is cheaper than grouping by and storing a separate column."""
    return F.shiftleft(value, 1).bitwiseOR(flag.cast("long"))


def _get_flag_bit(col_name: str) -> Column:
    return F.col(col_name).bitwiseAND(1)


def _shingle_starts(utf32_line: Column) -> Column:
    last_start = F.greatest(
        F.octet_length(utf32_line) - SHINGLE_CHARS * _CHAR_BYTES + 1, F.lit(1)
    )
    return F.sequence(F.lit(1), last_start, F.lit(_CHAR_BYTES))


def _shingle_hash(utf32_line: Column, start: Column) -> Column:
    return F.xxhash64(F.substring(utf32_line, start, SHINGLE_CHARS * _CHAR_BYTES))


def _shingle_hashes(line: Column) -> Column:
    def hash_shingles(utf32_line: Column) -> Column:
        return F.transform(
            _shingle_starts(utf32_line), lambda start: _shingle_hash(utf32_line, start)
        )

    # The single-element array binds the encoded line to a lambda variable, so it is not re-encoded for each shingle.
    return F.transform(F.array(F.encode(line, "UTF-32")), hash_shingles)[0]
