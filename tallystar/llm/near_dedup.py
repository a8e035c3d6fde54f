"""Near-duplicate document detection with a MinHash LSH forest (Bawa et al., 2005).

Each tree sorts the signatures, read from a different starting offset. A set's candidates are its neighbours with
the longest common prefix, and denser regions require a longer prefix. Candidates are verified against their full
shingle sets. Sets that share the minimum prefix but remain in different components are then resolved exactly (see
``set_similarity``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from tallystar.llm.columns import (
    document_key,
    doc_id_from_key,
    pack_columns,
    unpack_columns,
)
from tallystar.llm.components import with_component_min
from tallystar.llm.set_similarity import SetTable, shared_buckets, similar_components
from tallystar.llm.tasks import apply_text_udf
from tallystar.llm.words import mix_hash_bits, sequence_hashes, split_words
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize, self_contained

SHINGLE_WORDS = 5
# At similarity 0.75, the probability that two sets share the minimum prefix in none of the trees is 5 in a million.
TREES = 32
MIN_DEPTH = 4
MAX_DEPTH = 24
NEIGHBOURS = 3

# A signature stores 16 bits of each MinHash value.
_LABEL_DTYPE = np.dtype(">u2")
_SHINGLE_BATCH_SIZE = 2048


def find_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Cluster documents whose sets of five-word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether that is the row's own id). Text is ASCII-lowercased, and shingles are compared
    by 64-bit hashes. A text with fewer than five words is a single shingle. A text that is null or has no words
    matches nothing. Duplicate rows get the same result. A row with a null id is kept only if all ids in its
    component are null. Empty input produces empty output. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    doc_id = doc_id_from_key(F.col("key"))
    component_id = doc_id_from_key(F.col("least"))
    return _assign_document_components(docs, percent).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        F.equal_null(doc_id, component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by ``find_near_duplicates``.

    The row with the smallest id is kept. A hash of the text breaks ties between equal or null ids. If both match,
    an arbitrary row is kept.
    """
    canonical_keys = (
        _assign_document_components(docs, percent)
        .filter(F.col("key") == F.col("least"))
        .select("key")
        .distinct()
    )
    return unpack_columns(
        pack_columns(docs, key=document_key())
        .dropDuplicates(["key"])
        .join(canonical_keys.hint("merge"), "key")
    )


@self_contained
def _assign_document_components(docs: DataFrame, percent: int) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the minimum key of its component as ``least``."""
    texts = docs.select(document_key().alias("key"), "text")
    sketch = apply_text_udf(
        _compute_minhash_signatures,
        "text",
        "n_shingles long, digest binary, signature binary",
    )
    sketches = materialize(
        texts.select("key", sketch.alias("sketch")).select("key", "sketch.*")
    )
    # Deduplicate documents with identical shingle sets into a single node.
    distinct_sets = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "signature")
        .agg(F.min("key").alias("key"))
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
    leaves = shared_buckets(_build_lsh_forest(nodes))
    roots = similar_components(
        _build_node_shingle_sets(leaves, nodes, texts),
        leaves,
        percent,
        _generate_candidate_pairs(leaves),
    )
    component_keys = materialize(
        with_component_min(nodes.drop("signature"), roots, "key").select(
            "digest", "least"
        )
    )
    return lookup_join(sketches, component_keys, ["digest"], "left").select(
        "key", "n_shingles", F.coalesce("least", "key").alias("least")
    )


def _build_lsh_forest(nodes: DataFrame) -> DataFrame:
    """Return each node's ``label`` in every tree, and its ``bucket``, a hash of the tree and the minimum prefix."""
    trees = nodes.select(
        "node",
        "signature",
        F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"),
    )
    prefix_bytes = MIN_DEPTH * _LABEL_DTYPE.itemsize
    start = F.col("tree") * prefix_bytes + 1
    label = F.substring(
        F.concat("signature", "signature"), start, MAX_DEPTH * _LABEL_DTYPE.itemsize
    )
    bucket = F.xxhash64("tree", F.substring("signature", start, prefix_bytes))
    return trees.select("node", bucket.alias("bucket"), label.alias("label"))


def _generate_candidate_pairs(leaves: DataFrame) -> DataFrame:
    """Pair each node with up to ``NEIGHBOURS`` neighbours that have the longest common prefixes across all trees."""
    sort_cols = ["bucket", "label", "node"]
    sorted_leaves = (
        leaves.select(*sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    neighbours = sorted_leaves.mapInArrow(
        _find_batch_neighbours, "node long, other long, depth long"
    )
    # collect_list is safe here because a node has a bounded number of neighbours per tree.
    deepest_first = F.sort_array(F.collect_list(F.struct("depth", "other")), asc=False)[
        "other"
    ]
    candidates = neighbours.groupBy("node").agg(
        F.slice(F.array_distinct(deepest_first), 1, NEIGHBOURS).alias("others")
    )
    return candidates.select("node", F.explode("others"))


def _find_batch_neighbours(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        labels = (
            get_bytes_and_offsets(batch["label"])[0]
            .view(_LABEL_DTYPE)
            .reshape(-1, MAX_DEPTH)
        )
        rows, neighbour_rows, depths = find_prefix_neighbours(
            batch["bucket"].to_numpy(), labels
        )
        yield pa.record_batch(
            {"node": nodes[rows], "other": nodes[neighbour_rows], "depth": depths}
        )


def find_prefix_neighbours(
    buckets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, their preceding neighbours' indices and the common prefix lengths. Labels must be sorted.

    A row's neighbours are taken at the smallest depth where at most ``NEIGHBOURS`` preceding rows share its prefix,
    but never so deep that none does.
    """
    adjacent_lengths = np.zeros(len(labels), np.int64)
    adjacent_lengths[1:] = np.logical_and.accumulate(
        labels[1:] == labels[:-1], axis=1
    ).sum(axis=1)
    adjacent_lengths[run_start_mask(buckets)] = 0
    prefix_lengths = np.minimum.accumulate(
        [np.roll(adjacent_lengths, lag) for lag in range(NEIGHBOURS + 1)]
    )
    depth = np.maximum(
        np.minimum(prefix_lengths[NEIGHBOURS] + 1, adjacent_lengths), MIN_DEPTH
    )
    lag, rows = np.nonzero(prefix_lengths[:NEIGHBOURS] >= depth)
    return rows, rows - lag - 1, prefix_lengths[lag, rows]


def _build_node_shingle_sets(
    leaves: DataFrame, nodes: DataFrame, texts: DataFrame
) -> SetTable:
    def to_shingle_arrays(text_batch: pa.Array) -> pa.Array:
        sets = shingle_sets(text_batch)
        return to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    candidate_nodes = materialize(
        nodes.join(leaves.select("node").distinct(), "node").select("key", "node")
    )
    candidate_texts = lookup_join(texts, candidate_nodes, ["key"]).dropDuplicates(
        ["node"]
    )
    node_sets = materialize(
        candidate_texts.select(
            "node",
            apply_text_udf(to_shingle_arrays, "text", "array<long>").alias("content"),
        )
    )
    return SetTable(node_sets, elements=lambda content: content)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, SHINGLE_WORDS)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    hashes = sequence_hashes(
        words, concat_ranges(words.offsets[:-1], counts), np.repeat(lengths, counts)
    )
    return [
        shingles[run_start_mask(shingles)]
        for shingles in map(np.sort, np.split(hashes, lengths_to_offsets(counts)[1:-1]))
    ]


def _compute_minhash_signatures(texts: pa.Array) -> pa.StructArray:
    """Compute each text's shingle count, shingle set digest and MinHash signature.

    Multiplying by an odd number permutes the odd 32-bit integers. Each permutation yields one MinHash value.
    """
    multipliers = (
        mix_hash_bits(np.arange(1, TREES * MIN_DEPTH + 1, dtype=np.uint64)).astype(
            np.uint32
        )[:, None]
        | 1
    )
    sets = shingle_sets(texts)
    min_hashes = np.full((len(sets), len(multipliers)), 2**32 - 1, np.uint32)
    for doc_min_hashes, shingles in zip(min_hashes, sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            odd_hashes = (
                shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
            )
            np.minimum(
                doc_min_hashes,
                (multipliers * odd_hashes).min(axis=1),
                out=doc_min_hashes,
            )
    signatures = (
        mix_hash_bits(min_hashes.astype(np.uint64)).astype(_LABEL_DTYPE).ravel()
    )
    columns = {
        "n_shingles": pa.array([len(shingles) for shingles in sets]),
        "digest": pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
        "signature": to_binary_array(
            signatures, np.arange(len(sets) + 1) * len(multipliers)
        ).cast(pa.binary()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
