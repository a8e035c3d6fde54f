"""Substring deduplication: remove passages found in an earlier document, using relative Lempel-Ziv parsing.

The corpus serves as its own reference. Parsing every block against every other would be quadratic, so an index pairs
each block only with the reference blocks that can produce a long factor:

1. Each window's anchor (minimizer) is the minimum hash of its shorter word n-grams. Equal windows have equal anchors,
   so only spans whose anchors occur in at least two documents are split into blocks.
2. Blocks are indexed by window hash. A block's references are earlier blocks that contain its windows.
3. Each block is parsed against each of its references, and the long factors are the duplicate spans.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from tallystar.llm.columns import document_key, pack_columns, unpack_columns, word_count
from tallystar.llm.relative_lz import Block, find_long_factors
from tallystar.llm.tasks import map_chunks
from tallystar.llm.words import split_words, window_hashes, word_bounds
from tallystar.operators.joins import lookup_join, get_shuffle_partitions
from tallystar.sources.scratch import materialize, self_contained

# Maximum number of windows starting in one block. The block's text extends to the end of its last window.
BLOCK_WINDOWS = 512

_KEY_SCHEMA = "key struct<unnumbered: boolean, id: long, version: long>"


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words also found in a document with a smaller ``doc_id``.

    Adds ``n_words`` (the original word count) and ``n_removed``, overwriting existing columns with those names. Words
    are matched exactly, against the input text. Remaining words keep their whitespace. Null text stays null and has
    no words. Rows with the same id are not deduplicated against each other, and rows with a null id are neither
    modified nor used as a source. Duplicate rows get the same result. Empty input returns an empty result.
    """
    spans = (
        _find_factors(docs, min_words)
        .groupBy("key")
        .agg(F.collect_set(F.array("start", "end")).alias("spans"))
    )
    docs_with_spans = lookup_join(
        pack_columns(docs, key=document_key()), materialize(spans), ["key"], "left"
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text string, removed long"
    ).asNondeterministic()
    has_spans = F.isnotnull("spans")
    docs_with_spans = docs_with_spans.withColumn(
        "cut", remove_spans_udf(F.when(has_spans, F.col("row.text")), "spans")
    )
    return unpack_columns(
        docs_with_spans,
        text=F.coalesce("cut.text", "row.text"),
        n_words=word_count("row.text"),
        n_removed=F.col("cut.removed"),
    )


def find_duplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return spans where words ``[start, end)`` of ``doc_id`` duplicate ``source_id`` starting at ``source_start``.

    Spans may overlap. If several earlier documents contain a passage, any of them may be reported as its source.
    """
    factors = _find_factors(docs, min_words)
    return factors.select(
        F.col("key.id").alias("doc_id"), "start", "end", "source_id", "source_start"
    )


@self_contained
def _find_factors(docs: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    blocks = _find_candidate_blocks(
        docs.filter(F.isnotnull("doc_id")).select(document_key().alias("key"), "text"),
        min_words,
    )
    sources = blocks.select(
        F.col("block").alias("reference"),
        F.struct("key.id", "first", "text").alias("source"),
    )
    block_references = _pair_blocks_with_references(blocks, min_words).repartition(
        get_shuffle_partitions(blocks), "block"
    )
    pairs = lookup_join(
        lookup_join(block_references, sources, ["reference"]), blocks, ["block"]
    ).select("key", "first", "text", "source")
    schema = f"{_KEY_SCHEMA}, start long, end long, source_id long, source_start long"
    return map_chunks(pairs, partial(_factorize_pairs, length=min_words), schema)


@self_contained
def _find_candidate_blocks(texts: DataFrame, length: int) -> DataFrame:
    """Return blocks covering all windows that may occur in two documents, each with an id and ``first`` word offset."""
    anchor_spans = map_chunks(
        texts,
        partial(_find_anchor_spans, length=length),
        f"{_KEY_SCHEMA}, anchor long, start long, end long",
    )
    anchor_spans = materialize(anchor_spans)
    anchor_flags = anchor_spans.groupBy("anchor").agg(
        (F.min("key.id") != F.max("key.id")).alias("shared")
    )
    candidate_spans = lookup_join(
        anchor_spans,
        materialize(anchor_flags.filter("shared").drop("shared")),
        ["anchor"],
    )
    # Spans never overlap, so adjacent ones can be merged by dropping offsets that are both a start and an end.
    starts = F.collect_set("start")
    ends = F.collect_set("end")
    merged_spans = candidate_spans.groupBy("key").agg(
        F.sort_array(F.array_except(starts, ends)).alias("starts"),
        F.sort_array(F.array_except(ends, starts)).alias("ends"),
    )
    texts_with_spans = lookup_join(texts, materialize(merged_spans), ["key"])
    blocks = map_chunks(
        texts_with_spans,
        partial(_split_into_blocks, length=length),
        f"{_KEY_SCHEMA}, first long, text string",
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _find_anchor_spans(docs: pa.RecordBatch, length: int) -> dict:
    """Return the spans of consecutive windows that share the same anchor."""
    doublings = max(2 * length // 3, 1).bit_length() - 1
    words = split_words(docs["text"])
    min_hashes, offsets = window_hashes(words, length - 2**doublings + 1)
    for step in 2 ** np.arange(doublings):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    window_counts = np.maximum(words.counts - length + 1, 0)
    doc_indices = parent_indices(lengths_to_offsets(window_counts))
    positions = concat_ranges(0, window_counts)
    anchors = min_hashes[offsets[doc_indices] + positions].view(np.int64)
    run_starts = np.flatnonzero(run_start_mask(doc_indices, anchors))
    ends = positions[run_starts] + np.diff(run_starts, append=len(anchors))
    return {
        "key": docs["key"].take(doc_indices[run_starts]),
        "anchor": anchors[run_starts],
        "start": positions[run_starts],
        "end": ends,
    }


def _split_into_blocks(docs: pa.RecordBatch, length: int) -> dict:
    rows, block_starts, texts = [], [], []
    columns = docs["text"].cast(pa.binary()), docs["starts"], docs["ends"]
    for row, (text, starts, ends) in enumerate(
        zip(*(column.to_pylist() for column in columns))
    ):
        word_starts, word_ends = word_bounds(text)
        for start, end in zip(starts, ends):
            for first_word in range(start, end, BLOCK_WINDOWS):
                last_word = min(first_word + BLOCK_WINDOWS, end) + length - 2
                rows.append(row)
                block_starts.append(first_word)
                texts.append(text[word_starts[first_word] : word_ends[last_word]])
    return {
        "key": docs["key"].take(pa.array(rows, pa.int64())),
        "first": pa.array(block_starts, pa.int64()),
        "text": pa.array(texts, pa.binary()).view(pa.string()),
    }


@self_contained
def _pair_blocks_with_references(blocks: DataFrame, length: int) -> DataFrame:
    """Return ``(block, reference)`` pairs such that each duplicate window of a block is in one of its references."""
    schema = "window long, id long, block long, reference long"
    index = map_chunks(
        blocks.select("key.id", "block", "text"), partial(_index, length=length), schema
    )
    window_spec = Window.partitionBy("window").orderBy("id", "block")
    earliest_block = F.when(
        F.first("id").over(window_spec) < F.col("id"),
        F.first("block").over(window_spec),
    )
    return (
        index.select(
            "block", F.coalesce("reference", earliest_block).alias("reference")
        )
        .dropna()
        .distinct()
    )


def _index(blocks: pa.RecordBatch, length: int) -> dict:
    """Index each window under its earliest document in this chunk, and resolve later blocks' references locally.

    This map-side step means a very common window is shuffled once per chunk rather than once per document.
    """
    blocks = blocks.sort_by([("id", "ascending"), ("block", "ascending")])
    doc_ids = blocks["id"].to_numpy()
    block_ids = blocks["block"].to_numpy()
    windows, offsets = window_hashes(split_words(blocks["text"]), length)
    order = np.argsort(windows, kind="stable")
    windows = windows[order].view(np.int64)
    block_rows = parent_indices(offsets)[order]
    is_first = run_start_mask(windows)
    earliest_rows = block_rows[is_first][np.cumsum(is_first) - 1]
    is_duplicate = doc_ids[earliest_rows] < doc_ids[block_rows]
    resolved_rows, reference_rows = np.divmod(
        np.unique(
            block_rows[is_duplicate] * len(doc_ids) + earliest_rows[is_duplicate]
        ),
        len(doc_ids),
    )
    should_index = ~is_duplicate & run_start_mask(windows, block_rows)
    rows = np.concatenate([block_rows[should_index], resolved_rows])
    return {
        # Resolved rows need no window hash, so use the block id to distribute them across partitions.
        "window": np.concatenate([windows[should_index], block_ids[resolved_rows]]),
        "id": doc_ids[rows],
        "block": block_ids[rows],
        "reference": pa.concat_arrays(
            [
                pa.nulls(should_index.sum(), pa.int64()),
                pa.array(block_ids[reference_rows]),
            ]
        ),
    }


def _factorize_pairs(pairs: pa.RecordBatch, length: int) -> dict:
    sources = pairs["source"]
    words = split_words(pa.concat_arrays([pairs["text"], sources.field("text")]))
    windows, offsets = window_hashes(words, length)
    blocks = list(
        map(
            Block,
            np.split(words.codes, words.offsets[1:-1]),
            np.split(windows, offsets[1:-1]),
        )
    )
    factors = [
        (row, *factor)
        for row, (target, reference) in enumerate(zip(blocks, blocks[len(pairs) :]))
        for factor in find_long_factors(target, reference, length)
    ]
    rows, starts, ends, source_starts = np.array(factors, np.int64).reshape(-1, 4).T
    block_starts = pairs["first"].to_numpy()[rows]
    return {
        "key": pairs["key"].take(rows),
        "start": block_starts + starts,
        "end": block_starts + ends,
        "source_id": sources.field("id").take(rows),
        "source_start": sources.field("first").to_numpy()[rows] + source_starts,
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed, along with the number of words removed. Null text stays null."""
    results = [
        (None, 0) if text is None else _remove_words(text, text_spans)
        for text, text_spans in zip(
            texts.cast(pa.binary()).to_pylist(), spans.to_pylist()
        )
    ]
    deduplicated = pa.array([text for text, _ in results], pa.binary()).view(
        pa.string()
    )
    return pa.StructArray.from_arrays(
        [deduplicated, pa.array([n for _, n in results], pa.int64())],
        ["text", "removed"],
    )


def _remove_words(text: bytes, spans: list[list[int]]) -> tuple[bytes, int]:
    """Remove the words in ``spans`` along with their trailing whitespace."""
    bounds = np.append(word_bounds(text)[0], len(text))
    parts = [text[: bounds[0]]]
    cursor = 0
    num_removed = 0
    for start, end in sorted(spans):
        parts.append(text[bounds[cursor] : bounds[start]])
        num_removed += max(end - max(start, cursor), 0)
        cursor = max(cursor, end)
    return b"".join([*parts, text[bounds[cursor] :]]), num_removed
