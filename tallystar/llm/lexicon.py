"""Corpus-wide word counts and a size-bounded lexicon of frequent words that is broadcast to every task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import flatten
from tallystar.llm.bpe import BytePairCodec
from tallystar.llm.tasks import apply_text_udf, share
from tallystar.llm.words import Words, hash_words
from tallystar.sources.scratch import materialize

# Maximum number of words in a lexicon, and maximum length of each word in bytes.
LEXICON_WORDS = 2**19
LEXICON_WORD_BYTES = 32


class WordCounts:
    """Word frequencies, materialized as a ``table`` of each ASCII-lowercased ``word`` and its ``count``."""

    def __init__(self, docs: DataFrame):
        partial_counts = docs.select("text").mapInArrow(
            _count_words, "word string, count long"
        )
        self.table = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        # Safe to collect: counts that sum to n have fewer than sqrt(2n) distinct values.
        self._histogram = sorted(
            map(tuple, self.table.groupBy("count").agg(F.count("*")).collect()),
            reverse=True,
        )
        self.total = sum(count * n_words for count, n_words in self._histogram)
        self.distinct = sum(n_words for _, n_words in self._histogram)

    def lexicon(self, codec: BytePairCodec, max_words: int = LEXICON_WORDS) -> Lexicon:
        within_limit = (
            np.cumsum([n_words for _, n_words in self._histogram]) <= max_words
        )
        count_cutoff = next(
            (
                count
                for (count, _), fits in zip(self._histogram, within_limit)
                if not fits
            ),
            0,
        )
        frequent = self.table.where(
            (F.col("count") > count_cutoff)
            & (F.octet_length("word") <= LEXICON_WORD_BYTES)
        )
        broadcast_codec = share(frequent.sparkSession, codec)
        subwords = apply_text_udf(
            lambda words: _encode_words(broadcast_codec.value, words),
            "word",
            "array<int>",
        )
        return Lexicon(
            frequent.withColumn("subwords", subwords)
            .toArrow()
            .sort_by([("count", "descending")]),
            codec,
        )


class Lexicon:
    """The most frequent words with their counts and subword ids. The end-of-text token id is ``codec.size``."""

    def __init__(self, table: pa.Table, codec: BytePairCodec):
        self._words = table["word"].combine_chunks()
        self._subwords = table["subwords"].combine_chunks()
        index_by_hash = pd.Series(np.arange(len(table)), hash_words(self._words))
        self._index = index_by_hash[~index_by_hash.index.duplicated()]
        self.counts = table["count"].to_numpy()
        self.codec = codec

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the lexicon index of each word, or -1 if it is out of vocabulary."""
        indices = self._index.reindex(hash_words(words), fill_value=-1).to_numpy()
        is_match = pc.equal(
            self._words.take(pa.array(indices, mask=indices < 0)), words
        ).fill_null(False)
        return np.where(is_match, indices, -1)

    def subwords(
        self, words: Words, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the subword ids and per-text offsets, with an end-of-text token appended to each text.

        ``indices`` holds the lexicon index of each distinct word.
        """
        in_vocab = indices >= 0
        encoded = [
            self._subwords.take(indices[in_vocab]),
            _encode_words(self.codec, words.distinct.filter(~in_vocab)),
        ]
        rows = (
            np.where(
                in_vocab, np.cumsum(in_vocab), in_vocab.sum() + np.cumsum(~in_vocab)
            )
            - 1
        )
        ids, word_offsets = flatten(
            pa.concat_arrays([part.cast(encoded[1].type) for part in encoded]).take(
                rows[words.codes]
            )
        )
        offsets = word_offsets[words.offsets]
        return np.insert(ids, offsets[1:], self.codec.size), offsets + np.arange(
            len(offsets)
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pc.value_counts(
            pc.ascii_split_whitespace(pc.ascii_lower(batch["text"])).flatten()
        )
        yield pa.record_batch(counts.flatten(), ["word", "count"]).filter(
            pc.not_equal(counts.field(0), "")
        )
    # The Python worker is reused, and its later tasks need far less memory than splitting a whole batch.
    pa.default_memory_pool().release_unused()


def _encode_words(codec: BytePairCodec, words: pa.Array) -> pa.ListArray:
    """Encode each word, prefixed with a space, into subword ids."""
    empty, space = (pa.scalar(text, words.type) for text in ("", " "))
    return codec.encode(pc.binary_join_element_wise(empty, words, space)).cast(
        pa.list_(pa.int32())
    )
