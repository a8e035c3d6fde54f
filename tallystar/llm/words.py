"""Vectorized word splitting and hashing. Words are dictionary-encoded so each distinct word is processed once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallystar.llm.arrays import lengths_to_offsets, concat_ranges

# The odd multiplier of the rolling hash: 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = tokens.flatten()
    empty_indices = np.flatnonzero(pc.binary_length(flat).to_numpy() == 0)
    encoded = (
        flat.filter(pc.not_equal(flat, "")) if len(empty_indices) else flat
    ).dictionary_encode()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word in ``text``."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def sequence_hashes(
    words: Words, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a 64-bit rolling hash of each word sequence, given its start in ``words.codes`` and its length."""
    hashes = hash_words(words.distinct)[words.codes]
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    return mix_hash_bits(
        (prefix_sums[starts + lengths] - prefix_sums[starts])
        * _powers(pow(_HASH_BASE, -1, 2**64), len(hashes))[starts]
    )


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of ``length`` words, grouped by text, and each text's offset into them."""
    counts = np.maximum(words.counts - length + 1, 0)
    return sequence_hashes(
        words, concat_ranges(words.offsets[:-1], counts), length
    ), lengths_to_offsets(counts)


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit avalanche mix, so that every input bit can affect every output bit."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return hashes ^ (hashes >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
