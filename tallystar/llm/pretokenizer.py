"""Vectorized pre-tokenization, which splits a batch of texts into the words that byte-level BPE merges within.

Words follow the standard pattern: a contraction; a run of letters, numbers or other symbols, each with an optional
leading space; or a run of whitespace, excluding its last character when more text follows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import to_binary_array, get_bytes_and_offsets, concat_ranges

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that form a single word with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class Pretokenizer:
    """Splits texts into words for byte-level BPE.

    ``char_classes`` maps each code point to its character class. ``added_tokens`` become standalone words wherever
    they occur.
    """

    def __init__(self, char_classes: np.ndarray, added_tokens: Iterable[str]):
        self._kinds = char_classes
        self._kinds_of_bytes = char_classes[:256].tobytes()
        self._added = sorted(
            (token.encode() for token in added_tokens), key=len, reverse=True
        )

    def split(self, texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return the words and each text's offset into them. Null is treated as empty, and invalid UTF-8 as U+FFFD."""
        data, offsets = get_bytes_and_offsets(_repair_utf8(texts))
        raw = data.tobytes()
        added_starts, added_ends = self._find_added(raw, offsets)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[offsets] = hard_boundaries[added_starts] = hard_boundaries[
            added_ends
        ] = True
        word_boundaries = _find_word_boundaries(
            data, self._classify(raw), hard_boundaries
        )
        _join_contractions(data, hard_boundaries, word_boundaries)
        word_boundaries[
            concat_ranges(added_starts + 1, added_ends - added_starts - 1)
        ] = False
        word_offsets = np.flatnonzero(word_boundaries)
        return to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def _find_added(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if any(token in raw for token in self._added):
            pattern = re.compile(b"|".join(map(re.escape, self._added)))
            spans = [
                match.span()
                for bounds in zip(offsets, offsets[1:])
                for match in pattern.finditer(raw, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _classify(self, raw: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        data = np.frombuffer(raw, np.uint8)
        char_classes = np.frombuffer(
            raw.translate(self._kinds_of_bytes), np.uint8
        ).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = self._kinds[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes


def _repair_utf8(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                (text or b"").decode(errors="replace")
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
    return texts


def _find_word_boundaries(
    data: np.ndarray, char_classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a word. Words never cross ``hard_boundaries``."""
    word_boundaries = hard_boundaries.copy()
    word_boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]
    last_spaces = np.flatnonzero(
        (char_classes == SPACE) & word_boundaries[1:] & ~hard_boundaries[1:]
    )
    word_boundaries[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation
    word_boundaries[last_spaces] = True
    return word_boundaries


def _join_contractions(
    data: np.ndarray, hard_boundaries: np.ndarray, word_boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & word_boundaries[:-1])
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            starts = starts[~hard_boundaries[starts + offset]]
            starts = starts[data[starts + offset] == letter]
        word_boundaries[starts + 1], word_boundaries[starts + 1 + len(suffix)] = (
            False,
            True,
        )
