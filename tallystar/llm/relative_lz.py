"""Relative Lempel-Ziv parsing of one block of words against another (Kuruppu et al., 2010)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Block(NamedTuple):
    """Non-negative word ids, and the hash of the window at each position. Windows have the minimum factor length."""

    words: np.ndarray
    windows: np.ndarray


class Factor(NamedTuple):
    """A match between the target words in ``[start, end)`` and the reference words starting at ``source``."""

    start: int
    end: int
    source: int


def find_long_factors(
    target: Block, reference: Block, min_length: int
) -> Iterator[Factor]:
    """Greedily yield the longest match at each position, skipping positions with no match of at least ``min_length``.

    A plain greedy parse would miss a long match that starts inside a factor and extends past it. Windows that span
    the end of a factor are therefore checked too, so the factors cover every window that occurs in the reference.
    Hashes only identify candidate positions; match lengths are computed on the words.
    """
    sort_order = np.argsort(reference.windows, kind="stable")
    low, high = (
        np.searchsorted(reference.windows[sort_order], target.windows, side)
        for side in ("left", "right")
    )
    starts = np.flatnonzero(high > low)
    # Pad the blocks with different sentinels so that a match cannot run past the end of either.
    ref_words = np.append(reference.words, np.full(len(target.words), -1))
    target_words = np.append(target.words, -2)
    cursor = 0
    while cursor < len(starts):
        start = int(starts[cursor])
        ref_starts = sort_order[low[start] : high[start]]
        lengths = (
            ref_words[ref_starts[:, None] + np.arange(len(target_words) - start)]
            == target_words[start:]
        ).argmin(axis=1)
        length = int(lengths.max())
        if length >= min_length:
            yield Factor(start, start + length, int(ref_starts[lengths.argmax()]))
        cursor = np.searchsorted(starts, start + max(length - min_length, 0) + 1)
