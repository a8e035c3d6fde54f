"""Tests for substring deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallystar.llm.relative_lz import Block, find_long_factors
from tallystar.llm.substring_dedup import find_duplicate_spans, remove_repeated_passages
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_corpus,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import collect_sorted_tuples


def windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_dedup(rows, length):
    min_id_by_window = {}
    for doc_id, text in rows:
        for window in windows(split_words(text), length) if doc_id is not None else []:
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        doc_windows = windows(words, length) if doc_id is not None else []
        duplicate_starts = [
            pos
            for pos, window in enumerate(doc_windows)
            if min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        yield doc_id, tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        ), len(words), len(removed_positions)


def assert_equals_brute_force(deduped_df, rows, length):
    actual = [
        (row.doc_id, tuple(split_words(row.text)), row.n_words, row.n_removed)
        for row in deduped_df.collect()
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, length))


@given(
    st.lists(st.integers(0, 2), max_size=30), st.lists(st.integers(0, 2), max_size=30)
)
def test_factors_cover_shared_windows_despite_hash_collisions(target, reference):
    def make_block(words):
        return Block(
            np.array(words, int),
            np.array([sum(window) for window in windows(words, 3)]),
        )

    factors = list(find_long_factors(make_block(target), make_block(reference), 3))
    assert all(
        target[start:end] == reference[source_start : source_start + end - start]
        for start, end, source_start in factors
    )
    shared_starts = {
        pos
        for pos, window in enumerate(windows(target, 3))
        if window in windows(reference, 3)
    }
    assert {
        pos for start, end, _ in factors for pos in range(start, end - 2)
    } == shared_starts


def test_matches_brute_force_on_injected_duplicates_and_edge_cases(spark):
    rng = Random(7)
    passage = random_words(rng, 120)
    long_doc = random_words(rng, 20_000)

    def add_padding(words):
        return " ".join(
            random_words(rng, rng.randrange(40))
            + words
            + random_words(rng, rng.randrange(40))
        )

    texts = [
        add_padding(passage[:70]),
        add_padding(passage[30:]),
        add_padding(passage[:49]),
        add_padding(passage[:50]),
    ]
    texts += [add_padding(passage) for _ in range(60)]
    texts += [
        " ".join(long_doc),
        "\n\t".join(apply_random_edits(rng, long_doc, 250)),
        " ".join(passage).upper(),
    ]
    texts += [
        "ha " * 50,
        "ha " * 2_000,
        add_padding(2 * random_words(rng, 60)),
        None,
        "",
        " \r\n",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (5, texts[5]),
        (5, texts[1]),
        (None, texts[0]),
    ]
    deduped_df = remove_repeated_passages(make_corpus(spark, rows))
    assert_equals_brute_force(deduped_df, rows, 50)
    assert_conflicting_columns_preserved(deduped_df)


@pytest.mark.parametrize("length", [1, 9])
def test_matches_brute_force_on_small_vocabulary(spark, length):
    rng = Random(8)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    assert_equals_brute_force(
        remove_repeated_passages(make_corpus(spark, rows), length), rows, length
    )


def test_spans_identify_source_and_remaining_text_preserves_whitespace(spark):
    docs_df = make_corpus(
        spark, [(1, "x a b c d"), (2, " é\n\na  b c d e\tf "), (3, None)]
    )
    assert collect_sorted_tuples(find_duplicate_spans(docs_df, 3)) == [(2, 1, 5, 1, 1)]
    assert collect_sorted_tuples(
        remove_repeated_passages(docs_df, 3), "doc_id", "text"
    )[1:] == [(2, " é\n\ne\tf "), (3, None)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
