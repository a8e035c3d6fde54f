"""Test line deduplication against a brute-force pairwise reference implementation."""

from __future__ import annotations

import re
from collections import Counter
from itertools import islice
from random import Random

import numpy as np
import pytest

from tallystar.llm import line_dedup
from tallystar.llm.columns import has_words
from tallystar.llm.line_dedup import SHINGLE_CHARS, remove_duplicate_lines
from tallystar.plans.execution import formatted_plan, recording
from tallystar.sources.sizes import input_bytes
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    connected_components,
    make_corpus,
    apply_random_edits,
    random_words,
    similar,
    split_words,
)
from tests.support import collect_sorted_tuples


def shingles(line):
    return {
        line[start : start + SHINGLE_CHARS]
        for start in range(max(len(line) - SHINGLE_CHARS + 1, 1))
    }


def brute_force_dedup(rows):
    docs = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    lines = {doc: [] if doc[1] is None else doc[1].split("\n") for doc in docs}
    positions = [
        (doc, line_no)
        for doc in docs
        for line_no, line in enumerate(lines[doc])
        if split_words(line)
    ]
    shingle_sets = [shingles(lines[doc][line_no]) for doc, line_no in positions]
    components = connected_components(
        len(positions), lambda i, j: similar(shingle_sets[i], shingle_sets[j], 80)
    )
    duplicate_positions = {
        positions[i] for i, component in enumerate(components) if i > min(component)
    }
    for doc in rows:
        retained_lines = [
            line
            for line_no, line in enumerate(lines[doc])
            if (doc, line_no) not in duplicate_positions
        ]
        yield doc[0], doc[1] and "\n".join(retained_lines), len(lines[doc]), len(
            lines[doc]
        ) - len(retained_lines)


def test_removes_exact_and_near_duplicates_and_handles_edge_cases(spark):
    rng = Random(5)
    base_lines = [random_words(rng, 60) for _ in range(6)]
    long_line = random_words(rng, 20_000)

    def make_line():
        return " ".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.choice([0, 1, 1, 30]))
        )

    rows = [
        (doc_id, "\n".join(make_line() for _ in range(4)) + "\nAll rights reserved.")
        for doc_id in range(40, 0, -1)
    ]
    rows += [
        rows[0],
        (None, rows[1][1] + "\nonly here"),
        (50, None),
        (51, ""),
        (52, "\n \n\n \n"),
        (53, "a\nb\na\nA"),
    ]
    rows += [
        (54, " ".join(long_line)),
        (55, " ".join(apply_random_edits(rng, long_line, 50))),
        (56, "😀" * 30),
        (57, "😀" * 3_000),
    ]
    with recording() as steps:
        cleaned = remove_duplicate_lines(make_corpus(spark, rows))
    assert Counter(
        collect_sorted_tuples(cleaned, "doc_id", "text", "n_lines", "n_removed")
    ) == Counter(brute_force_dedup(rows))
    assert_conflicting_columns_preserved(cleaned)
    assert not re.search(
        "Python|Pandas|InArrow",
        "".join([formatted_plan(cleaned), *(step.plan for step in steps)]),
    )


def borderline_pairs(rng, num_words, num_repeats):
    while True:
        line = " ".join(random_words(rng, num_words) * num_repeats)
        extended_line = (
            line + " ".join(random_words(rng, num_words))[: len(shingles(line)) // 4]
        )
        if similar(shingles(line), shingles(extended_line), 80):
            yield f"{line}\n{extended_line}"


def test_high_recall_at_similarity_threshold_for_short_long_and_repetitive_lines(spark):
    rng = Random(6)
    cases = [(6, 1), (60, 1), (400, 1), (12, 30)]
    texts = [
        text for case in cases for text in islice(borderline_pairs(rng, *case), 300)
    ]
    removed_counts = collect_sorted_tuples(
        remove_duplicate_lines(make_corpus(spark, enumerate(texts))),
        "doc_id",
        "n_removed",
    )
    removed_by_case = np.array(removed_counts)[:, 1].reshape(len(cases), -1)
    assert removed_by_case.mean(axis=1).min() >= 0.98 and removed_by_case.max() == 1


@pytest.mark.parametrize("chosen, used", [(None, "20"), ("12", "12")])
def test_signature_stage_sorts_longest_first_sizes_hash_map_and_restores_conf(
    spark, monkeypatch, chosen, used
):
    conf_key = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
    session = spark.newSession()
    if chosen:
        session.conf.set(conf_key, chosen)
    original_materialize = line_dedup.materialize
    calls = []

    def materialize_spy(df):
        calls.append((session.conf.get(conf_key, None), formatted_plan(df)))
        return original_materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    cleaned = remove_duplicate_lines(
        make_corpus(session, [(1, "short\na much longer line"), (2, "other\nshort")])
    )
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == [
        (1, "short\na much longer line"),
        (2, "other"),
    ]
    capacity_bits, plan = calls[0]
    assert capacity_bits == used and re.search(r"octet_length\(line#\d+\) DESC", plan)
    assert session.conf.get(conf_key, None) == chosen


def test_signature_stage_scales_partitions_with_input_size_and_restores_conf(
    spark, monkeypatch
):
    session = spark.newSession()
    docs = line_dedup.materialize(
        make_corpus(session, [(doc_id, f"line {doc_id}") for doc_id in range(50)])
    )
    monkeypatch.setattr(line_dedup, "_TASK_BYTES", input_bytes(docs) // 20)
    original_conf = session.conf.getAll
    with line_dedup._high_cardinality_agg_conf(docs):
        assert re.search(
            r"hashpartitioning\(text#\d+, 20\)",
            formatted_plan(docs.groupBy("text").count()),
        )
    assert session.conf.getAll == original_conf


def test_has_words_handles_any_leading_character(spark):
    texts = [
        None,
        "",
        " ",
        "\t\r",
        "\x0b\x0c",
        "!",
        " a",
        "\ta",
        "\x00",
        "\x1f",
        "\xa0",
        "é",
        "😀",
    ]
    result = make_corpus(spark, enumerate(texts)).select("doc_id", has_words("text"))
    assert collect_sorted_tuples(result) == [
        (doc_id, bool(split_words(text or ""))) for doc_id, text in enumerate(texts)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(make_corpus(spark, [])).collect() == []
