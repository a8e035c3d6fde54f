"""Tests for near-duplicate document detection against brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
from pyspark.sql import functions as F

from tallystar.llm import set_similarity
from tallystar.llm.near_dedup import (
    MAX_DEPTH,
    drop_near_duplicates,
    find_near_duplicates,
    find_prefix_neighbours,
)
from tallystar.sources.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    connected_components,
    make_corpus,
    apply_random_edits,
    min_id,
    random_words,
    similar,
    split_words,
)
from tests.support import create_dataframe, collect_sorted_tuples


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def expected_groups(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    return shingle_sets, connected_components(
        len(rows), lambda i, j: similar(shingle_sets[i], shingle_sets[j], 75)
    )


def assert_equals_brute_force(spark, rows):
    shingle_sets, groups = expected_groups(rows)
    canonical_ids = [min_id(rows[member][0] for member in group) for group in groups]
    expected = [
        (doc_id, len(doc_shingles), canonical_id, doc_id == canonical_id)
        for (doc_id, _), doc_shingles, canonical_id in zip(
            rows, shingle_sets, canonical_ids
        )
    ]
    assert Counter(
        collect_sorted_tuples(find_near_duplicates(make_corpus(spark, rows)))
    ) == Counter(expected)


def edge_case_rows():
    rng = Random(2)
    base_doc = random_words(rng, 104)
    long_doc = random_words(rng, 30_000)
    texts = [
        *(" ".join(base_doc[:end]) for end in (104, 79, 78)),
        *(" ".join(long_doc[start : start + 100]) for start in range(0, 100, 10)),
        *(
            " ".join(words)
            for words in (
                long_doc,
                apply_random_edits(rng, long_doc, 300),
                apply_random_edits(rng, long_doc, 1_500),
            )
        ),
        *(
            "Two Words",
            "two\t\x0b\nwords ",
            "two\xa0words",
            "É",
            "é",
            "",
            " \n",
            None,
            None,
            "ha " * 9,
            "ha " * 900,
        ),
    ]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], "an id with two texts"),
        (None, texts[0]),
        (None, "no id"),
        (None, "NO ID"),
    ]


def test_matches_brute_force_on_edge_cases_chains_and_threshold_boundary(spark):
    assert_equals_brute_force(spark, edge_case_rows())


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng, pair_counts = Random(3), []
    base_doc = random_words(rng, 120)
    texts = [
        " ".join(apply_random_edits(rng, base_doc, rng.randint(1, 7)))
        for _ in range(500)
    ]
    texts += [" ".join(base_doc[:80] + random_words(rng, 40)) for _ in range(100)]
    original_compare = set_similarity._ComponentLinker._compare
    monkeypatch.setattr(
        set_similarity._ComponentLinker,
        "_compare",
        lambda self, pairs_df: pair_counts.append(pairs_df.count())
        or original_compare(self, pairs_df),
    )
    assert_equals_brute_force(spark, list(enumerate(texts)))
    assert sum(pair_counts) < 0.1 * len(texts) ** 2 / 2


def test_single_hot_bucket_yields_exact_components(spark):
    rng = Random(4)
    sets = [set(rng.sample(range(22), rng.randint(6, 14))) for _ in range(150)]
    sets_df = materialize(
        create_dataframe(
            spark, "node long, content array<long>", enumerate(map(list, sets))
        )
    )
    buckets_df = set_similarity.shared_buckets(
        sets_df.select("node", F.lit(0).alias("bucket"))
    )
    roots_df = set_similarity.similar_components(
        set_similarity.SetTable(sets_df, lambda content: content), buckets_df, 70
    )
    groups = connected_components(len(sets), lambda i, j: similar(sets[i], sets[j], 70))
    assert (
        dict(collect_sorted_tuples(roots_df))
        == {node: min(group) for node, group in enumerate(groups) if node > min(group)}
        != {}
    )


def test_prefix_depth_adapts_to_region_density():
    labels = np.zeros((9, MAX_DEPTH), int)
    labels[:, 4] = [1, 2, 3, 1, 2, 3, 4, 5, 5]
    labels[8, 9] = 1
    rows, neighbours, depths = find_prefix_neighbours(np.repeat([0, 1], [3, 6]), labels)
    pairs = set(zip(rows.tolist(), neighbours.tolist(), depths.tolist()))
    assert {pair for pair in pairs if pair[0] in (2, 3)} == {(2, 1, 4), (2, 0, 4)}
    assert {pair for pair in pairs if pair[0] == 8} == {(8, 7, 9)}


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    rows = [(-99, "twice"), (-99, "twice"), *edge_case_rows()]
    groups = {frozenset(group) for group in expected_groups(rows)[1]}
    deduped_df = drop_near_duplicates(make_corpus(spark, rows))
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        min_id(rows[m][0] for m in g) for g in groups
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []
