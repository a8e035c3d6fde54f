"""Test language identification on held-out text in three synthetic languages."""

from __future__ import annotations

from random import Random
from statistics import fmean

import numpy as np
import pytest

from tallystar.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_corpus,
    random_words,
)
from tests.support import create_dataframe, collect_sorted_tuples

ALPHABETS = {"aa": "aaeeiostnrlh", "bb": "aeiioouktnrm", "cc": "aeeiouszchnrü"}


def make_samples(seed, count):
    rng = Random(seed)
    languages = rng.choices(list(ALPHABETS), [6, 3, 1], k=count)
    return [
        (" ".join(random_words(rng, rng.choice([1, 3, 40]), ALPHABETS[lang])), lang)
        for lang in languages
    ]


def make_labelled_df(spark, rows):
    return create_dataframe(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_labelled_df(
            spark,
            [
                *make_samples(16, 3_000),
                (None, "dd"),
                ("123", "dd"),
                ("unlabelled", None),
            ],
        )
    )


def test_classifies_long_texts_accurately_and_scores_are_calibrated(spark, model):
    predictions = identify_languages(
        make_labelled_df(spark, make_samples(17, 1_500)), model, min_confidence=0.7
    ).collect()
    assert (
        fmean(
            row.lang_pred == row.lang and not row.rejected
            for row in predictions
            if len(row.text) > 100
        )
        > 0.99
    )
    correct, scores, rejected = map(
        np.array,
        zip(*((r.lang_pred == r.lang, r.score, r.rejected) for r in predictions)),
    )
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.04)
    assert correct[~rejected].mean() > 0.95 and correct[rejected].mean() < 0.8


def test_handles_edge_case_rows(spark, model):
    long_text = " ".join(
        random_words(Random(18), 50, ALPHABETS["aa"])
        + random_words(Random(19), 400_000, ALPHABETS["cc"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 34 !?"),
        (4, "漢字 だけ"),
        *2 * [(None, long_text)],
    ]
    predictions = identify_languages(make_corpus(spark, rows), model)
    actual = collect_sorted_tuples(
        predictions, "doc_id", "lang_pred", "score", "rejected"
    )
    assert actual[0] == actual[1] == (None, "cc", pytest.approx(1, abs=0.1), False)
    assert actual[2:5] == [(doc_id, "und", 0, True) for doc_id in (1, 2, 3)]
    assert (
        actual[5][1] in ALPHABETS
        and actual[5][3]
        and model.languages == list(ALPHABETS)
    )
    assert_conflicting_columns_preserved(predictions)


def test_sampling_keeps_rare_languages_and_ignores_row_order_and_duplicates(spark):
    rows = [*make_samples(20, 600), ("qqq xxx", "rare")]
    baseline = fit_language_model(make_labelled_df(spark, rows), sample_rows=100)
    refitted = fit_language_model(
        make_labelled_df(spark, [*rows[::-1], *300 * [rows[0]]]).repartition(4),
        sample_rows=100,
    )
    assert baseline.languages == [*ALPHABETS, "rare"] and np.array_equal(
        baseline.embeddings, refitted.embeddings
    )


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    assert collect_sorted_tuples(
        identify_languages(make_corpus(spark, [(1, "text")]), model),
        "lang_pred",
        "rejected",
    ) == [("und", True)]
    assert identify_languages(make_corpus(spark, []), model).collect() == []
