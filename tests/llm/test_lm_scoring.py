"""Test the attention model against finite differences and per-token scoring, and unigrams against reference counts."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallystar.llm.arrays import flatten
from tallystar.llm.attention import Attention, ModelShape
from tallystar.llm.lm_scoring import score_texts
from tallystar.llm.subword_model import OVERLAP, pack_ids, train_subword_model
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_corpus,
    random_words,
    split_words,
)

TINY_SHAPE = ModelShape(embeddings=7, classes=3, width=4, context=5)
# Synthetic grammar: the first word determines the last, a dependency that only the attention model can capture.
ENDINGS = {"cat": "milk", "dog": "bone", "cow": "grass"}


def random_sentences(rng, endings=ENDINGS):
    return " ".join(
        f"{animal} would like {endings[animal]}"
        for animal in rng.choices(list(endings), k=100)
    )


@pytest.fixture(scope="module")
def model(spark, codec):
    ids, offsets = flatten(
        codec.encode(
            pa.array([random_sentences(Random(seed)) + "." for seed in range(200)])
        )
    )
    ids = ids.copy()
    ids[offsets[1:] - 1] = codec.size
    packed = spark.createDataFrame(
        pa.table({"ids": pack_ids(ids, offsets, codec.size)})
    )
    return train_subword_model(packed, codec, ModelShape(), seed=0)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(22)
    weights = rng.normal(0, 0.5, TINY_SHAPE.size)
    inputs = rng.integers(7, size=(3, 5))
    targets = rng.integers(3, size=(3, 5))

    def loss(parameters):
        return (
            -Attention(parameters, TINY_SHAPE).log_probabilities(inputs, targets).sum()
        )

    expected = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(TINY_SHAPE.size)
    ]
    assert Attention(weights, TINY_SHAPE).gradient(inputs, targets) == pytest.approx(
        expected, abs=1e-6
    )


def test_attention_is_causal():
    network = Attention(
        np.random.default_rng(23).normal(size=TINY_SHAPE.size), TINY_SHAPE
    )
    baseline, perturbed = network.log_probabilities(
        np.array([[1, 2, 3, 4, 5], [1, 2, 6, 4, 5]]), np.zeros((2, 5), int)
    )
    assert np.isclose(baseline, perturbed, rtol=1e-12).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_overlapping_windows_score_each_token_once(model, codec):
    network = Attention(model.parameters, model.shape)
    context = model.shape.context
    overlap = int(context * OVERLAP)
    common_ids = np.argsort(model.embedding)[:8]
    rng = np.random.default_rng(24)
    sequences = [
        np.append(rng.choice(common_ids, n), codec.size)
        for n in (0, 3, context - 1, context, 70)
    ]
    expected = []
    for ids in sequences:
        inputs = model.embedding[np.append(codec.size, ids)]
        for position, token in enumerate(ids):
            start = (
                max(position - overlap, 0) // (context - overlap) * (context - overlap)
            )
            window = np.resize(inputs[start : position + 1], (1, context))
            log_probs = network.log_probabilities(
                window, np.full((1, context), model.group[token])
            )
            expected.append(log_probs[0, position - start] + model.log_share[token])
    offsets = np.cumsum([0, *map(len, sequences)])
    assert model.log_probabilities(np.concatenate(sequences), offsets) == pytest.approx(
        expected, abs=1e-3
    )


def test_next_token_probabilities_sum_to_one(model, codec):
    ids = np.column_stack(
        [np.arange(codec.size + 1), np.full(codec.size + 1, codec.size)]
    ).ravel()
    log_probs = model.log_probabilities(ids, np.arange(0, len(ids) + 1, 2))
    assert np.exp(log_probs[::2]).sum() == pytest.approx(1, abs=1e-3)


def test_attention_model_learns_dependencies_that_unigrams_miss(spark, codec):
    swapped_endings = dict(zip(ENDINGS, ["bone", "grass", "milk"]))
    texts = [random_sentences(Random(0)), random_sentences(Random(0), swapped_endings)]
    texts += [random_sentences(Random(seed)) for seed in range(1, 20_000)]
    scored = score_texts(
        make_corpus(spark, enumerate(texts)), F.col("doc_id") > 1, codec
    )
    grammatical, ungrammatical = scored.orderBy("doc_id").take(2)
    assert grammatical.base_score == pytest.approx(ungrammatical.base_score, rel=0.01)
    assert (
        grammatical.score > grammatical.base_score / 3
        and grammatical.score > ungrammatical.score + 50
    )


def test_base_scores_match_reference_counts_with_partially_broadcast_lexicon(
    spark, codec
):
    def tokenize(text):
        return [*(word.encode().lower() for word in split_words(text)), None]

    rng = Random(25)
    train_rows = [
        (doc_id, " ".join(random_words(rng, 60, "abAÉé"))) for doc_id in range(50)
    ]
    train_rows += [(50, None), *2 * [(51, "x" * 99)]]
    rows = [*train_rows, (None, "X" * 99 + "\tnever\x0bseen "), (52, "")]
    rows.append((53, " ".join(random_words(rng, 40_000, "abé"))))
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    scored = score_texts(
        make_corpus(spark, rows), F.col("doc_id") < 52, codec, lexicon_words=100
    )
    assert Counter(row.doc_id for row in scored.collect()) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored.collect():
        token_freqs = [counts[token] for token in tokenize(dict(rows)[row.doc_id])]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_freqs),
            sum(map(bool, token_freqs)),
            counts.total(),
        )
        expected = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_freqs
        )
        assert (
            row.base_score == pytest.approx(expected, rel=1e-10)
            and -math.inf < row.score < 0
        )
    assert_conflicting_columns_preserved(scored)


def test_all_tokens_are_unknown_without_training_data(spark, codec):
    (row,) = score_texts(
        make_corpus(spark, [(1, "the")]), F.lit(False), codec
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0)
    assert row.score == pytest.approx(-2 * math.log10(codec.size + 1), rel=1e-4)
    assert score_texts(make_corpus(spark, []), F.lit(False), codec).collect() == []
