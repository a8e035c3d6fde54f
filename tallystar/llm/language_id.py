"""Language identification using averaged embeddings of hashed subwords and a linear softmax (Joulin et al., 2017).

The model is trained by stochastic gradient descent on a bounded sample. Part of the sample is held out to calibrate
the softmax, so that a score is the probability of a correct prediction and can be thresholded to reject a text.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    to_list_array,
    get_bytes_and_offsets,
    flatten,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tallystar.llm.columns import pack_columns, unpack_columns
from tallystar.llm.tasks import apply_text_udf, share
from tallystar.llm.words import Words, mix_hash_bits, split_words
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

SUBWORD_BYTES = (2, 3, 4)
BUCKETS = 2**16
DIMENSIONS = 16
LEARNING_RATE = 2.0
EPOCHS = 4
MIN_STEPS = 6000
# Every nth example is held out from training for calibration.
CALIBRATION_STRIDE = 5


class Example(NamedTuple):
    """A labelled text's subword ``buckets``, their relative frequencies (``shares``), and subword count (``evidence``)."""

    label: int
    buckets: np.ndarray
    shares: np.ndarray
    evidence: int


class LanguageModel(NamedTuple):
    """A language classifier. Logits for a text with n subwords are scaled by ``sharpness * n / (n + half_evidence)``."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0

    def probabilities(
        self, mean_embeddings: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        scale = (
            self.sharpness
            * subword_counts
            / np.maximum(subword_counts + self.half_evidence, 1)
        )
        return _softmax(mean_embeddings @ self.output * scale[:, None])


def fit_language_model(
    labelled_df: DataFrame, sample_rows: int = 4000, seed: int = 0
) -> LanguageModel:
    """Train on the full ``text`` and ``lang`` of at most ``sample_rows`` rows, sampled evenly across languages.

    Rows with a null language or no letters are dropped, and duplicates count once. Sampling is based on text
    hashes, so it does not depend on row order or partitioning.
    """
    valid_df = labelled_df.select("text", "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    with scratch_scope():
        counts_df = materialize(
            valid_df.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
        )
        hash_fraction = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(2**40)) / 2**40
        # Approximate rank of each text within its language.
        ranked_df = lookup_join(valid_df, counts_df, ["lang"]).select(
            "text", "lang", (hash_fraction * F.col("texts")).alias("rank")
        )
        sample_df = ranked_df.filter(
            F.col("rank") < sample_rows / max(counts_df.count(), 1)
        ).distinct()
        features = apply_text_udf(
            _count_buckets, "text", "buckets array<int>, counts array<int>"
        )
        sample_df = materialize(
            sample_df.select("lang", "rank", features.alias("features"))
        )
        limited_df = (
            sample_df.orderBy("rank", "lang")
            .limit(sample_rows)
            .select("lang", "rank", "features.*")
        )
        # Train in a single task so that only the model is collected to the driver.
        model_rows = (
            limited_df.groupBy()
            .applyInArrow(lambda examples: _fit(examples, seed), "model binary")
            .collect()
        )
    return (
        LanguageModel(*pickle.loads(model_rows[0].model))
        if model_rows
        else train_and_calibrate([], [], seed)
    )


def _fit(sample: pa.Table, seed: int) -> pa.Table:
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    examples = []
    for row in np.lexsort((labels, sample["rank"].to_numpy())):
        buckets, counts = (
            sample[name][row].values.to_numpy() for name in ("buckets", "counts")
        )
        examples.append(
            Example(
                labels[row],
                buckets,
                (counts / counts.sum()).astype(np.float32),
                int(counts.sum()),
            )
        )
    return pa.table(
        {
            "model": [
                pickle.dumps(
                    tuple(train_and_calibrate(languages.tolist(), examples, seed))
                )
            ]
        }
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Classify each full ``text``, adding ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    A text is rejected if its score is below ``min_confidence``. Texts that are null or have no letters are labelled
    ``und``, scored 0 and rejected, as is every text if the model has no languages. Ties go to the language that
    sorts first. Rows are scored independently, including duplicates. Empty input gives empty output. Existing
    columns with the output names are replaced.
    """
    broadcast_model = share(docs_df.sparkSession, model)
    scored_df = pack_columns(
        docs_df,
        found=apply_text_udf(
            lambda texts: predict(broadcast_model.value, texts),
            "text",
            "lang string, score double",
        ),
    )
    score = F.col("found.score")
    return unpack_columns(
        scored_df,
        lang_pred=F.col("found.lang"),
        score=score,
        rejected=(score == 0) | (score < min_confidence),
    )


def predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    valid_indices = np.flatnonzero(
        pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
    )
    if model.languages and len(valid_indices):
        probabilities = model.probabilities(
            *_embed(model.embeddings, texts.take(valid_indices))
        )
        predictions[valid_indices] = np.array(model.languages, object)[
            probabilities.argmax(axis=1)
        ]
        scores[valid_indices] = probabilities.max(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), scores], ["lang", "score"]
    )


def _subwords(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the lowercased words, plus the byte n-gram hash buckets and offsets of each space-padded distinct word."""
    words = split_words(pc.ascii_lower(texts))
    empty, space = (pa.scalar(text, words.distinct.type) for text in ("", " "))
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(empty, words.distinct, empty, space)
    )
    remaining_bytes = offsets[1:][parent_indices(offsets)] - np.arange(len(data))
    # Read the four bytes starting at each position as one integer.
    ngrams = np.ndarray(len(data), "<u4", np.pad(data, (0, 4)), strides=1).astype(
        np.uint64
    )
    buckets = np.stack(
        [mix_hash_bits(ngrams % 256**n + (n << 32)) % BUCKETS for n in SUBWORD_BYTES],
        axis=1,
    )
    counts = sum(np.maximum(np.diff(offsets) - n + 1, 0) for n in SUBWORD_BYTES)
    return (
        words,
        buckets[remaining_bytes[:, None] >= SUBWORD_BYTES].astype(np.intp),
        lengths_to_offsets(counts),
    )


def _embed(embeddings: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean subword embedding and the subword count of each text."""
    words, buckets, offsets = _subwords(texts)
    codes = words.codes.astype(np.intp)
    subword_counts = list_sums(np.diff(offsets)[codes], words.offsets)
    embeddings_t = np.ascontiguousarray(embeddings.T)
    sums = [
        list_sums(list_sums(values.take(buckets), offsets).take(codes), words.offsets)
        for values in embeddings_t
    ]
    return np.column_stack(sums) / subword_counts[:, None], subword_counts


def _count_buckets(texts: pa.Array) -> pa.StructArray:
    words, buckets, offsets = _subwords(texts)
    buckets, bucket_offsets = flatten(to_list_array(buckets, offsets).take(words.codes))
    text_bucket_keys, counts = np.unique(
        parent_indices(bucket_offsets[words.offsets]) * BUCKETS + buckets,
        return_counts=True,
    )
    bucket_offsets = np.searchsorted(
        text_bucket_keys, np.arange(len(texts) + 1) * BUCKETS
    )
    lists = [
        to_list_array(values.astype(np.int32), bucket_offsets)
        for values in (text_bucket_keys % BUCKETS, counts)
    ]
    return pa.StructArray.from_arrays(lists, ["buckets", "counts"])


def train_and_calibrate(
    languages: list[str], examples: Sequence[Example], seed: int
) -> LanguageModel:
    """Train a model and calibrate it on a holdout set.

    Every fifth example of each language is held out, so a language with fewer than five keeps them all for training.
    """
    examples = sorted(examples, key=lambda example: example.label)
    folds = (
        concat_ranges(
            1, np.bincount(np.array([example.label for example in examples], int))
        )
        % CALIBRATION_STRIDE
    )
    model = _train(
        languages, [example for example, fold in zip(examples, folds) if fold], seed
    )
    return _calibrate(
        model, [example for example, fold in zip(examples, folds) if not fold]
    )


def _train(
    languages: list[str], examples: Sequence[Example], seed: int
) -> LanguageModel:
    """Train with SGD. Embeddings start at zero, so unseen subwords add no signal and unknown scripts score low."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    output_weights = rng.normal(size=(DIMENSIONS, len(languages))).astype(np.float32)
    epochs = max(EPOCHS, MIN_STEPS // max(len(examples), 1))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, (label, buckets, frequencies, _) in enumerate(
        examples[index] for index in order
    ):
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bucket_embeddings
        error = _softmax(mean_embedding @ output_weights)
        error[label] -= 1
        error *= LEARNING_RATE * (1 - step / len(order))
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, output_weights @ error
        )
        output_weights -= np.outer(mean_embedding, error)
    return LanguageModel(languages, embeddings, output_weights)


def _calibrate(model: LanguageModel, examples: Sequence[Example]) -> LanguageModel:
    """Grid-search the logit scaling that minimizes log loss, using Laplace-smoothed targets (Platt, 1999)."""
    if not examples:
        return model
    mean_embeddings = np.array(
        [example.shares @ model.embeddings[example.buckets] for example in examples]
    )
    subword_counts = np.array([example.evidence for example in examples])
    one_hot_labels = np.eye(len(model.languages))[
        [example.label for example in examples]
    ]
    targets = (one_hot_labels * len(examples) + 1) / (
        len(examples) + len(model.languages)
    )
    param_grid = product(np.geomspace(1 / 8, 16, 29), [0, *np.geomspace(4, 256, 7)])
    return min(
        (
            model._replace(sharpness=sharpness, half_evidence=half_evidence)
            for sharpness, half_evidence in param_grid
        ),
        key=lambda candidate: -np.sum(
            targets
            * np.log(candidate.probabilities(mean_embeddings, subword_counts) + 1e-300)
        ),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
