"""Impute missing single-choice answers from a respondent's other answers.

Naive Bayes trains in a single counting pass, regardless of the number of classes and responses. The model is a
table, and each block of responses is joined only with the weights it needs, so there is no limit on the number of
classes or tokens.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.analytics.technologies import wanted_unused_technologies
from tallystar.functions.lists import list_items
from tallystar.jobs import job
from tallystar.models import features
from tallystar.models.features import to_log_units, is_holdout, item_tokens, tokens
from tallystar.models.registry import record_run, save_model
from tallystar.operators.joins import lookup_join
from tallystar.operators.numbering import add_row_numbers
from tallystar.schema import DEVELOPER_TYPE, DIMENSIONS, NA, USED, Table
from tallystar.sources.scratch import materialize, scratch_scope
from tallystar.sources.sizes import decoded_bytes
from tallystar.sources.store import TableStore
from tallystar.star import read_star

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate scoring block size and number of weights processed per chunk. Neither affects the results.
BLOCK_BYTES = 16 * 2**20
WEIGHTS_AT_ONCE = 2**20

# Added to every response; its weights are the class priors.
_BIAS_TOKEN = ""


def _tokens_with_bias() -> Column:
    return F.array_union("tokens", F.lit([_BIAS_TOKEN]))


def fit_classifier(train_df: DataFrame, target: str) -> DataFrame:
    """Fit a Naive Bayes model with one row per observed (token, class) pair. Classes are numbered largest first.

    With Laplace smoothing, a token's likelihood is (count + 1) / (class token count + vocabulary size).
    ``weight`` is the log of the numerator, and is implicitly 0 for unobserved pairs. ``cost`` is the log of the
    denominator, which is subtracted from the class score once per token.
    """
    exploded_df = train_df.select(
        F.col(target).alias("name"), F.explode(_tokens_with_bias()).alias("token")
    )
    counts = materialize(exploded_df.groupBy("name", "token").count())
    is_prior = F.col("token") == _BIAS_TOKEN
    vocab_size = counts.agg(F.count_distinct("token")).first()[0]
    classes = counts.groupBy("name").agg(
        F.max("count").alias("size"),
        F.ln(F.sum(F.when(~is_prior, F.col("count"))) + vocab_size).alias("cost"),
    )
    indexed_classes = add_row_numbers(classes, [], [F.desc("size"), "name"], "class_no")
    weight = F.when(is_prior, F.ln("count")).otherwise(F.log1p("count"))
    cost = F.when(is_prior, F.col("cost")).otherwise(0)
    return lookup_join(counts, materialize(indexed_classes), ["name"]).select(
        "token",
        "class_no",
        "name",
        to_log_units(weight).alias("weight"),
        to_log_units(cost).alias("cost"),
    )


def classify(described: DataFrame, model: DataFrame) -> DataFrame:
    """Add the most likely class as ``predicted``. Ties go to the larger class, and unseen tokens are ignored."""
    responses = materialize(
        described.select("response_id", _tokens_with_bias().alias("tokens"))
    )
    num_blocks = decoded_bytes(responses) // BLOCK_BYTES + 1
    response_blocks = responses.dropna().withColumn(
        "block", F.pmod(F.xxhash64("response_id"), num_blocks)
    )
    block_tokens = materialize(
        response_blocks.select("block", F.explode("tokens").alias("token")).distinct()
    )
    weights = lookup_join(block_tokens, model.drop("name").dropna(), ["token"])
    cogrouped = response_blocks.groupBy("block").cogroup(weights.groupBy("block"))
    predictions = materialize(
        cogrouped.applyInArrow(_predict_batch, "response_id long, class_no long")
    )
    labels = materialize(
        model.filter(F.col("token") == _BIAS_TOKEN).select(
            "class_no", F.col("name").alias("predicted")
        )
    )
    return lookup_join(
        described,
        materialize(lookup_join(predictions, labels, ["class_no"]).drop("class_no")),
        ["response_id"],
        "left",
    )


def _predict_batch(responses: pa.Table, weights: pa.Table) -> pa.Table:
    """Predict classes for one block in NumPy, avoiding a join with one row per response, token and class."""
    if not weights:
        return pa.schema(
            {"response_id": pa.int64(), "class_no": pa.int64()}
        ).empty_table()
    vocabulary = weights["token"].unique()
    token_idx = pc.index_in(weights["token"], vocabulary).to_numpy()
    classes, class_idx = np.unique(weights["class_no"].to_numpy(), return_inverse=True)
    weight_values = weights["weight"].to_numpy()
    costs = np.zeros(len(classes), np.int64)
    np.add.at(costs, class_idx, weights["cost"].to_numpy())

    # Rows that share an id are scored as one response.
    responses = responses.sort_by("response_id")
    ids, response_idx, row_counts = np.unique(
        responses["response_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    token_lists = responses["tokens"].combine_chunks()
    vocab_idx = pc.index_in(token_lists.flatten(), vocabulary)
    known_vocab_idx = vocab_idx.drop_null().to_numpy()
    lengths = np.bincount(
        response_idx[
            pc.list_parent_indices(token_lists).filter(vocab_idx.is_valid()).to_numpy()
        ]
    )
    offsets = np.cumsum(lengths) - lengths

    best_idx = np.zeros(len(ids), np.int64)
    best_scores = np.full(len(ids), np.iinfo(np.int64).min)
    chunk_size = max(WEIGHTS_AT_ONCE // len(vocabulary), 1)
    for start in range(0, len(classes), chunk_size):
        chunk_costs = costs[start : start + chunk_size]
        in_chunk = (start <= class_idx) & (class_idx < start + chunk_size)
        weight_matrix = np.zeros((len(vocabulary), len(chunk_costs)), np.int64)
        weight_matrix[token_idx[in_chunk], class_idx[in_chunk] - start] = weight_values[
            in_chunk
        ]
        for length in np.unique(lengths):
            same_length_idx = np.flatnonzero(lengths == length)
            batch_size = max(WEIGHTS_AT_ONCE // (length * len(chunk_costs)), 1)
            for batch in np.split(
                same_length_idx, range(batch_size, len(same_length_idx), batch_size)
            ):
                scores = weight_matrix[
                    known_vocab_idx[offsets[batch, None] + np.arange(length)]
                ].sum(axis=1)
                scores -= np.outer(row_counts[batch] * (length - 1), chunk_costs)
                max_scores = scores.max(axis=1)
                best_idx[batch] = np.where(
                    max_scores > best_scores[batch],
                    start + scores.argmax(axis=1),
                    best_idx[batch],
                )
                best_scores[batch] = np.maximum(max_scores, best_scores[batch])
    return pa.table({"response_id": ids, "class_no": classes[best_idx]})


@scratch_scope()
def _classify(store: TableStore, described: DataFrame, target: str) -> DataFrame:
    """Train on labeled rows outside the holdout set, then save predictions for the holdout and unlabeled rows."""
    is_labeled = F.isnotnull(target) & (F.col(target) != NA)
    train_df = described.filter(is_labeled & ~is_holdout())
    inference_df = described.filter(~is_labeled | is_holdout())
    scored_df = classify(
        inference_df, save_model(store, target, fit_classifier(train_df, target))
    )
    majority_class = features.most_frequent_values(train_df, F.col(target), 1)

    row_kind = F.when(is_labeled, "test").otherwise("fill").alias("row_kind")
    output_df = scored_df.select("response_id", row_kind, target, "predicted")
    predictions = store.save(
        Table(f"{target}_predictions", output_df.schema), output_df
    )
    metrics = predictions.filter(is_labeled).agg(
        F.count("*").alias("held_out"),
        F.avg((F.col(target) == F.col("predicted")).cast("int")).alias("accuracy"),
        F.avg(F.col(target).isin(majority_class).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    record_run(store, target, metrics)
    return predictions


@job
def classify_remote_work(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict ``remote_work`` from country, employment, role and experience, and impute missing values."""
    dimension_features = {
        dimension.key: F.col(dimension.key) for dimension in DIMENSIONS
    }
    feature_tokens = tokens(
        {**dimension_features, "experience": features.experience_bucket()}
    )
    facts = read_star(spark, data_dir).facts
    return _classify(
        TableStore(spark, out),
        facts.withColumn("tokens", feature_tokens),
        "remote_work",
    )


@job
def predict_developer_type(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict developer type from used and newly wanted technologies, so respondents without one get a peer group."""
    star = read_star(spark, data_dir)
    feature_tokens = F.concat(
        tokens({"remote_work": F.col("remote_work")}),
        item_tokens("uses", list_items(USED)),
        item_tokens("wishes", wanted_unused_technologies()),
    )
    facts = star.named(star.facts, DEVELOPER_TYPE, how="left").withColumnRenamed(
        "developer_type", "dev_type"
    )
    return _classify(
        TableStore(spark, out), facts.withColumn("tokens", feature_tokens), "dev_type"
    )
