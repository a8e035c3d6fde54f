"""Test that operators return the same rows whether or not tables are small enough to broadcast."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from tallystar.llm.embedding_dedup import link_similar_embeddings
from tallystar.llm.line_dedup import remove_duplicate_lines
from tallystar.llm.lm_scoring import score_texts
from tallystar.llm.near_dedup import find_near_duplicates
from tallystar.llm.sharding import assign_shards
from tallystar.llm.substring_dedup import remove_repeated_passages
from tallystar.llm.vocabulary import load_codec
from tests.llm.support import apply_random_edits, random_words
from tests.support import create_dataframe, collect_sorted_tuples

OPERATORS = {
    "sharding": lambda docs: assign_shards(
        docs, F.length("text"), F.col("text"), F.col("doc_id"), shards=3
    ),
    "near_dedup": find_near_duplicates,
    "substring_dedup": remove_repeated_passages,
    "line_dedup": remove_duplicate_lines,
    "embedding_dedup": lambda docs: link_similar_embeddings(
        docs.select(
            F.col("doc_id").alias("vec_id"),
            F.array(F.sin("doc_id"), F.cos("doc_id")).alias("embedding"),
        )
    ),
    "lm_scoring": lambda docs: score_texts(
        docs, F.col("doc_id") < 9, load_codec(), lexicon_words=5
    ).drop("score"),
}


@pytest.fixture(scope="module")
def results(spark, large_spark, pool):
    rng = Random(27)
    base_words = random_words(rng, 150)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, base_words, doc_id % 12)))
        for doc_id in range(24)
    ]
    rows += [rows[1], (None, rows[2][1]), (30, None), (31, "")]

    def run(operator, session):
        return collect_sorted_tuples(
            operator(create_dataframe(session, "doc_id long, text string", rows))
        )

    sessions = large_spark, spark
    return {
        name: [pool.submit(run, operator, session) for session in sessions]
        for name, operator in OPERATORS.items()
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_large_and_small_table_plans_return_same_rows(results, name):
    large_plan_rows, small_plan_rows = (future.result() for future in results[name])
    assert large_plan_rows == small_plan_rows
