"""End-to-end tests for the full-table queries and the corpus pipeline."""

from __future__ import annotations

import zlib
from collections import Counter
from hashlib import sha256
from random import Random
from statistics import fmean

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallystar.llm import queries
from tallystar.llm.tokenization import decode_texts
from tallystar.plain_sql import read_plain_sql
from tallystar.sources.scratch import materialize
from tests.llm.support import random_words, with_conflicting_columns, split_words
from tests.support import create_dataframe, read_rows, collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(small_dir):
    return {doc["doc_id"]: doc for doc in read_rows(small_dir, "documents")}


@pytest.mark.parametrize(
    "query",
    [
        queries.document_duplicates,
        queries.repeated_passages,
        queries.embedding_duplicates,
        queries.nearest_vectors,
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query):
    result_df = query(spark, small_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'"
            )
        assert collect_sorted_tuples(result_df) == sorted(
            connection.sql(read_plain_sql(query.__name__))
            .select(*result_df.columns)
            .fetchall()
        )


def test_documents_are_balanced_across_eight_shards(spark, small_dir, documents):
    loads = Counter()
    for row in queries.document_shards(spark, small_dir).collect():
        text_bytes = documents[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "bytes",
            None,
        )
        loads[row.shard] += row.size
    assert sorted(loads) == list(range(8)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )


def test_source_mix_targets_sum_to_total_word_count(spark, small_dir, documents):
    rows = queries.source_mix(spark, small_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(doc["text"])) for doc_id, doc in documents.items()
    }
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)


def test_decoded_digests_match_original_texts(spark, small_dir, documents):
    digests = dict(
        collect_sorted_tuples(
            queries.token_round_trip(spark, small_dir), "doc_id", "decoded_sha256"
        )
    )
    assert digests == {
        doc_id: sha256(doc["text"].encode()).hexdigest()
        for doc_id, doc in documents.items()
    }


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, small_dir, documents
):
    rows = queries.document_languages(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        fmean(
            row.lang_pred == documents[row.doc_id]["lang"]
            for row in rows
            if row.held_out
        )
        >= 0.95
    )


def test_training_token_count_excludes_held_out_documents(spark, small_dir):
    rows = queries.document_scores(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }


def test_each_pipeline_stage_takes_effect_and_preserves_other_columns(spark, codec):
    rng = Random(26)
    texts = dict(enumerate(" ".join(random_words(rng, 80)) for _ in range(20)))
    texts |= {
        20: None,
        21: "",
        22: "1 2 3",
        23: texts[0],
        24: f"{texts[1]}\nA line of its own",
        25: texts[2].upper(),
    }
    rows = [
        (doc_id, text, "xx", [None, "web"][doc_id % 2], len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(
            spark,
            DOCUMENT_SCHEMA,
            [*rows, rows[3], (None, "No id here", None, None, None)],
        )
    )
    stage_dfs = [
        docs_df := docs_df.withColumns(
            {name: F.lit(0) for name in ("score", "copies", "n_removed", "rejected")}
        )
    ]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    *text_dfs, tokenized_df = stage_dfs
    assert all(df.dtypes == docs_df.dtypes for df in text_dfs)
    input_ids, filtered_ids, passage_deduped_ids, near_deduped_ids, mixed_ids = (
        Counter(row.doc_id for row in df.collect()) for df in text_dfs
    )
    assert [
        set(input_ids - filtered_ids),
        set(filtered_ids - passage_deduped_ids),
        set(passage_deduped_ids - near_deduped_ids),
    ] == [{20, 21, 22}, {23}, {3, 25}]
    assert collect_sorted_tuples(
        text_dfs[2].filter("doc_id = 24"), "text", "n_chars"
    ) == [("A line of its own", 17)]
    assert set(mixed_ids) < set(near_deduped_ids) and max(mixed_ids.values()) == 2
    assert collect_sorted_tuples(
        decode_texts(tokenized_df, codec), "doc_id", "text"
    ) == collect_sorted_tuples(text_dfs[-1], "doc_id", "text")


def test_pipeline_runs_on_empty_table(spark, tmp_path):
    create_dataframe(spark, DOCUMENT_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
