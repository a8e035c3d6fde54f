"""Build a deduplicated, mixed and tokenized training corpus from raw documents.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns.
See the operator docstrings for how edge cases are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.columns import (
    document_key,
    has_words,
    pack_columns,
    unpack_columns,
    word_count,
)
from tallystar.llm.language_id import fit_language_model, identify_languages
from tallystar.llm.line_dedup import remove_duplicate_lines
from tallystar.llm.mixing import assign_round_robin_weights, explode_copies, plan_mix
from tallystar.llm.near_dedup import drop_near_duplicates
from tallystar.llm.queries import (
    LANGUAGE_FOLDS,
    SOURCE_WEIGHTS,
    held_out,
    read_documents,
)
from tallystar.llm.tokenization import encode_texts
from tallystar.llm.vocabulary import load_codec
from tallystar.sources.scratch import self_contained


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language ID model trained on the corpus's own labels."""
    model = fit_language_model(docs.filter(~held_out(LANGUAGE_FOLDS)))
    return unpack_columns(
        identify_languages(pack_columns(docs, text=F.col("text")), model).filter(
            ~F.col("rejected")
        )
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words as a result."""
    deduped_df = remove_duplicate_lines(
        pack_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    is_changed = F.col("n_removed") > 0
    columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
    return unpack_columns(deduped_df.filter(~is_changed | has_words("text")), **columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source's share of words matches its weight."""
    plan_df = plan_mix(
        pack_columns(
            docs, source=F.col("source"), size=word_count("text"), key=document_key()
        ),
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        size=F.col("size"),
        key=F.col("key"),
    )
    return unpack_columns(explode_copies(plan_df))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its packed ``token_ids`` and token count."""
    return encode_texts(docs, load_codec()).drop("text")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``. Each stage's output is written as Parquet and read by the next."""

    @self_contained
    def run_stages(stages: list) -> DataFrame:
        *upstream_stages, (_, stage) = stages
        return stage(
            spark,
            (
                run_stages(upstream_stages)
                if upstream_stages
                else read_documents(spark, sf_dir)
            ),
            sf_dir,
        )

    return run_stages(PIPELINE_STAGES)
