"""Queries that run each operator on a full table in a data directory, with compact results comparable across runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.columns import word_count
from tallystar.llm.embedding_dedup import link_similar_embeddings
from tallystar.llm.language_id import fit_language_model, identify_languages
from tallystar.llm.line_dedup import remove_duplicate_lines
from tallystar.llm.lm_scoring import score_texts
from tallystar.llm.mixing import assign_round_robin_weights, plan_mix
from tallystar.llm.near_dedup import find_near_duplicates
from tallystar.llm.sharding import assign_shards
from tallystar.llm.substring_dedup import remove_repeated_passages
from tallystar.llm.tokenization import decode_texts, encode_texts
from tallystar.llm.top_k import quantize, top_k_matches
from tallystar.llm.vocabulary import load_codec

SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
QUANTIZATION_SCALE = 64
QUERY_STRIDE = 20
NEIGHBOURS = 20
LANGUAGE_FOLDS = 5
SCORING_FOLDS = 10


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one held-out fold of ``n_folds``. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(False)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, with identical texts in the same shard."""
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (F.zeroifnull(F.octet_length("text")).cast("long") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded = assign_shards(
        docs,
        F.col("size"),
        group=F.col("text_hash"),
        key=F.col("doc_id"),
        shards=SHARDS,
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 75% Jaccard similarity of five-word shingles, and mark the first of each cluster as kept."""
    return find_near_duplicates(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every fifty-word span that occurs in an earlier document, and return a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors linked by a cosine similarity of at least 0.9, and mark the first of each cluster as kept."""
    clustered = link_similar_embeddings(
        read_embeddings(spark, data_dir).select("vec_id", "embedding")
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_documents(spark, data_dir)
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = plan_mix(
        doc_sizes,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        F.col("size"),
        key=F.col("doc_id"),
    )
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return remove_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def document_scores(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Score every document with language models trained on 90% of the documents."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", held_out(SCORING_FOLDS).alias("held_out"), "text"
    )
    return score_texts(docs, ~F.col("held_out"), load_codec(tokenizer_path))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, return the top 20 other vectors by inner product after quantization."""
    quantized = quantize(F.col("embedding"), QUANTIZATION_SCALE).alias("embedding")
    vectors = read_embeddings(spark, data_dir).select("vec_id", quantized)
    return top_k_matches(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every text, and return digests of the token ids and the decoded text."""
    codec = load_codec(tokenizer_path)
    decoded = decode_texts(
        encode_texts(read_documents(spark, data_dir).select("doc_id", "text"), codec),
        codec,
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 80% of the labels."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out(LANGUAGE_FOLDS).alias("held_out")
    )
    predictions = identify_languages(
        docs.drop("lang"), fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")
