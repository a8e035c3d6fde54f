"""Document scoring with a causal self-attention model over subwords and a word unigram baseline."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import to_list_array, list_sums
from tallystar.llm.attention import ModelShape
from tallystar.llm.bpe import BytePairCodec
from tallystar.llm.columns import pack_columns, unpack_columns
from tallystar.llm.lexicon import LEXICON_WORDS, Lexicon, WordCounts
from tallystar.llm.subword_model import (
    SMOOTHING,
    SubwordModel,
    pack_ids,
    train_subword_model,
    unpack_ids,
)
from tallystar.llm.tasks import apply_text_udf, share
from tallystar.llm.words import split_words
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize, self_contained


@self_contained
def score_texts(
    docs: DataFrame,
    trains: Column,
    codec: BytePairCodec,
    shape: ModelShape = ModelShape(),
    lexicon_words: int = LEXICON_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, and replace every row's ``text`` with its log10 probabilities.

    ``score`` comes from the attention model and ``base_score`` from a smoothed word unigram model. Text is
    ASCII-lowercased. Also adds ``n_tokens`` (the words plus one end-of-text token), ``n_known`` (the tokens seen in
    training) and ``train_tokens``. Up to ``lexicon_words`` word counts are broadcast and the rest are joined; the
    limit does not affect results.

    A null or empty text is a single end-of-text token, and a long text is scored in full, window by window.
    Duplicate rows each count in training and get the same scores. Without training rows, all tokens are unknown and
    all subwords are equally likely. Empty input produces empty output. Existing columns with the same names as the
    output columns are overwritten.
    """
    word_counts = WordCounts(docs.filter(trains))
    lexicon = share(docs.sparkSession, word_counts.lexicon(codec, lexicon_words))
    schema = "words long, listed_log double, unlisted array<string>, subwords binary"
    packed = pack_columns(
        docs,
        trains=trains,
        found=apply_text_udf(
            lambda texts: _encode(texts, lexicon.value), "text", schema
        ),
    )
    without_text = F.col("row").withField("text", F.lit("")).alias("row")
    row_id = F.monotonically_increasing_id().alias("row_no")
    encoded = materialize(packed.select(without_text, row_id, "trains", "found.*"))

    train_docs = encoded.filter("trains").select("subwords")
    model = share(
        docs.sparkSession, train_subword_model(train_docs, codec, shape, seed)
    )
    scored = encoded.withColumn(
        "score",
        apply_text_udf(lambda ids: _score(ids, model.value), "subwords", "double"),
    )
    scored = materialize(
        scored.withColumn("unlisted", F.size("unlisted")).drop("subwords")
    )

    n_train = train_docs.count()
    n_tokens = F.col("words") + 1
    log_numerator = (
        F.col("listed_log")
        + F.col("unlisted") * math.log10(SMOOTHING)
        + F.zeroifnull("gain").cast("double")
    )
    log_denominator = math.log10(
        word_counts.total
        + n_train
        + SMOOTHING * (word_counts.distinct + min(n_train, 1) + 1)
    )
    return unpack_columns(
        lookup_join(
            scored, _aggregate_oov_counts(encoded, word_counts), ["row_no"], "left"
        ),
        n_tokens=n_tokens,
        n_known=F.col("words")
        - F.col("unlisted")
        + F.zeroifnull("known")
        + min(n_train, 1),
        train_tokens=F.lit(word_counts.total + n_train).cast("long"),
        base_score=log_numerator
        + math.log10(n_train + SMOOTHING)
        - n_tokens * log_denominator,
        score=F.col("score"),
    ).drop("text")


def _aggregate_oov_counts(encoded: DataFrame, word_counts: WordCounts) -> DataFrame:
    """Aggregate the training counts of each row's out-of-lexicon words.

    ``known`` is how many were seen in training, and ``gain`` is their total log10 probability gain over unseen words.
    """
    oov_counts = lookup_join(
        encoded.select("row_no", F.explode("unlisted").alias("word")),
        word_counts.table,
        ["word"],
    )
    gain = F.log10(F.col("count") / SMOOTHING + 1).cast("decimal(18,15)")
    return materialize(
        oov_counts.groupBy("row_no").agg(
            F.count("*").alias("known"), F.sum(gain).alias("gain")
        )
    )


def _encode(texts: pa.Array, lexicon: Lexicon) -> pa.StructArray:
    words = split_words(pc.ascii_lower(texts))
    indices = lexicon.find(words.distinct)
    log_counts = np.zeros(len(indices))
    log_counts[indices >= 0] = np.log10(
        lexicon.counts[indices[indices >= 0]] + SMOOTHING
    )
    oov_positions = np.flatnonzero((indices < 0)[words.codes])
    columns = {
        "words": words.counts,
        "listed_log": list_sums(log_counts[words.codes], words.offsets),
        "unlisted": to_list_array(
            words.distinct.take(words.codes[oov_positions]),
            np.searchsorted(oov_positions, words.offsets),
        ),
        "subwords": pack_ids(*lexicon.subwords(words, indices), lexicon.codec.size),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _score(packed_ids: pa.Array, model: SubwordModel) -> pa.Array:
    ids, offsets = unpack_ids(packed_ids, len(model.group) - 1)
    return pa.array(
        list_sums(model.log_probabilities(ids, offsets), offsets) / math.log(10)
    )
