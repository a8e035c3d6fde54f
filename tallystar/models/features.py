"""Feature extraction and the train/holdout split.

A response is encoded as binary feature tokens such as ``country_id=7`` or ``uses=Python``. Training on
these features sums integers, so the same input produces the same model regardless of how Spark
partitions it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.lists import SEPARATOR, item_set
from tallystar.schema import NA

HOLDOUT_MODULUS = 5
# Fixed-point resolution for log values, which makes scores independent of summation order.
LOG_UNIT = 2**-24


def is_holdout() -> Column:
    """Return a predicate for the 20% of respondents excluded from training and used for evaluation."""
    return F.col("response_id") % HOLDOUT_MODULUS == 0


def to_log_units(logarithm: Column) -> Column:
    return F.rint(logarithm / LOG_UNIT).cast("long")


def distinct_technologies(answer: str) -> Column:
    """Return the sorted, distinct technologies in a delimited list, excluding the ``NA`` placeholder."""
    return F.array_remove(item_set(answer), NA)


def has_real_technology(answer: str) -> Column:
    """Check whether ``distinct_technologies`` would be non-empty, without splitting the list."""
    return F.rlike(
        answer,
        F.lit(rf"(?:\A|{SEPARATOR}) *+(?!{NA} *+(?:{SEPARATOR}|\z))[^ {SEPARATOR}]"),
    )


def token(name: str, value: Column) -> Column:
    """Build a ``name=value`` token, or just ``name`` for a null, since a missing answer is also informative."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def tokens(feature_cols: Mapping[str, Column]) -> Column:
    return F.array(*(token(name, value) for name, value in feature_cols.items()))


def item_tokens(name: str, items: Column) -> Column:
    """Build one token per item. Uses ``concat_ws`` and ``split`` because ``transform`` does not support codegen."""
    return F.array_remove(
        F.split(F.concat_ws(f"{SEPARATOR}{name}=", F.lit(""), items), SEPARATOR), ""
    )


def experience_bucket() -> Column:
    """Bucket years of experience on a log scale, since the first years matter most."""
    return F.floor(F.log1p("years_of_experience") * 3)


def most_frequent_values(df: DataFrame, values: Column, limit: int) -> list[str]:
    """Return the most frequent values, e.g. for a model vocabulary, breaking ties by code point."""
    counts = df.select(values.alias("value")).groupBy("value").count()
    return [row.value for row in counts.orderBy(F.desc("count"), "value").take(limit)]


def build_token_encoder(vocabulary: Sequence[str]) -> CountVectorizerModel:
    """Build an encoder from ``tokens`` to sparse binary ``features`` that ignores out-of-vocabulary tokens."""
    return CountVectorizerModel.from_vocabulary(
        list(vocabulary), "tokens", "features", binary=True
    )
