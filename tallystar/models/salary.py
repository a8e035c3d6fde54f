"""Predict salary from the other answers using ridge regression on log salary, with calibrated prediction intervals.

A model is a table with one coefficient (``effect``) per ``token`` and one offset per output amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.constants import constant_dataframe
from tallystar.functions.lists import distinct_items
from tallystar.jobs import job
from tallystar.models.features import (
    LOG_UNIT,
    experience_bucket,
    to_log_units,
    is_holdout,
    item_tokens,
    tokens,
)
from tallystar.models.registry import record_run, save_model
from tallystar.models.ridge import fit_ridge
from tallystar.operators.joins import lookup_join
from tallystar.schema import (
    CHOICE_COLUMNS,
    DIMENSIONS,
    DOUBLE,
    TEXT,
    USED,
    Table,
    schema_of,
)
from tallystar.sources.scratch import scratch_scope
from tallystar.sources.store import TableStore
from tallystar.star import read_star

# L2 penalty: shrinks each coefficient as if this many extra respondents showed no effect.
RIDGE_PENALTY = 2.0
# Clip training salaries to these quantiles to limit the influence of implausible outliers.
CLIP_QUANTILES = (0.01, 0.995)
# Quantize log values to a power-of-two grid to keep cardinality low and sums exact in any order.
BINS_PER_LOG_UNIT = 256
CALIBRATION_MODULUS = 4
RANGE_QUANTILES = (0.1, 0.9)


def describe(facts: DataFrame) -> DataFrame:
    """Build the salary models' input from facts: ``response_id``, ``salary`` and ``tokens``."""
    feature_cols = {
        name: F.col(name)
        for name in (*(dimension.key for dimension in DIMENSIONS), *CHOICE_COLUMNS)
    }
    feature_cols["experience"] = experience_bucket()
    feature_tokens = F.concat(
        tokens(feature_cols), item_tokens("uses", distinct_items(USED))
    )
    return facts.select(
        "response_id",
        F.col("converted_comp_yearly").alias("salary"),
        feature_tokens.alias("tokens"),
    )


def _quantize_log(logarithm: Column) -> Column:
    return F.rint(logarithm * BINS_PER_LOG_UNIT) / BINS_PER_LOG_UNIT


def _log_quantiles(
    df: DataFrame, logarithm: Column, *probabilities: float
) -> list[float]:
    """Compute quantiles from a histogram of the quantized log values. Return zeros for empty input."""
    counts = df.groupBy(_quantize_log(logarithm).alias("value")).count()
    quantiles = counts.agg(
        F.transform(
            F.percentile("value", list(probabilities), F.col("count")), _quantize_log
        )
    ).first()[0]
    return quantiles or [0.0] * len(probabilities)


def _fit_log_salary(train_df: DataFrame) -> tuple[DataFrame, float]:
    """Fit ridge regression on median-centred log salary, and return the coefficients and the median log salary."""
    lower_bound, upper_bound, median = _log_quantiles(
        train_df, F.ln("salary"), *CLIP_QUANTILES, 0.5
    )
    clipped = F.least(
        F.greatest(_quantize_log(F.ln("salary")), F.lit(lower_bound)),
        F.lit(upper_bound),
    )
    return (
        fit_ridge(
            train_df.withColumns({"label": clipped - median, "weight": F.lit(1)}),
            RIDGE_PENALTY,
        ),
        median,
    )


def _with_offsets(coefficients: DataFrame, **offsets: float) -> DataFrame:
    offsets_df = constant_dataframe(
        coefficients.sparkSession,
        offsets.items(),
        schema_of(amount=TEXT, effect=DOUBLE),
    )
    return coefficients.unionByName(offsets_df, allowMissingColumns=True)


def _with_prediction(features_df: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Sum each response's token coefficients into ``prediction``. Unseen tokens contribute zero."""
    exploded_df = features_df.select(
        "response_id", "salary", F.explode_outer("tokens").alias("token")
    )
    by_response = lookup_join(exploded_df, coefficients, ["token"], "left").groupBy(
        "response_id", "salary"
    )
    return by_response.agg(
        (F.zeroifnull(F.sum(to_log_units(F.col("effect")))) * LOG_UNIT).alias(
            "prediction"
        )
    )


def predict_amounts(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Predict a stored model's output amounts for each response, rounded to cents with a minimum of 0.01."""
    offsets = model.filter(F.isnotnull("amount")).select("amount", "effect").collect()
    amounts = [
        F.greatest(
            F.round(F.exp(F.least(F.col("prediction") + offset, F.lit(30.0))), 2),
            F.lit(0.01),
        ).alias(name)
        for name, offset in offsets
    ]
    return _with_prediction(features_df, model).select(
        "response_id", "salary", *amounts
    )


def fit_salary_model(train_df: DataFrame) -> DataFrame:
    """Fit a model that outputs ``predicted_salary``. Training salaries must be positive."""
    coefficients, median = _fit_log_salary(train_df)
    return _with_offsets(coefficients, predicted_salary=median)


def fit_range_model(train_df: DataFrame) -> DataFrame:
    """Fit a model that outputs the ``low`` and ``high`` bounds of an 80% prediction interval.

    The interval width is estimated on a separate calibration split, because in-sample residuals
    underestimate the error (split conformal prediction).
    """
    is_calibration = F.pmod(F.xxhash64("response_id"), F.lit(CALIBRATION_MODULUS)) == 0
    coefficients, median = _fit_log_salary(train_df.filter(~is_calibration))
    residual = F.ln("salary") - median - F.col("prediction")
    low, high = _log_quantiles(
        _with_prediction(train_df.filter(is_calibration), coefficients),
        residual,
        *RANGE_QUANTILES,
    )
    return _with_offsets(coefficients, low=median + low, high=median + high)


@job
@scratch_scope()
def predict_salary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a salary model on the other answers, score the holdout set, and impute missing salaries."""
    features_df = describe(read_star(spark, data_dir).facts)
    has_salary = F.col("salary") > 0
    train_df = features_df.filter(has_salary & ~is_holdout())
    store = TableStore(spark, out)
    model = save_model(store, "salary", fit_salary_model(train_df))

    scored_df = predict_amounts(
        features_df.filter(F.isnull("salary") | (has_salary & is_holdout())), model
    )
    row_kind = F.when(has_salary, "test").otherwise("fill").alias("row_kind")
    output_df = scored_df.select("response_id", row_kind, "salary", "predicted_salary")
    predictions = store.save(Table("salary_predictions", output_df.schema), output_df)

    (median,) = _log_quantiles(train_df, F.ln("salary"), 0.5)
    metrics = predictions.agg(
        F.count("salary").alias("held_out"),
        F.avg(F.abs(F.ln("salary") - F.ln("predicted_salary"))).alias("log_error"),
        F.avg(F.abs(F.ln("salary") - median)).alias("baseline_log_error"),
    )
    record_run(store, "salary", metrics)
    return predictions


@job
@scratch_scope()
def predict_salary_range(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a salary range model and return an 80% prediction interval for each holdout respondent."""
    labeled_df = describe(read_star(spark, data_dir).facts).filter(F.col("salary") > 0)
    train_df = labeled_df.filter(~is_holdout())
    store = TableStore(spark, out)
    model = save_model(store, "salary_range", fit_range_model(train_df))

    scored_df = predict_amounts(labeled_df.filter(is_holdout()), model)
    output_df = scored_df.select("response_id", "salary", "low", "high")
    ranges = store.save(Table("salary_range_predictions", output_df.schema), output_df)

    low, high = _log_quantiles(train_df, F.ln("salary"), *RANGE_QUANTILES)
    metrics = ranges.agg(
        F.count("*").alias("held_out"),
        F.avg(F.col("salary").between(F.col("low"), F.col("high")).cast("int")).alias(
            "coverage"
        ),
        F.avg(F.ln(F.col("high") / F.col("low"))).alias("log_width"),
        F.lit(high - low).alias("baseline_log_width"),
    )
    record_run(store, "salary_range", metrics)
    return ranges
