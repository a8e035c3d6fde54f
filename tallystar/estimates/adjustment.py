"""Adjust salary figures for nonresponse bias and confounding.

Both jobs first aggregate the facts into *cells*, one per combination of the variables that the method uses,
and then iterate or fit on those cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.jobs import job
from tallystar.models.features import token, tokens
from tallystar.models.ridge import fit_ridge
from tallystar.operators.joins import is_small, lookup_join
from tallystar.schema import DIMENSIONS
from tallystar.sources.scratch import materialize, self_contained
from tallystar.star import read_star

RAKING_MARGINS = ("country_id", "employment_id", "age", "ed_level")
RAKING_ITERATIONS = 10
_CHECKPOINT_INTERVAL = 2

FACTORS = tuple(dimension.key for dimension in DIMENSIONS)
EFFECT_PENALTY = 10


@self_contained
def rake(cells: DataFrame, margins: Sequence[str], sweeps: int) -> DataFrame:
    """Run iterative proportional fitting (raking) for ``sweeps`` iterations.

    Each iteration scales ``mass`` to match the ``target`` totals of each margin in turn.
    """
    cells_df = materialize(cells)
    return (_rake_in_one_task if is_small(cells_df) else _rake_by_factors)(
        cells_df, margins, sweeps
    )


def _rake_in_one_task(
    cells: DataFrame, margins: Sequence[str], sweeps: int
) -> DataFrame:
    for iteration in range(sweeps):
        if iteration % _CHECKPOINT_INTERVAL == 0:
            cells = (materialize(cells) if iteration else cells).coalesce(1)
        for margin in margins:
            target_total, mass_total = (
                F.sum(name).over(Window.partitionBy(margin))
                for name in ("target", "mass")
            )
            cells = cells.withColumn(
                "mass",
                F.zeroifnull(F.try_divide(F.col("mass") * target_total, mass_total)),
            )
    return cells


def _rake_by_factors(
    cells: DataFrame, margins: Sequence[str], sweeps: int
) -> DataFrame:
    """Rake without rewriting the cells. Each step scans them once to update one margin's scaling factors."""
    factors: dict[str, DataFrame] = {}

    def apply_factors(margin_cols: Sequence[str]) -> DataFrame:
        df = cells
        for margin in margin_cols:
            df = lookup_join(df, factors[margin], [margin], nulls_match=True)
        scaled_mass = math.prod(
            (F.col(f"{margin}_factor") for margin in margin_cols), start=F.col("mass")
        )
        return df.withColumn("mass", scaled_mass).select(*cells.columns)

    for margin in sweeps * list(margins):
        factor = F.zeroifnull(F.try_divide(F.sum("target"), F.sum("mass"))).alias(
            f"{margin}_factor"
        )
        factors[margin] = materialize(
            apply_factors([name for name in factors if name != margin])
            .groupBy(margin)
            .agg(factor)
        )
    return apply_factors(list(factors))


@job
def rake_salary_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight respondents who report a salary to match all respondents by country, employment, age and education."""
    star = read_star(spark, data_dir)
    cells = star.facts.groupBy(*RAKING_MARGINS).agg(
        F.count("*").alias("target"),
        F.count("converted_comp_yearly").alias("reporters"),
    )
    raked_df = rake(
        cells.withColumn("mass", F.col("reporters").cast("double")),
        RAKING_MARGINS,
        RAKING_ITERATIONS,
    )
    weighted_df = lookup_join(
        star.salaries_in(), raked_df, RAKING_MARGINS, nulls_match=True
    )
    return weighted_df.select(
        "response_id", (F.col("mass") / F.col("reporters")).alias("weight")
    )


@job
@self_contained
def salary_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a salary multiplier for each country, developer type and employment, controlling for the other two.

    Fits a ridge regression on centred log salaries. The penalty shrinks levels with few respondents towards no effect.
    """
    salaries_df = read_star(spark, data_dir).salaries_in().filter(F.col("salary") > 0)
    agg_exprs = [F.count("*").alias("weight"), F.sum(F.ln("salary")).alias("logs")]
    cells = materialize(salaries_df.groupBy(*FACTORS).agg(*agg_exprs))
    level_token = F.coalesce(
        *(
            F.when(F.col("factor") == name, token(name, F.col("level_id")))
            for name in FACTORS
        )
    )
    levels_df = (
        cells.unpivot("weight", list(FACTORS), "factor", "level_id")
        .groupBy("factor", "level_id")
        .agg(F.sum("weight").alias("respondents"))
        .withColumn("token", level_token)
    )
    mean_log = cells.agg(F.sum("logs") / F.sum("weight")).first()[0]
    training_df = cells.withColumns(
        {
            "tokens": tokens({name: F.col(name) for name in FACTORS}),
            "label": F.col("logs") / F.col("weight") - mean_log,
        }
    )
    effects_df = lookup_join(
        levels_df, fit_ridge(training_df, EFFECT_PENALTY), ["token"]
    )
    return effects_df.select(
        "factor", "level_id", "respondents", F.exp("effect").alias("multiplier")
    )
