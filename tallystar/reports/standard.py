"""Queries and output sort orders for the five standard reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.functions.lists import has_item
from tallystar.operators.items import count_mentions, explode_mentions, top_items
from tallystar.operators.peers import compare_with_peers
from tallystar.operators.ranking import with_percentile, with_rank
from tallystar.schema import (
    COUNTRY,
    DEVELOPER_TYPE,
    LONG,
    PERCENT,
    SALARY,
    SALARY_DIFFERENCE,
    TEXT,
    USED,
    WANTED,
    YEARS,
    schema_of,
)
from tallystar.star import Star

TOP_USED = 5
TOP_WANTED = 3
WANTED_BY_USERS_OF = "Python"

# A peer group consists of respondents with the same country and developer type.
PEER_DIMENSIONS = (COUNTRY, DEVELOPER_TYPE)
PEER_KEYS = [dimension.key for dimension in PEER_DIMENSIONS]


def salary_percentiles(star: Star) -> DataFrame:
    """Compute each salary's percentile within its country."""
    percentiles = with_percentile(star.salaries_in(), ["country_id"], "salary")
    return star.named(percentiles, COUNTRY).select(
        "response_id", "country", "salary", "percentile"
    )


def most_used(star: Star, k: int = TOP_USED, collation: str | None = None) -> DataFrame:
    """Return the ``k`` most used technologies in each country."""
    counts = count_mentions(
        star.facts, ["country_id"], USED, "technology", "usage_count"
    )
    top_k = top_items(counts, ["country_id"], "technology", "usage_count", k, collation)
    return star.named(top_k, COUNTRY).select(
        "country", "technology", "usage_count", "technology_rank"
    )


def experience_ranking(star: Star) -> DataFrame:
    """Rank salaries among respondents with the same years of experience, across all countries."""
    salaries = star.named(
        star.salaries_in().filter(F.isnotnull("years_of_experience")), COUNTRY
    )
    ranked = with_rank(salaries, ["years_of_experience"], "salary", "compensation_rank")
    return ranked.select(
        "response_id", "country", "years_of_experience", "salary", "compensation_rank"
    )


def most_wanted(
    star: Star,
    users_of: str = WANTED_BY_USERS_OF,
    k: int = TOP_WANTED,
    collation: str | None = None,
) -> DataFrame:
    """Return the ``k`` technologies most wanted by respondents who have used the ``users_of`` technology."""
    users = star.facts.filter(has_item(USED, users_of))
    counts = count_mentions(users, [], WANTED, "technology", "desired_count")
    return top_items(counts, [], "technology", "desired_count", k, collation)


def compare_salaries_with_peers(star: Star) -> DataFrame:
    """Return facts with a salary and peer group, adding dimension labels, ``peer_average`` and ``peer_difference``."""
    return star.named(
        compare_with_peers(star.salaries_in(), PEER_KEYS, "salary"), *PEER_DIMENSIONS
    )


def peer_comparison(star: Star) -> DataFrame:
    """Compare each salary with the mean for its country and developer type."""
    return compare_salaries_with_peers(star).select(
        "response_id",
        "country",
        F.col("developer_type").alias("dev_type"),
        "salary",
        F.col("peer_average").alias("average_peer_salary"),
        F.col("peer_difference").alias("difference_from_peer_average"),
    )


def _mentions(facts: DataFrame, list_col: str, *group_cols: str) -> GroupedData:
    return explode_mentions(facts, list_col, "technology").groupBy(
        *group_cols, "technology"
    )


@dataclass(frozen=True)
class Report:
    """A report definition. ``control`` is the column that consumers sum to validate the output files.

    ``groups`` returns the report's input rows, grouped by its ranking or aggregation keys. ``order`` ends with a
    unique column so that the sort can split heavily tied values across partitions.
    """

    number: int
    name: str
    build: Callable[[Star], DataFrame]
    groups: Callable[[Star], GroupedData]
    schema: StructType
    control: str
    order: tuple[str, ...]
    descending: tuple[str, ...] = ()

    @property
    def result_path(self) -> str:
        return f"output/query_{self.number}_results.csv"

    @property
    def plan_path(self) -> str:
        return f"explain_analyze/query_{self.number}_plan.txt"

    def ordered(self, star: Star) -> DataFrame:
        sort_cols = [
            F.desc(name) if name in self.descending else F.asc(name)
            for name in self.order
        ]
        return self.build(star).orderBy(*sort_cols)


SALARY_PERCENTILES = Report(
    1,
    "salary_percentile_by_country",
    salary_percentiles,
    groups=lambda star: star.salaries_in(COUNTRY).groupBy("country_id"),
    schema=schema_of(response_id=LONG, country=TEXT, salary=SALARY, percentile=PERCENT),
    control="percentile",
    order=("country", "percentile", "response_id"),
    descending=("percentile",),
)
MOST_USED = Report(
    2,
    "top_technologies_by_country",
    most_used,
    groups=lambda star: _mentions(star.facts_in(COUNTRY), USED, "country_id"),
    schema=schema_of(
        country=TEXT, technology=TEXT, usage_count=LONG, technology_rank=LONG
    ),
    control="usage_count",
    order=("country", "technology_rank"),
)
EXPERIENCE_RANKING = Report(
    3,
    "compensation_rank_by_experience",
    experience_ranking,
    groups=lambda star: star.salaries_in(COUNTRY)
    .dropna(subset="years_of_experience")
    .groupBy("years_of_experience"),
    schema=schema_of(
        response_id=LONG,
        country=TEXT,
        years_of_experience=YEARS,
        salary=SALARY,
        compensation_rank=LONG,
    ),
    control="compensation_rank",
    order=("years_of_experience", "compensation_rank", "response_id"),
)
MOST_WANTED = Report(
    4,
    "desired_technologies_of_python_users",
    most_wanted,
    groups=lambda star: _mentions(
        star.facts.filter(has_item(USED, WANTED_BY_USERS_OF)), WANTED
    ),
    schema=schema_of(technology=TEXT, desired_count=LONG, technology_rank=LONG),
    control="desired_count",
    order=("technology_rank",),
)
PEER_COMPARISON = Report(
    5,
    "salary_versus_peer_average",
    peer_comparison,
    groups=lambda star: star.salaries_in(*PEER_DIMENSIONS).groupBy(*PEER_KEYS),
    schema=schema_of(
        response_id=LONG,
        country=TEXT,
        dev_type=TEXT,
        salary=SALARY,
        average_peer_salary=SALARY,
        difference_from_peer_average=SALARY_DIFFERENCE,
    ),
    control="average_peer_salary",
    order=("country", "dev_type", "salary", "response_id"),
    descending=("salary",),
)
REPORTS = (
    SALARY_PERCENTILES,
    MOST_USED,
    EXPERIENCE_RANKING,
    MOST_WANTED,
    PEER_COMPARISON,
)
