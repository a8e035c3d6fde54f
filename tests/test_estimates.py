"""Test approximate and iterative jobs against brute-force Python reference implementations."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar.estimates import adjustment, neighbours, sampling, sketches
from tallystar.operators.summaries import RANK_ACCURACY
from tallystar.plain_sql import read_plain_sql
from tallystar.plans.execution import recording
from tallystar.schema import FACTS, USED
from tallystar.sources.store import TableStore
from tests.support import (
    create_dataframe,
    create_raw_dataframe,
    read_rows,
    run_sql,
    technologies,
    collect_sorted_tuples,
    write_tables,
)

JOBS = [
    adjustment.rake_salary_weights,
    adjustment.salary_effects,
    neighbours.approx_nearest_respondent,
    sampling.median_salary_intervals,
    sampling.sample_stratified_by_country,
    sketches.approx_distinct_respondents,
    sketches.approx_frequent_toolsets,
    sketches.approx_salary_percentile,
    sketches.approx_salary_quantiles,
]


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, pool, data_dir):
    futures = {
        job: pool.submit(lambda job: job(spark, data_dir).collect(), job)
        for job in JOBS
    }
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def facts(data_dir):
    country_names = {
        row["country_id"]: row["country"] for row in read_rows(data_dir, "dim_country")
    }
    return [
        fact
        | {
            "country": country_names.get(fact["country_id"]),
            "salary": fact["converted_comp_yearly"],
        }
        for fact in read_rows(data_dir, FACTS.name)
    ]


@pytest.fixture(scope="module")
def salaries(facts):
    by_country = defaultdict(list)
    for fact in facts:
        if fact["country"] is not None and fact["salary"] is not None:
            by_country[fact["country"]].append(fact["salary"])
    return {country: sorted(values) for country, values in by_country.items()}


def test_quantiles_are_observed_salaries_within_rank_tolerance(result_of, salaries):
    groups = salaries | ({None: sorted(sum(salaries.values(), []))} if salaries else {})
    rows = result_of(sketches.approx_salary_quantiles)
    assert Counter(row.country for row in rows) == dict.fromkeys(groups, 6)
    for country, percentage, respondents, salary in rows:
        values = groups[country]
        min_rank = bisect_left(values, salary) + 1
        max_rank = bisect_right(values, salary)
        tolerance = respondents / RANK_ACCURACY + 1
        assert respondents == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= respondents * percentage / 100
            <= max_rank + tolerance
        )


def test_percentiles_are_within_tolerance_and_monotonic(result_of, salaries):
    rows = sorted(
        result_of(sketches.approx_salary_percentile),
        key=lambda row: (row.country, row.salary),
    )
    assert (
        len({row.response_id for row in rows})
        == len(rows)
        == sum(map(len, salaries.values()))
    )
    for country, group in groupby(rows, key=lambda row: row.country):
        values, percentiles = salaries[country], [
            float(row.percentile) for row in group
        ]
        exact = [
            100 * bisect_left(values, salary) / max(len(values) - 1, 1)
            for salary in values
        ]
        assert percentiles == pytest.approx(exact, abs=0.6)
        assert percentiles == sorted(percentiles)
        assert len(set(zip(values, percentiles))) == len(set(values))


def test_distinct_respondent_counts_accumulate_across_batches(result_of, data_dir):
    query = f"SELECT country, run_no, response_id FROM ({read_plain_sql('current_cleaned')}) WHERE accepted"
    ids_by_country = defaultdict(set)
    row_counts = Counter()
    expected = {}
    for country, batch_no, response_id in run_sql(
        query, data_dir, ["country", "run_no", "response_id"]
    ):
        ids_by_country[country].add(response_id)
        row_counts[country] += 1
        expected[country, batch_no] = (
            row_counts[country],
            len(ids_by_country[country]),
        )
    assert {
        row[:2]: row[2:] for row in result_of(sketches.approx_distinct_respondents)
    } == expected


def test_large_distinct_count_is_within_tolerance_and_ignores_duplicates(spark):
    store = TableStore(spark)
    for batch_no in (1, 2, 2):
        sketches.write_batch_sketches(
            store,
            create_raw_dataframe(
                spark,
                *({"response_id": str(i), "batch_no": batch_no} for i in range(40_000)),
            ),
        )
    (_, _, first_row_count, first_estimate), (
        _,
        _,
        second_row_count,
        second_estimate,
    ) = collect_sorted_tuples(sketches.respondents_so_far(store))
    assert (first_row_count, second_row_count) == (40_000, 80_000)
    assert first_estimate == second_estimate == pytest.approx(40_000, rel=0.04)


def test_frequent_toolsets_include_common_and_exclude_rare_sets(result_of, facts):
    counts = Counter(
        filter(None, (";".join(sorted(technologies(fact[USED]))) for fact in facts))
    )
    total = counts.total()
    rows = result_of(sketches.approx_frequent_toolsets)
    assert {toolset for toolset, count in counts.items() if count >= 0.002 * total} <= {
        row.toolset for row in rows
    }
    for toolset, respondents, total_respondents in rows:
        assert counts[toolset] >= 0.001 * total
        assert abs(respondents - counts[toolset]) <= 0.001 * total
        assert total_respondents == total


def test_frequent_toolsets_are_accurate_after_sketch_overflow_and_merge(
    large_spark, tmp_path
):
    response_id = F.col("response_id")
    toolset = (
        F.when(response_id % 3 == 0, "B;A")
        .when(response_id % 450 == 1, "C")
        .otherwise(F.concat(F.lit("Rare "), response_id))
    )
    facts_df = (
        large_spark.range(450_000, numPartitions=12)
        .toDF("response_id")
        .withColumn(USED, toolset)
    )
    facts_df.write.parquet(str(tmp_path / "fact_responses.parquet"))
    actual = dict(
        collect_sorted_tuples(
            sketches.approx_frequent_toolsets(large_spark, str(tmp_path)),
            "toolset",
            "respondents",
        )
    )
    assert actual == pytest.approx({"A;B": 150_000, "C": 1_000}, abs=0.00025 * 450_000)


def check_neighbours(rows, facts):
    """Validate each neighbour's Jaccard similarity and return the gaps to the best possible similarities."""
    toolsets_by_country = defaultdict(dict)
    for fact in facts:
        if toolset := technologies(fact[USED]):
            toolsets_by_country[fact["country_id"]][fact["response_id"]] = toolset
    assert sorted(row.response_id for row in rows) == sorted(
        key for group in toolsets_by_country.values() for key in group
    )
    similarity_gaps = []
    for response_id, country_id, neighbor_id, similarity in rows:
        group = toolsets_by_country[country_id]
        query_set = group[response_id]
        similarities = {
            key: len(query_set & candidate) / len(query_set | candidate)
            for key, candidate in group.items()
            if key != response_id
        }
        max_similarity = max(similarities.values(), default=0)
        assert (neighbor_id is None) == (similarity == 0)
        assert similarity == (0 if neighbor_id is None else similarities[neighbor_id])
        assert max_similarity < 1 or similarity == 1
        similarity_gaps.append(max_similarity - similarity)
    return similarity_gaps


def test_nearest_respondent_approximates_exact_search(result_of, facts):
    similarity_gaps = check_neighbours(
        result_of(neighbours.approx_nearest_respondent), facts
    )
    assert sum(gap > 0.1 for gap in similarity_gaps) <= 0.02 * len(similarity_gaps)


def test_nearest_respondent_finds_near_duplicates_of_long_lists(spark, tmp_path):
    item_lists = [
        range(start + shift, stop + shift)
        for start, stop in [(0, 12), (5, 45), (0, 1_500)]
        for shift in (0, 1)
    ]
    facts = [
        {
            "response_id": i,
            "country_id": 1,
            USED: ";".join(f"T{item}" for item in items),
        }
        for i, items in enumerate(item_lists)
    ]
    rows = neighbours.approx_nearest_respondent(
        spark, write_tables(tmp_path, fact_responses=facts)
    ).collect()
    assert max(check_neighbours(rows, facts)) == 0


@pytest.mark.parametrize("shortest, longest, choice", [(10, 14, 50), (15, 20, 60)])
def test_nearest_respondent_approximates_exact_search_on_long_random_lists(
    spark, tmp_path, shortest, longest, choice
):
    rng = np.random.default_rng(choice)
    item_lists = (
        rng.choice(choice, rng.integers(shortest, longest + 1), replace=False)
        for _ in range(2_000)
    )
    facts = [
        {"response_id": i, "country_id": 1, USED: ";".join(map(str, items))}
        for i, items in enumerate(item_lists)
    ]
    rows = neighbours.approx_nearest_respondent(
        spark, write_tables(tmp_path, fact_responses=facts)
    ).collect()
    assert sum(gap > 0.1 for gap in check_neighbours(rows, facts)) <= 0.05 * len(facts)


def test_neighbour_search_spans_arrow_batches_without_materialising_sets_per_tree(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    item_lists = (
        ";".join(map(str, rng.choice(30, rng.integers(1, 9), replace=False)))
        for _ in range(300)
    )
    facts = [
        {"response_id": i, "country_id": i % 3, USED: items}
        for i, items in enumerate(item_lists)
    ]
    input_dir = write_tables(tmp_path, fact_responses=facts)
    session = spark.newSession()
    results = []
    session.conf.set("spark.sql.shuffle.partitions", "1")
    for batch_size in (3, 10_000):
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        with recording() as steps:
            results.append(
                sorted(
                    neighbours.approx_nearest_respondent(session, input_dir).collect()
                )
            )
        assert max(step.row_count for step in steps) <= len(facts)
    assert results[0] == results[1]
    assert sum(gap > 0.1 for gap in check_neighbours(results[0], facts)) <= 0.02 * len(
        facts
    )


def test_stratified_sample_draws_uniform_ten_percent_per_country(result_of, facts):
    ids_by_country = defaultdict(list)
    for fact in sorted(facts, key=lambda fact: fact["response_id"]):
        if fact["country"] is not None:
            ids_by_country[fact["country"]].append(fact["response_id"])
    rows = result_of(sampling.sample_stratified_by_country)
    sample_sizes = Counter(row.country for row in rows)
    assert sample_sizes == {
        country: math.ceil(len(ids) / 10) for country, ids in ids_by_country.items()
    }
    assert len({row.response_id for row in rows}) == len(rows)
    for row in rows:
        assert (
            row.stratum_size
            == len(ids_by_country[row.country])
            == pytest.approx(row.weight * sample_sizes[row.country])
        )
    offsets = [
        (ids_by_country[row.country].index(row.response_id) + 0.5) / row.stratum_size
        - 0.5
        for row in rows
    ]
    assert abs(sum(offsets)) <= 1.5 * math.sqrt(len(rows))


def test_stratified_sample_is_independent_of_row_order_and_partitioning(spark):
    rows = [(i, i % 3) for i in range(500)]
    original_df, reversed_df = (
        create_dataframe(spark, "id long, stratum int", data)
        for data in (rows, rows[::-1])
    )
    samples = [
        sampling.stratified_sample(df, "stratum", "id", 10)
        for df in (original_df, reversed_df.repartition(5))
    ]
    assert collect_sorted_tuples(samples[0]) == collect_sorted_tuples(samples[1])


def test_median_confidence_interval_matches_bootstrap(result_of, salaries):
    rows = result_of(sampling.median_salary_intervals)
    assert {row.country for row in rows} == {
        country for country, values in salaries.items() if len(values) >= 30
    }
    rng = np.random.default_rng(0)
    for country, size, median, low, high in rows:
        values = salaries[country]
        median_indices = np.sort(rng.integers(size, size=(2_000, size)))[
            :, (size - 1) // 2
        ]
        tolerance = math.ceil(0.2 * math.sqrt(size))
        assert (size, median) == (len(values), values[(size - 1) // 2])
        for bound, index in zip(
            (low, high), np.quantile(median_indices, [0.025, 0.975]).astype(int)
        ):
            assert values[index - tolerance] <= bound <= values[index + tolerance]


def test_raking_matches_row_level_iterative_proportional_fitting(result_of, facts):
    facts_with_salary = [fact for fact in facts if fact["salary"] is not None]
    weights = {fact["response_id"]: 1.0 for fact in facts_with_salary}
    for margin in adjustment.RAKING_MARGINS * 10:
        target_totals = Counter(fact[margin] for fact in facts)
        weighted_totals = Counter()
        for fact in facts_with_salary:
            weighted_totals[fact[margin]] += weights[fact["response_id"]]
        for fact in facts_with_salary:
            weights[fact["response_id"]] *= (
                target_totals[fact[margin]] / weighted_totals[fact[margin]]
            )
    assert dict(result_of(adjustment.rake_salary_weights)) == pytest.approx(
        weights, rel=1e-9
    )


def test_salary_effects_match_closed_form_ridge_regression(result_of, facts):
    positive_salary_facts = [fact for fact in facts if (fact["salary"] or 0) > 0]
    level_counts = Counter(
        (factor, fact[factor])
        for fact in positive_salary_facts
        for factor in adjustment.FACTORS
    )
    design = np.array(
        [
            [fact[factor] == level for factor, level in level_counts]
            for fact in positive_salary_facts
        ],
        float,
    )
    design = design.reshape(len(positive_salary_facts), len(level_counts))
    log_salaries = np.log([float(fact["salary"]) for fact in positive_salary_facts])
    centred = log_salaries - log_salaries.sum() / max(len(log_salaries), 1)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(level_counts)), design.T @ centred
    )
    rows = result_of(adjustment.salary_effects)
    assert {row[:2]: row.respondents for row in rows} == level_counts
    assert {row[:2]: row.multiplier for row in rows} == pytest.approx(
        dict(zip(level_counts, np.exp(effects))), rel=1e-8
    )
