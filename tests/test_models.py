"""Tests that the models outperform their baselines on held-out data, avoid label leakage and handle edge cases."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import fmean, median, mode

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar.models import classifiers, ridge, segments
from tallystar.models.classifiers import (
    classify,
    classify_remote_work,
    fit_classifier,
    predict_developer_type,
)
from tallystar.models.recommendations import recommend_technologies
from tallystar.models.registry import load_model
from tallystar.models.salary import (
    describe,
    fit_salary_model,
    predict_amounts,
    predict_salary,
    predict_salary_range,
)
from tallystar.models.segments import SEGMENT_SHARES, SEGMENT_SIZES, segment_respondents
from tallystar.plans.execution import recording
from tallystar.quality.plausibility import score_implausible_responses
from tallystar.schema import FACTS, USED, WANTED
from tallystar.sources.scratch import materialize
from tallystar.sources.store import TableStore
from tests.support import create_dataframe, read_rows, technologies, write_tables

# Each model's label column and the value that overwrites it in held-out facts to check for leakage.
LABEL_OVERRIDES = {
    predict_salary: ("converted_comp_yearly", Decimal(7)),
    predict_salary_range: ("converted_comp_yearly", Decimal(7)),
    classify_remote_work: ("remote_work", "On the moon"),
    predict_developer_type: ("dev_type_id", None),
    recommend_technologies: (WANTED, "Moonscript"),
    segment_respondents: ("age", None),
}
JOBS = [*LABEL_OVERRIDES, score_implausible_responses]


def run(spark, job, data_dir):
    """Run the job and return its collected rows and its output store (None if it has none)."""
    if job is score_implausible_responses:
        return job(spark, data_dir).collect(), None
    location = TableStore(spark).location
    return job(spark, data_dir, location).collect(), TableStore(spark, location)


@pytest.fixture(scope="module")
def outcome(spark, pool, tmp_path_factory, medium_dir, awkward_dir, empty_dir):
    data_dirs = {"medium": medium_dir, "awkward": awkward_dir, "empty": empty_dir}
    futures = {
        (job, dataset): pool.submit(run, spark, job, data_dir)
        for dataset, data_dir in data_dirs.items()
        for job in JOBS
    }
    facts, dev_types = (
        read_rows(awkward_dir, name) for name in (FACTS.name, "dim_developer_type")
    )
    for job, (label, value) in LABEL_OVERRIDES.items():
        tampered_facts = [
            fact if fact["response_id"] % 5 else fact | {label: value}
            for fact in reversed(facts)
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("tampered"),
            fact_responses=tampered_facts,
            dim_developer_type=dev_types,
        )
        futures[job, "tampered"] = pool.submit(run, spark, job, data_dir)
    return lambda job, dataset="medium": futures[job, dataset].result()


@pytest.fixture(scope="module")
def facts(medium_dir):
    return read_rows(medium_dir, FACTS.name)


@pytest.fixture(scope="module")
def training_logs(facts):
    salaries = (
        fact["converted_comp_yearly"] for fact in facts if fact["response_id"] % 5
    )
    return [math.log(salary) for salary in salaries if salary and salary > 0]


def read_quality_metrics(store, model_name):
    return store.read(store.describe(f"{model_name}_quality")).first()


def used(fact):
    return technologies(fact[USED]) - {"NA"}


def test_salary_model_outperforms_median_baseline(outcome, training_logs):
    rows, store = outcome(predict_salary)
    test_rows = [row for row in rows if row.row_kind == "test"]
    median_log_salary = median(training_logs)
    model_mae = fmean(
        abs(math.log(row.salary) - math.log(row.predicted_salary)) for row in test_rows
    )
    baseline_mae = fmean(
        abs(math.log(row.salary) - median_log_salary) for row in test_rows
    )
    assert model_mae <= 0.6 * baseline_mae
    assert read_quality_metrics(store, "salary")[:3] == pytest.approx(
        (len(test_rows), model_mae, baseline_mae), rel=1e-3
    )


def test_saved_salary_model_handles_unseen_feature_values(spark, outcome):
    _, store = outcome(predict_salary)
    unseen_df = create_dataframe(
        spark, FACTS.schema, [{"response_id": 1, "country_id": -7, USED: "Moonscript"}]
    )
    assert (
        0
        < predict_amounts(describe(unseen_df), load_model(store, "salary"))
        .first()
        .predicted_salary
        < math.inf
    )


def test_salary_prediction_intervals_are_narrow_with_80_percent_coverage(
    outcome, training_logs
):
    rows, store = outcome(predict_salary_range)
    coverage = fmean(row.low <= row.salary <= row.high for row in rows)
    mean_log_width = fmean(math.log(row.high / row.low) for row in rows)
    assert 0.73 <= coverage <= 0.87
    assert mean_log_width <= 0.65 * np.subtract(*np.quantile(training_logs, [0.9, 0.1]))
    assert read_quality_metrics(store, "salary_range")[:3] == pytest.approx(
        (len(rows), coverage, mean_log_width)
    )


@pytest.mark.parametrize(
    "job, target, factor, margin",
    [
        (classify_remote_work, "remote_work", 1, 0.1),
        (predict_developer_type, "dev_type", 1.5, 0),
    ],
)
def test_classifier_outperforms_majority_class_baseline(
    outcome, job, target, factor, margin
):
    rows, store = outcome(job)
    test_rows = [row for row in rows if row.row_kind == "test"]
    accuracy = fmean(row[target] == row.predicted for row in test_rows)
    majority_accuracy = max(Counter(row[target] for row in test_rows).values()) / len(
        test_rows
    )
    assert accuracy >= factor * majority_accuracy + margin
    assert read_quality_metrics(store, target).accuracy == pytest.approx(accuracy)
    assert (
        0 < read_quality_metrics(store, target).baseline_accuracy <= majority_accuracy
    )


def test_recommendations_outperform_popularity_baseline(outcome, facts):
    rows, store = outcome(recommend_technologies)
    wanted_by_id = {
        fact["response_id"]: technologies(fact[WANTED]) - used(fact) - {"NA"}
        for fact in facts
        if used(fact)
    }
    counts = Counter(
        name
        for response_id, wanted in wanted_by_id.items()
        if response_id % 5
        for name in wanted
    )
    popularity_ranking = sorted(counts, key=lambda name: (-counts[name], name))
    baseline_hits = sum(
        not wanted_by_id[fact["response_id"]].isdisjoint(
            [name for name in popularity_ranking if name not in used(fact)][:3]
        )
        for fact in facts
        if used(fact) and fact["response_id"] % 5 == 0
    )
    hits = len(
        {
            row.response_id
            for row in rows
            if row.technology in wanted_by_id[row.response_id]
        }
    )
    assert hits >= 1.4 * baseline_hits
    assert read_quality_metrics(store, "recommendation")[1:3] == (hits, baseline_hits)


def test_within_segment_variance_is_below_total_variance(outcome, facts):
    rows, store = outcome(segment_respondents)
    toolsets = {fact["response_id"]: used(fact) for fact in facts}
    counts = Counter(name for toolset in toolsets.values() for name in toolset)
    feature_names = sorted(counts, key=lambda name: (-counts[name], name))[:50]
    vectors = np.array(
        [[name in toolsets[row.response_id] for name in feature_names] for row in rows],
        float,
    )
    labels = np.array([row.segment for row in rows])
    segment_vectors = {segment: vectors[labels == segment] for segment in range(1, 9)}
    assert sum(
        group.var(axis=0).sum() * len(group) for group in segment_vectors.values()
    ) <= (0.82 * vectors.var(axis=0).sum() * len(vectors))
    assert len(np.unique(np.column_stack([vectors, labels]), axis=0)) == len(
        np.unique(vectors, axis=0)
    )
    sizes = {segment: len(group) for segment, group in segment_vectors.items()}
    assert (
        {row.segment: row.segment_size for row in rows}
        == dict(store.read(SEGMENT_SIZES).collect())
        == sizes
    )
    for segment, technology, share in store.read(SEGMENT_SHARES).collect():
        assert share == pytest.approx(
            segment_vectors[segment][:, feature_names.index(technology)].mean()
        )


@pytest.mark.parametrize("distinct", [1, 8])
def test_low_cardinality_input_gets_one_segment_per_toolset(spark, tmp_path, distinct):
    toolsets = ["A"] * 200 + [f"A;B{i}" for i in range(distinct - 1)]
    facts = [
        {"response_id": i, "country_id": 1, USED: toolset}
        for i, toolset in enumerate(toolsets)
    ]
    rows = segment_respondents(
        spark, write_tables(tmp_path, fact_responses=facts)
    ).collect()
    assert {row.segment for row in rows} == set(range(1, distinct + 1))


def test_eligible_edge_case_rows_get_valid_predictions(outcome, awkward_dir):
    facts = read_rows(awkward_dir, FACTS.name)

    def select_ids(is_eligible):
        return sorted(
            fact["response_id"]
            for fact in facts
            if is_eligible(fact, fact["response_id"] % 5 == 0)
        )

    def has_positive_salary(fact):
        return (fact["converted_comp_yearly"] or 0) > 0

    expected_ids = {
        predict_salary: select_ids(
            lambda fact, held_out: fact["converted_comp_yearly"] is None
            or held_out
            and has_positive_salary(fact)
        ),
        predict_salary_range: select_ids(
            lambda fact, held_out: held_out and has_positive_salary(fact)
        ),
        classify_remote_work: select_ids(
            lambda fact, held_out: held_out or fact["remote_work"] in (None, "NA")
        ),
        predict_developer_type: select_ids(
            lambda fact, held_out: held_out or fact["dev_type_id"] in (None, 7, 99)
        ),
        recommend_technologies: sorted(
            3 * select_ids(lambda fact, held_out: held_out and used(fact))
        ),
        segment_respondents: select_ids(lambda fact, held_out: used(fact)),
        score_implausible_responses: select_ids(lambda fact, held_out: True),
    }
    rows_by_job = {job: outcome(job, "awkward")[0] for job in JOBS}
    assert {
        job: sorted(row.response_id for row in rows_by_job[job]) for job in JOBS
    } == expected_ids
    assert all(
        0 < row.predicted_salary < math.inf for row in rows_by_job[predict_salary]
    )
    assert all(
        0 < row.low <= row.high < math.inf for row in rows_by_job[predict_salary_range]
    )
    assert all(
        row.predicted not in (None, "NA")
        for row in rows_by_job[classify_remote_work]
        + rows_by_job[predict_developer_type]
    )
    recommendations = defaultdict(set)
    for row in rows_by_job[recommend_technologies]:
        recommendations[row.response_id].add(row.technology)
    assert all(
        len(recommendations[fact["response_id"]] - used(fact) - {"NA"}) in (0, 3)
        for fact in facts
    )


@pytest.mark.parametrize("job", LABEL_OVERRIDES)
def test_predictions_are_independent_of_held_out_labels_and_row_order(outcome, job):
    def get_predictions(dataset):
        label_columns = {"row_kind", "salary", "remote_work", "dev_type"}
        rows, _ = outcome(job, dataset)
        return {
            tuple(
                value
                for name, value in row.asDict().items()
                if name not in label_columns
            )
            for row in rows
        }

    assert get_predictions("awkward") <= get_predictions("tampered")


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(outcome, job):
    assert outcome(job, "empty")[0] == []


def test_classifier_predicts_null_without_training_labels(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        fact_responses=[{"response_id": 1, "country_id": 1, "remote_work": "NA"}],
    )
    assert classify_remote_work(spark, data_dir).collect() == [(1, "fill", "NA", None)]


def test_distributed_ridge_regression_matches_in_memory_fit(spark, large_spark):
    training_rows = [([f"a{i % 2}", f"b{i % 3}"], math.sin(i), 2) for i in range(6)]
    small_df, large_df = (
        create_dataframe(
            session, "tokens array<string>, label double, weight int", training_rows
        )
        for session in (spark, large_spark)
    )
    assert dict(ridge.fit_ridge(large_df, 10).collect()) == pytest.approx(
        dict(ridge.fit_ridge(small_df, 10).collect())
    )


def test_solvers_raise_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ridge, "MAX_STEPS", 1)
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    for job in (predict_salary, segment_respondents):
        with pytest.raises(ridge.NotConvergedError):
            job(spark, small_dir)


def test_rare_tokens_and_classes_affect_predictions_at_high_cardinality(spark):
    names = [*2 * [f"n{i}" for i in range(1_200)], "rare"]
    rows = [(i, 1e4 if i % 2 else 1e5, name, [name]) for i, name in enumerate(names)]
    features_df = create_dataframe(
        spark,
        "response_id long, salary double, role string, tokens array<string>",
        rows,
    )
    rare_df = features_df.filter("role = 'rare'").withColumn(
        "tokens", F.lit(["rare", "rarer"])
    )
    training_df = features_df.filter("role <> 'rare'").union(rare_df)
    assert (
        classify(rare_df, materialize(fit_classifier(training_df, "role")))
        .first()
        .predicted
        == "rare"
    )
    model = materialize(
        fit_salary_model(
            training_df.replace(1e5, 1e4, "salary").union(
                features_df.filter("salary > 1e4")
            )
        )
    )
    unseen_df = rare_df.withColumn("tokens", F.lit(["new"]))
    rare_prediction, unseen_prediction = (
        predict_amounts(df, model).first().predicted_salary
        for df in (rare_df, unseen_df)
    )
    assert rare_prediction > 1.2 * unseen_prediction


def test_blockwise_scoring_finds_top_class_without_response_class_cross_product(
    spark, monkeypatch
):
    rng, num_classes = np.random.default_rng(3), 50
    token_lists = [
        [
            f"t{token_id}"
            for token_id in rng.choice(12, rng.integers(1, 6), replace=False)
        ]
        for _ in range(1_000)
    ]
    # Classes come in pairs with identical training data, so every prediction exercises tie-breaking.
    training_rows = [
        (0, f"role {i % (num_classes // 2)}{suffix}", tokens)
        for i, tokens in enumerate(token_lists[:100])
        for suffix in "ab"
    ]
    test_rows = [
        (i, None, tokens)
        for i, tokens in enumerate(
            [*token_lists, [], ["new"], ["t1", "t1", "new", None], None]
        )
    ]
    schema = "response_id long, role string, tokens array<string>"
    model = materialize(
        fit_classifier(create_dataframe(spark, schema, training_rows), "role")
    )
    weights = model.collect()

    def compute_expected_class(tokens):
        known_tokens = set(tokens) & {row.token for row in weights}
        scores = Counter()
        for token, class_no, class_name, weight, cost in weights:
            if token == "" or token in known_tokens:
                scores[class_no, class_name] += weight - cost * len(known_tokens)
        return max(sorted(scores), key=scores.get)[1]

    monkeypatch.setattr(classifiers, "BLOCK_BYTES", 30_000, raising=False)
    monkeypatch.setattr(classifiers, "WEIGHTS_AT_ONCE", 100, raising=False)
    with recording() as steps:
        predictions = dict(
            classify(create_dataframe(spark, schema, test_rows), model)
            .select("response_id", "predicted")
            .collect()
        )
    assert predictions == {
        response_id: None if tokens is None else compute_expected_class(tokens)
        for response_id, _, tokens in test_rows
    }
    assert (
        max(operator.metrics["rows"] for step in steps for operator in step.operators)
        < len(test_rows) * num_classes / 5
    )


def test_surprise_is_negative_log_tail_probability_within_peer_group(
    outcome, awkward_dir
):
    facts = read_rows(awkward_dir, FACTS.name)
    facts_with_experience = [
        fact for fact in facts if fact["years_of_experience"] is not None
    ]
    expected = {fact["response_id"]: 0.0 for fact in facts}
    for fact in facts_with_experience:
        respondent_years = math.floor(fact["years_of_experience"])
        peer_years = [
            math.floor(peer["years_of_experience"])
            for peer in facts_with_experience
            if peer["age"] == fact["age"]
        ]
        tail_count = min(
            sum(years <= respondent_years for years in peer_years),
            sum(years >= respondent_years for years in peer_years),
        )
        expected[fact["response_id"]] = max(
            math.log10(len(peer_years) / (2 * tail_count)), 0
        )
    rows, _ = outcome(score_implausible_responses, "awkward")
    assert {row.response_id: row.experience_surprise for row in rows} == pytest.approx(
        expected
    )
    assert [row.score for row in rows] == pytest.approx([sum(row[-3:]) for row in rows])


def test_injected_outliers_rank_among_most_implausible(spark, facts, tmp_path):
    country_id, age, years = mode(
        (fact["country_id"], fact["age"], fact["years_of_experience"]) for fact in facts
    )
    typical_response = {
        "country_id": country_id,
        "age": age,
        "years_of_experience": years,
        USED: "A;B;C;D",
    }
    # Synthetic outliers, keyed by their expected main_reason.
    outliers = {
        "experience": typical_response
        | {"response_id": -1, "years_of_experience": Decimal(9_000_000)},
        "salary": typical_response
        | {"response_id": -2, "converted_comp_yearly": Decimal(9 * 10**12)},
        "breadth": typical_response
        | {"response_id": -3, USED: ";".join(f"T{i}" for i in range(400))},
    }
    scores_df = score_implausible_responses(
        spark, write_tables(tmp_path, fact_responses=[*facts, *outliers.values()])
    )
    top_rows = scores_df.orderBy(scores_df.score.desc()).take(len(facts) // 50)
    reasons = {row.response_id: row.main_reason for row in top_rows}
    assert [
        reasons.get(outlier["response_id"]) for outlier in outliers.values()
    ] == list(outliers)
