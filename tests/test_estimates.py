"""Test that sketches stay within their error bounds and models beat baselines on held-out data."""

import math
import random
import statistics
import uuid
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from firmledger import analytics, models
from firmledger.analytics.totals import (
    build_activity_sketches,
    estimate_active_organizations,
)
from firmledger.definitions import load_sql
from firmledger.sources.extracts import read_valid
from firmledger.sources.schemas import REGISTER
from tests.builders import make_register_row, make_finance_row, make_headcount_row
from tests.support import assert_rows_equal, fetch_sql_rows

BOTH_DATA_SETS = pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])


def mean_log_error(pairs) -> float:
    return statistics.fmean(
        abs(math.log(estimate / actual)) for estimate, actual in pairs
    )


def assert_counts_are_close(estimates_df, data_dir: str) -> None:
    reference_rows = fetch_sql_rows(load_sql("active_organizations"), data_dir)
    exact_counts = {row[:-1]: row[-1] for row in reference_rows}
    estimated_counts = {row[:-1]: row.organizations for row in estimates_df.collect()}
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


@BOTH_DATA_SETS
def test_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_counts_are_close(
        analytics.approx_active_organizations(spark, data_dir), data_dir
    )


def test_sketches_from_overlapping_batches_can_be_merged(spark, sample_dir):
    register_df = read_valid(spark, sample_dir, REGISTER)
    first_df, second_df = (
        build_activity_sketches(register_df.where(predicate))
        for predicate in ("tin < '7'", "tin > '3'")
    )
    assert_counts_are_close(
        estimate_active_organizations(first_df.union(second_df)), sample_dir
    )


@BOTH_DATA_SETS
def test_quantile_rank_error_is_within_half_a_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""
        SELECT year, category, list(revenue ORDER BY revenue)
        FROM ({load_sql("org_year_profile")}) WHERE revenue IS NOT NULL GROUP BY ALL
    """
    groups = {
        (year, category): revenues
        for year, category, revenues in fetch_sql_rows(sql, data_dir)
    }
    quantiles = analytics.approx_revenue_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 6 * len(groups)
    for year, category, pct, org_count, revenue in quantiles:
        revenues = groups[year, category]
        assert org_count == len(revenues) and revenue in revenues
        assert 100 * bisect_left(revenues, revenue) <= (pct + 0.5) * org_count
        assert 100 * bisect_right(revenues, revenue) >= (pct - 0.5) * org_count


def test_exit_risk_model_meets_minimum_auc(spark, sample_dir):
    scored_pdf = models.exit_risk_model(spark, sample_dir).toPandas()
    positive_scores = scored_pdf.risk[scored_pdf.exited]
    negative_scores = scored_pdf.risk[~scored_pdf.exited]
    assert (
        scored_pdf.tin.is_unique
        and min(len(positive_scores), len(negative_scores)) >= 50
    )
    assert (
        np.greater.outer(positive_scores.to_numpy(), negative_scores.to_numpy()).mean()
        >= 0.6
    )


def test_headcount_imputation_beats_median_baseline(spark, sample_dir):
    rows = (
        models.headcount_imputation(spark, sample_dir)
        .where("employees_count >= 0")
        .collect()
    )
    median = statistics.median(row.employees_count for row in rows if not row.held_out)
    held_out_rows = [row for row in rows if row.held_out]
    prediction_pairs = [
        (1 + row.predicted_employees, 1 + row.employees_count) for row in held_out_rows
    ]
    assert len(prediction_pairs) >= 500
    assert mean_log_error(prediction_pairs) <= 0.8 * mean_log_error(
        (1 + median, actual) for _, actual in prediction_pairs
    )


def test_activity_classifier_meets_minimum_accuracy(spark, sample_dir):
    held_out_pdf = (
        models.activity_class_from_name(spark, sample_dir).where("held_out").toPandas()
    )
    assert len(held_out_pdf) >= 500
    assert (
        held_out_pdf.predicted_class == held_out_pdf.main_okved_class
    ).mean() >= 0.45


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    segments_pdf = models.org_segments(spark, sample_dir).toPandas()
    margin = (
        (segments_pdf.revenue - segments_pdf.expenditure) / segments_pdf.revenue
    ).clip(-1, 1)
    features = np.column_stack(
        [np.log1p(segments_pdf.revenue), np.log1p(segments_pdf.employees_count), margin]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(8))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


@pytest.mark.parametrize(
    ("job", "is_sane"),
    [
        (models.exit_risk_model, "risk BETWEEN 0 AND 1"),
        (models.headcount_imputation, "predicted_employees BETWEEN 0 AND 1e10"),
        (
            models.activity_class_from_name,
            "predicted_class IN ('01', '02', '7', '', 'UNKOWN')",
        ),
        (models.org_segments, "segment BETWEEN 0 AND 7"),
    ],
)
def test_edge_case_rows_get_predictions_in_valid_range(
    spark, awkward_dir, job, is_sane
):
    assert_rows_equal(job(spark, awkward_dir).selectExpr(is_sane).distinct(), [(True,)])


@pytest.mark.parametrize("name", models.__all__)
def test_model_handles_single_organization(spark, inputs, name):
    data_dir = inputs(
        smb=[make_register_row("1", "2020-01-01", "2099-12-31")],
        revexp=[make_finance_row("1", year, 5) for year in (2020, 2021)],
        empl=[make_headcount_row("1", 2021, 2)],
    )
    assert not getattr(models, name)(spark, data_dir).isEmpty()


def generate_leakage_test_inputs(held_out_seed: int) -> dict[str, list[dict]]:
    """Generate extracts in which only the held-out labels depend on ``held_out_seed``."""
    fixed_rng = random.Random(8)
    held_out_rng = random.Random(held_out_seed)
    tables = {"smb": [], "revexp": [], "empl": []}
    for tin in map(str, range(60)):
        is_held_out = str(uuid.uuid5(uuid.UUID(int=0), tin)) < "4"
        last_year = fixed_rng.choice([2020, 2021, held_out_rng.choice([2023, 2099])])
        tables["smb"].append(make_register_row(tin, "2018-01-01", f"{last_year}-12-31"))
        for year in range(2018, 2023):
            tables["revexp"].append(
                make_finance_row(tin, year, fixed_rng.randrange(100, 999), 300)
            )
            employees = (held_out_rng if is_held_out else fixed_rng).randrange(50)
            tables["empl"].append(make_headcount_row(tin, year, employees))
    return tables


def test_held_out_headcounts_do_not_leak_into_predictions(spark, inputs):
    datasets = [
        generate_leakage_test_inputs(1),
        generate_leakage_test_inputs(1)
        | {"empl": generate_leakage_test_inputs(2)["empl"]},
    ]
    first_df, second_df = (
        models.headcount_imputation(spark, inputs(**tables)) for tables in datasets
    )
    assert_rows_equal(
        first_df.drop("employees_count"), second_df.drop("employees_count")
    )


def test_latest_exits_do_not_leak_into_risk_scores(spark, inputs):
    datasets = [
        generate_leakage_test_inputs(1),
        generate_leakage_test_inputs(1)
        | {"smb": generate_leakage_test_inputs(2)["smb"]},
    ]
    first_df, second_df = (
        models.exit_risk_model(spark, inputs(**tables)) for tables in datasets
    )
    assert_rows_equal(first_df.drop("exited"), second_df.drop("exited"))
    exited_tins = [
        (row["tin"],) for row in datasets[0]["smb"] if row["end_date"] == "2023-12-31"
    ]
    assert_rows_equal(first_df.where("exited").select("tin"), exited_tins)
