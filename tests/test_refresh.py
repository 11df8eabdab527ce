"""Tests for refreshing the warehouse in a single run, layer by layer, and after an interruption."""

import inspect
import shutil
from functools import partial

import pytest

from firmledger import plans, quality
from firmledger.cli import all_jobs
from firmledger.definitions import load_sql
from firmledger.errors import PrimaryKeyViolationError, NotBuiltError
from firmledger.plans import refresh
from firmledger.plans.dimensions import HISTORIES
from firmledger.plans.mart import MART
from firmledger.plans.ods import DEFAULT_RUN_DATE
from firmledger.plans.profile import PROFILE
from firmledger.plans.refresh import LAYERS, RefreshRun
from firmledger.plans.warehouse import Warehouse
from firmledger.quality.integrity import check_integrity
from firmledger.runtime import materialize, run_concurrently
from firmledger.sources.extracts import read_all_raw
from tests.awkward import generate_edge_case_inputs
from tests.builders import make_register_row, make_finance_row, write_inputs
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def sound_dir(tmp_path_factory):
    """Write edge-case extracts with no location key collisions."""
    tables = generate_edge_case_inputs(seed=2)
    tables["smb"] = [row | {"area": None} for row in tables["smb"]]
    return write_inputs(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture(scope="module")
def built(spark, sound_dir, tmp_path_factory):
    """Build a warehouse using a separate refresh run for each layer."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    for layer in LAYERS:
        raw_extracts = read_all_raw(spark, sound_dir) if layer == "ods" else None
        RefreshRun(warehouse, DEFAULT_RUN_DATE, raw_extracts).run_layer(layer)
    return warehouse


def violations(report_df):
    return report_df.filter("violations > 0").drop("checked")


def test_builds_profile_from_independently_built_tables(spark, sound_dir, warehouse):
    dimension_jobs = [
        plans.dim_regions,
        plans.dim_org_geo,
        plans.dim_org_cat,
        plans.dim_org_activity,
    ]
    jobs = [*dimension_jobs, plans.fct_org_finance, plans.fct_org_employees]
    run_concurrently(
        spark, [partial(job, spark, sound_dir, warehouse.root) for job in jobs]
    )
    profile_df = plans.org_year_profile(
        spark, "unread", warehouse.root, from_stored=True
    )
    assert_matches_sql(profile_df, load_sql("org_year_profile"), sound_dir)


def test_strict_job_fails_on_fact_key_collision(spark, inputs):
    data_dir = inputs(
        revexp=[make_finance_row("1", 2020, 5), make_finance_row("120", 20, 5)]
    )
    with pytest.raises(PrimaryKeyViolationError, match="fct_org_finance"):
        plans.fct_org_finance(spark, data_dir, strict=True)


def test_layer_requires_upstream_layer_with_same_run_date(built, warehouse):
    with pytest.raises(NotBuiltError):
        RefreshRun(warehouse, DEFAULT_RUN_DATE).run_layer("dds")
    with pytest.raises(NotBuiltError):
        RefreshRun(built, "2030-01-01").run_layer("cdm")


def test_table_with_duplicate_keys_is_reported_and_not_published(
    spark, warehouse, inputs
):
    locations = [{"area": "ab", "settlement": "c"}, {"area": "a", "settlement": "bc"}]
    register = [
        make_register_row(location["area"], "2020-01-01", "2020-06-30", **location)
        for location in locations
    ]
    data_dir = inputs(smb=register, revexp=[make_finance_row("a", 2020, 1)])
    report_df = plans.warehouse_full_refresh(spark, data_dir, warehouse.root)
    assert_rows_equal(
        report_df.filter("duplicate_keys > 0"), [("dim_regions", "dds", 2, 1)]
    )
    assert not warehouse.table("dds", "dim_regions").exists()
    expected_violations = [
        ("dim_regions", "is_published", 1),
        ("dim_org_geo", "is_published", 1),
    ]
    assert_rows_equal(violations(check_integrity(warehouse)), expected_violations)
    published_folders = {
        path: table.used_folders() for path, table in warehouse.tables().items()
    }
    with pytest.raises(PrimaryKeyViolationError, match="dim_regions"):
        RefreshRun(warehouse, DEFAULT_RUN_DATE, strict=True).run_layer("dds")
    assert published_folders == {
        path: table.used_folders() for path, table in warehouse.tables().items()
    }
    with pytest.raises(NotBuiltError):
        RefreshRun(warehouse, DEFAULT_RUN_DATE).run_layer("cdm")

    plans.warehouse_full_refresh(
        spark, inputs(smb=register[:1]), warehouse.root, strict=True
    )
    assert warehouse.table("dds", "dim_regions").read().count() == 1


def test_merges_unchanged_periods_before_materializing(
    spark, warehouse, inputs, monkeypatch
):
    def make_half_year_rows(tin: str | None, *overrides: dict) -> list[dict]:
        date_ranges = [
            ("2020-1-1", "2020-6-30"),
            ("2020-7-1", "2020-12-31"),
            ("2021-1-1", "2021-6-30"),
        ]
        return [
            make_register_row(tin, *date_range, **fields)
            for date_range, fields in zip(date_ranges, overrides)
        ]

    def materialize_spy(df, codec):
        materialized_dfs.append(materialize(df, codec))
        return materialized_dfs[-1]

    colliding_locations = [{"region": "ab", "area": "c"}, {"region": "a", "area": "bc"}]
    register = [
        *make_half_year_rows("steady", {}, {"address_raw": "Elsewhere"}, {}) * 2,
        *make_half_year_rows("grown", {}, {"category": "2"}, {"category": "2"}),
        *make_half_year_rows("paused", {}, {}, {})[::2],
        *make_half_year_rows(
            "nameless", {"org_short_name": None}, {"org_short_name": None}
        ),
        *make_half_year_rows("moved", *colliding_locations, colliding_locations[1]),
        *make_half_year_rows(None, {}, {}),
    ]
    data_dir = inputs(
        smb=register,
        revexp=[
            make_finance_row("steady", 2020, 1),
            make_finance_row("moved", 2021, 2),
        ],
    )
    materialized_dfs = []
    monkeypatch.setattr(refresh, "materialize", materialize_spy)
    run = RefreshRun(warehouse, DEFAULT_RUN_DATE, read_all_raw(spark, data_dir))
    run.run()
    for spec in (*(history.spec for history in HISTORIES), PROFILE, MART):
        assert_matches_sql(
            run.rows(spec.layer, spec.name), load_sql(spec.name), data_dir
        )
    assert [timeline_df.count() for timeline_df in materialized_dfs] == [9]


def test_reports_unpublished_fact_table_without_raising(spark, inputs):
    data_dir = inputs(
        revexp=[make_finance_row("1", 2020, 5), make_finance_row("120", 20, 5)]
    )
    report_df = quality.warehouse_integrity(spark, data_dir)
    assert_rows_equal(violations(report_df), [("fct_org_finance", "is_published", 1)])


def test_profile_build_fails_on_stale_region_dimension(spark, built, inputs, tmp_path):
    warehouse = Warehouse(spark, shutil.copytree(built.root, tmp_path / "copy"))
    data_dir = inputs(
        smb=[make_register_row("a", "2021-01-01", "2021-12-31", region="A new region")]
    )
    plans.dim_org_geo(spark, data_dir, warehouse.root)
    with pytest.raises(Exception, match="dim_regions lacks the place"):
        plans.org_year_profile(spark, "unread", warehouse.root, from_stored=True)
    foreign_key_violation = ("dim_org_geo", "geo_sk_in_dim_regions", 1)
    assert foreign_key_violation in violations(check_integrity(warehouse)).collect()


def test_downstream_jobs_return_same_rows_from_stored_profile(spark, sound_dir, built):
    def assert_same_output(job) -> None:
        assert_rows_equal(
            job(spark, "unread", stored_in=built.root), job(spark, sound_dir)
        )

    jobs = [
        job
        for job in all_jobs().values()
        if "stored_in" in inspect.signature(job).parameters
    ]
    assert len(jobs) == 11
    run_concurrently(spark, [partial(assert_same_output, job) for job in jobs])


def test_refreshed_warehouse_passes_integrity_checks(spark, sound_dir, built):
    report = quality.warehouse_integrity(spark, sound_dir, built.root).collect()
    assert len(report) == 27
    assert all(check.checked > 0 and check.violations == 0 for check in report)


def test_integrity_checks_detect_inconsistent_tables(spark, built, tmp_path):
    warehouse = Warehouse(spark, shutil.copytree(built.root, tmp_path / "copy"))
    corruptions = {
        "dds/dim_org_cat": lambda df: df.union(df.limit(1)),
        "dds/dim_org_base": lambda df: df.filter("org_short_name IS NOT NULL"),
        "dds/fct_org_finance": lambda df: df.withColumn("org_sk", df.org_fin_sk),
        "dm/yearly_smb_metrics": lambda df: df.replace(100.0, 100.01, "revenue_sum"),
    }
    for path, table in warehouse.tables().items():
        if path in corruptions:
            table.replace(corruptions[path](table.read()))
    original_rows = {
        path: built.table(*path.split("/")).read().collect() for path in corruptions
    }
    orgs_missing_months = {
        row.org_sk
        for row in original_rows["dds/dim_org_base"]
        if row.org_short_name is None
    }
    altered_rows = [
        row for row in original_rows["dm/yearly_smb_metrics"] if row.revenue_sum == 100
    ]
    expected = [
        ("dim_org_cat", "no_overlaps", 1),
        ("dim_org_base", "no_missing_months", len(orgs_missing_months)),
        (
            "fct_org_finance",
            "org_sk_in_dim_organizations",
            len(original_rows["dds/fct_org_finance"]),
        ),
        ("yearly_smb_metrics", "totals_of_org_year_profile", len(altered_rows)),
    ]
    assert_rows_equal(violations(check_integrity(warehouse)), expected)
