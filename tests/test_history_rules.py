"""Test history, profile and data mart business rules against hand-computed results."""

import uuid

import pytest

from firmledger import plans
from firmledger.plans.warehouse import Warehouse
from tests.builders import (
    day,
    make_register_row,
    make_finance_row,
    make_headcount_row,
    write_inputs,
)
from tests.support import assert_rows_equal

UNKNOWN_ATTRIBUTES = (-1, "UNKOWN", "UNKOWN")
DEFAULT_ATTRIBUTES = (1, "North", "01")

REGISTER_ROWS = [
    make_register_row("repeated", "2020-03-15", "2020-06-01"),
    make_register_row(
        "repeated", "2020-3-15", "2020-06-01", category="01", address_raw="Elsewhere"
    ),
    make_register_row("repeated", "2020-07-31", "2021-02-10"),
    make_register_row("touching", "2020-01-01", "2020-06-10"),
    make_register_row("touching", "2020-06-11", "2020-12-31"),
    make_register_row("touching", "2021-01-01", "2021-03-31"),
    make_register_row("nested", "2020-01-01", "2022-06-30"),
    make_register_row("nested", "2020-02-01", "2020-02-28"),
    make_register_row("nested", "2021-02-01", "2021-02-28"),
    make_register_row("nameless", "2020-01-01", "2020-06-30", org_short_name=None),
    make_register_row("nameless", "2020-07-01", "2020-11-30", org_short_name=None),
    make_register_row("december", "2020-01-01", "2020-12-31"),
    make_register_row("gap", "2020-01-01", "2021-03-31"),
    make_register_row("gap", "2021-05-01", "2022-01-31"),
    make_register_row("grows", "2016-01-01", "2021-06-30"),
    make_register_row(
        "grows",
        "2021-07-01",
        "2099-12-31",
        category="2",
        activity_code_main="01.2",
        area="a",
    ),
    make_register_row("moves", "2020-06-01", "2020-12-31"),
    make_register_row("moves", "2021-01-01", "2021-01-31", region="South"),
]
FINANCE_ROWS = [
    make_finance_row("grows", 2020, 10, 4),
    make_finance_row("grows", "+2020", "1e1", "4.0"),
    make_finance_row("gap", 2020, -3, 1),
    make_finance_row("gap", 2021, 5, 1),
    make_finance_row("gap", 2021, 5, 2),
    make_finance_row("gap", 2019, 1),
    make_finance_row("gap", 2019, 2),
]
HEADCOUNT_ROWS = [
    make_headcount_row("grows", 2020, 7),
    make_headcount_row("grows", 2020, "7.5"),
    make_headcount_row("gap", 2020, None),
    make_headcount_row("gap", 2020, 5),
    make_headcount_row("unregistered", 2022, None),
]


def key(namespace_digit: str, natural_key: str) -> str:
    return str(uuid.uuid5(uuid.UUID(namespace_digit * 32), natural_key))


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    tables = {"smb": REGISTER_ROWS, "revexp": FINANCE_ROWS, "empl": HEADCOUNT_ROWS}
    data_dir = write_inputs(tmp_path_factory.mktemp("data"), tables)
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    plans.yearly_smb_metrics(spark, data_dir, warehouse.root)
    return warehouse


def read_org_rows(warehouse, table_path: str, tin: str, *columns: str):
    df = warehouse.table(*table_path.split("/")).read()
    return df.filter(df.org_sk == key("0", tin)).select(*columns)


@pytest.mark.parametrize(
    ("tin", "table", "expected"),
    [
        ("repeated", "dim_org_base", [("2020-03-01", "2021-03-01")]),
        ("touching", "dim_org_cat", [("2021-01-01", "2021-04-01")]),
        ("nested", "dim_org_cat", []),
        (
            "nameless",
            "dim_org_base",
            [("2020-01-01", "2020-07-01"), ("2020-07-01", "2020-12-01")],
        ),
        ("nameless", "dim_org_geo", [("2020-01-01", "2020-12-01")]),
        (
            "gap",
            "dim_org_activity",
            [("2020-01-01", "2021-04-01"), ("2021-05-01", "2022-02-01")],
        ),
        ("grows", "dim_org_base", [("2016-01-01", "2100-01-01")]),
        (
            "grows",
            "dim_org_geo",
            [("2016-01-01", "2021-07-01"), ("2021-07-01", "2100-01-01")],
        ),
    ],
)
def test_history_periods(built, tin, table, expected):
    periods_df = read_org_rows(built, f"dds/{table}", tin, "start_dt", "end_dt")
    assert_rows_equal(periods_df, [(day(start), day(end)) for start, end in expected])


@pytest.mark.parametrize(
    ("tin", "expected"),
    [
        ("repeated", {2020: DEFAULT_ATTRIBUTES, 2021: DEFAULT_ATTRIBUTES}),
        ("december", {2020: DEFAULT_ATTRIBUTES, 2021: UNKNOWN_ATTRIBUTES}),
        (
            "gap",
            {
                2020: DEFAULT_ATTRIBUTES,
                2021: UNKNOWN_ATTRIBUTES,
                2022: DEFAULT_ATTRIBUTES,
            },
        ),
        (
            "grows",
            {
                2020: DEFAULT_ATTRIBUTES,
                2021: (-1, "North", "01"),
                2022: (2, "North", "01"),
            },
        ),
        ("moves", {2020: DEFAULT_ATTRIBUTES, 2021: (1, "South", "01")}),
        ("unregistered", {}),
    ],
)
def test_profile_years(built, tin, expected):
    columns = ["year", "category", "region", "main_okved_class"]
    profile_df = read_org_rows(built, "cdm/org_year_profile", tin, *columns)
    assert_rows_equal(
        profile_df, [(year, *values) for year, values in expected.items()]
    )


def test_surrogate_keys_are_hashes_of_natural_keys(built):
    history_key = key("3", key("0", "repeated") + "2020-03-01")
    assert_rows_equal(
        read_org_rows(built, "dds/dim_org_cat", "repeated", "org_cat_sk"),
        [(history_key,)],
    )
    facts_df = read_org_rows(built, "dds/fct_org_finance", "grows", "org_fin_sk")
    assert_rows_equal(facts_df, [(key("5", "grows2020"),)])


def test_fact_conflict_detection_counts_nulls_but_ignores_invalid_rows(built):
    facts_df = (
        built.table("dds", "fct_org_employees")
        .read()
        .select("org_sk", "employees_count")
    )
    assert_rows_equal(
        facts_df, [(key("0", "grows"), 7), (key("0", "unregistered"), None)]
    )


def test_mart_aggregates_yearly_metrics(built):
    null_metrics = (None, None, None)
    expected = [
        (2020, *DEFAULT_ATTRIBUTES, 6, 7.0, 5.0, 7),
        (2021, *DEFAULT_ATTRIBUTES, 2, *null_metrics),
        (2021, *UNKNOWN_ATTRIBUTES, 2, *null_metrics),
        (2021, -1, "North", "01", 1, *null_metrics),
        (2021, 1, "South", "01", 1, *null_metrics),
        (2022, *DEFAULT_ATTRIBUTES, 1, *null_metrics),
        (2022, 2, "North", "01", 1, *null_metrics),
    ]
    assert_rows_equal(built.table("dm", "yearly_smb_metrics").read(), expected)
