"""Edge-case tests for history, fact and delivery reports, with hand-computed expected results."""

import uuid

import pytest

from firmledger import analytics, history, matching, plans, quality
from tests.builders import (
    day,
    make_delivery_row,
    make_register_row,
    make_finance_row,
    make_headcount_row,
)
from tests.support import assert_rows_equal

FULL_YEAR_2020 = ("2020-01-01", "2020-12-31")
FIRST, SECOND, THIRD, FOURTH, FIFTH = (
    day(f"2025-01-0{day_num}") for day_num in range(1, 6)
)


def key(namespace_digit: int, name: str) -> str:
    return str(uuid.uuid5(uuid.UUID(str(namespace_digit) * 32), name))


@pytest.fixture
def delivered(inputs):
    """Return a function that writes a feed of daily snapshots from 2025-01-01, received in reverse order."""

    def write_feed(feed_name: str, *snapshots: list[dict]) -> str:
        days = range(1, len(snapshots) + 1)
        delivery_log = [
            make_delivery_row(n, f"2025-01-0{n}", f"2025-02-0{9 - n}") for n in days
        ]
        rows = [
            row | {"delivery_id": n}
            for n, snapshot in zip(days, snapshots)
            for row in snapshot
        ]
        return inputs(deliveries=delivery_log, **{feed_name: rows})

    return write_feed


def test_orphan_facts(spark, inputs):
    register = [
        make_register_row("a", "2018-05-01", "2018-06-30"),
        make_register_row("a", *FULL_YEAR_2020),
    ]
    register += [
        make_register_row("backwards", "2020-05-01", "2020-01-01"),
        make_register_row("invalid", "2020", "2021"),
    ]
    financials = [make_finance_row("a", year, 1) for year in range(2017, 2023)]
    financials += [
        make_finance_row("backwards", 2020, 1),
        make_finance_row("a", 2030, 1),
        make_finance_row("a", 2030, 2),
    ]
    data_dir = inputs(
        smb=register,
        revexp=financials,
        empl=[make_headcount_row("invalid", 2020, None)],
    )
    expected = [
        ("revexp", "a", 2017, "before_first_period"),
        ("revexp", "a", 2022, "after_last_period"),
        ("revexp", "backwards", 2020, "no_clean_period"),
        ("empl", "invalid", 2020, "not_in_register"),
    ]
    assert_rows_equal(quality.orphan_facts(spark, data_dir), expected)


def test_unknown_year_causes(spark, inputs):
    register = [
        make_register_row("a", "2019-03-01", "2019-06-30"),
        make_register_row(
            "a", "2019-07-01", "2020-02-29", category="2", activity_code_main="01.9"
        ),
        make_register_row(
            "a", "2020-10-01", "2020-12-31", category="2", region="north"
        ),
    ]
    data_dir = inputs(
        smb=register,
        revexp=[make_finance_row("b", 2019, 1), make_finance_row("b", 2025, 1)],
    )
    expected = [
        (2019, "category", "change", 10, 2),
        (2020, "category", "gap", 5, 1),
        (2020, "region", "gap", 5, 2),
        (2020, "main_okved_class", "gap", 5, 1),
        (2021, "category", "outside", 0, 0),
        (2021, "region", "outside", 0, 0),
        (2021, "main_okved_class", "outside", 0, 0),
    ]
    assert_rows_equal(
        quality.unknown_year_causes(spark, data_dir).drop("org_sk"), expected
    )


def test_revenue_reconciliation(spark, inputs):
    financials = [
        make_finance_row("a", 2020, revenue) for revenue in ("10", "10.0", "1e1")
    ]
    financials += [make_finance_row("a", 2021, 7), make_finance_row("a", 2022, -5)]
    financials += [
        make_finance_row("b", 2020, 1),
        make_finance_row("b", 2020, 1),
        make_finance_row("b", 2020, 1, 9),
    ]
    expected = [
        (2020, "reported", 1, 10.0),
        (2020, "repeat", 2, 20.0),
        (2020, "conflict", 3, 3.0),
        (2021, "unknown_group", 1, 7.0),
        (2022, "no_profile", 1, -5.0),
    ]
    data_dir = inputs(smb=[make_register_row("a", *FULL_YEAR_2020)], revexp=financials)
    assert_rows_equal(quality.revenue_reconciliation(spark, data_dir), expected)


def test_registry_gaps(spark, inputs):
    month_ranges = [
        (1, 1),
        (2, 2),
        (4, 5),
        (5, 6),
        (8, 8),
        (10, 10),
        (11, 12),
        (12, 12),
    ]
    data_dir = inputs(
        smb=[
            make_register_row("a", f"2020-{start}-05", f"2020-{end}-20")
            for start, end in month_ranges
        ]
    )
    expected = [
        ("a", day("2020-03-01"), day("2020-08-01"), 5, 3),
        ("a", day("2020-09-01"), day("2020-10-01"), 1, 0),
    ]
    assert_rows_equal(history.registry_gaps(spark, data_dir), expected)


def test_registry_as_of(spark, inputs):
    register = [
        make_register_row("a", "2018-01-01", "2019-11-30"),
        make_register_row("a", *FULL_YEAR_2020),
        make_register_row("a", "2021-01-01", "2022-06-01", region="South"),
        make_register_row("closed", "2020-01-01", "2022-05-31"),
        make_register_row("opens", "2022-06-30", "2022-07-01"),
    ]
    financials = [
        make_finance_row("a", *values)
        for values in [(2020, 5), (2021, 6), (2021, 7), (2022, 8)]
    ]
    actual_df = history.registry_as_of(spark, inputs(smb=register, revexp=financials))
    assert_rows_equal(
        actual_df.select("tin", "region", "category_since", "finance_year", "revenue"),
        [
            ("a", "South", day("2020-01-01"), 2020, 5.0),
            ("opens", "North", day("2022-06-01"), None, None),
        ],
    )


def test_org_history_bridge(spark, inputs):
    register = [
        make_register_row("a", "2020-01-01", "2020-01-31"),
        make_register_row("a", "2020-02-01", "2020-02-29"),
        make_register_row("a", "2020-03-01", "2020-03-31", category="2"),
    ]
    org_sk = key(0, "a")
    january = "2020-01-01"
    march = "2020-03-01"
    base_sk, activity_sk, category_sk, geo_sk = (
        key(digit, org_sk + january) for digit in (1, 2, 3, 4)
    )
    expected = [
        (org_sk, day(january), day(march), base_sk, activity_sk, category_sk, geo_sk),
        (
            org_sk,
            day(march),
            day("2020-04-01"),
            base_sk,
            activity_sk,
            key(3, org_sk + march),
            geo_sk,
        ),
    ]
    assert_rows_equal(history.org_history_bridge(spark, inputs(smb=register)), expected)


def test_prevailing_year_attributes(spark, inputs):
    register = [
        make_register_row("a", "2019-01-01", "2020-02-29", region="West"),
        make_register_row(
            "a", "2020-03-01", "2020-05-31", category="2", region="South"
        ),
        make_register_row(
            "a", "2020-10-01", "2020-12-31", region="East", activity_code_main="47"
        ),
    ]
    data_dir = inputs(
        smb=register,
        revexp=[make_finance_row("b", 2020, 1)],
        empl=[make_headcount_row("b", 2021, 1)],
    )
    actual_df = history.prevailing_year_attributes(spark, data_dir)
    assert_rows_equal(actual_df, [("a", 2020, 8, 1, "East", "01")])


def test_snapshot_diff(spark, delivered):
    unchanged = make_register_row("same", *FULL_YEAR_2020)
    moved = make_register_row("moved", *FULL_YEAR_2020)
    second_snapshot = [
        unchanged,
        unchanged | {"category": "01"},
        moved | {"address_raw": "Elsewhere"},
    ]
    expected = [
        (SECOND, "moved", FIRST, "changed", 1, 1),
        (THIRD, "moved", SECOND, "gone", 0, 1),
        (THIRD, "same", SECOND, "gone", 0, 1),
        (FOURTH, "same", THIRD, "new", 1, 0),
    ]
    data_dir = delivered(
        "smb_feed", [unchanged, moved], second_snapshot, [], [unchanged]
    )
    assert_rows_equal(history.snapshot_diff(spark, data_dir), expected)


def test_registry_bitemporal_history(spark, delivered):
    row = make_register_row("a", *FULL_YEAR_2020)
    data_dir = delivered(
        "smb_feed", [row], [row | {"area": "x"}], [row | {"category": "2"}], [row]
    )
    actual_df = history.registry_bitemporal_history(spark, data_dir)
    expected = [(1, FIRST, THIRD), (2, THIRD, FOURTH), (1, FOURTH, None)]
    assert_rows_equal(actual_df.select("category", "known_from", "known_to"), expected)


def test_finance_restatements(spark, delivered):
    old = make_finance_row("a", 2020, 5, 1)
    new = make_finance_row("a", 2020, 5, 2)
    data_dir = delivered(
        "revexp_feed", [old], [old | {"revenue": "5.0"}], [old, new], [new], [old]
    )
    expected = [
        ("a", 2020, FOURTH, SECOND, 5.0, 5.0, 1.0, 2.0),
        ("a", 2020, FIFTH, FOURTH, 5.0, 5.0, 2.0, 1.0),
    ]
    assert_rows_equal(history.finance_restatements(spark, data_dir), expected)


def test_late_register_entries(spark, delivered):
    existing_row = make_register_row("known", *FULL_YEAR_2020)
    new_rows = [
        make_register_row(f"since {n}", f"2025-01-0{n}", "2099-12-31")
        for n in (1, 2, 3)
    ]
    expected = [("since 1", FIRST, FOURTH, 2, 3), ("since 2", SECOND, FOURTH, 1, 2)]
    data_dir = delivered("smb_feed", [existing_row], [existing_row], [], new_rows)
    assert_rows_equal(history.late_register_entries(spark, data_dir), expected)


def test_cohort_survival(spark, inputs):
    register = [
        make_register_row("returns", "2020-03-01", "2021-02-28"),
        make_register_row("returns", "2022-03-01", "2022-03-31", category="2"),
        make_register_row("stays", "2020-04-01", "2099-12-31"),
    ]
    expected = [(2020, 1, 1, 2, 1, 0.5), (2020, 1, 2, 1, 1, 1.0)]
    assert_rows_equal(analytics.cohort_survival(spark, inputs(smb=register)), expected)


def test_successor_chains(spark, inputs):
    month_ranges = {
        "10": (2, 3),
        "9": (1, 3),
        "b": (4, 5),
        "c": (4, 9),
        "d": (6, 6),
        "late": (8, 8),
    }
    register = [
        make_register_row(tin, f"2020-{start}-10", f"2020-{end}-20", org_name="Mill")
        for tin, (start, end) in month_ranges.items()
    ]
    expected = [
        ("10", None, "10", 0, day("2020-02-01")),
        ("9", None, "9", 0, day("2020-01-01")),
        ("b", "10", "10", 1, day("2020-02-01")),
        ("c", "10", "10", 1, day("2020-02-01")),
        ("d", "b", "10", 2, day("2020-02-01")),
        ("late", None, "late", 0, day("2020-08-01")),
    ]
    assert_rows_equal(matching.successor_chains(spark, inputs(smb=register)), expected)


def test_delivery_verdicts(spark, inputs):
    received_dates = {1: "2025-02-01", 2: "2025-02-01", 0: "2025-02-02"}
    delivery_log = [
        make_delivery_row(delivery_id, "2025-01-01", date)
        for delivery_id, date in received_dates.items()
    ]
    delivery_years = [(1, 2020), (1, 2020), (0, 2020), (0, "x"), (7, 2020)]
    feed = [
        make_finance_row("a", year, 1, delivery_id=delivery_id)
        for delivery_id, year in delivery_years
    ]
    actual_df = quality.delivery_verdicts(
        spark, inputs(deliveries=delivery_log, revexp_feed=feed)
    )
    expected = [
        (1, "revexp", 2, 0, "replaced"),
        (2, "revexp", 0, 0, "current"),
        (0, "revexp", 2, 1, "refused"),
        (1, "smb", 0, 0, "replaced"),
        (2, "smb", 0, 0, "replaced"),
        (0, "smb", 0, 0, "current"),
    ]
    assert_rows_equal(
        actual_df.filter("source_name != 'empl'").drop("input_data_date"), expected
    )


def test_supports_period_ending_on_max_date(spark, inputs):
    data_dir = inputs(
        smb=[make_register_row("a", "2020-06-01", "9999-12-31")],
        revexp=[make_finance_row("a", 2021, 5)],
    )
    periods_df = plans.dim_org_cat(spark, data_dir)
    assert_rows_equal(periods_df.selectExpr("string(end_dt)"), [("+10000-01-01",)])
    expected = [(key(0, "a"), 2021, 1, "North", "01", 5.0, 0.0, None)]
    assert_rows_equal(plans.org_year_profile(spark, data_dir), expected)
