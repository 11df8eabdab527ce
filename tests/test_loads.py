"""Tests for typed table loads, daily snapshots and delivery quality checks."""

from pathlib import Path

import pytest

from firmledger import plans, quality
from firmledger.errors import InvalidRowsError
from tests.builders import day, make_delivery_row, make_finance_row, make_headcount_row
from tests.support import assert_rows_equal


def read_headcount_snapshots(warehouse):
    return (
        warehouse.table("snps", "empl").read().selectExpr("tin", "day(input_data_date)")
    )


@pytest.mark.parametrize(
    "run_date", ["2025-7-10", "20250710", "2025-02-30", "2025-07-10 "]
)
def test_rejects_invalid_run_date(spark, empty_dir, run_date):
    with pytest.raises(ValueError):
        plans.ods_empl(spark, empty_dir, run_date=run_date)


def test_strict_load_writes_nothing_on_invalid_rows(spark, warehouse, inputs):
    data_dir = inputs(
        empl=[make_headcount_row("1", 2020, 5)],
        revexp=[make_finance_row("1", 2020, "1,5")],
    )
    with pytest.raises(InvalidRowsError, match="revexp.revenue"):
        plans.yearly_smb_metrics(spark, data_dir, warehouse.root, strict=True)
    assert not Path(warehouse.root).exists()
    with pytest.raises(InvalidRowsError):
        quality.load_gate_report(spark, data_dir, strict=True)


def test_quarantines_invalid_rows_with_validation_errors(spark, warehouse, inputs):
    data_dir = inputs(
        empl=[
            make_headcount_row("1", " 2020", None),
            make_headcount_row(None, 2020, "2.5"),
        ]
    )
    typed_df = plans.ods_empl(spark, data_dir, warehouse.root, "2025-01-01")
    assert_rows_equal(typed_df, [("1", 2020, None, day("2025-01-01"))])
    errors = [("tin", "missing", None), ("employees_count", "malformed", "2.5")]
    quarantined_df = warehouse.table("quarantine", "empl").read().drop("load_ts")
    assert_rows_equal(
        quarantined_df, [(None, "2020", "2.5", errors, day("2025-01-01"))]
    )
    assert warehouse.table("ods", "empl").read().first().load_ts is not None
    assert_rows_equal(warehouse.table("snps", "empl").read().select("tin"), [("1",)])


def test_extract_without_valid_rows_empties_typed_table(spark, warehouse, inputs):
    for year in (2020, "last"):
        plans.ods_empl(
            spark, inputs(empl=[make_headcount_row("1", year, 5)]), warehouse.root
        )
    assert_rows_equal(warehouse.table("ods", "empl").read(), [])
    assert_rows_equal(
        warehouse.table("quarantine", "empl").read().select("year"), [("last",)]
    )


def test_load_overwrites_typed_table_and_only_run_date_partition(
    spark, warehouse, inputs, stopped_at
):
    def run_load(run_day: int, *tins: str) -> None:
        data_dir = inputs(empl=[make_headcount_row(tin, 2020, 1) for tin in tins])
        plans.ods_empl(spark, data_dir, warehouse.root, f"2025-01-0{run_day}")

    run_load(1, "a")
    run_load(2, "b")
    run_load(3, "c")
    run_load(3)
    run_load(2, "d", "d")
    with stopped_at("snps/empl"):
        run_load(1, "e")
    assert_rows_equal(
        read_headcount_snapshots(warehouse), [("a", 1), ("d", 2), ("d", 2)]
    )
    assert_rows_equal(
        warehouse.table("ods", "empl").read().select("tin"), [("d",), ("d",)]
    )


def test_applies_deliveries_incrementally(spark, warehouse, inputs, stopped_at):
    def apply_delivery(
        delivery_id: int, snapshot_day: int, received_day: int, **headcounts: object
    ) -> None:
        delivery_log = [
            make_delivery_row(
                delivery_id, f"2025-01-0{snapshot_day}", f"2025-02-0{received_day}"
            )
        ]
        feed = [
            make_headcount_row(tin, 2020, count, delivery_id=delivery_id)
            for tin, count in headcounts.items()
        ]
        plans.snapshot_history_empl(
            spark, inputs(deliveries=delivery_log, empl_feed=feed), warehouse.root
        )

    apply_delivery(1, snapshot_day=1, received_day=2, first=1)
    initial_rows = warehouse.table("snps", "empl").read().collect()
    apply_delivery(1, snapshot_day=1, received_day=2, first=1)
    apply_delivery(2, snapshot_day=1, received_day=3, sound=1, faulty="many")
    apply_delivery(3, snapshot_day=1, received_day=1, outdated=1)
    with stopped_at("snps/empl"):
        apply_delivery(4, snapshot_day=1, received_day=4, corrected=1)
    assert_rows_equal(warehouse.table("snps", "empl").read(), initial_rows)

    apply_delivery(4, snapshot_day=1, received_day=4, corrected=1)
    apply_delivery(5, snapshot_day=2, received_day=5, withdrawn=1)
    apply_delivery(6, snapshot_day=2, received_day=5)
    assert_rows_equal(read_headcount_snapshots(warehouse), [("corrected", 1)])


def test_flags_null_rate_spike_as_drift(spark, inputs):
    nulls_by_day = {1: 10, 2: 14, 3: 150}
    delivery_log = [
        make_delivery_row(day_num, f"2025-01-0{day_num}", "2025-02-01")
        for day_num in nulls_by_day
    ]
    feed = [
        make_headcount_row(
            str(i), 2020, None if i < null_count else 1, delivery_id=day_num
        )
        for day_num, null_count in nulls_by_day.items()
        for i in range(200)
    ]
    drifted_df = quality.delivery_drift(
        spark, inputs(deliveries=delivery_log, empl_feed=feed)
    ).filter("drifted")
    assert_rows_equal(
        drifted_df,
        [("empl", day("2025-01-03"), "employees_count", 200, 0.75, 0.07, True)],
    )
