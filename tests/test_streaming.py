"""Streaming jobs must match the batch result regardless of micro-batch boundaries or restarts."""

import os
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import input_file_name
from pyspark.sql.streaming import StreamingQuery

from firmledger import streaming
from firmledger.definitions import load_sql
from firmledger.sources.tables import Table
from firmledger.streaming.jobs import TriggerConfig
from tests.awkward import generate_edge_case_inputs
from tests.builders import (
    make_delivery_row,
    make_register_row,
    make_finance_row,
    make_headcount_row,
    write_inputs,
)
from tests.support import assert_matches_sql, assert_rows_equal

# For each job, a failure is injected after this table is published, forcing a batch replay.
FAILURE_POINTS = {
    "stream_category_history": "starts",
    "stream_delivery_ingest": "history",
    "stream_finance_fact": "fact",
    "stream_finance_headcount_join": "joined",
    "stream_load_monitor": "deliveries",
    "stream_registry_dedup": "entries",
    "stream_yearly_metrics": "profile",
}
UNKEYED_JOBS = {"stream_delivery_ingest", "stream_load_monitor"}


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("name", FAILURE_POINTS)
def test_batch_replay_does_not_lose_or_duplicate_rows(
    spark, tmp_path, warehouse, stopped_at, name
):
    tables = generate_edge_case_inputs(seed=3)
    data_dir = write_inputs(tmp_path / "data", {"deliveries": tables.pop("deliveries")})
    run_job = partial(getattr(streaming, name), spark, data_dir, warehouse.root)

    def write_batch(index: int) -> None:
        write_inputs(
            data_dir, {table: rows[index::4] for table, rows in tables.items()}
        )

    write_batch(0)
    run_job(TriggerConfig(buckets=3))
    write_batch(1)
    with stopped_at(FAILURE_POINTS[name], after=True):
        run_job()
    write_batch(2)
    write_batch(3)
    assert_matches_sql(
        run_job(TriggerConfig(files_per_batch=1)), load_sql(name), data_dir
    )


def assert_partitioned_by_day(warehouse, result_df):
    stored_df = warehouse.tables()["streams/delivery_ingest/history"].read()
    assert_rows_equal(stored_df, result_df)
    for day, file in stored_df.select("input_data_date", input_file_name()).collect():
        assert f"/input_data_date={day}/" in file


def test_redelivery_overwrites_daily_partition(spark, tmp_path, warehouse):
    def ingest(delivery_id: int, day: int, *tins: str | None):
        log_rows = [make_delivery_row(delivery_id, f"2025-01-0{day}", "2025-02-01")]
        feed_rows = [
            make_register_row(tin, "2020-01-01", "2020-12-31", delivery_id=delivery_id)
            for tin in tins
        ]
        data_dir = write_inputs(
            tmp_path / "data", {"deliveries": log_rows, "smb_feed": feed_rows}
        )
        history_df = streaming.stream_delivery_ingest(spark, data_dir, warehouse.root)
        assert_partitioned_by_day(warehouse, history_df)
        return history_df.selectExpr("tin", "day(input_data_date)")

    assert_rows_equal(ingest(1, 1, "a", "a", None), [("a", 1), ("a", 1)])
    assert_rows_equal(ingest(2, 2, "b"), [("a", 1), ("a", 1), ("b", 2)])
    assert_rows_equal(ingest(3, 1, "c"), [("c", 1), ("b", 2)])
    assert_rows_equal(ingest(4, 2), [("c", 1)])
    quarantine_df = warehouse.tables()["streams/delivery_ingest/quarantine"].read()
    assert_rows_equal(
        quarantine_df.select("delivery_id", "faults"), [(1, [("tin", "missing", None)])]
    )


def test_rows_arriving_before_their_log_entry_are_not_lost(spark, warehouse, inputs):
    data_dir = inputs(
        smb_feed=[make_register_row("early", "2020-01-01", "2020-12-31", delivery_id=1)]
    )
    assert_rows_equal(
        streaming.stream_delivery_ingest(spark, data_dir, warehouse.root), []
    )
    write_inputs(
        data_dir, {"deliveries": [make_delivery_row(1, "2025-01-05", "2025-02-01")]}
    )
    history_df = streaming.stream_delivery_ingest(spark, data_dir, warehouse.root)
    assert_rows_equal(
        history_df.selectExpr("tin", "day(input_data_date)"), [("early", 5)]
    )
    assert_partitioned_by_day(warehouse, history_df)
    assert warehouse.tables()["streams/delivery_ingest/waiting"].read().isEmpty()


@pytest.mark.parametrize("table", ["history", "waiting", "quarantine"])
def test_handles_delivery_log_change_mid_batch(
    spark, warehouse, inputs, stopped_at, table
):
    delivery_tins = [(1, "replaced"), (1, None), (2, "standing"), (2, None), (9, None)]
    feed_rows = [
        make_register_row(tin, "2020-01-01", "2020-12-31", delivery_id=delivery_id)
        for delivery_id, tin in delivery_tins
    ]
    data_dir = inputs(
        smb_feed=feed_rows,
        deliveries=[make_delivery_row(1, "2025-01-05", "2025-02-01")],
    )
    with stopped_at(table):
        streaming.stream_delivery_ingest(spark, data_dir, warehouse.root)
    write_inputs(
        data_dir, {"deliveries": [make_delivery_row(2, "2025-01-05", "2025-02-02")]}
    )
    history_df = streaming.stream_delivery_ingest(spark, data_dir, warehouse.root)
    assert_rows_equal(history_df.select("tin"), [("standing",)])
    quarantine_df = warehouse.tables()["streams/delivery_ingest/quarantine"].read()
    assert_rows_equal(quarantine_df.select("delivery_id"), [(1,), (2,), (9,)])


@pytest.mark.parametrize("name", sorted(FAILURE_POINTS.keys() - UNKEYED_JOBS))
def test_single_org_update_accesses_one_bucket(
    spark, warehouse, inputs, monkeypatch, name
):
    def make_inputs(*tins: str) -> dict:
        register_rows = [
            make_register_row(tin, "2020-01-01", "2020-11-30", delivery_id=1)
            for tin in tins
        ]
        finance_rows = [make_finance_row(tin, 2020, 1) for tin in tins]
        return {"smb": register_rows, "smb_feed": register_rows, "revexp": finance_rows}

    def list_bucket_dirs() -> set[Path]:
        folders = Path(warehouse.root).rglob("bucket=*")
        return {path for path in folders if "totals" not in path.parts}

    def spy_read(table, base_dir, folders, schema):
        read_dirs.update(Path(base_dir, folder) for folder in folders)
        return original_read(table, base_dir, folders, schema)

    data_dir = inputs(**make_inputs(*map(str, range(200))))
    read_dirs = set()
    original_read = Table._read
    getattr(streaming, name)(spark, data_dir, warehouse.root, TriggerConfig(buckets=8))
    dirs_before = list_bucket_dirs()
    monkeypatch.setattr(Table, "_read", spy_read)
    # The job reads the whole table for its result, so interrupt it as soon as the stream ends.
    monkeypatch.setattr(StreamingQuery, "stop", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        getattr(streaming, name)(
            spark, write_inputs(data_dir, make_inputs("new")), warehouse.root
        )
    assert len({path.name for path in dirs_before}) == 8
    assert (
        len(
            {
                path.name
                for path in list_bucket_dirs() - dirs_before
                | read_dirs & list_bucket_dirs()
            }
        )
        == 1
    )


def test_folder_count_stays_bounded_over_many_batches(spark, tmp_path, warehouse):
    for delivery_id in range(50):
        tins = ["repeated", str(delivery_id)]
        feed_rows = [
            make_register_row(tin, "2020-01-01", "2020-12-31", delivery_id=delivery_id)
            for tin in tins
        ]
        data_dir = write_inputs(tmp_path / "data", {"smb_feed": feed_rows})
    trigger_config = TriggerConfig(files_per_batch=1, buckets=1)
    entries_df = streaming.stream_registry_dedup(
        spark, data_dir, warehouse.root, trigger_config
    )
    assert_rows_equal(
        entries_df.select("tin"),
        [("repeated",), *((str(delivery_id),) for delivery_id in range(50))],
    )
    assert len({Path(file).parent for file in entries_df.inputFiles()}) <= 11
    assert (
        len(warehouse.tables()["streams/registry_dedup/entries"].written_folders())
        <= 22
    )


def test_state_store_uses_rocksdb_regardless_of_session_config(
    spark, warehouse, inputs
):
    streaming.stream_finance_fact(
        spark, inputs(revexp=[make_finance_row("a", 2020, 1)]), warehouse.root
    )
    assert any(Path(warehouse.root).rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_late_file_is_read_regardless_of_modification_time(spark, warehouse, inputs):
    data_dir = inputs(revexp=[make_finance_row("a", 2020, 1)])
    streaming.stream_finance_fact(spark, data_dir, warehouse.root)
    write_inputs(data_dir, {"revexp": [make_finance_row("a", 2021, 1)]})
    os.utime(max(Path(data_dir, "revexp.parquet").iterdir()), (1, 1))
    fact_df = streaming.stream_finance_fact(spark, data_dir, warehouse.root)
    assert_rows_equal(fact_df.select("year"), [(2020,), (2021,)])


def test_late_rows_merge_and_retract_published_periods(spark, tmp_path, warehouse):
    def ingest(*month_ranges: tuple[int, int]):
        rows = [
            make_register_row("a", f"2020-{start}-1", f"2020-{end}-28")
            for start, end in month_ranges
        ]
        data_dir = write_inputs(tmp_path / "data", {"smb": rows})
        history_df = streaming.stream_category_history(spark, data_dir, warehouse.root)
        return history_df.selectExpr("month(start_dt)", "month(end_dt - 1)")

    assert_rows_equal(ingest((1, 2), (6, 8)), [(1, 2), (6, 8)])
    assert_rows_equal(ingest((3, 5), (1, 2)), [(1, 8)])
    assert_rows_equal(ingest((3, 3)), [(1, 2), (6, 8)])
    assert_rows_equal(ingest((5, 5), (1, 1), (8, 9)), [])


def test_late_conflict_permanently_retracts_its_side_of_join(
    spark, tmp_path, warehouse
):
    def ingest(**tables: list[dict]):
        data_dir = write_inputs(tmp_path / "data", tables)
        joined_df = streaming.stream_finance_headcount_join(
            spark, data_dir, warehouse.root
        )
        return joined_df.select("sides", "revenue_per_employee")

    original_row = make_finance_row("a", 2020, 10)
    assert_rows_equal(
        ingest(revexp=[original_row], empl=[make_headcount_row("a", 2020, 4)]),
        [("both", 2.5)],
    )
    assert_rows_equal(
        ingest(revexp=[make_finance_row("a", 2020, 11)]), [("headcount", None)]
    )
    assert_rows_equal(
        ingest(revexp=[original_row], empl=[make_headcount_row("a", 2020, None)]), []
    )


def test_mart_tracks_year_range_and_drops_empty_groups(spark, tmp_path, warehouse):
    def ingest(**tables: list[dict]):
        data_dir = write_inputs(tmp_path / "data", tables)
        mart_df = streaming.stream_yearly_metrics(spark, data_dir, warehouse.root)
        return mart_df.select("year", "region", "revenue_sum")

    register_rows = [
        make_register_row(tin, "2020-01-01", "2099-12-31", region=tin) for tin in "ab"
    ]
    expected_2020 = [(2020, "a", 5.0), (2020, "b", None)]
    assert_rows_equal(
        ingest(
            revexp=[make_finance_row("a", 2020, 5), make_finance_row("other", 2021, 1)]
        ),
        [],
    )
    assert_rows_equal(
        ingest(smb=register_rows),
        [*expected_2020, (2021, "a", None), (2021, "b", None)],
    )
    assert_rows_equal(
        ingest(revexp=[make_finance_row("other", 2021, 2)]), expected_2020
    )
    assert_rows_equal(
        ingest(smb=[make_register_row("a", "2050-01-01", "2050-01-31")]),
        expected_2020[1:],
    )
