"""Query plan properties that determine whether the jobs scale on a cluster."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, length

from firmledger.functions.hashing import uuid_to_bytes, bytes_to_uuid
from firmledger.functions.keys import org_key
from firmledger.matching import resolution
from firmledger.models import activity_names
from firmledger.operators.combine import aggregate_for_skewed_join
from firmledger.operators.constraints import check_key
from firmledger.plans import dimensions
from firmledger.plans.facts import FINANCE_FACT, build_fact
from firmledger.plans.periods import build_valid_periods
from firmledger.plans.profile import SOURCE_ATTRIBUTES, read_profile
from firmledger.quality.integrity import check_integrity
from firmledger.runtime import Scratch
from firmledger.sources.deliveries import (
    read_delivery_log,
    read_snapshots,
    get_latest_deliveries,
)
from firmledger.sources.extracts import read_raw, read_valid
from firmledger.sources.file_lines import (
    validate_lines,
    get_valid_line_rows,
    read_lines,
)
from firmledger.sources.folders import read_csv_folder, write_csv_folder
from firmledger.sources.schemas import FINANCE, REGISTER
from firmledger.sources.validation import cast_and_validate_rows
from tests.awkward import PLACEHOLDER_TIN
from tests.builders import make_register_row, make_finance_row
from tests.support import assert_rows_equal

# The JVM does not JIT-compile methods larger than this many bytes, so they run many times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    """Capture a DataFrame's query plan as text. After an action, this is the executed plan."""

    def get_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def count_shuffled_rows(df) -> list[int]:
    """Execute a linear (unbranched) plan and return the number of rows written by each shuffle."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    counts = []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        node = node.children().head()
    return counts


def test_hot_key_is_aggregated_before_shuffle(spark, inputs, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    row_ids = range(20_000)
    data_dir = inputs(
        smb=[
            make_register_row(
                PLACEHOLDER_TIN, f"2020-{1 + n % 12}-1", "2021-1-1", region=str(n)
            )
            for n in row_ids
        ],
        revexp=[make_finance_row(PLACEHOLDER_TIN, 2020, n) for n in row_ids],
    )
    periods_df = build_valid_periods(
        read_valid(spark, data_dir, REGISTER), SOURCE_ATTRIBUTES
    )
    assert count_shuffled_rows(periods_df) == [12, 12]
    assert count_shuffled_rows(
        build_fact(read_valid(spark, data_dir, FINANCE), FINANCE_FACT)
    ) == [1]


def test_four_histories_use_one_scan_two_shuffles_and_no_join(
    spark, sample_dir, explain
):
    plan = explain(
        dimensions.build_marked_timeline(read_valid(spark, sample_dir, REGISTER))
    )
    assert [plan.count(operator) for operator in ("FileScan", "Exchange", "Join")] == [
        1,
        2,
        0,
    ]


def test_profile_uses_single_equi_join(spark, sample_dir, many_tasks, explain):
    plan = explain(read_profile(spark, sample_dir))
    assert re.findall(r"\w+Join|CartesianProduct", plan) == ["SortMergeJoin"]


def test_delivery_filter_is_pushed_down_to_scan(spark, sample_dir, explain):
    latest_deliveries = get_latest_deliveries(read_delivery_log(spark, sample_dir))[-2:]
    plan = explain(
        read_snapshots(spark, sample_dir, FINANCE, latest_deliveries), "formatted"
    )
    assert re.search(r"PushedFilters: .*In\(delivery_id", plan)


def test_codegen_for_wide_rows_stays_within_jit_limit(
    spark, sample_dir, tmp_path, settings, explain
):
    settings({"spark.sql.adaptive.enabled": "false"})
    staged_df = get_valid_line_rows(
        validate_lines(read_lines(spark, sample_dir), [REGISTER]), REGISTER
    )
    raw_df = read_raw(spark, sample_dir, REGISTER)
    folder = str(tmp_path / "smb")
    write_csv_folder(raw_df, folder)
    csv_df = read_csv_folder(spark, folder, REGISTER)
    timeline_df = dimensions.build_marked_timeline(
        read_valid(spark, sample_dir, REGISTER)
    )
    for df in (
        staged_df,
        csv_df,
        cast_and_validate_rows(raw_df, REGISTER),
        timeline_df,
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_raw_text_is_never_sorted_and_is_shuffled_at_most_once(
    spark, sample_dir, tmp_path, many_tasks, explain, monkeypatch
):
    folder = str(tmp_path / "smb")
    plans = []
    original_keep = Scratch.keep

    def spy_keep(scratch, df):
        plans.append(explain(df))
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    write_csv_folder(read_raw(spark, sample_dir, REGISTER), folder)
    df = read_csv_folder(spark, folder, REGISTER)
    (text_plan,) = [plan for plan in plans if "value#" in plan]
    assert not re.search("Exchange|Sort|Window", text_plan)
    df.collect()
    final_plan = explain(df).partition("== Initial Plan ==")[0]
    assert "Sort" not in final_plan and re.search(
        r"ReusedExchange \[[^\]]*value#", final_plan
    )


def test_join_to_aggregates_allows_skew_optimization(
    spark, settings, many_tasks, explain
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        }
    )
    df = spark.range(0, 90_000, 1, 8).withColumn("key", expr("if(id % 4 = 0, id, 0)"))
    joined_df = df.join(
        aggregate_for_skewed_join(df, ["key"], F.max("id").alias("highest")), "key"
    )
    count_df = joined_df.agg(count_if(col("id") == col("highest")))
    assert count_df.collect() == [(22_500,)]
    assert "skew=true" in explain(count_df)


def test_frequent_word_rules_use_broadcast_join(
    spark, inputs, many_tasks, explain, monkeypatch
):
    word_by_code = {"10": "bakery", "41": "builders", "49": "haulage"}
    register_rows = [
        make_register_row(
            f"{code}{n}",
            "2020-1-1",
            "2021-1-1",
            org_name=f"LLC {word}",
            activity_code_main=code,
        )
        for code, word in word_by_code.items()
        for n in range(20)
    ]
    monkeypatch.setattr(activity_names, "_FREQUENT_WORDS", 2)
    predictions_df = activity_names.activity_class_from_name(
        spark, inputs(smb=register_rows)
    )
    assert re.search(r"BroadcastHashJoin \[word", explain(predictions_df))
    expected = [(code, code) for code in word_by_code] * 20
    assert_rows_equal(
        predictions_df.select("main_okved_class", "predicted_class"), expected
    )


def test_match_keys_are_built_only_for_candidate_records(spark, inputs, monkeypatch):
    keyed_nodes = set()
    original_keyed = resolution._keyed

    def spy_keyed(*args, **kwargs):
        keys_df = original_keyed(*args, **kwargs)
        keyed_nodes.update(row.node for row in keys_df.collect())
        return keys_df

    monkeypatch.setattr(resolution, "_keyed", spy_keyed)
    register_rows = [
        make_register_row(f"77000000{n:02}", "2020-1-1", "2021-1-1") for n in range(50)
    ]
    mistyped_row = register_rows[7] | {"tin": "770000007"}
    resolved_df = resolution.org_entity_resolution(
        spark, inputs(smb=[*register_rows, mistyped_row])
    )
    expected = [
        *((row["tin"], row["tin"]) for row in register_rows),
        ("770000007", "7700000007"),
    ]
    assert_rows_equal(resolved_df.select("tin", "master_tin"), expected)
    assert len(keyed_nodes) == 2


def test_checking_valid_key_shuffles_only_hashes(spark, explain, monkeypatch):
    df = spark.range(100).selectExpr("string(id) AS tin")
    plans, original_first = [], type(df).first

    def spy_first(totals_df):
        plans.append(explain(totals_df))
        return original_first(totals_df)

    monkeypatch.setattr(type(df), "first", spy_first)
    assert check_key(df, ["tin"]) == (100, 0, 0)
    (plan,) = plans
    (shuffle_key,) = re.findall(r"hashpartitioning\(([\w#]+), \d+\)", plan)
    assert re.search(rf"xxhash64\(cast\(id#.* AS {shuffle_key}", plan)


def test_stored_keys_are_much_smaller_than_their_text(spark, warehouse, tmp_path):
    keys_df = (
        spark.range(0, 20_000, 1, 1).selectExpr("string(id) AS tin").select(org_key())
    )
    warehouse.table("dds", "keys").replace(keys_df)
    (parquet_file,) = tmp_path.rglob("*.parquet")
    assert (
        pq.read_metadata(parquet_file).row_group(0).column(0).total_compressed_size
        < 24 * 20_000
    )


def test_location_is_shuffled_as_surrogate_key_and_region(spark, sample_dir, explain):
    plan = explain(
        dimensions.build_marked_timeline(read_valid(spark, sample_dir, REGISTER))
    )
    aggregated_columns = set(re.findall(r"partial_min\((\w+)", plan))
    assert {
        "geo_sk",
        "region",
    } <= aggregated_columns and "settlement" not in aggregated_columns


def test_uuid_key_round_trips_through_sixteen_bytes(spark):
    keys_df = (
        spark.range(300).selectExpr("string(nullif(id, 0)) AS tin").select(org_key())
    )
    packed_df = keys_df.select(uuid_to_bytes("org_sk").alias("packed"))
    assert_rows_equal(packed_df.select(length("packed")).distinct(), [(16,), (None,)])
    assert_rows_equal(packed_df.select(bytes_to_uuid("packed")), keys_df)


def test_foreign_key_and_coverage_checks_use_one_shuffle_each_and_no_join(
    spark, inputs, warehouse, explain
):
    register_df = read_valid(
        spark, inputs(smb=[make_register_row("1", "2020-1-1", "2021-1-1")]), REGISTER
    )
    history = dimensions.CATEGORY_HISTORY
    warehouse.publish(dimensions.ORGANIZATIONS, dimensions.organizations([register_df]))
    warehouse.publish(history.spec, dimensions.build_history(register_df, history))
    plan = explain(check_integrity(warehouse))
    assert re.findall(r"hashpartitioning\((\w+)", plan) == [
        "table_name",
        "high",
        "high",
    ]
    assert "Join" not in plan
