"""Tests for atomic table updates and scratch storage in the shared directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, raise_error

from firmledger import analytics, matching
from firmledger.errors import NotBuiltError
from firmledger.filesystem import Journal
from firmledger.plans.warehouse import TableSpec, Warehouse
from firmledger.runtime import Scratch, create_local_df, materialize, get_shared_dir
from firmledger.sources import tables
from tests.support import assert_rows_equal


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(spark, records, "key int, part string")


def test_table_changes_only_when_draft_is_published(warehouse, rows):
    table = warehouse.table("layer", "table")
    draft = table.write(rows((1, "a")))
    with pytest.raises(NotBuiltError):
        table.read()
    table.publish(draft)
    with pytest.raises(SparkRuntimeException):
        table.replace(
            rows((2, "b")).repartition(2).filter(raise_error("lost").isNull())
        )
    assert_rows_equal(table.read(), [(1, "a")])
    table.replace(rows())
    assert_rows_equal(table.read(), [])


def test_overwrites_only_specified_partitions_even_with_no_new_rows(warehouse, rows):
    table = warehouse.table("layer", "table", partition_by="part")
    table.replace(rows((1, "a"), (2, "ab"), (3, "b")), partitions=["a", "ab", "b"])
    table.replace(rows((4, "a")), partitions=["a", "b"])
    with pytest.raises(ValueError):
        table.replace(rows((5, "ab")), partitions=["a"])
    assert_rows_equal(table.read(), [(4, "a"), (2, "ab")])


def test_merges_are_idempotent_and_compacted(warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "_MAX_PENDING_MERGES", 2)
    table, expected = warehouse.table("layer", "table"), {}
    for changes in [
        {1: "a", 2: "a"},
        {1: "b", 3: "b"},
        {2: None},
        {2: None},
        {2: "c", 3: None},
    ]:
        table.merge(
            rows(*changes.items()).withColumn("is_delete", isnull("part")), ["key"]
        )
        expected = {key: part for key, part in (expected | changes).items() if part}
        assert_rows_equal(table.read(), expected.items())
        assert len(table.used_folders()) <= 3
    with pytest.raises(ValueError):
        table.merge(rows((1, "a")), ["part"])


def test_small_merges_do_not_rewrite_large_partition(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "_MAX_PENDING_MERGES", 2)
    table = warehouse.table("layer", "table", partition_by="part")
    table.merge(
        spark.range(50_000).selectExpr("int(id) AS key", "'large' AS part"), ["key"]
    )
    base_files = set(table.read().inputFiles())
    for key in range(6):
        changes_df = rows((key, "large"), (-1 - key, "small"))
        table.merge(changes_df.withColumn("is_delete", col("key") >= 0), ["key"])
        for partition in "large", "small":
            assert (
                len(
                    {Path(file).parent for file in table.read([partition]).inputFiles()}
                )
                <= 3
            )
    assert base_files < set(table.read(["large"]).inputFiles())
    assert table.read(["large"]).agg(F.min("key"), count("*")).first() == (6, 49_994)
    assert_rows_equal(table.read(["small"]), [(-1 - key, "small") for key in range(6)])


def test_direct_parquet_read_cannot_mix_table_versions(spark, warehouse, rows):
    for key in range(2):
        warehouse.table("layer", "table").replace(rows((key, "a")))
    with pytest.raises(AnalysisException):
        spark.read.parquet(warehouse.path("layer", "table"))


@pytest.mark.parametrize("broken", [[(2, "b"), (2, "c")], [(None, "b")]])
def test_key_violation_leaves_published_rows_unchanged(warehouse, rows, broken):
    spec = TableSpec("dm", "table", ("key",))
    warehouse.publish(spec, rows((1, "a")))
    result = warehouse.publish(spec, rows(*broken))
    assert not result.check.passed
    assert_rows_equal(result.rows, broken)
    assert_rows_equal(warehouse.table_of(spec).read(), [(1, "a")])


def test_run_cleans_up_only_its_own_writes(warehouse, rows):
    warehouse.table("layer", "table").replace(rows((0, "earlier run")))
    table = warehouse.table("layer", "table")
    previous_run_folders = table.written_folders()
    for key in range(4):
        table.replace(rows((key, "this run")))
    assert previous_run_folders < table.written_folders()
    assert len(table.written_folders()) == 3
    assert (
        set(warehouse.unused_folders())
        == table.written_folders() - table.used_folders()
    )


def test_shared_files_stay_referenced_and_relocate_with_warehouse(
    spark, tmp_path, rows
):
    warehouse = Warehouse(spark, tmp_path / "odd [name] {1} *%20")
    history_table = warehouse.table("layer", "history", partition_by="part")
    draft = history_table.write(rows((1, "a")))
    history_table.publish(draft, ["a"])
    warehouse.table("other", "current").publish(draft)
    history_table.replace(rows((2, "a")), ["a"])
    assert warehouse.unused_folders() == []
    warehouse_copy = Warehouse(
        spark, shutil.copytree(warehouse.root, tmp_path / "copy").as_uri()
    )
    warehouse_copy.register_views()
    assert_rows_equal(
        spark.sql("TABLE other_current UNION TABLE layer_history"), [(1, "a"), (2, "a")]
    )
    assert all("/copy/" in file for file in spark.table("other_current").inputFiles())
    assert warehouse_copy.unused_folders() == []


def test_materialize_writes_to_shared_dir(spark, rows):
    (file,) = materialize(rows((1, "a"))).inputFiles()
    assert Path(get_shared_dir(spark)).name in Path(file).parts


def test_scratch_keeps_only_last_iteration(spark, rows):
    scratch = Scratch(spark)
    counter_df = rows((0, "a"))
    for _ in range(3):
        counter_df = scratch.advance(counter_df.withColumn("key", counter_df.key + 1))
    assert_rows_equal(counter_df, [(3, "a")])
    last_iteration_dir = Path(urlparse(counter_df.inputFiles()[0]).path).parent
    assert list(last_iteration_dir.parent.iterdir()) == [last_iteration_dir]


@pytest.mark.parametrize(
    "job, left",
    [
        (analytics.audit_sample, 1),
        (analytics.revenue_concentration, 1),
        (analytics.same_organization_growth, 1),
        (matching.similar_org_names, 1),
        (matching.org_identity_clusters, 2),
        (matching.successor_chains, 2),
    ],
)
def test_job_keeps_only_result_and_last_graph_iteration(spark, awkward_dir, job, left):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    markers_before = set(shared_dir.rglob("_SUCCESS"))
    job(spark, awkward_dir).collect()
    assert len(set(shared_dir.rglob("_SUCCESS")) - markers_before) == left


def test_existing_and_new_readers_find_latest_journal_entry(spark, tmp_path):
    writer = Journal(spark, tmp_path)
    reader = Journal(spark, tmp_path)
    assert reader.latest() == {}
    for number in range(20):
        writer.record({"number": number})
        assert (
            reader.latest() == Journal(spark, tmp_path).latest() == {"number": number}
        )
    min(tmp_path.glob("0*.json")).unlink()
    assert Journal(spark, tmp_path).latest() == {"number": 19}


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///scratch"}
    assert (
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf=conf))
        == "hdfs:///scratch"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
