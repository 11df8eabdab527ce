"""Tests for Hilbert curve sharding."""

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from firmledger.llm.queries import document_shards
from firmledger.llm.sharding import (
    assign_shards,
    hilbert_index,
    quantile_levels,
    write_shards,
)
from firmledger.runtime import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, with_colliding_columns, write_tables
from tests.support import assert_rows_equal


def create_points_df(spark, rows):
    return with_colliding_columns(
        create_local_df(spark, rows, "id long, x double, y string")
    )


def assert_contiguous_shards(rows):
    """Assert that slots are contiguous per shard and (shard, slot) order follows the curve index."""
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in sorted_rows)
    assert [row.slot for row in sorted_rows] == [
        slot for n in counts.values() for slot in range(n)
    ]
    assert all(
        previous.curve_index <= current.curve_index
        for previous, current in pairwise(sorted_rows)
    )


@pytest.mark.parametrize("size, bits", [(1, 4), (2, 4), (3, 3), (4, 3), (5, 2)])
def test_hilbert_index_is_bijective_and_preserves_locality(spark, size, bits):
    columns = list("abcde"[:size])
    cells = product(range(1 << bits), repeat=size)
    grid_df = create_local_df(
        spark, cells, ", ".join(f"{name} int" for name in columns)
    )
    sorted_cells = sorted(
        grid_df.select(
            hilbert_index([grid_df[n] for n in columns], bits), *columns
        ).collect()
    )
    assert [row[0] for row in sorted_cells] == list(range(1 << size * bits))
    for (_, *previous), (index, *current) in pairwise(sorted_cells):
        assert sum(abs(a - b) for a, b in zip(previous, current)) == 1
        assert all(a // 2 == b // 2 for a, b in zip(previous, current)) == bool(
            index % (1 << size)
        )


def test_quantile_levels_follow_rank_with_nulls_first(spark):
    values = zip([None, -5.0, 0.1, 0.2, 0.3, 7.0, 1e9, float("nan")], "aaaabbcd")
    points_df = create_points_df(spark, [(n, x, y) for n, (x, y) in enumerate(values)])
    result_df = points_df.select("id", *quantile_levels(points_df, ["x", "y"], bits=2))
    assert_rows_equal(
        result_df, zip(range(8), [0, 0, 1, 1, 2, 2, 3, 3], [1, 1, 1, 1, 2, 2, 3, 3])
    )


def test_shard_row_counts_are_balanced_despite_duplicate_rows(spark, many_tasks):
    rows = [(n, float(n % 7), None if n % 5 else "a") for n in range(200)] + [
        (None,) * 3
    ] * 103
    input_df = create_points_df(spark, rows)
    result = assign_shards(
        input_df.withColumn("shard", lit("old")), ["x", "y"], 8, ["id"]
    )
    assert result.columns == [*input_df.columns, "curve_index", "shard", "slot"]
    result = result.collect()
    assert_rows_equal([row[:3] for row in result], rows)
    assert_contiguous_shards(result)
    assert sorted(Counter(row.shard for row in result).values()) == [37] + [38] * 7


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    rng = random.Random(1)
    rows = [(n, rng.expovariate(1), f"{rng.randrange(100):02}") for n in range(4000)]
    sharded_df = assign_shards(create_points_df(spark, rows), ["x", "y"], 36, ["id"])
    manifest = write_shards(sharded_df, ["x", "y"], str(tmp_path / "shards")).collect()
    assert sum(shard.rows for shard in manifest) == 4000
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 36
    assert (
        sum(shard.extent.x.min <= 0.4 <= shard.extent.x.max for shard in manifest) <= 12
    )
    assert (
        sum(shard.extent.y.min <= "33" <= shard.extent.y.max for shard in manifest)
        <= 12
    )


def test_large_shard_is_written_by_multiple_tasks_in_contiguous_slot_ranges(
    spark, tmp_path, many_tasks
):
    rows = [(n, float(n % 50), "hot") for n in range(1900)]
    sharded_df = assign_shards(create_points_df(spark, rows), ["x", "y"], 2, ["id"])
    manifest_df = write_shards(
        sharded_df, ["x"], str(tmp_path / "shards"), rows_per_file=100
    )
    expected_ranges = [
        (shard, slot, min(100, 950 - slot))
        for shard in (0, 1)
        for slot in range(0, 950, 100)
    ]
    assert_rows_equal(
        manifest_df.select("shard", "first_slot", "rows"), expected_ranges
    )
    files = list(tmp_path.glob("shards/shard=0/*.parquet"))
    slots_per_file = sorted(pq.read_table(file)["slot"].to_pylist() for file in files)
    assert [slot for file_slots in slots_per_file for slot in file_slots] == list(
        range(950)
    )
    task_ids = {file.name.split("-")[1] for file in files}
    assert len(task_ids) > 2


@pytest.mark.parametrize("count", [0, 1])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    sharded_df = assign_shards(
        create_points_df(spark, [(1, None, None)] * count), ["x", "y"], 4, ["id"]
    )
    assert [row.slot for row in sharded_df.collect()] == [0] * count
    assert (
        write_shards(sharded_df, ["x", "y"], str(tmp_path / "shards")).count() == count
    )


def test_document_shards_are_balanced_by_bytes_without_python_udfs(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *("é" * (n % 90) for n in range(900))]
    ids = list(range(len(texts)))
    metadata = {
        "lang": [[None, "en", "de"][n % 3] for n in ids],
        "source": [f"s{n % 7}" if n % 2 else "hot" for n in ids],
    }
    data_dir = write_tables(
        tmp_path, documents={"doc_id": ids, "text": texts, **metadata}
    )
    result_df = document_shards(spark, data_dir)
    rows = result_df.collect()
    contents = [(text or "").encode() for text in texts]
    expected = [
        (n, len(content) + 8, zlib.crc32(content)) for n, content in enumerate(contents)
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert_contiguous_shards(rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(24)
    ]
    assert all(
        abs(shard_size - sum(shard_sizes) / 24) <= 186 for shard_size in shard_sizes
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition")
    )
