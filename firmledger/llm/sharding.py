"""Cluster rows into shards along a Hilbert curve, so that a filter on any clustering column can
skip most files.

Each column is quantised into equal-frequency levels, the levels map to a Hilbert index, and the
sorted rows are split into shards of equal weight, all with DataFrame expressions. Rows are range
partitioned on a sort key that ends in the row id, so even a skewed source with a third of the
rows is spread evenly across tasks and shards.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    count,
    greatest,
    lit,
    posexplode,
    shiftright,
    size,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from firmledger.filesystem import escape_glob
from firmledger.runtime import Scratch, create_local_df

# The Hilbert state transition table has d * 4^d entries for d dimensions.
MAX_DIMENSIONS, MAX_BITS = 5, 12


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_breakers: Sequence[str],
    weight: Column | None = None,
    bits: int = 6,
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard`` and ``slot`` (its gapless position in the shard).

    ``weight`` is a positive integer. A row is assigned to the shard that contains the midpoint of
    its cumulative weight range, so a shard deviates from the mean by at most the largest row
    weight. Without a weight, row counts differ by at most one. ``tie_breakers`` order the rows
    within a grid cell and should end in an id.

    Nulls sort first in each dimension, and a weight that is null or below 1 counts as 1. Rows that
    are equal in all ``tie_breakers`` get consecutive positions. Existing columns with any of the
    three output names are replaced.
    """
    if num_shards < 1 or not (
        1 <= len(dimensions) <= MAX_DIMENSIONS and 1 <= bits <= MAX_BITS
    ):
        raise ValueError(
            f"shards need 1 to {MAX_DIMENSIONS} dimensions of 1 to {MAX_BITS} bits"
        )
    index = hilbert_index(quantile_levels(df, dimensions, bits), bits).alias(
        "curve_index"
    )
    weight = lit(1) if weight is None else greatest(weight.cast("long"), lit(1))
    keyed_df = df.select(
        struct("*").alias("row"),
        index,
        struct(*tie_breakers).alias("ties"),
        weight.alias("weight"),
    )
    scratch = Scratch(df.sparkSession)
    cumulative_df, total_weight = _running_totals(
        keyed_df, ["curve_index", "ties"], scratch
    )
    doubled_midpoint = 2 * col("weight_before") + col("weight")
    sharded_df = scratch.advance(
        cumulative_df.withColumn(
            "shard", _bucket_index(doubled_midpoint, 2 * total_weight, num_shards)
        )
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("start")
    )
    new_cols = {
        "curve_index": col("curve_index"),
        "shard": col("shard"),
        "slot": col("rows_before") - col("start"),
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in new_cols
    ]
    return sharded_df.join(broadcast(shard_starts_df), "shard").select(
        *passthrough_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def write_shards(
    sharded_df: DataFrame,
    dimensions: Sequence[str],
    path: str,
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Write the shards to a new directory as Parquet files in slot order and return a manifest.

    Each shard is split into ranges of ``rows_per_file`` slots that are distributed across tasks,
    so a large shard is not written by a single task. For each ``file``, the manifest lists its
    ``shard``, ``first_slot``, ``rows`` and an ``extent`` with each dimension's ``min`` and ``max``.
    """
    if rows_per_file < 1:
        raise ValueError("a file holds at least one row")
    file_index = call_function("div", col("slot"), lit(rows_per_file))
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        escape_glob(path)
    )
    extents = [
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    file_path = written_df.metadataColumn("_metadata")["file_path"].alias("file")
    return written_df.groupBy(file_path, "shard").agg(
        F.min("slot").alias("first_slot"),
        count("*").alias("rows"),
        struct(*extents).alias("extent"),
    )


def quantile_levels(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Map each orderable column to a quantile level below 2^bits, using exact ranks.

    Only the minimum value of each level is collected to the driver.
    """

    def mask_other_dimensions(dimension: str) -> Column:
        return struct(*(when(lit(n == dimension), col(n)).alias(n) for n in dimensions))

    value_counts_df = (
        df.select(
            posexplode(array(*map(mask_other_dimensions, dimensions))).alias(
                "axis", "value"
            )
        )
        .groupBy("axis", "value")
        .agg(count("*").alias("weight"))
    )
    with Scratch(df.sparkSession) as scratch:
        cumulative_df, total_weight = _running_totals(
            value_counts_df, ["axis", "value"], scratch
        )
        row_count = total_weight // len(dimensions)
        doubled_midpoint = 2 * (
            col("weight_before") - col("axis").cast("long") * row_count
        ) + col("weight")
        level = _bucket_index(doubled_midpoint, 2 * row_count, 1 << bits).alias("level")
        boundaries = sorted(
            cumulative_df.groupBy("axis", level).agg(F.min("value")).collect()
        )

    def build_level_column(axis: int, name: str) -> Column:
        axis_boundaries = [
            (value[name], level)
            for row_axis, level, value in boundaries
            if row_axis == axis
        ] or [(None, 0)]
        lower_bounds = array(
            *(lit(bound).cast(df.schema[name].dataType) for bound, _ in axis_boundaries)
        )
        reached_bounds = F.filter(
            lower_bounds, lambda bound, i: (i > 0) & (bound <= col(name))
        )
        return lit([level for _, level in axis_boundaries])[size(reached_bounds)]

    return [build_level_column(axis, name) for axis, name in enumerate(dimensions)]


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a grid point, starting from the most significant bit."""
    num_dims = len(coordinates)
    transitions = lit(_build_hilbert_transitions(num_dims))
    num_corners = 1 << num_dims

    def apply_transition(acc: Column, mask: Column) -> Column:
        corner = sum(
            (acc["point"][axis].bitwiseAND(mask) != 0).cast("int") * (1 << axis)
            for axis in range(num_dims)
        )
        transition = transitions[acc["state"] * num_corners + corner]
        return struct(
            acc["point"].alias("point"),
            shiftright(transition, num_dims).alias("state"),
            (acc["index"] * num_corners + transition % num_corners).alias("index"),
        )

    initial = struct(
        array(*coordinates).alias("point"),
        lit(0).alias("state"),
        lit(0).cast("long").alias("index"),
    )
    masks = lit([1 << bit for bit in reversed(range(bits))])
    return aggregate(masks, initial, apply_transition, lambda acc: acc["index"])


def _build_hilbert_transitions(num_dims: int) -> np.ndarray:
    """Build the Hilbert state transition table, indexed by state and sub-cube.

    Each entry packs the next state in the high bits and the sub-cube's Gray code rank in the low
    bits. A state is the axis along which the curve crosses a cube and the corner at which it
    enters, as in Hamilton, "Compact Hilbert Indices" (2006).
    """
    num_corners = 1 << num_dims

    def rotated_gray_code(number: int, rotation: int) -> int:
        code = number ^ (number >> 1)
        return (code << rotation | code >> (num_dims - rotation)) % num_corners

    transitions = np.zeros((num_dims, num_corners, num_corners), np.int32)
    for axis, entry, rank in np.ndindex(transitions.shape):
        odd_rank = max(rank - 1, 0) | 1
        trailing_ones = (odd_rank ^ (odd_rank + 1)).bit_count() - 1 if rank else 0
        next_axis = (axis + trailing_ones + 1) % num_dims
        next_entry = entry ^ rotated_gray_code(odd_rank - 1, axis + 1)
        next_state = next_axis * num_corners + next_entry
        transitions[axis, entry, entry ^ rotated_gray_code(rank, axis + 1)] = (
            next_state * num_corners + rank
        )
    return transitions.ravel()


def _bucket_index(position: Column, total: int, num_buckets: int) -> Column:
    """Map a position in ``[0, total)`` to an equal-width bucket, without rounding or overflow."""
    scaled = position.cast("decimal(20)") * num_buckets
    return call_function("div", scaled, lit(max(total, 1))).cast("int")


def _running_totals(
    df: DataFrame, order_cols: list[str], scratch: Scratch
) -> tuple[DataFrame, int]:
    """Add the running totals ``weight_before`` and ``rows_before``; also return the total weight.

    Rows are range partitioned, and one summary row per partition is collected and broadcast.
    """
    # Each job resamples the range bounds, so materialise the partitions before using them.
    partitioned_df = scratch.keep(
        df.repartitionByRange(*order_cols).withColumn("slice", spark_partition_id())
    )
    partition_stats = sorted(
        partitioned_df.groupBy("slice").agg(F.sum("weight"), count("*")).collect()
    )
    partition_ids, weights, counts = (
        zip(*partition_stats) if partition_stats else ((), (), ())
    )
    offsets = zip(
        partition_ids, accumulate(weights, initial=0), accumulate(counts, initial=0)
    )
    offsets = create_local_df(
        df.sparkSession, offsets, "slice int, weights long, rows long"
    )
    preceding_window = (
        Window.partitionBy("slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        "weight_before": col("weights")
        + zeroifnull(F.sum("weight").over(preceding_window)),
        "rows_before": col("rows") + count("*").over(preceding_window),
    }
    cumulative_df = partitioned_df.join(broadcast(offsets), "slice").withColumns(totals)
    return cumulative_df.select(*df.columns, *totals), sum(weights)
