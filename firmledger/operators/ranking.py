"""Exact ranks within groups that are too large for one task.

A window function sorts each group on a single executor. These operators instead range-partition
and sort the rows into evenly sized partitions (the ``slice`` column). A row's position in its
group is then its position within the partition plus the group's row count in earlier partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from firmledger.runtime import materialize

RowFilter = Callable[[DataFrame], DataFrame]


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    checkpoint: RowFilter = materialize,
) -> DataFrame:
    """Add ``position``, the zero-based row number within the group, and ``group_size``.

    Group and order columns must not be null. ``order_cols`` should end with a unique column, which
    makes the result deterministic and spreads heavily repeated values over several partitions.
    ``checkpoint`` materializes the sorted rows; pass a ``Scratch`` instance's ``keep`` method to
    be able to free them afterwards.
    """
    return _compute_positions(df, group_cols, order_cols, checkpoint).drop("slice")


def with_lower_count(
    df: DataFrame, group_cols: Sequence[str], value_col: str, tie_breaker: str
) -> DataFrame:
    """Add ``lower_count``, the group's count of rows with a strictly lower value, and ``group_size``.

    ``tie_breaker`` only spreads equal values over partitions; it has no effect on the result.
    """
    ranked = _compute_positions(df, group_cols, [value_col, tie_breaker], materialize)
    # Only the last value in a partition can continue into the next partition.
    last_value = F.max(struct(value_col, (-col("position")).alias("negated_position")))
    boundary_values = materialize(
        ranked.groupBy(*group_cols, "slice")
        .agg(last_value.alias("last"))
        .groupBy(*group_cols, col("last")[value_col].alias(value_col))
        .agg((-F.max("last.negated_position")).alias("first_overall"))
    )
    first_in_partition = F.min("position").over(
        Window.partitionBy(*group_cols, "slice", value_col)
    )
    lower_count = coalesce("first_overall", "first_in_slice").alias("lower_count")
    return (
        ranked.withColumn("first_in_slice", first_in_partition)
        .join(boundary_values, [*group_cols, value_col], "left")
        .select(*df.columns, lower_count, "group_size")
    )


def _compute_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    checkpoint: RowFilter,
) -> DataFrame:
    # Each job resamples the range boundaries, so materialize the partitions before using them.
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("rows").over(group_window.orderBy("slice")) - col("rows")
    offsets = checkpoint(
        partitioned.groupBy(*group_cols, "slice")
        .agg(count("*").alias("rows"), F.min("serial").alias("first_serial"))
        .select(
            *group_cols,
            "slice",
            (rows_before - col("first_serial")).alias("offset"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    position = (col("serial") + col("offset")).alias("position")
    joined = partitioned.join(offsets, [*group_cols, "slice"])
    return joined.select(*df.columns, "slice", position, "group_size")
