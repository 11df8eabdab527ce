"""Change tracking for the sources across delivery dates (transaction time).

A day's snapshot consists of the valid rows of its latest delivery. Snapshots are never joined to
each other. Instead, each row is grouped with the days it appears on, so a single pass handles any
number of days.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_union,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    datediff,
    explode,
    get,
    inline,
    lag,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from firmledger.functions.hashing import fingerprint
from firmledger.operators.versions import deduplicate_and_drop_conflicts
from firmledger.plans.facts import ORG_YEAR_KEY
from firmledger.plans.warehouse import Warehouse
from firmledger.runtime import create_local_df
from firmledger.sources.deliveries import (
    INPUT_DATE,
    read_delivery_log,
    read_snapshots,
    get_latest_deliveries,
)
from firmledger.sources.schemas import FINANCE, REGISTER, Source

VERSION_COLUMNS = (
    "tin",
    "category",
    "org_name",
    "activity_code_main",
    "region",
    "start_date",
    "end_date",
)


def _read_snapshots(
    spark: SparkSession, data_dir: str, source: Source
) -> tuple[DataFrame, list[dt.date]]:
    """Return a source's snapshots and the sorted delivery dates, including dates with no rows."""
    deliveries = get_latest_deliveries(read_delivery_log(spark, data_dir))
    days = [delivery.day for delivery in deliveries]
    return read_snapshots(spark, data_dir, source, deliveries), days


def _collect_day_indices(
    snapshots: DataFrame, days: Sequence[dt.date], group_cols: Sequence[Column | str]
) -> DataFrame:
    """Return each distinct row with ``present``, the sorted indices of the days it appears on."""
    day_lookup = create_local_df(
        snapshots.sparkSession, enumerate(days), f"day_no int, {INPUT_DATE} date"
    )
    indexed = snapshots.join(broadcast(day_lookup), INPUT_DATE)
    return indexed.groupBy(*group_cols).agg(
        sort_array(collect_set("day_no")).alias("present")
    )


def _day_at(days: Sequence[dt.date], day_index: Column) -> Column:
    """Return the delivery date at an index, or null if the index is out of bounds."""
    return get(lit(list(days)).cast("array<date>"), day_index)


def _next_day_indices(indices_col: str) -> Column:
    return transform(indices_col, lambda day_index: day_index + 1)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the organizations added, removed or changed since the previous delivery date.

    Snapshots are compared as sets of rows, so a correction counts as one removal and one addition.
    """
    snapshots, days = _read_snapshots(spark, data_dir, REGISTER)
    row_presence = _collect_day_indices(
        snapshots, days, ["tin", fingerprint(REGISTER.columns)]
    )
    day_index = col("day_no")
    in_current, in_previous = (
        array_contains("present", index) for index in (day_index, day_index - 1)
    )
    is_new = ~F.max(in_previous)
    is_removed = ~F.max(in_current)
    change_type = when(is_new, "new").when(is_removed, "gone").otherwise("changed")
    return (
        row_presence.withColumn(
            "day_no", explode(array_union("present", _next_day_indices("present")))
        )
        .filter(day_index.between(1, len(days) - 1))
        .groupBy("day_no", "tin")
        .agg(
            change_type.alias("change_type"),
            count_if(~in_previous).alias("rows_added"),
            count_if(~in_current).alias("rows_removed"),
        )
        .filter(col("rows_added") + col("rows_removed") > 0)
        .select(
            _day_at(days, day_index).alias(INPUT_DATE),
            "tin",
            _day_at(days, day_index - 1).alias("previous_date"),
            "change_type",
            "rows_added",
            "rows_removed",
        )
    )


def registry_bitemporal_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a bitemporal history table from the snapshots and write it to the warehouse.

    Transaction time runs from ``known_from`` up to ``known_to``, which is null for current entries.
    An entry that is removed and later reappears has multiple rows.
    """
    snapshots, days = _read_snapshots(spark, data_dir, REGISTER)
    run_starts = array_except("present", _next_day_indices("present"))
    run_ends = array_except(_next_day_indices("present"), "present")
    runs = inline(arrays_zip(run_starts, run_ends)).alias("appears", "disappears")
    history = (
        _collect_day_indices(snapshots, days, VERSION_COLUMNS)
        .select(*VERSION_COLUMNS, runs)
        .select(
            *VERSION_COLUMNS,
            _day_at(days, col("appears")).alias("known_from"),
            _day_at(days, col("disappears")).alias("known_to"),
        )
    )
    table = Warehouse(spark, warehouse_dir).table("dds", "registry_bitemporal_history")
    return table.replace(history)


def finance_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find financial figures revised between deliveries, with their old and new values.

    Delivery dates on which a year is missing or has conflicting values are skipped.
    """
    snapshots, _ = _read_snapshots(spark, data_dir, FINANCE)
    facts = deduplicate_and_drop_conflicts(
        snapshots, [*ORG_YEAR_KEY, INPUT_DATE], FINANCE.values
    )
    window = Window.partitionBy(*ORG_YEAR_KEY).orderBy(INPUT_DATE)
    with_previous = facts.select(
        *ORG_YEAR_KEY,
        INPUT_DATE,
        lag(INPUT_DATE).over(window).alias("previous_date"),
        lag("revenue").over(window).alias("old_revenue"),
        "revenue",
        lag("expenditure").over(window).alias("old_expenditure"),
        "expenditure",
    )
    return with_previous.filter(
        "old_revenue != revenue OR old_expenditure != expenditure"
    )


def late_register_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving entries missing from earlier non-empty snapshots, with their delay.

    An entry is expected in every snapshot from its start date onward. Reports for the dates it
    missed do not include it.
    """
    snapshots, _ = _read_snapshots(spark, data_dir, REGISTER)
    non_empty_days = (
        snapshots.select(INPUT_DATE).distinct().agg(collect_list(INPUT_DATE)).scalar()
    )
    start = col("start_date")
    first_seen = col("first_seen")
    missed_days = F.filter(
        "filled_days", lambda day: (day >= start) & (day < first_seen)
    )
    return (
        snapshots.groupBy("tin", "start_date")
        .agg(F.min(INPUT_DATE).alias("first_seen"))
        .withColumn("filled_days", non_empty_days)
        .select(
            "tin",
            start,
            first_seen,
            size(missed_days).alias("missed_snapshots"),
            datediff(first_seen, start).alias("delay_days"),
        )
        .filter(col("missed_snapshots") > 0)
    )
