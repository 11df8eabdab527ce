"""Operators on periods that may contain duplicates and overlaps.

No operator self-joins an entity's periods or sorts its raw rows in one task. Rows are first
aggregated map-side to one per entity and point in time, and window functions run only on those
summaries. Window partition size is therefore bounded by the number of distinct dates, even for a
skewed entity that holds a third of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    inline,
    last_day,
    lead,
    lit,
    max_by,
    sort_array,
    stack,
    struct,
    trunc,
    unix_date,
    when,
)

from firmledger.functions.hashing import checksum
from firmledger.operators.timelines import (
    END,
    START,
    timeline_window,
    cumulative_window,
)
from firmledger.runtime import materialize


def expand_to_months(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Expand each inclusive date range to whole months and drop rows that cover no month."""
    month_bounds = {
        START: trunc(start_col, "month"),
        END: date_add(last_day(end_col), 1),
    }
    return df.withColumns(month_bounds).filter(col(START) < col(END))


def to_start_summaries(
    periods: DataFrame, dedup_cols: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Convert each period to its own summary. Periods equal in ``dedup_cols`` are duplicates."""
    hashed = periods.select(
        *keep_cols, START, END, checksum(dedup_cols).alias("version_min")
    )
    return hashed.withColumn("version_max", col("version_min"))


def merge_start_summaries(
    starts: DataFrame, entity: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Merge summaries into one per entity and start month. Merging a period is idempotent.

    Distinct periods with the same start always overlap, so the attributes matter only when all
    rows are duplicates, in which case any row can supply them.
    """
    return starts.groupBy(*entity, START).agg(
        F.max(END).alias(END),
        F.min("version_min").alias("version_min"),
        F.max("version_max").alias("version_max"),
        *(F.min(attribute).alias(attribute) for attribute in attributes),
    )


def flag_non_overlapping(starts: DataFrame, entity: Sequence[str]) -> DataFrame:
    """Add ``is_clean``, which is true if a summary is a single period that overlaps no other.

    ``reach`` is the latest end date among the entity's periods that start earlier.
    """
    window = timeline_window(entity)
    max_prior_end = F.max(END).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_clean = (
        (col("version_min") == col("version_max"))
        & (coalesce(max_prior_end, START) <= col(START))
        & (coalesce(lead(START).over(window), END) >= col(END))
    )
    flagged = starts.withColumns({"reach": max_prior_end, "is_clean": is_clean})
    return flagged.drop("version_min", "version_max")


def drop_overlapping(starts: DataFrame, entity: Sequence[str]) -> DataFrame:
    """Drop every period involved in an overlap and return the remaining timeline."""
    return (
        flag_non_overlapping(starts, entity)
        .filter("is_clean")
        .drop("reach", "is_clean")
    )


def compute_coverage_steps(
    periods: DataFrame, entity: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per entity and month in which any of its periods starts or ends.

    ``opening`` counts the periods that start in that month. ``opened`` and ``closed`` are running
    totals. ``depth`` counts the periods active from that month until ``end_dt``, the next boundary.
    ``extra_aggs`` see each period twice, once with ``opens`` true and once with it false.
    """
    events = stack(lit(2), col(START), lit(True), col(END), lit(False))
    steps = (
        periods.select("*", events.alias("month", "opens"))
        .groupBy(*entity, col("month").alias(START))
        .agg(count_if("opens").alias("opening"), count("*").alias("edges"), *extra_aggs)
    )
    window_cols = {
        "opened": F.sum("opening").over(cumulative_window(entity)),
        "closed": F.sum(col("edges") - col("opening")).over(cumulative_window(entity)),
        END: lead(START).over(timeline_window(entity)),
    }
    depth = col("opened") - col("closed")
    return steps.withColumns(window_cols).withColumn("depth", depth).drop("edges")


def count_overlaps(periods: DataFrame, entity: Sequence[str]) -> DataFrame:
    """Return the periods that overlap others of the same entity, with their ``overlap_count``.

    A period overlaps every period that starts before its end, except itself and those that have
    ended by its start. Two lookups in the running totals therefore replace a self-join.
    """
    periods = materialize(periods)
    steps = materialize(
        compute_coverage_steps(periods, entity)
        .withColumn("peak", F.max("depth").over(Window.partitionBy(*entity)))
        .filter(col("peak") > 1)
        .select(
            *entity, START, "closed", (col("opened") - col("opening")).alias("earlier")
        )
    )
    at_start = steps.select(*entity, START, "closed")
    at_end = steps.select(*entity, col(START).alias(END), "earlier")
    return (
        periods.join(at_start, [*entity, START])
        .join(at_end, [*entity, END])
        .select(
            *periods.columns,
            (col("earlier") - col("closed") - 1).alias("overlap_count"),
        )
        .filter(col("overlap_count") > 0)
    )


def find_overlap_groups(
    periods: DataFrame, entity: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group of two or more transitively overlapping periods.

    ``periods`` is the group size, ``peak`` is the maximum number of concurrent periods, and
    ``agree`` is true if all periods have the same values in ``compare_cols``.
    """
    values = when(col("opens"), struct(*compare_cols))
    steps = compute_coverage_steps(
        periods, entity, F.min(values).alias("low"), F.max(values).alias("high")
    )
    is_group_start = col("depth") == col("opening")
    group_start = F.max(when(is_group_start, col(START))).over(
        cumulative_window(entity)
    )
    return (
        steps.filter(col("depth") > 0)
        .withColumn("group_start", group_start)
        .groupBy(*entity, col("group_start").alias(START))
        .agg(
            F.max(END).alias(END),
            F.sum("opening").alias("periods"),
            F.max("depth").alias("peak"),
            (F.min("low") == F.max("high")).alias("agree"),
        )
        .filter(col("periods") > 1)
    )


def resolve_overlaps_by_latest(
    df: DataFrame,
    entity: Sequence[str],
    start_col: str,
    end_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Build a timeline that assigns each month to the covering row with the latest start date.

    Ties are broken by latest end date, then by smallest attributes, so rows are first deduplicated
    to one per entity and start date. They are then split at the entity's period boundaries rather
    than by month, so open-ended periods add no extra cost.
    """
    priority = struct((-unix_date(end_col)).alias("shortness"), *attributes, START, END)
    candidates = (
        expand_to_months(df, start_col, end_col)
        .groupBy(*entity, start_col)
        .agg(F.min(priority).alias("best"))
        .select(*entity, start_col, "best.*")
    )
    window = Window.partitionBy(*entity)
    boundaries = array_union(
        collect_set(START).over(window), collect_set(END).over(window)
    )
    start_index = array_position("cuts", col(START)).cast("int")
    interval_count = array_position("cuts", col(END)).cast("int") - start_index
    intervals = arrays_zip(
        F.slice("cuts", start_index, interval_count),
        F.slice("cuts", start_index + 1, interval_count),
    )
    return (
        candidates.withColumn("cuts", sort_array(boundaries))
        .select(*entity, start_col, *attributes, inline(intervals).alias(START, END))
        .groupBy(*entity, START, END)
        .agg(max_by(struct(*attributes), start_col).alias("winner"))
        .select(*entity, START, END, "winner.*")
    )
