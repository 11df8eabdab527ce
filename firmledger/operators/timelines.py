"""Operators on timelines: sequences of non-overlapping periods per entity.

A period is the half-open month range [``start_dt``, ``end_dt``). A timeline has at most one row
per calendar month, so its window stays small regardless of the entity's source row count.
All operators partition by entity and sort by start date, so chained calls share one shuffle.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    month,
    stack,
    struct,
    when,
)

from firmledger.functions.dates import explode_range, months_in_year
from firmledger.operators.combine import union_by_name

START = "start_dt"
END = "end_dt"


def timeline_window(entity: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by entity and ordered by period start."""
    return Window.partitionBy(*entity).orderBy(START)


def cumulative_window(entity: Sequence[str]) -> WindowSpec:
    """Return a window over an entity's periods up to and including the current row."""
    return timeline_window(entity).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def covers(as_of_date: dt.date) -> Column:
    """Return whether a period contains the given date."""
    return (col(START) <= as_of_date) & (col(END) > as_of_date)


def covers_december(year: Column) -> Column:
    """Return whether a period contains December of the given year."""
    return (F.year(START) <= year) & (F.year(END) > year)


def mark_runs(
    periods: DataFrame,
    entity: Sequence[str],
    run_attributes: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Mark contiguous runs of unchanged values (gaps and islands) for each named attribute list.

    ``<name>_since`` is the start date of the period's run, and ``<name>_ends`` flags the run's last
    period. Nulls never compare equal, so a period with a null attribute forms its own run.
    """
    window = timeline_window(entity)
    running_window = cumulative_window(entity)
    start_flags, run_markers = {}, {}
    for name, attributes in run_attributes.items():
        continues_run = lag(END).over(window) == col(START)
        for attribute in attributes:
            continues_run &= lag(attribute).over(window) == col(attribute)
        flag_col = f"{name}_begins"
        start_flags[flag_col] = ~coalesce(continues_run, lit(False))
        run_markers[f"{name}_since"] = F.max(when(col(flag_col), col(START))).over(
            running_window
        )
        run_markers[f"{name}_ends"] = lead(flag_col, default=True).over(window)
    return periods.withColumns(start_flags).withColumns(run_markers).drop(*start_flags)


def merge_adjacent_periods(
    periods: DataFrame, entity: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Merge adjacent periods with equal attributes, counting them in the ``periods`` column."""
    return (
        mark_runs(periods, entity, {"run": attributes})
        .groupBy(*entity, *attributes, col("run_since").alias(START))
        .agg(F.max(END).alias(END), count("*").alias("periods"))
    )


def align_histories(
    histories: Mapping[str, DataFrame], entity: Sequence[str]
) -> DataFrame:
    """Combine histories into one timeline of all covered months, split at every period boundary.

    ``histories`` maps each attribute name to its history, in which that attribute must be non-null.
    In the result, an attribute is null for the months its history does not cover.
    """

    def to_boundary_events(name: str, history: DataFrame) -> DataFrame:
        """Emit events that set the attribute at each period start and clear it at each end."""
        events = stack(lit(2), col(START), col(name), col(END), lit(None))
        return history.select(*entity, events.alias(START, name)).withColumn(
            name, struct(name)
        )

    boundaries = (
        union_by_name(
            to_boundary_events(name, history) for name, history in histories.items()
        )
        .repartition(*entity)
        .groupBy(*entity, START)
        .agg(*(F.max(name).alias(name) for name in histories))
    )
    forward_filled = [
        F.last(n, ignorenulls=True).over(cumulative_window(entity))[n].alias(n)
        for n in histories
    ]
    segments = boundaries.select(
        *entity,
        START,
        lead(START).over(timeline_window(entity)).alias(END),
        *forward_filled,
    )
    return segments.dropna("all", subset=list(histories))


def get_full_year_values(
    periods: DataFrame,
    entity: Sequence[str],
    attributes: Sequence[str],
    year_bounds: Column,
) -> DataFrame:
    """Return one row per entity and ``year``, with each attribute null unless constant all year.

    An entity's years range from its first start date through its last (exclusive) end date, clipped
    to ``year_bounds``, a struct of ``first`` and ``last``. Months before the entity's first period
    and after its last are ignored.

    Each year is emitted once, by the last period starting in or before it. That row carries the
    run start of each attribute, so no calendar join or further aggregation is needed.
    """
    run_attributes = {attribute: [attribute] for attribute in attributes}
    annotated = mark_runs(periods, entity, run_attributes).withColumns(
        {
            "first_start": F.min(START).over(cumulative_window(entity)),
            "next_start": lead(START).over(timeline_window(entity)),
        }
    )
    year = col("year")
    last_year = coalesce(F.year("next_start") - 1, F.year(END))
    valid_to_year_end = (F.year(END) > year) | (isnull("next_start") & (month(END) > 1))

    def full_year_value(attribute: str) -> Column:
        run_start = col(f"{attribute}_since")
        valid_from_year_start = (run_start == col("first_start")) | (
            F.year(date_sub(run_start, 1)) < year
        )
        return when(valid_from_year_start & valid_to_year_end, col(attribute)).alias(
            attribute
        )

    yearly = _explode_years(annotated, last_year, year_bounds)
    return yearly.select(*entity, "year", *map(full_year_value, attributes))


def split_periods_by_year(
    periods: DataFrame, entity: Sequence[str], year_bounds: Column
) -> DataFrame:
    """Split periods by year, producing the same years as ``get_full_year_values``.

    ``months`` is the number of months the period covers in that year, or 0 for a placeholder row
    in a year with no coverage. ``lifetime_months`` is the number of months in that year between
    the entity's first and last covered month.
    """
    full_window = timeline_window(entity).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated = periods.withColumns(
        {
            "first_start": F.min(START).over(full_window),
            "last_end": F.max(END).over(full_window),
            "next_start": lead(START).over(timeline_window(entity)),
        }
    )
    year = col("year")
    last_year = greatest(F.year(END), F.year("next_start") - 1)
    return _explode_years(annotated, last_year, year_bounds).select(
        *periods.columns,
        "year",
        months_in_year(START, END, year).alias("months"),
        months_in_year("first_start", "last_end", year).alias("lifetime_months"),
    )


def _explode_years(
    periods: DataFrame, last_year: Column, year_bounds: Column
) -> DataFrame:
    """Explode each period by ``year``, from its start to ``last_year``, within ``year_bounds``."""
    first = when(isnotnull("years.first"), greatest(F.year(START), "years.first"))
    last = least(last_year, "years.last")
    return periods.withColumn("years", year_bounds).withColumn(
        "year", explode_range(first, last)
    )
