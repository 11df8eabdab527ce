"""Valid-time views of each organization's history in the register."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from firmledger.functions.dates import months_between
from firmledger.functions.keys import history_key
from firmledger.operators.overlaps import (
    resolve_overlaps_by_latest,
    flag_non_overlapping,
)
from firmledger.operators.timelines import (
    END,
    START,
    covers,
    timeline_window,
    mark_runs,
    merge_adjacent_periods,
    cumulative_window,
    split_periods_by_year,
)
from firmledger.plans.dimensions import HISTORIES, build_marked_timeline
from firmledger.plans.facts import ORG_YEAR_KEY, read_metrics, read_finance
from firmledger.plans.periods import (
    ORGANIZATION_KEY,
    activity_class,
    summarize_period_starts,
    read_periods,
)
from firmledger.plans.profile import SOURCE_ATTRIBUTES, YEAR_ATTRIBUTES, fact_year_range
from firmledger.sources.extracts import read_valid
from firmledger.sources.schemas import REGISTER

LOGGED_ATTRIBUTES = (
    "reg_number",
    "org_name",
    "category",
    "activity_code_main",
    "region",
    "settlement",
)


def repaired_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlapping register rows by assigning each month to the latest entry covering it.

    An older entry resumes after a newer entry nested within it ends.
    """
    register = read_valid(spark, data_dir, REGISTER)
    resolved = resolve_overlaps_by_latest(
        register, ORGANIZATION_KEY, "start_date", "end_date", SOURCE_ATTRIBUTES
    )
    return merge_adjacent_periods(resolved, ORGANIZATION_KEY, SOURCE_ATTRIBUTES).select(
        "tin", START, END, *SOURCE_ATTRIBUTES
    )


def coarse_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region and activity class histories, ignoring finer-grained changes."""
    periods = read_periods(spark, data_dir, ["region", "activity_code_main"])
    stack_args = [
        lit("region"),
        col("region"),
        lit("main_okved_class"),
        activity_class(),
    ]
    unpivoted = periods.select(
        "tin",
        START,
        END,
        stack(lit(2), *stack_args).alias("attribute", "attribute_value"),
    )
    merged = merge_adjacent_periods(
        unpivoted, ["tin", "attribute"], ["attribute_value"]
    )
    return merged.select("tin", "attribute", START, END, "attribute_value", "periods")


def org_history_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table for point-in-time lookups of all four SCD Type 2 dimension keys.

    The dimensions derive from the same timeline, so no range join is needed: a bridge row ends
    whenever a row in any dimension ends.
    """
    timeline = build_marked_timeline(read_valid(spark, data_dir, REGISTER))
    return timeline.filter(
        greatest(*(history.row_ends for history in HISTORIES))
    ).select(
        "org_sk",
        greatest(*(history.row_start for history in HISTORIES)).alias(START),
        END,
        *(history_key(history.key, history.row_start) for history in HISTORIES),
    )


def registry_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2022-06-15"
) -> DataFrame:
    """Return the register as of a date, with the latest financial figures from prior years.

    ``category_since`` is the start of the organization's continuous period in its category.
    """
    as_of_date = dt.date.fromisoformat(as_of)
    attributes = ["org_name", "category", "activity_code_main", "region", "settlement"]
    periods = read_periods(spark, data_dir, attributes)
    periods = mark_runs(periods, ORGANIZATION_KEY, {"category": ["category"]})
    latest_finance = (
        read_finance(spark, data_dir)
        .filter(col("year") < as_of_date.year)
        .groupBy("tin")
        .agg(
            F.max("year").alias("finance_year"),
            max_by("revenue", "year").alias("revenue"),
            max_by("expenditure", "year").alias("expenditure"),
        )
    )
    active_periods = periods.filter(covers(as_of_date)).select(
        "tin", *attributes, "category_since"
    )
    return active_periods.join(latest_finance, "tin", "left")


def registry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each history; ``rejected_months`` counts months dropped due to overlaps."""
    starts = flag_non_overlapping(
        summarize_period_starts(read_valid(spark, data_dir, REGISTER), []),
        ORGANIZATION_KEY,
    )
    # A rejected period never overlaps a clean one, so all the months it adds fall in a single gap.
    months_added = greatest(months_between(greatest(START, "reach"), END), lit(0))
    rejected_months = F.sum(when(col("is_clean"), 0).otherwise(months_added))
    window = timeline_window(ORGANIZATION_KEY)
    rejected_in_gap = col("rejected_so_far") - lag("rejected_so_far").over(window)
    return (
        starts.withColumn(
            "rejected_so_far",
            rejected_months.over(cumulative_window(ORGANIZATION_KEY)).cast("int"),
        )
        .filter("is_clean")
        .withColumn("gap_start", lag(END).over(window))
        .select(
            "tin",
            "gap_start",
            col(START).alias("gap_end"),
            months_between("gap_start", START).alias("gap_months"),
            rejected_in_gap.alias("rejected_months"),
        )
        .filter(col("gap_months") > 0)
    )


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per attribute change between an organization's periods, even across gaps.

    Unlike in the history tables, comparison is null-safe: a value that stays null is unchanged.
    """
    window = timeline_window(ORGANIZATION_KEY)
    periods = read_periods(spark, data_dir, LOGGED_ATTRIBUTES).withColumn(
        "previous", lag(struct(END, *LOGGED_ATTRIBUTES)).over(window)
    )
    comparisons = [
        struct(
            lit(attribute).alias("attribute"),
            col("previous")[attribute].cast("string").alias("old_value"),
            col(attribute).cast("string").alias("new_value"),
        )
        for attribute in LOGGED_ATTRIBUTES
    ]
    return (
        periods.filter(isnotnull("previous"))
        .select(
            "tin",
            col(START).alias("change_dt"),
            inline(array(*comparisons)),
            (col("previous")[END] < col(START)).alias("after_gap"),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def prevailing_year_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest-held category, region and activity class per organization and year.

    Duration is measured in months, and ties go to the later value. Unlike the profile, this
    accounts for mid-year changes.
    """
    periods = read_periods(spark, data_dir, SOURCE_ATTRIBUTES).select(
        "*", activity_class()
    )
    yearly_periods = split_periods_by_year(
        periods, ORGANIZATION_KEY, fact_year_range(read_metrics(spark, data_dir))
    )
    months_per_value = {
        f"{attribute}_months": F.sum("months").over(
            Window.partitionBy(*ORG_YEAR_KEY, attribute)
        )
        for attribute in YEAR_ATTRIBUTES
    }

    def get_prevailing_value(attribute: str) -> Column:
        return max_by(attribute, struct(f"{attribute}_months", START)).alias(attribute)

    return (
        yearly_periods.filter(col("months") > 0)
        .withColumns(months_per_value)
        .groupBy(*ORG_YEAR_KEY)
        .agg(
            F.sum("months").cast("int").alias("covered_months"),
            *map(get_prevailing_value, YEAR_ATTRIBUTES),
        )
    )
