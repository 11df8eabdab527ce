"""Reconciliation reports for data that is missing from, or suspect in, the profile and mart."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile,
    size,
    stack,
    trunc,
    when,
    year,
)

from firmledger.functions.keys import org_key
from firmledger.operators.overlaps import flag_non_overlapping
from firmledger.operators.timelines import END, START, split_periods_by_year
from firmledger.operators.versions import summarize_versions
from firmledger.plans.facts import ORG_YEAR_KEY, read_metrics, read_finance
from firmledger.plans.periods import (
    ORGANIZATION_KEY,
    activity_class,
    summarize_period_starts,
    read_periods,
)
from firmledger.plans.profile import (
    SOURCE_ATTRIBUTES,
    UNKNOWN_VALUES,
    YEAR_ATTRIBUTES,
    read_profile,
    fact_year_range,
    build_yearly_attributes,
)
from firmledger.runtime import materialize
from firmledger.sources.extracts import read_valid
from firmledger.sources.schemas import FINANCE, HEADCOUNT, REGISTER


def _get_active_year_ranges(register: DataFrame) -> DataFrame:
    """Return each TIN, flagged ``is_registered``, with the year range of its clean periods."""
    # A row that covers no months still registers its TIN, so keep it on a separate timeline.
    is_empty = trunc("start_date", "month") > col("end_date")
    last_day = when(is_empty, col("start_date")).otherwise(col("end_date"))
    periods = register.withColumns({"is_empty": is_empty, "end_date": last_day})
    timeline_key = ["tin", "is_empty"]
    is_usable = col("is_clean") & ~col("is_empty")
    return (
        flag_non_overlapping(
            summarize_period_starts(periods, [], timeline_key).repartition("tin"),
            timeline_key,
        )
        .groupBy("tin")
        .agg(
            F.min(when(is_usable, year(START))).alias("first_year"),
            F.max(when(is_usable, year(END))).alias("last_year"),
            lit(True).alias("is_registered"),
        )
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List yearly facts missing from the profile, with the reason they don't match the register."""
    active_years = _get_active_year_ranges(read_valid(spark, data_dir, REGISTER))
    reason = (
        when(isnull("is_registered"), "not_in_register")
        .when(isnull("first_year"), "no_clean_period")
        .when(col("year") < col("first_year"), "before_first_period")
        .when(col("year") > col("last_year"), "after_last_period")
    )
    sources = array(
        when(col("has_finance"), FINANCE.name),
        when(col("has_headcount"), HEADCOUNT.name),
    )
    return (
        read_metrics(spark, data_dir)
        .join(active_years, "tin", "left")
        .withColumn("reason", reason)
        .filter(isnotnull("reason"))
        .select(
            explode(array_compact(sources)).alias("source_name"),
            *ORG_YEAR_KEY,
            "reason",
        )
    )


def unknown_year_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cause of each unknown category, region or activity class in the profile.

    The cause is ``outside`` if the year is outside the organization's registered lifetime, ``gap``
    if some months are not covered, or ``change`` if the attribute changed during the year.
    """
    periods = read_periods(spark, data_dir, SOURCE_ATTRIBUTES).select(
        "*", activity_class()
    )
    yearly_periods = split_periods_by_year(
        periods, ORGANIZATION_KEY, fact_year_range(read_metrics(spark, data_dir))
    )

    def count_distinct_values(attribute: str) -> Column:
        # The set stays small: at most twelve values, one per month.
        distinct_values = collect_set(when(col("months") > 0, col(attribute)))
        return size(distinct_values).alias(attribute)

    yearly_stats = yearly_periods.groupBy(*ORG_YEAR_KEY).agg(
        F.sum("months").cast("int").alias("covered_months"),
        F.max("lifetime_months").alias("lifetime_months"),
        *map(count_distinct_values, YEAR_ATTRIBUTES),
    )
    cause = (
        when(col("lifetime_months") == 0, "outside")
        .when(col("covered_months") < col("lifetime_months"), "gap")
        .when(col("distinct_values") > 1, "change")
    )
    id_columns = [*ORG_YEAR_KEY, "covered_months", "lifetime_months"]
    return (
        yearly_stats.unpivot(
            id_columns, list(YEAR_ATTRIBUTES), "attribute", "distinct_values"
        )
        .withColumn("cause", cause)
        .filter(isnotnull("cause"))
        .select(
            org_key(), "year", "attribute", "cause", "covered_months", "distinct_values"
        )
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all valid finance rows between the source and the mart, by year and outcome.

    The ``fate`` column holds the outcome: ``conflict``, ``repeat`` (a duplicate), ``no_profile``,
    ``unknown_group`` (in the mart with an unknown attribute) or ``reported``.
    """
    aggregates = count("*").alias("rows"), F.sum("revenue").alias("total")
    finance = read_valid(spark, data_dir, FINANCE)
    finance_summary = materialize(
        summarize_versions(finance, ORG_YEAR_KEY, FINANCE.values, *aggregates)
    )
    # Headcount is not needed here: it can only add profile years that have no finance facts.
    year_range = fact_year_range(finance_summary.filter("unanimous"))
    attributes = build_yearly_attributes(
        read_periods(spark, data_dir, SOURCE_ATTRIBUTES), year_range
    )
    any_unknown = greatest(
        *(col(name) == unknown for name, unknown in UNKNOWN_VALUES.items())
    )
    profile_years = attributes.select(*ORG_YEAR_KEY, any_unknown.alias("any_unknown"))

    is_consistent = col("unanimous")
    row_count = col("rows")
    revenue = col("revenue")
    outcome = (
        when(~is_consistent, "conflict")
        .when(isnull("any_unknown"), "no_profile")
        .when(col("any_unknown"), "unknown_group")
        .otherwise("reported")
    )
    outcome_revenue = when(is_consistent, revenue).otherwise(col("total"))
    outcome_columns = [
        outcome,
        when(is_consistent, 1).otherwise(row_count),
        outcome_revenue,
    ]
    duplicate_columns = [
        lit("repeat"),
        when(is_consistent, row_count - 1),
        (row_count - 1) * revenue,
    ]
    return (
        finance_summary.join(profile_years, list(ORG_YEAR_KEY), "left")
        .select(
            "year",
            stack(lit(2), *outcome_columns, *duplicate_columns).alias(
                "fate", "rows", "revenue"
            ),
        )
        .filter(row_count > 0)
        .groupBy("year", "fate")
        .agg(F.sum(row_count).alias("row_count"), F.sum(revenue).alias("revenue_sum"))
    )


def reporting_coverage(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Compute the share of organizations with reported metrics by year, category and region.

    The mart counts every registered organization but sums only those that report, so its totals
    are comparable across years and regions only where these shares are similar.
    """
    total_orgs = count("*")
    orgs_with_finance = count("revenue")
    orgs_with_headcount = count("employees_count")
    return (
        read_profile(spark, data_dir, stored_in)
        .groupBy("year", "category", "region")
        .agg(
            total_orgs.alias("organizations"),
            orgs_with_finance.alias("with_finance"),
            orgs_with_headcount.alias("with_headcount"),
            (orgs_with_finance / total_orgs).alias("finance_share"),
            (orgs_with_headcount / total_orgs).alias("headcount_share"),
        )
    )


def revenue_outliers(
    spark: SparkSession, data_dir: str, factor: float = 50.0, min_years: int = 3
) -> DataFrame:
    """Flag revenues more than ``factor`` times above or below the organization's median.

    Such outliers suggest unit errors. Only positive revenues are considered, and only for
    organizations with at least ``min_years`` of them.
    """
    org_window = Window.partitionBy("tin")
    revenue = col("revenue")
    median = col("median_revenue")
    direction = when(revenue > factor * median, "high").when(
        factor * revenue < median, "low"
    )
    return (
        read_finance(spark, data_dir)
        .filter(revenue > 0)
        .select(
            *ORG_YEAR_KEY,
            revenue,
            percentile(revenue, 0.5).over(org_window).alias("median_revenue"),
            count("*").over(org_window).cast("int").alias("year_count"),
        )
        .withColumn("direction", direction)
        .filter((col("year_count") >= min_years) & isnotnull("direction"))
    )
