"""Year-on-year changes for organizations present in both years."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lag, lit, when

from firmledger.operators.ranking import with_position
from firmledger.plans.profile import read_profile
from firmledger.runtime import Scratch, materialize


def with_previous_year(profile: DataFrame, column: str) -> DataFrame:
    """Add the prior year's ``column`` as ``previous``, dropping rows with no prior-year row."""
    org_window = Window.partitionBy("organization").orderBy("year")
    is_consecutive = lag("year").over(org_window) == col("year") - 1
    lagged = profile.withColumns(
        {"previous": lag(column).over(org_window), "follows": is_consecutive}
    )
    return lagged.filter("follows").drop("follows")


def same_organization_growth(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Measure revenue growth by activity class, requiring positive revenue in both years.

    The exact median is computed from distributed ranks, so no single task holds a whole class.
    """
    group_cols = ["year", "main_okved_class"]
    revenue = col("revenue")
    previous_revenue = col("previous")
    growth_factors = (
        with_previous_year(read_profile(spark, data_dir, stored_in), "revenue")
        .filter((revenue > 0) & (previous_revenue > 0))
        .select(
            *group_cols,
            "organization",
            revenue,
            previous_revenue,
            (revenue / previous_revenue).alias("factor")
        )
    )
    is_median_row = F.abs(2 * col("position") + 1 - col("group_size")) <= 1
    measures = [
        count("*").alias("organizations"),
        count_if(revenue > previous_revenue).alias("growing"),
        F.sum(revenue).alias("revenue_sum"),
        F.sum(previous_revenue).alias("previous_revenue_sum"),
        (F.sum(revenue) / F.sum(previous_revenue)).alias("growth_factor"),
        avg(when(is_median_row, col("factor"))).alias("median_growth_factor"),
    ]
    with Scratch(spark) as scratch:
        ranked = with_position(
            growth_factors, group_cols, ["factor", "organization"], scratch.keep
        )
        return materialize(ranked.groupBy(*group_cols).agg(*measures))


def category_transitions(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Count year-on-year transitions between size categories, including self-transitions."""
    transitions = (
        with_previous_year(read_profile(spark, data_dir, stored_in), "category")
        .withColumnsRenamed({"previous": "from_category", "category": "to_category"})
        .groupBy("year", "from_category", "to_category")
        .agg(
            count("*").alias("organizations"),
            F.sum("employees_count").alias("employees"),
        )
    )
    from_category_total = F.sum("organizations").over(
        Window.partitionBy("year", "from_category")
    )
    return transitions.select(
        "year",
        "from_category",
        "to_category",
        "organizations",
        (col("organizations") / from_category_total).alias("share"),
        col("employees").alias("employees_count_sum"),
    )


def job_flows(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Split each region's yearly change in employment into jobs created and jobs lost.

    Only organizations with a headcount in both years are included; null is never treated as zero.
    """
    headcount_change = col("employees_count").cast("bigint") - col("previous")
    return (
        with_previous_year(read_profile(spark, data_dir, stored_in), "employees_count")
        .filter(headcount_change.isNotNull())
        .groupBy("year", "region")
        .agg(
            count("*").alias("organizations"),
            F.sum("previous").alias("previous_employees"),
            F.sum("employees_count").alias("employees"),
            F.sum(greatest(headcount_change, lit(0))).alias("jobs_created"),
            F.sum(greatest(-headcount_change, lit(0))).alias("jobs_lost"),
        )
    )
