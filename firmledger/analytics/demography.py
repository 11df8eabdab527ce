"""Business demography: entry, survival, relocation and exit of organizations.

Periods are never exploded into months or years. They are aggregated by start and end first, and
only those small aggregates are expanded over the calendar.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    first,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    stack,
    when,
    year,
)

from firmledger.functions.dates import explode_range, months_between
from firmledger.operators.timelines import (
    END,
    START,
    timeline_window,
    cumulative_window,
)
from firmledger.plans.periods import ORGANIZATION_KEY, read_periods
from firmledger.runtime import materialize


def monthly_stock_and_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, entering and leaving organizations per month, region and category.

    Results run through the latest month in which a period starts. An entry or exit is counted only
    where there is no adjacent period, so a change of region or category counts as neither.
    """
    group_cols = ["region", "category"]
    org_window = timeline_window(ORGANIZATION_KEY)
    periods = read_periods(spark, data_dir, group_cols).withColumns(
        {
            "enters": ~lag(END).over(org_window).eqNullSafe(col(START)),
            "leaves": ~lead(START).over(org_window).eqNullSafe(col(END)),
        }
    )
    false_lit = lit(False)
    start_event = [col(START), lit(1), col("enters"), false_lit]
    last_month_event = [add_months(END, -1), lit(0), false_lit, col("leaves")]
    end_event = [col(END), lit(-1), false_lit, false_lit]
    events = stack(lit(3), *start_event, *last_month_event, *end_event)
    monthly_deltas = materialize(
        periods.select(*group_cols, events.alias("month", "change", "enters", "leaves"))
        .groupBy(*group_cols, "month")
        .agg(
            F.sum("change").alias("change"),
            count_if("enters").alias("entered"),
            count_if("leaves").alias("leaving"),
            (F.max("change") > 0).alias("has_opening"),
        )
    )

    cutoff_month = monthly_deltas.filter("has_opening").agg(F.max("month")).scalar()
    month_window = Window.partitionBy(*group_cols).orderBy("month")
    valid_through = least(
        add_months(lead("month").over(month_window), -1), cutoff_month
    )
    is_event_month = (col("offset") == 0).cast("int")
    return (
        monthly_deltas.withColumns(
            {"active": F.sum("change").over(month_window), "through": valid_through}
        )
        .filter(col("active") > 0)
        .withColumn("offset", explode_range(lit(0), months_between("month", "through")))
        .select(
            add_months("month", "offset").alias("month_start"),
            *group_cols,
            "active",
            (col("entered") * is_event_month).alias("entered"),
            (col("leaving") * is_event_month).alias("leaving"),
        )
    )


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and share of each yearly cohort registered on each anniversary.

    Anniversaries after the latest month in which a period starts are right-censored and excluded.
    """
    history_window = cumulative_window(ORGANIZATION_KEY)
    periods = read_periods(spark, data_dir, ["category"]).withColumns(
        {
            "birth": F.min(START).over(history_window),
            "category": first("category").over(history_window),
        }
    )

    def ceil_age_in_years(date_col: str) -> Column:
        return ceil(months_between("birth", date_col) / 12)

    age_ranges = materialize(
        periods.groupBy(
            "birth",
            "category",
            ceil_age_in_years(START).alias("from_age"),
            ceil_age_in_years(END).alias("until_age"),
        ).agg(count("*").alias("periods"), F.max(START).alias("latest_start"))
    )

    cutoff_month = age_ranges.agg(F.max("latest_start")).scalar()
    max_observed_age = floor(months_between("birth", cutoff_month) / 12).cast("int")
    age = col("age")

    def count_periods_if(condition: Column) -> Column:
        return F.sum(when(condition, col("periods")).otherwise(0))

    # Each organization has exactly one period that starts at age 0.
    observed = count_periods_if(col("from_age") == 0)
    surviving = count_periods_if((col("from_age") <= age) & (age < col("until_age")))
    return (
        age_ranges.withColumn("age", explode_range(lit(1), max_observed_age))
        .groupBy(year("birth").alias("cohort_year"), "category", age)
        .agg(
            observed.alias("observed"),
            surviving.alias("surviving"),
            (surviving / observed).alias("survival_rate"),
        )
    )


def region_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves between regions per year; ``net_moves`` subtracts the reverse direction."""
    origin = col("from_region")
    destination = col("to_region")
    moves = col("moves")
    relocation_counts = (
        read_periods(spark, data_dir, ["region"])
        .select(
            "tin",
            year(START).alias("year"),
            lag("region").over(timeline_window(ORGANIZATION_KEY)).alias("from_region"),
            col("region").alias("to_region"),
        )
        .filter(origin != destination)
        .groupBy("year", origin, destination)
        .agg(count("*").alias("moves"), count_distinct("tin").alias("organizations"))
    )
    region_pair_window = Window.partitionBy(
        "year", least(origin, destination), greatest(origin, destination)
    )
    return relocation_counts.withColumn(
        "net_moves", 2 * moves - F.sum(moves).over(region_pair_window)
    )
