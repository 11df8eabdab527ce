"""Cubes and rollups. Rows are pre-aggregated at the finest grain, so only aggregates fan out."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    split,
    when,
    xxhash64,
    year,
)

from firmledger.functions.dates import explode_range
from firmledger.operators.timelines import covers_december
from firmledger.plans.facts import read_finance
from firmledger.plans.mart import MEASURES, build_mart
from firmledger.plans.periods import read_periods
from firmledger.plans.profile import YEAR_ATTRIBUTES, read_profile
from firmledger.plans.warehouse import Warehouse
from firmledger.runtime import materialize
from firmledger.sources.extracts import read_valid
from firmledger.sources.schemas import REGISTER

# Placeholder values for rolled-up columns in subtotal rows.
ROLLUP_PLACEHOLDERS = {
    "year": 0,
    "category": 0,
    "region": "ALL",
    "main_okved_class": "ALL",
}
# One-letter code for each attribute in the cube's grain column.
GRAIN_CODES = {"category": "C", "region": "R", "main_okved_class": "A"}
# Sketches of 2^14 buckets have a standard error of 0.8%.
SKETCH_PRECISION = 14


def yearly_metrics_cube(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Compute yearly totals for every combination of category, region and activity class.

    ``grain`` has a letter for each grouped attribute and a dash for each rolled-up attribute.
    """
    grouping_sets = [
        ["year", *attributes]
        for size in range(len(YEAR_ATTRIBUTES) + 1)
        for attributes in combinations(YEAR_ATTRIBUTES, size)
    ]
    grain_parts = [
        when(grouping(attribute) == 0, code).otherwise("-")
        for attribute, code in GRAIN_CODES.items()
    ]
    return (
        build_mart(read_profile(spark, data_dir, stored_in))
        .groupingSets(grouping_sets, "year", *YEAR_ATTRIBUTES)
        .agg(
            concat(*grain_parts).alias("grain"),
            *(F.sum(measure).alias(measure) for measure in MEASURES)
        )
        .fillna(ROLLUP_PLACEHOLDERS)
        .select("grain", "year", *YEAR_ATTRIBUTES, *MEASURES)
    )


def activity_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up organization counts and financials to every activity code level, as of December.

    ``own_organizations`` counts organizations whose full code equals the prefix.
    """
    periods = read_periods(spark, data_dir, ["activity_code_main"])
    totals_by_code = (
        read_finance(spark, data_dir)
        .join(periods, "tin")
        .filter(covers_december(col("year")))
        .groupBy("year", "activity_code_main")
        .agg(
            count("*").alias("organizations"),
            F.sum("revenue").alias("revenue_sum"),
            F.sum("expenditure").alias("expenditure_sum"),
        )
    )
    segments = split("activity_code_main", r"\.")
    depth = col("depth")
    exact_match_count = when(depth == F.size(segments), col("organizations")).otherwise(
        0
    )
    return (
        totals_by_code.withColumn("depth", explode_range(lit(1), F.size(segments)))
        .groupBy(
            "year",
            array_join(F.slice(segments, 1, depth), ".").alias("code_prefix"),
            depth,
        )
        .agg(
            F.sum("organizations").alias("organizations"),
            F.sum(exact_match_count).alias("own_organizations"),
            F.sum("revenue_sum").alias("revenue_sum"),
            F.sum("expenditure_sum").alias("expenditure_sum"),
        )
    )


def build_activity_sketches(register: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the active taxpayer numbers per year and region.

    Rows are sketched once per year range. Only the sketches are then exploded by year, up to the
    latest year in which any period starts.
    """
    range_sketches = materialize(
        register.groupBy(
            "region", year("start_date").alias("first"), year("end_date").alias("last")
        ).agg(hll_sketch_agg(xxhash64("tin"), SKETCH_PRECISION).alias("sketch"))
    )
    cutoff_year = range_sketches.agg(F.max("first")).scalar()
    yearly_sketches = range_sketches.withColumn(
        "year", explode_range(col("first"), least("last", cutoff_year))
    )
    return yearly_sketches.groupBy("year", "region").agg(
        hll_union_agg("sketch").alias("sketch")
    )


def estimate_active_organizations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct organizations at four grains. The input may be a union of several loads."""

    def label_if_grouped(column: str) -> Column:
        return when(grouping(column) == 0, column)

    grain = concat_ws("_", label_if_grouped("year"), label_if_grouped("region"))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.cube("year", "region")
        .agg(grain.alias("grain"), estimate.alias("organizations"))
        .replace("", "total", "grain")
        .fillna({column: ROLLUP_PLACEHOLDERS[column] for column in ("year", "region")})
        .select("grain", "year", "region", "organizations")
    )


def approx_active_organizations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the registered organizations by year and region from stored, mergeable sketches."""
    table = Warehouse(spark, warehouse_dir).table("dm", "active_organization_sketches")
    return estimate_active_organizations(
        table.replace(build_activity_sketches(read_valid(spark, data_dir, REGISTER)))
    )
