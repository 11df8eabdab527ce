"""Reports on valid but conflicting rows, which are dropped or cause key violations during a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from firmledger.functions.hashing import fingerprint
from firmledger.functions.keys import LOCATION_COLUMNS, location_key
from firmledger.operators.combine import union_by_name
from firmledger.operators.overlaps import count_overlaps, find_overlap_groups
from firmledger.plans.facts import ORG_YEAR_KEY
from firmledger.plans.periods import ENTRY_COLUMNS, ORGANIZATION_KEY, to_month_periods
from firmledger.plans.profile import SOURCE_ATTRIBUTES
from firmledger.sources.extracts import read_feed, read_raw, read_valid
from firmledger.sources.schemas import FINANCE, HEADCOUNT, REGISTER, Source
from firmledger.sources.validation import get_valid_rows


def geo_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct locations in the current extract or deliveries that share a surrogate key.

    A single collision blocks publishing of the location dimension; this report identifies it.
    """
    raw = union_by_name(
        [read_raw(spark, data_dir, REGISTER), read_feed(spark, data_dir, REGISTER)]
    )
    locations = (
        get_valid_rows(raw, REGISTER)
        .groupBy(*LOCATION_COLUMNS)
        .agg(count("*").alias("row_count"))
    )
    locations_per_key = count("*").over(Window.partitionBy("geo_sk"))
    return (
        locations.select(location_key(), "*")
        .select(
            "geo_sk",
            *LOCATION_COLUMNS,
            locations_per_key.alias("locations"),
            "row_count"
        )
        .filter(col("locations") > 1)
    )


def find_conflicting_years(typed_df: DataFrame, source: Source) -> DataFrame:
    """Find organization-years with conflicting versions, and the range of their first metric."""
    metric = col(source.values[0]).cast("double")
    return (
        typed_df.groupBy(*ORG_YEAR_KEY, *source.values)
        .count()
        .groupBy(*ORG_YEAR_KEY)
        .agg(
            count("*").alias("versions"),
            F.sum("count").alias("row_count"),
            F.min(metric).alias("lowest"),
            F.max(metric).alias("highest"),
        )
        .filter(col("versions") > 1)
        .select(lit(source.name).alias("source_name"), "*")
    )


def fact_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the organization-years dropped from the fact tables because of conflicting versions.

    The ``lowest`` and ``highest`` revenue or headcount show which to raise with the supplier.
    """
    return union_by_name(
        find_conflicting_years(read_valid(spark, data_dir, source), source)
        for source in (FINANCE, HEADCOUNT)
    )


def _read_distinct_periods(
    spark: SparkSession, data_dir: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one month-aligned period per distinct register entry, with the given attributes."""
    register = read_valid(spark, data_dir, REGISTER)
    columns = ["tin", *attributes, "start_date", "end_date"]
    entries = register.select(
        *columns, fingerprint(ENTRY_COLUMNS).alias("entry")
    ).distinct()
    return to_month_periods(entries.drop("entry"))


def overlapping_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the register entries rejected for overlap, with the number of entries each overlaps."""
    return count_overlaps(
        _read_distinct_periods(spark, data_dir, ["org_name"]), ORGANIZATION_KEY
    )


def overlap_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively overlapping entries; ``harmless`` means the reported attributes match."""
    periods = _read_distinct_periods(spark, data_dir, SOURCE_ATTRIBUTES)
    return find_overlap_groups(
        periods, ORGANIZATION_KEY, SOURCE_ATTRIBUTES
    ).withColumnRenamed("agree", "harmless")
