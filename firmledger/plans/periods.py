"""Valid month-aligned periods from the register, used to build every history.

Rows that differ only in their free-text address are deduplicated into one entry, and entries are
expanded to whole months. Entries for the same taxpayer number that overlap in any month are all
dropped, because there is no way to determine which is correct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, substring_index

from firmledger.operators.overlaps import (
    to_start_summaries,
    merge_start_summaries,
    drop_overlapping,
    expand_to_months,
)
from firmledger.sources.extracts import read_valid
from firmledger.sources.schemas import REGISTER

ORGANIZATION_KEY = ("tin",)
ENTRY_COLUMNS = tuple(column for column in REGISTER.columns if column != "address_raw")
ATTRIBUTES = tuple(
    column
    for column in ENTRY_COLUMNS
    if column not in ("tin", "start_date", "end_date")
)


def activity_class() -> Column:
    """Return ``main_okved_class``, the part of the activity code before the first dot."""
    return substring_index("activity_code_main", ".", 1).alias("main_okved_class")


def to_month_periods(register: DataFrame) -> DataFrame:
    """Add the month range [``start_dt``, ``end_dt``) to typed register rows; drop empty ranges."""
    return expand_to_months(register, "start_date", "end_date")


def to_entry_summaries(
    register: DataFrame,
    attributes: Sequence[str],
    entity: Sequence[str] = ORGANIZATION_KEY,
) -> DataFrame:
    """Convert typed register rows to mergeable summaries with only the given attributes."""
    return to_start_summaries(
        to_month_periods(register), ENTRY_COLUMNS, [*entity, *attributes]
    )


def summarize_period_starts(
    register: DataFrame,
    attributes: Sequence[str],
    entity: Sequence[str] = ORGANIZATION_KEY,
) -> DataFrame:
    """Aggregate typed register rows to one summary per organization and start month."""
    return merge_start_summaries(
        to_entry_summaries(register, attributes, entity), entity, attributes
    )


def build_valid_periods(
    register: DataFrame,
    attributes: Sequence[str],
    entity: Sequence[str] = ORGANIZATION_KEY,
) -> DataFrame:
    """Build each organization's timeline, shuffling only the requested attributes."""
    return drop_overlapping(
        summarize_period_starts(register, attributes, entity), entity
    )


def read_periods(
    spark: SparkSession, data_dir: str, attributes: Sequence[str]
) -> DataFrame:
    """Read the current register extract and build its timelines."""
    return build_valid_periods(read_valid(spark, data_dir, REGISTER), attributes)


def clean_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register's month-aligned periods without duplicates, empty ranges or overlaps.

    Every history is built from these periods. Entries that overlap in any month are all dropped,
    because there is no way to determine which is correct.
    """
    return read_periods(spark, data_dir, ATTRIBUTES)


def registry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate register rows, keeping one address per entry and the row count as ``copies``."""
    grouped = read_valid(spark, data_dir, REGISTER).groupBy(*ENTRY_COLUMNS)
    deduplicated = grouped.agg(
        F.min("address_raw").alias("address_raw"), count("*").alias("copies")
    )
    return deduplicated.select(*REGISTER.columns, "copies")
