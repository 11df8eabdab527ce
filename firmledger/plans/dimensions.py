"""Dimension tables: organizations, locations and four SCD Type 2 organization histories."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from firmledger.functions.hashing import uuid_to_bytes, bytes_to_uuid
from firmledger.functions.keys import (
    LOCATION_COLUMNS,
    history_key,
    location_key,
    org_key,
)
from firmledger.operators.combine import union_by_name
from firmledger.operators.timelines import END, START, mark_runs
from firmledger.plans.periods import ORGANIZATION_KEY, build_valid_periods
from firmledger.plans.warehouse import TableSpec, Warehouse
from firmledger.sources.extracts import read_valid
from firmledger.sources.schemas import REGISTER, SOURCES


class Scd2Dimension(NamedTuple):
    """An SCD Type 2 dimension. A new row starts after a gap or when a tracked attribute changes."""

    name: str
    key: str
    attributes: tuple[str, ...]

    @property
    def spec(self) -> TableSpec:
        return TableSpec("dds", self.name, (self.key,))

    @property
    def row_start(self) -> str:
        """The timeline column holding the start date of the dimension row covering a period."""
        return f"{self.name}_since"

    @property
    def row_ends(self) -> str:
        """The timeline column flagging the last period of a dimension row."""
        return f"{self.name}_ends"


ORGANIZATIONS = TableSpec("dds", "dim_organizations", ("org_sk",))
LOCATIONS = TableSpec("dds", "dim_regions", ("geo_sk",))

NAME_HISTORY = Scd2Dimension(
    "dim_org_base", "org_base_sk", ("reg_number", "org_name", "org_short_name")
)
ACTIVITY_HISTORY = Scd2Dimension(
    "dim_org_activity", "org_activity_sk", ("activity_code_main",)
)
CATEGORY_HISTORY = Scd2Dimension("dim_org_cat", "org_cat_sk", ("category",))
LOCATION_HISTORY = Scd2Dimension("dim_org_geo", "org_geo_sk", ("geo_sk",))
HISTORIES = (NAME_HISTORY, ACTIVITY_HISTORY, CATEGORY_HISTORY, LOCATION_HISTORY)


def organizations(typed_sources: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct taxpayer numbers across all sources, with their surrogate keys."""
    tins = union_by_name(df.select("tin") for df in typed_sources).distinct()
    return tins.select(org_key(), "tin")


def build_locations(register: DataFrame) -> DataFrame:
    """Return the distinct locations in the typed register, with their surrogate keys."""
    return (
        register.select(*LOCATION_COLUMNS)
        .distinct()
        .select(location_key(), *LOCATION_COLUMNS)
    )


def build_marked_timeline(
    register: DataFrame, histories: Sequence[Scd2Dimension] = HISTORIES
) -> DataFrame:
    """Build the valid periods with ``org_sk`` and markers for each history's row boundaries.

    Marking reuses the sort that drops overlaps. Each dimension is then a filter on the result and
    needs no extra shuffle. For locations, only the key and region are shuffled.
    """
    attributes = [
        attribute for history in histories for attribute in history.attributes
    ]
    run_attributes = {history.name: history.attributes for history in histories}
    if "geo_sk" in attributes:
        with_geo_key = register.withColumn("geo_sk", uuid_to_bytes(location_key()))
        periods = build_valid_periods(with_geo_key, [*attributes, "region"])
        periods = periods.withColumn("geo_sk", bytes_to_uuid("geo_sk"))
        # Location keys can collide, so the region can change while ``geo_sk`` does not.
        run_attributes["region"] = ("region",)
    else:
        periods = build_valid_periods(register, attributes)
    return mark_runs(periods, ORGANIZATION_KEY, run_attributes).select("*", org_key())


def compact_timeline(timeline: DataFrame) -> DataFrame:
    """Merge adjacent periods with identical attributes in a timeline marked for all histories.

    The result yields the same histories and profile from fewer rows. The markers already identify
    every change, so no extra sort is needed.
    """
    is_run_end = greatest("region_ends", *(history.row_ends for history in HISTORIES))
    run_start = greatest("region_since", *(history.row_start for history in HISTORIES))
    return (
        timeline.filter(is_run_end)
        .withColumn(START, run_start)
        .drop("tin", "region_since", "region_ends")
    )


def extract_history_rows(timeline: DataFrame, history: Scd2Dimension) -> DataFrame:
    """Extract the rows of an SCD Type 2 dimension from a timeline marked for it."""
    return timeline.filter(history.row_ends).select(
        history_key(history.key, history.row_start),
        "org_sk",
        *history.attributes,
        col(history.row_start).alias(START),
        END,
    )


def build_history(register: DataFrame, history: Scd2Dimension) -> DataFrame:
    """Build an SCD Type 2 dimension from typed register rows."""
    return extract_history_rows(build_marked_timeline(register, [history]), history)


def _publish_history(
    history: Scd2Dimension, warehouse: Warehouse, data_dir: str
) -> DataFrame:
    dim_df = build_history(read_valid(warehouse.spark, data_dir, REGISTER), history)
    return warehouse.publish(history.spec, dim_df).rows


def dim_organizations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the organization dimension: each taxpayer number with a valid row in any source.

    Numbers are retained even if all their periods or metrics are dropped, so every ``org_sk``
    can be looked up.
    """
    dim_df = organizations(read_valid(spark, data_dir, source) for source in SOURCES)
    return Warehouse(spark, warehouse_dir).publish(ORGANIZATIONS, dim_df).rows


def dim_regions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the location dimension: each distinct location in the register's valid rows.

    On a key collision, the dimension is returned but not published; ``strict`` raises instead.
    """
    dim_df = build_locations(read_valid(spark, data_dir, REGISTER))
    return Warehouse(spark, warehouse_dir).publish(LOCATIONS, dim_df, strict).rows


def dim_org_base(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the history of registration numbers and names. Periods with nulls are never merged."""
    return _publish_history(NAME_HISTORY, Warehouse(spark, warehouse_dir), data_dir)


def dim_org_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the history of each organization's main activity code.

    Adjacent valid periods with the same code merge into one [``start_dt``, ``end_dt``) row.
    """
    return _publish_history(ACTIVITY_HISTORY, Warehouse(spark, warehouse_dir), data_dir)


def dim_org_cat(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the history of each organization's size category.

    Adjacent valid periods with the same category merge into one [``start_dt``, ``end_dt``) row.
    """
    return _publish_history(CATEGORY_HISTORY, Warehouse(spark, warehouse_dir), data_dir)


def dim_org_geo(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the history of each organization's location, referencing the location dimension.

    Adjacent valid periods with the same ``geo_sk`` merge into one row.
    """
    return _publish_history(LOCATION_HISTORY, Warehouse(spark, warehouse_dir), data_dir)
