"""Yearly profile: one row per organization and year, with full-year attributes and metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, struct

from firmledger.functions.hashing import uuid_to_bytes, bytes_to_uuid
from firmledger.functions.keys import org_key
from firmledger.operators.timelines import align_histories, get_full_year_values
from firmledger.plans.dimensions import (
    ACTIVITY_HISTORY,
    CATEGORY_HISTORY,
    LOCATION_HISTORY,
    LOCATIONS,
)
from firmledger.plans.facts import FACTS, METRIC_COLUMNS, read_metrics
from firmledger.plans.periods import ORGANIZATION_KEY, activity_class, read_periods
from firmledger.plans.warehouse import TableSpec, Warehouse

PROFILE = TableSpec("cdm", "org_year_profile", ("org_sk", "year"))

# Defaults for attributes with no single full-year value. Reports match on this exact spelling.
UNKNOWN_VALUES = {"category": -1, "region": "UNKOWN", "main_okved_class": "UNKOWN"}
YEAR_ATTRIBUTES = tuple(UNKNOWN_VALUES)
# Register columns from which the yearly attributes are derived.
SOURCE_ATTRIBUTES = ("category", "region", "activity_code_main")
PROFILE_COLUMNS = (*PROFILE.key, *YEAR_ATTRIBUTES, *METRIC_COLUMNS)


def year_range() -> Column:
    """Return an aggregate struct ``years`` with the min (``first``) and max (``last``) year."""
    return struct(F.min("year").alias("first"), F.max("year").alias("last")).alias(
        "years"
    )


def fact_year_range(facts: DataFrame) -> Column:
    """Return the facts' year range as a scalar subquery, used to bound the profile's years."""
    return facts.agg(year_range()).scalar()


def build_yearly_attributes(
    periods: DataFrame, years: Column, entity: Sequence[str] = ORGANIZATION_KEY
) -> DataFrame:
    """Return the full-year category, region and activity class for each organization and year.

    A gap or a change within the year makes the attribute unknown. Periods end on the first of the
    next month, so one that lasts through December adds a year in which all three are unknown.
    """
    classified = periods.select("*", activity_class())
    return get_full_year_values(classified, entity, YEAR_ATTRIBUTES, years).fillna(
        UNKNOWN_VALUES
    )


def build_profile(
    periods: DataFrame,
    metrics: DataFrame,
    entity: Sequence[str] = ORGANIZATION_KEY,
    years: Column | None = None,
) -> DataFrame:
    """Left join yearly attributes with metrics; ``years`` defaults to the metrics' year range."""
    years = fact_year_range(metrics) if years is None else years
    join_keys = [*entity, "year"]
    attributes = build_yearly_attributes(periods, years, entity)
    return attributes.join(
        metrics.select(*join_keys, *METRIC_COLUMNS), join_keys, "left"
    )


def read_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the profile from ``warehouse_dir`` if given, or compute it on the fly from the extracts.

    Alongside ``org_sk``, the ``organization`` column holds the cheapest available organization key.
    """
    if warehouse_dir:
        stored = Warehouse(spark, warehouse_dir).table_of(PROFILE).read()
        return stored.withColumn("organization", col("org_sk"))
    profile = build_profile(
        read_periods(spark, data_dir, SOURCE_ATTRIBUTES), read_metrics(spark, data_dir)
    )
    return profile.select(
        org_key(), *PROFILE_COLUMNS[1:], col("tin").alias("organization")
    )


def to_stored_profile(profile: DataFrame) -> DataFrame:
    """Convert a profile keyed by ``tin`` to the stored schema, keyed by ``org_sk``."""
    return profile.select(org_key(), *PROFILE_COLUMNS[1:])


def read_periods_from_dimensions(warehouse: Warehouse) -> DataFrame:
    """Rebuild the profile's input timeline, keyed by ``org_sk``, from the stored dimensions.

    Evaluating the result fails if the location dimension is stale and lacks a referenced location.
    """
    locations = warehouse.table_of(LOCATIONS).read().select("geo_sk", "region")
    region_history = (
        warehouse.table_of(LOCATION_HISTORY.spec)
        .read()
        .join(locations, "geo_sk", "left")
    )
    lookup_error = raise_error(
        concat(lit(f"{LOCATIONS.name} lacks the place "), "geo_sk")
    )
    histories = {
        "category": warehouse.table_of(CATEGORY_HISTORY.spec).read(),
        "region": region_history.withColumn("region", coalesce("region", lookup_error)),
        "activity_code_main": warehouse.table_of(ACTIVITY_HISTORY.spec).read(),
    }
    return align_histories(histories, ["org_sk"])


def build_profile_from_facts(
    periods: DataFrame,
    finance: DataFrame,
    headcount: DataFrame,
    fact_years: DataFrame | None = None,
) -> DataFrame:
    """Build the profile from a timeline keyed by ``org_sk`` and the two fact tables.

    Pass ``fact_years``, the min and max ``year`` of each fact table, to scan the facts only once.
    """
    if fact_years is None:
        fact_years = finance.select("year").union(headcount.select("year"))
    years = fact_year_range(fact_years)
    join_keys = list(PROFILE.key)
    binary_key = {"org_sk": uuid_to_bytes("org_sk")}
    profile = build_yearly_attributes(
        periods.withColumns(binary_key), years, ["org_sk"]
    )
    for fact in (finance, headcount):
        profile = profile.join(fact.withColumns(binary_key), join_keys, "left")
    return profile.withColumn("org_sk", bytes_to_uuid("org_sk")).select(
        *PROFILE_COLUMNS
    )


def org_year_profile(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    from_stored: bool = False,
) -> DataFrame:
    """Build the profile: full-year attributes and metrics for each organization and year.

    It is derived from the extracts or, with ``from_stored``, from the warehouse's dimensions and
    facts. Both inputs produce the same rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if from_stored:
        facts = (warehouse.table_of(fact.spec).read() for fact in FACTS)
        profile = build_profile_from_facts(
            read_periods_from_dimensions(warehouse), *facts
        )
    else:
        profile = read_profile(spark, data_dir).select(*PROFILE_COLUMNS)
    return warehouse.publish(PROFILE, profile).rows
