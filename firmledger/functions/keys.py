"""Warehouse surrogate keys. Each is a hash of the natural key, so it is stable across reruns."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

from firmledger.functions.hashing import uuid5
from firmledger.functions.numbers import format_plain_decimal

# The UUID namespace of each key. Changing one changes every stored key of its table.
NAMESPACES = {
    "org_sk": "00000000-0000-0000-0000-000000000000",
    "org_base_sk": "11111111-1111-1111-1111-111111111111",
    "org_activity_sk": "22222222-2222-2222-2222-222222222222",
    "org_cat_sk": "33333333-3333-3333-3333-333333333333",
    "org_geo_sk": "44444444-4444-4444-4444-444444444444",
    "org_fin_sk": "55555555-5555-5555-5555-555555555555",
    "org_empl_sk": "66666666-6666-6666-6666-666666666666",
    "geo_sk": "99999999-9999-9999-9999-999999999999",
}

# The location key's columns, in order, and the placeholder substituted for nulls.
PLACE_NAME_COLUMNS = ("region", "area", "settlement", "settlement_type", "oktmo")
COORDINATE_COLUMNS = ("lat", "lon")
LOCATION_COLUMNS = (*PLACE_NAME_COLUMNS, *COORDINATE_COLUMNS)
NULL_PLACEHOLDER = "__null__"


@cache
def org_key() -> Column:
    """Derive ``org_sk`` from ``tin``."""
    return uuid5(NAMESPACES["org_sk"], col("tin")).alias("org_sk")


@cache
def location_key() -> Column:
    """Derive ``geo_sk`` from the location columns. No delimiter is used, so keys can collide."""
    parts = [
        *PLACE_NAME_COLUMNS,
        *(format_plain_decimal(col(column)) for column in COORDINATE_COLUMNS),
    ]
    natural_key = concat(*(coalesce(part, lit(NULL_PLACEHOLDER)) for part in parts))
    return uuid5(NAMESPACES["geo_sk"], natural_key).alias("geo_sk")


@cache
def history_key(key: str, start: str = "start_dt") -> Column:
    """Derive the surrogate key of an SCD Type 2 row from ``org_sk`` and the row's start date."""
    return uuid5(NAMESPACES[key], concat("org_sk", col(start).cast("string"))).alias(
        key
    )


@cache
def fact_key(key: str) -> Column:
    """Derive the surrogate key of a yearly fact from ``tin`` and ``year``."""
    return uuid5(NAMESPACES[key], concat("tin", col("year").cast("string"))).alias(key)
