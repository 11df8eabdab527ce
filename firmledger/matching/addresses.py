"""Location imputation and mass registration detection from the register's free-text addresses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    lower,
    max_by,
    nullif,
    percentile_approx,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    when,
)

from firmledger.functions.keys import COORDINATE_COLUMNS
from firmledger.functions.text import normalize_text
from firmledger.runtime import Scratch
from firmledger.sources.extracts import read_valid
from firmledger.sources.schemas import REGISTER

# Matches the comma-separated address components for a postcode, street, house or room. A digit
# distinguishes the house "д. 5" from the village "д. Горки".
_STREET_LEVEL_PATTERN = (
    r"(?iu),\s*+(?:[0-9]{6}(?![^,])|д[.\s]\s*+[0-9]"
    r"|(?:ул|оф|пом|кв|комн|корп|стр|пер|пл|пр-кт|ш)[.\s])[^,]*+"
)
# Match the district ("... район") and town ("г. ...") components.
_DISTRICT_PATTERN = r"(?iu),\s*+([^,]+?\s(?:район|р-н))\s*+(?![^,])"
_TOWN_PATTERN = r"(?iu),\s*+(г|пгт|рп|пос|п|с|ст|д|х)[.\s]\s*+(\p{L}[^,]*+)"

_LOCALITY_KEY = ["region", "locality"]
_DISTRICT_KEY = ["region_key", "district_key"]
_PLACE_KEY = [*_DISTRICT_KEY, "town_key"]
_NAME_COLUMNS = ("area", "settlement", "settlement_type", "oktmo")
_MEDIAN_ACCURACY = 100


def mass_registration_addresses(
    spark: SparkSession, data_dir: str, min_organizations: int = 4, one_in: int = 5_000
) -> DataFrame:
    """Find addresses with an unusually high number of registered organizations.

    An address must have at least ``min_organizations`` and account for at least ``1 / one_in`` of
    all distinct (address, taxpayer number) pairs. The counts are exact.
    """
    register = read_valid(spark, data_dir, REGISTER)
    address_counts = register.groupBy("address_raw").agg(
        count_distinct("tin").alias("organizations")
    )
    total_pairs = address_counts.agg(F.sum("organizations")).scalar()
    threshold = greatest(lit(min_organizations), total_pairs / one_in)
    return address_counts.filter(col("organizations") >= threshold)


def fill_locations(register: DataFrame) -> DataFrame:
    """Impute missing location columns in typed register rows, preserving existing values.

    The district and town are parsed from the address. Other rows with the same place key supply
    the register's spelling, municipal code and coordinates. Where those are missing, names fall
    back to the parsed values, and coordinates to the median of the district's other towns.

    ``area_source``, ``settlement_source`` and ``coordinates_source`` record each value's origin:
    ``register``, ``same_place``, ``address``, ``same_district``, or null if it is still missing.
    """
    locality = regexp_replace(
        concat(lit(","), "address_raw"), _STREET_LEVEL_PATTERN, ""
    )
    with_locality = register.withColumn("locality", locality)
    scratch = Scratch(register.sparkSession)
    org_locations = scratch.keep(
        with_locality.select(
            "tin", *_LOCALITY_KEY, *_NAME_COLUMNS, *COORDINATE_COLUMNS
        ).distinct()
    )
    # Addresses have low cardinality once street and house are removed, so parse only distinct ones.
    localities = scratch.keep(
        _parse_localities(org_locations.select(*_LOCALITY_KEY).distinct())
    )
    gazetteer = scratch.keep(
        _build_gazetteer(org_locations.join(localities, _LOCALITY_KEY))
    )
    inferred_locations = scratch.advance(_infer_locations(localities, gazetteer))

    def build_source_column(name: str, is_present: Column) -> Column:
        return when(is_present, "register").otherwise(col(name)).alias(name)

    filled_columns = {
        name: coalesce(name, f"likely_{name}")
        for name in (*_NAME_COLUMNS, *COORDINATE_COLUMNS)
    }
    return with_locality.join(inferred_locations, _LOCALITY_KEY, "left").select(
        *(filled_columns.get(name, col(name)).alias(name) for name in register.columns),
        build_source_column("area_source", isnotnull("area")),
        build_source_column("settlement_source", isnotnull("settlement")),
        build_source_column("coordinates_source", isnotnull("lat") & isnotnull("lon")),
    )


def _parse_localities(localities: DataFrame) -> DataFrame:
    """Add the district and town parsed from each locality, and their normalized join keys."""

    def extract_group(pattern: str, group: int) -> Column:
        return nullif(trim(regexp_extract("locality", pattern, group)), lit(""))

    parsed_columns = {
        "written_area": extract_group(_DISTRICT_PATTERN, 1),
        "written_type": lower(extract_group(_TOWN_PATTERN, 1)),
        "written_town": extract_group(_TOWN_PATTERN, 2),
    }
    key_columns = {
        "region_key": normalize_text("region"),
        "district_key": coalesce(normalize_text("written_area"), lit("")),
        "town_key": normalize_text(concat("written_type", lit(" "), "written_town")),
    }
    return localities.withColumns(parsed_columns).withColumns(key_columns)


def _infer_locations(localities: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Infer each column's ``likely_`` value and its source, per region and locality."""
    district_coordinates = (
        gazetteer.filter(col("district_key") != "")
        .groupBy(*_DISTRICT_KEY)
        .agg(*(_median(axis).alias(f"district_{axis}") for axis in COORDINATE_COLUMNS))
    )

    def build_source_column(column: str, fallback: str, fallback_label: str) -> Column:
        return when(isnotnull(column), "same_place").when(
            isnotnull(fallback), fallback_label
        )

    return (
        localities.join(gazetteer, _PLACE_KEY, "left")
        .join(district_coordinates, _DISTRICT_KEY, "left")
        .select(
            *_LOCALITY_KEY,
            coalesce("area", "written_area").alias("likely_area"),
            coalesce("settlement", "written_town").alias("likely_settlement"),
            coalesce("settlement_type", "written_type").alias("likely_settlement_type"),
            col("oktmo").alias("likely_oktmo"),
            coalesce("lat", "district_lat").alias("likely_lat"),
            coalesce("lon", "district_lon").alias("likely_lon"),
            build_source_column("area", "written_area", "address").alias("area_source"),
            build_source_column("settlement", "written_town", "address").alias(
                "settlement_source"
            ),
            build_source_column("lat", "district_lat", "same_district").alias(
                "coordinates_source"
            ),
        )
    )


def _build_gazetteer(org_locations: DataFrame) -> DataFrame:
    """Build a lookup table with the most common names and the coordinates of each place.

    The mode is computed separately for each column, counting distinct organizations, not rows.
    If one point has a majority, it is taken as the town's coordinates; otherwise the median of the
    building coordinates is used.
    """
    grouping_sets = [
        [*_PLACE_KEY, *columns] for columns in (*zip(_NAME_COLUMNS), COORDINATE_COLUMNS)
    ]
    value_counts = org_locations.groupingSets(
        grouping_sets, *_PLACE_KEY, *_NAME_COLUMNS, *COORDINATE_COLUMNS
    ).agg(count_distinct("tin").alias("votes"))

    def get_mode(column: str) -> Column:
        return F.max(when(isnotnull(column), struct("votes", column)))[column]

    coordinate_votes = when(isnotnull("lat") & isnotnull("lon"), col("votes"))
    has_majority = 2 * F.max(coordinate_votes) > F.sum(coordinate_votes)
    return value_counts.groupBy(*_PLACE_KEY).agg(
        *(get_mode(name).alias(name) for name in _NAME_COLUMNS),
        *(
            when(has_majority, max_by(axis, coordinate_votes))
            .otherwise(_median(axis))
            .alias(axis)
            for axis in COORDINATE_COLUMNS
        ),
    )


def _median(column: str) -> Column:
    return percentile_approx(column, 0.5, _MEDIAN_ACCURACY)


def location_from_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid register rows with missing district, town and coordinates imputed.

    The values come from the free-text address and from other rows that name the same place. Three
    ``_source`` columns distinguish original values from imputed ones.
    """
    return fill_locations(read_valid(spark, data_dir, REGISTER))
