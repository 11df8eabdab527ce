"""Readers for a data directory, where each input is a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from firmledger.sources.schemas import SOURCES, Source
from firmledger.sources.validation import get_valid_rows


def read_input(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read one input from the data directory with an explicit schema."""
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source's current extract with all columns as strings."""
    return read_input(spark, data_dir, source.name, source.raw_schema)


def read_all_raw(spark: SparkSession, data_dir: str) -> dict[Source, DataFrame]:
    """Read the current extracts of the three sources with all columns as strings."""
    return {source: read_raw(spark, data_dir, source) for source in SOURCES}


def read_valid(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read the valid rows of a source's current extract, cast to their declared types."""
    return get_valid_rows(read_raw(spark, data_dir, source), source)


def read_feed(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source's delivered extracts as string columns, with their ``delivery_id``."""
    return read_input(spark, data_dir, source.feed_name, source.feed_schema)
