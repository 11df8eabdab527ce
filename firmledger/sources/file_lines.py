"""Parse delimited files that arrive as one row per record, using each file's own header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    isnotnull,
    isnull,
    size,
    transform,
    when,
)

from firmledger.functions import records
from firmledger.runtime import materialize
from firmledger.sources.extracts import read_input
from firmledger.sources.schemas import Source

LINES_SCHEMA = "file_id bigint, line_no bigint, source_name string, raw_line string"
_FILE_KEY = ["file_id", "source_name"]
HEADER_LINE = 1


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed records of all delivered files."""
    return read_input(spark, data_dir, "file_lines", LINES_SCHEMA)


def validate_lines(
    lines: DataFrame, sources: Sequence[Source], layouts: DataFrame | None = None
) -> DataFrame:
    """Split the given sources' lines into ``fields`` and add a rejection ``reason``, if any.

    Headers are attached with a join rather than a window, so a very large file is still parsed in
    parallel. Pass ``layouts`` to reuse an existing result of ``materialize_file_layouts``.
    """
    lines = lines.filter(col("source_name").isin([source.name for source in sources]))
    layouts = materialize_file_layouts(lines, sources) if layouts is None else layouts
    raw_line = col("raw_line")
    reason = (
        when(isnull("positions"), "bad_header")
        .when(col("line_no") == HEADER_LINE, None)
        .when(~records.is_fully_split(raw_line, col("fields")), "bad_quoting")
        .when(size("fields") != col("field_count"), "field_count")
    )
    return (
        lines.join(layouts, _FILE_KEY, "left")
        # Unlike a projection, a generator is not inlined into later filters: lines are split once.
        .withColumn(
            "fields", explode(array(records.split_fields(raw_line)))
        ).withColumn("reason", reason)
    )


def materialize_file_layouts(lines: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Materialize each file's layout so that joins have accurate size statistics.

    ``positions`` is null if the header is invalid.
    """
    return materialize(_parse_headers(lines, sources))


def _parse_headers(lines: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Return the field count of each header line and, if it is valid, its column positions."""
    positions = [
        when(
            col("source_name") == source.name,
            records.column_positions(col("names"), source.columns),
        )
        for source in sources
    ]
    headers = lines.filter(col("line_no") == HEADER_LINE)
    return headers.withColumn("names", records.parse_header(col("raw_line"))).select(
        *_FILE_KEY,
        size("names").alias("field_count"),
        coalesce(*positions).alias("positions")
    )


def get_valid_line_rows(validated_lines: DataFrame, source: Source) -> DataFrame:
    """Return a source's valid data lines as string columns, with ``file_id`` and ``line_no``."""
    is_data = (col("source_name") == source.name) & (col("line_no") != HEADER_LINE)
    # Use array transforms: per-column expressions generate a method too large to JIT-compile.
    declared_fields = transform(
        "positions", lambda position: element_at("fields", position)
    )
    values = transform(
        transform(declared_fields, records.unquote), records.blank_to_null
    )
    columns = [
        col("values")[index].alias(name) for index, name in enumerate(source.columns)
    ]
    valid_lines = validated_lines.filter(is_data & isnull("reason"))
    return valid_lines.withColumn("values", values).select(
        "file_id", "line_no", *columns
    )


def get_skipped_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the skipped lines unchanged, each with the first rejection reason that applies."""
    skipped_lines = validated_lines.filter(isnotnull("reason"))
    return skipped_lines.select(
        "file_id", "line_no", "source_name", "reason", "raw_line"
    )
