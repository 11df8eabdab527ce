"""Split raw string rows into valid, typed rows and invalid rows with their validation errors."""

import operator
from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from firmledger.errors import InvalidRowsError
from firmledger.functions.parsing import parse_value, is_well_formed
from firmledger.operators.combine import union_by_name
from firmledger.sources.schemas import Field, Source

REJECTED = "rejected"


def _is_malformed(field: Field) -> Column:
    """Check whether a value fails to parse as the field's type. Nulls are not malformed."""
    if field.is_text:
        return lit(False)
    return isnotnull(field.name) & ~is_well_formed(col(field.name), field.data_type)


@cache
def _is_valid_field(field: Field) -> Column:
    """Check a value against the field's type and nullability. The result is never null."""
    if field.is_text:
        return isnotnull(field.name) if field.required else lit(True)
    well_formed = is_well_formed(col(field.name), field.data_type)
    if field.required:
        return isnotnull(field.name) & well_formed
    return isnull(field.name) | well_formed


@cache
def is_valid(source: Source) -> Column:
    """Check that a raw row has all required values and no malformed ones. Never null."""
    return reduce(operator.and_, map(_is_valid_field, source.checked_fields))


def _cast_expressions(source: Source) -> dict[str, Column]:
    fields = [field for field in source.fields if not field.is_text]
    return {
        field.name: parse_value(col(field.name), field.data_type) for field in fields
    }


def get_valid_rows(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return valid rows cast to the source's types. String and undeclared columns are unchanged."""
    return raw_df.filter(is_valid(source)).withColumns(_cast_expressions(source))


def cast_and_validate_rows(raw_df: DataFrame, source: Source) -> DataFrame:
    """Cast all rows where possible, keeping the raw values of invalid rows in ``rejected``."""
    rejected = when(~is_valid(source), array(*source.columns))
    return raw_df.select(*source.columns).withColumns(
        _cast_expressions(source) | {REJECTED: rejected}
    )


def get_rejected_raw_rows(validated_df: DataFrame, source: Source) -> DataFrame:
    """Return the rows rejected by ``cast_and_validate_rows`` with their original raw values."""
    raw_columns = [
        get(REJECTED, index).alias(name) for index, name in enumerate(source.columns)
    ]
    return validated_df.filter(isnotnull(REJECTED)).select(*raw_columns)


def get_invalid_rows(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return invalid raw rows with a ``faults`` array of (column_name, reason, raw_value)."""
    errors = array_compact(array(*map(_field_error, source.checked_fields)))
    return raw_df.filter(~is_valid(source)).withColumn("faults", errors)


@cache
def _field_error(field: Field) -> Column:
    error = struct(
        lit(field.name).alias("column_name"),
        when(isnull(field.name), "missing").otherwise("malformed").alias("reason"),
        col(field.name).alias("raw_value"),
    )
    return when(~_is_valid_field(field), error)


def build_column_report(raw_dfs: Mapping[Source, DataFrame]) -> DataFrame:
    """Return one row per source column with null and malformed counts and a ``passes`` flag."""
    counts_df = union_by_name(
        compute_column_counts(df, source) for source, df in raw_dfs.items()
    )
    is_missing_required = col("required") & (col("null_count") > 0)
    return counts_df.withColumn(
        "passes", (col("malformed_count") == 0) & ~is_missing_required
    )


def compute_column_counts(
    raw_df: DataFrame, source: Source, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows, nulls and malformed values per source column, within ``group_by`` if given."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
            count_if(_is_malformed(field)).alias("malformed_count"),
            lit(field.required).alias("required"),
        )
        for field in source.fields
    ]
    totals_df = raw_df.groupBy(*group_by).agg(array(*column_stats).alias("columns"))
    return totals_df.select(
        lit(source.name).alias("source_name"), *group_by, inline("columns")
    )


def require_valid(raw_dfs: Mapping[Source, DataFrame]) -> None:
    """Raise ``InvalidRowsError`` listing the failing columns if any row is invalid."""
    failed_columns = build_column_report(raw_dfs).filter(~col("passes")).collect()
    if failed_columns:
        details = (
            f"{row.source_name}.{row.column_name} "
            f"({row.null_count} null, {row.malformed_count} malformed)"
            for row in failed_columns
        )
        raise InvalidRowsError(f"invalid values in {', '.join(details)}")
