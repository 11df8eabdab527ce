"""Deduplication with conflict detection: keep a key only if all its rows have the same values.

Conflicts are detected from a fixed-size summary: each value column's minimum, maximum and null
flag. Summaries are partially aggregated before the shuffle, so hot keys cause no skew. Merging is
idempotent, so summaries can also be used as streaming state.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when


def to_version_summaries(df: DataFrame, values: Sequence[str]) -> DataFrame:
    """Convert each row to a single-row version summary."""
    max_cols = {f"{value}_max": col(value) for value in values}
    return df.withColumns(
        max_cols | {f"{value}_null": isnull(value) for value in values}
    )


def merge_version_summaries(
    summaries: DataFrame, key: Sequence[str], values: Sequence[str], *extra: Column
) -> DataFrame:
    """Merge summaries by key, adding ``extra`` aggregates. Each value column holds its minimum."""
    min_aggs = [F.min(value).alias(value) for value in values]
    summary_cols = [
        f"{value}_{suffix}" for value in values for suffix in ("max", "null")
    ]
    return summaries.groupBy(*key).agg(
        *min_aggs, *(F.max(c).alias(c) for c in summary_cols), *extra
    )


def has_single_version(values: Sequence[str]) -> Column:
    """Return whether a summary has exactly one version of ``values``. Null counts as a version."""

    def has_single_value(column: str) -> Column:
        has_null = col(f"{column}_null")
        all_equal = col(column) == col(f"{column}_max")
        return (
            when(has_null, isnull(column)).when(~has_null, all_equal).otherwise(False)
        )

    return reduce(operator.and_, map(has_single_value, values))


def summarize_versions(
    df: DataFrame, key: Sequence[str], values: Sequence[str], *extra: Column
) -> DataFrame:
    """Aggregate by key to each value's minimum, a ``unanimous`` (no conflict) flag and ``extra``."""
    summaries = merge_version_summaries(
        to_version_summaries(df, values), key, values, *extra
    )
    summary_cols = [
        f"{value}_{suffix}" for value in values for suffix in ("max", "null")
    ]
    return summaries.withColumn("unanimous", has_single_version(values)).drop(
        *summary_cols
    )


def deduplicate_and_drop_conflicts(
    df: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return one row per key, dropping keys with conflicting values."""
    return summarize_versions(df, key, values).filter("unanimous").drop("unanimous")
