"""Primary key checks."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
    xxhash64,
    zeroifnull,
)

from firmledger.errors import PrimaryKeyViolationError
from firmledger.functions.hashing import fingerprint


class KeyCheckResult(NamedTuple):
    """Counts of total rows, rows that repeat a key, and null or duplicate key values."""

    row_count: int
    duplicate_keys: int
    broken_keys: int

    @property
    def passed(self) -> bool:
        return self.broken_keys == 0


def _has_null_key_column(key: Sequence[str]) -> Column:
    return reduce(operator.or_, map(isnull, key))


def _violation_type(key: Sequence[str]) -> Column:
    """Return the violation type for a key value with ``row_count`` rows, or null if it is valid."""
    return when(_has_null_key_column(key), "null_key").when(
        col("row_count") > 1, "duplicate"
    )


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each null or duplicate key with ``problem``, ``row_count`` and ``distinct_rows``."""
    versions = df.groupBy(*key, fingerprint(df.columns).alias("version")).count()
    key_counts = versions.groupBy(*key).agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )
    classified = key_counts.select(
        *key, _violation_type(key).alias("problem"), "row_count", "distinct_rows"
    )
    return classified.filter(isnotnull("problem"))


def check_key(df: DataFrame, key: Sequence[str]) -> KeyCheckResult:
    """Count the violations that ``find_key_violations`` would list, reading only the key columns.

    Distinct hashes imply distinct keys, so a valid table shuffles only the hashes. Falls back to
    counting the keys themselves if any key contains a null or any hash is repeated.
    """
    hash_counts = df.groupBy(
        when(~_has_null_key_column(key), xxhash64(*key)).alias("hash")
    ).count()
    is_suspect = isnull("hash") | (col("count") > 1)
    row_count, suspect_count = hash_counts.agg(
        zeroifnull(F.sum("count")), count_if(is_suspect)
    ).first()
    if not suspect_count:
        return KeyCheckResult(row_count, 0, 0)
    key_counts = df.groupBy(*key).agg(count("*").alias("row_count"))
    totals = key_counts.agg(
        zeroifnull(F.sum("row_count")), count("*"), count(_violation_type(key))
    )
    row_count, distinct_keys, violation_count = totals.first()
    return KeyCheckResult(row_count, row_count - distinct_keys, violation_count)


def require_valid_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``PrimaryKeyViolationError`` unless the key is unique and non-null."""
    result = check_key(df, key)
    if not result.passed:
        raise PrimaryKeyViolationError(
            f"{result.broken_keys} value(s) of {tuple(key)} are null or repeated"
        )
