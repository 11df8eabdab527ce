"""Helpers for unioning DataFrames and preparing them for joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_for_skewed_join(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(key).agg(...)`` for a result that will be joined on a possibly skewed key.

    The join would otherwise run in the same stage as the aggregation, where adaptive query
    execution can neither split a skewed partition nor measure the result's size. Grouping by a
    struct forces a separate shuffle for the join.
    """
    grouped = df.groupBy(struct(*key).alias("packed_key")).agg(*aggregates)
    return grouped.select("packed_key.*", "*").drop("packed_key")
