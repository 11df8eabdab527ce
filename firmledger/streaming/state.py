"""Keyed tables for streaming updates, where each batch processes only the affected buckets."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from firmledger.operators.changes import IS_DELETE
from firmledger.operators.combine import union_by_name
from firmledger.sources.tables import Table

BUCKET = "bucket"


class HashPartitionedTable:
    """A table partitioned by the hash ``bucket`` of its key. All updates are idempotent."""

    def __init__(self, table: Table, key: Sequence[str], buckets: int):
        self._table = table
        self._key = list(key)
        self.bucket = pmod(xxhash64(*key), lit(buckets)).cast("int").alias(BUCKET)

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in ``df`` hash to."""
        return [bucket for (bucket,) in df.select(self.bucket).distinct().collect()]

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given buckets."""
        return self._table.read(buckets).drop(BUCKET)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._table.replace(self._bucketed(df))

    def merge(self, changes_df: DataFrame) -> DataFrame:
        """Upsert ``changes_df``, replacing all rows for its keys, and return the written rows."""
        return self._table.merge(self._bucketed(changes_df), self._key).drop(BUCKET)

    def rewrite(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows for ``keys_df`` with ``df``, deleting keys that have no new rows."""
        deletes_df = (
            keys_df.select(*self._key).distinct().withColumn(IS_DELETE, lit(True))
        )
        self.merge(union_by_name([df.withColumn(IS_DELETE, lit(False)), deletes_df]))

    def fold_in(
        self,
        batch_df: DataFrame,
        buckets: Sequence[int],
        merge_summaries: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge a batch into the summaries in ``buckets`` and return all summaries for its keys."""
        if self._table.exists():
            keys_df = batch_df.select(*self._key).distinct()
            batch_df = union_by_name(
                [self.read(buckets).join(keys_df, self._key, "left_semi"), batch_df]
            )
        return self.merge(merge_summaries(batch_df))

    def _bucketed(self, df: DataFrame) -> DataFrame:
        """Add the bucket column and rebalance on it to avoid one file per task in every bucket."""
        return df.select("*", self.bucket).hint("rebalance", BUCKET)
