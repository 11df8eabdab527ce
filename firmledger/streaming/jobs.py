"""Shared streaming job infrastructure: source readers, warehouse paths and trigger settings.

No job sets a watermark, because a register can correct any year at any time. A job restarted with
the same warehouse resumes from its checkpoint. A batch replayed after a restart writes the same
rows again, so no rows are lost or duplicated.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmledger.filesystem import Journal, escape_glob
from firmledger.plans.warehouse import Warehouse
from firmledger.runtime import use_default_settings
from firmledger.sources.schemas import Source
from firmledger.sources.tables import Table
from firmledger.sources.validation import get_valid_rows
from firmledger.streaming.state import BUCKET, HashPartitionedTable

# Use RocksDB because state is never evicted and would outgrow the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and bucketing settings for a streaming job.

    Without an ``interval``, such as ``"5 minutes"``, the job processes the available files and
    stops. With one, it keeps polling for new files. Large tables are hash-partitioned into
    ``buckets``, and a batch reads only the affected ones. Aim for a few gigabytes per bucket; the
    bucket count is fixed on the first run.
    """

    files_per_batch: int = 10_000
    interval: str | None = None
    buckets: int = 16


class StreamJob:
    """A streaming job with its tables and checkpoints under ``streams/<name>`` in a warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        warehouse_dir: str | None,
        trigger_config: TriggerConfig,
    ):
        self._spark = spark
        self._home = Warehouse(spark, warehouse_dir).path("streams", name)
        self._data_dir = data_dir
        self._pace = trigger_config

    def read_valid(self, source: Source) -> DataFrame:
        """Read a source's extract as a stream of valid, typed rows."""
        return get_valid_rows(self._read(source.name, source.raw_schema), source)

    def read_feed(self, source: Source) -> DataFrame:
        """Read a source's feed as a stream of raw rows."""
        return self._read(source.feed_name, source.feed_schema)

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the named table in this job's directory."""
        return Table(self._spark, f"{self._home}/{name}", partition_by)

    def keyed_table(self, name: str, key: Sequence[str]) -> HashPartitionedTable:
        """Return a hash-partitioned table for growing data. The bucket count is shared job-wide."""
        layout = Journal(self._spark, f"{self._home}/_layout")
        if not layout.latest():
            layout.record({"buckets": self._pace.buckets})
        return HashPartitionedTable(
            self.table(name, BUCKET), key, layout.latest()["buckets"]
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> None:
        """Run the job, passing each micro-batch to ``process_batch``, which must be idempotent."""
        self.for_each_numbered_batch(
            stream_df, lambda batch, _batch_id: process_batch(batch), output_mode
        )

    def for_each_numbered_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> None:
        """Run the job, passing each batch and its ID to ``process_batch``. Replays reuse the ID."""
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _START_LOCK, use_default_settings(self._spark, _STATE_SETTINGS):
            query = writer.start(checkpointLocation=f"{self._home}/checkpoints/batches")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _read(self, name: str, schema: str) -> DataFrame:
        # A glob pattern lets the path be either a single file or a directory.
        pattern = f"{escape_glob(str(self._data_dir))}/{{{name}.parquet}}"
        # By default, Spark skips files more than a week older than the newest file it has read.
        reader = self._spark.readStream.schema(schema).option("maxFileAge", "36500d")
        return reader.option("maxFilesPerTrigger", self._pace.files_per_batch).parquet(
            pattern
        )


@contextmanager
def cache_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch within the context so that each Spark job does not reread its files."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
