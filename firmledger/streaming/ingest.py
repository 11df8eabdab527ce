"""Streaming ingestion of register deliveries into a date-partitioned history table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmledger.runtime import run_concurrently
from firmledger.sources.deliveries import (
    INPUT_DATE,
    deliveries_to_metadata,
    get_delivery_rows,
    deliveries_from_metadata,
    read_delivery_log,
    get_latest_deliveries,
    filter_newer_deliveries,
)
from firmledger.sources.schemas import REGISTER
from firmledger.sources.validation import get_invalid_rows, get_valid_rows
from firmledger.streaming.jobs import TriggerConfig, StreamJob, cache_batch

_COLUMNS = ("delivery_id", INPUT_DATE, *REGISTER.columns)


class _IngestRouter:
    """Routes rows to the history, staging or quarantine table. Each records its last batch ID."""

    def __init__(self, spark: SparkSession, job: StreamJob, data_dir: str):
        self._read_log = partial(read_delivery_log, spark, data_dir)
        self.history = job.table("history", INPUT_DATE)
        self._waiting = job.table("waiting", "delivery_id")
        self._quarantine = job.table("quarantine", "delivery_id")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the tables that have not committed it yet."""
        if not self.history.exists():
            current_deliveries = get_latest_deliveries(self._read_log())
        else:
            self.follow_log()
            current_deliveries = deliveries_from_metadata(self.history.note()["days"])
        valid_df = get_valid_rows(batch_df, REGISTER)
        is_current = col("delivery_id").isin(
            [delivery.delivery_id for delivery in current_deliveries]
        )
        dfs_by_table = {
            self.history: get_delivery_rows(valid_df, current_deliveries).select(
                *_COLUMNS
            ),
            self._waiting: valid_df.filter(~is_current),
            self._quarantine: get_invalid_rows(batch_df, REGISTER),
        }
        metadata = {
            "batch": batch_id,
            "days": deliveries_to_metadata(current_deliveries),
        }
        pending_tables = [
            table for table in dfs_by_table if table.note().get("batch") != batch_id
        ]
        with cache_batch(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                [partial(t.append, dfs_by_table[t], metadata) for t in pending_tables],
            )

    def follow_log(self) -> None:
        """Overwrite date partitions that have a newer delivery, unless a batch is partly committed."""
        metadata = self.history.note()
        if metadata["batch"] != self._waiting.note().get("batch"):
            return
        log_df = self._read_log()
        new_deliveries = filter_newer_deliveries(
            get_latest_deliveries(log_df), deliveries_from_metadata(metadata["days"])
        )
        if new_deliveries:
            staged_df = get_delivery_rows(self._waiting.read(), new_deliveries).select(
                *_COLUMNS
            )
            self.history.replace(
                staged_df,
                deliveries_to_metadata(new_deliveries),
                metadata
                | {"days": metadata["days"] | deliveries_to_metadata(new_deliveries)},
            )
        is_staged = col("delivery_id").isin(
            [int(partition) for partition in self._waiting.partitions()]
        )
        resolved_ids = [row.delivery_id for row in log_df.filter(is_staged).collect()]
        if resolved_ids:
            self._waiting.replace(
                self._waiting.read([]), resolved_ids, self._waiting.note()
            )


def stream_delivery_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest register deliveries into a typed daily history, quarantining only the invalid rows.

    The history table holds only the latest delivery for each date. Rows that arrive before their
    delivery is logged are staged in a separate table and moved to their date partition once it is.
    The delivery log is read before each batch and after the last one.
    """
    job = StreamJob(spark, "delivery_ingest", data_dir, warehouse_dir, trigger_config)
    router = _IngestRouter(spark, job, data_dir)
    job.for_each_numbered_batch(job.read_feed(REGISTER), router.take)
    router.follow_log()
    return router.history.read()
