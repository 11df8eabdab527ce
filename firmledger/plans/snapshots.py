"""Snapshot histories: valid deliveries overwrite their date partition, invalid ones are rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmledger.plans.ods import get_snapshot_table
from firmledger.plans.warehouse import Warehouse
from firmledger.sources.deliveries import (
    INPUT_DATE,
    deliveries_to_metadata,
    count_delivery_rows,
    get_delivery_rows,
    deliveries_from_metadata,
    read_delivery_log,
    get_latest_deliveries,
    filter_newer_deliveries,
)
from firmledger.sources.extracts import read_feed
from firmledger.sources.schemas import FINANCE, HEADCOUNT, REGISTER, Source
from firmledger.sources.tables import LOAD_TS, Table, with_load_timestamp
from firmledger.sources.validation import get_valid_rows


def apply_deliveries(
    history: Table, delivery_log: DataFrame, feed: DataFrame, source: Source
) -> None:
    """Apply logged deliveries to a source's snapshot history, creating the table if needed.

    A delivery with any invalid row is rejected in full; an empty one clears its date partition.
    The result is equivalent to applying deliveries in order of receipt, but only the latest
    accepted delivery per date is written, and all partitions are replaced atomically.

    Table metadata tracks the delivery in each partition, so the log may be full or incremental:
    applied deliveries are not reprocessed and are never overwritten by older ones.
    """
    applied = deliveries_from_metadata(history.note())
    is_new = ~col("delivery_id").isin([delivery.delivery_id for delivery in applied])
    counts = count_delivery_rows(
        delivery_log.filter(is_new), feed.filter(is_new), source
    )
    pending = filter_newer_deliveries(
        get_latest_deliveries(counts.filter(col("invalid_rows") == 0)), applied
    )
    if pending or not history.exists():
        valid_df = get_valid_rows(get_delivery_rows(feed, pending), source).select(
            *source.columns, INPUT_DATE
        )
        history.replace(
            with_load_timestamp(valid_df),
            partitions=deliveries_to_metadata(pending),
            note=deliveries_to_metadata([*applied, *pending]),
        )


def _update_history(source: Source, warehouse: Warehouse, data_dir: str) -> DataFrame:
    spark = warehouse.spark
    history = get_snapshot_table(warehouse, source)
    apply_deliveries(
        history,
        read_delivery_log(spark, data_dir),
        read_feed(spark, data_dir, source),
        source,
    )
    return history.read().drop(LOAD_TS)


def snapshot_history_smb(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the latest valid register delivery for each date in the snapshot history.

    A delivery with any invalid row is rejected in full, so no date contains a partial extract.
    """
    return _update_history(REGISTER, Warehouse(spark, warehouse_dir), data_dir)


def snapshot_history_revexp(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the latest valid finance delivery for each date in the snapshot history."""
    return _update_history(FINANCE, Warehouse(spark, warehouse_dir), data_dir)


def snapshot_history_empl(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the latest valid headcount delivery for each date in the snapshot history."""
    return _update_history(HEADCOUNT, Warehouse(spark, warehouse_dir), data_dir)
