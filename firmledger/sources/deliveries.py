"""Read the delivery log and use it to select daily snapshots from a feed."""

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
)

from firmledger.runtime import create_local_df
from firmledger.sources.extracts import read_feed, read_input
from firmledger.sources.schemas import Source
from firmledger.sources.validation import is_valid, get_valid_rows

INPUT_DATE = "input_data_date"
LOG_SCHEMA = f"delivery_id bigint, {INPUT_DATE} date, received_at timestamp"


class Delivery(NamedTuple):
    """One load of the three sources for a logical date."""

    day: dt.date
    received_micros: int
    delivery_id: int

    @property
    def receipt(self) -> tuple[int, int]:
        """The sort key for deliveries of the same day: time received, then delivery ID."""
        return self.received_micros, self.delivery_id


def read_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery log, which has one row per load."""
    return read_input(spark, data_dir, "deliveries", LOG_SCHEMA)


def get_latest_deliveries(delivery_log: DataFrame) -> list[Delivery]:
    """Return each day's latest delivery (by time received, then ID), sorted by day.

    The list is collected to the driver to control the jobs. It has at most one entry per calendar
    day, regardless of feed size.
    """
    sort_key = struct(unix_micros("received_at"), "delivery_id")
    latest_per_day = delivery_log.groupBy(INPUT_DATE).agg(F.max(sort_key)).collect()
    return sorted(Delivery(day, *receipt) for day, receipt in latest_per_day)


def deliveries_to_metadata(
    deliveries: Sequence[Delivery],
) -> dict[str, tuple[int, int]]:
    """Serialize deliveries to table metadata, keyed by day."""
    return {str(delivery.day): delivery.receipt for delivery in deliveries}


def deliveries_from_metadata(metadata: Mapping[str, Sequence[int]]) -> list[Delivery]:
    """Deserialize deliveries from table metadata."""
    return [
        Delivery(dt.date.fromisoformat(day), *receipt)
        for day, receipt in metadata.items()
    ]


def filter_newer_deliveries(
    deliveries: Sequence[Delivery], loaded_deliveries: Sequence[Delivery]
) -> list[Delivery]:
    """Return deliveries whose day is not yet loaded or was loaded from an earlier delivery."""
    loaded_receipts = {delivery.day: delivery.receipt for delivery in loaded_deliveries}
    return [
        delivery
        for delivery in deliveries
        if delivery.receipt > loaded_receipts.get(delivery.day, ())
    ]


def count_delivery_rows(
    delivery_log: DataFrame, feed: DataFrame, source: Source
) -> DataFrame:
    """Add each delivery's ``row_count`` and ``invalid_rows`` in one source's feed to the log."""
    counts = feed.groupBy("delivery_id").agg(
        count("*").alias("row_count"), count_if(~is_valid(source)).alias("invalid_rows")
    )
    return delivery_log.join(counts, "delivery_id", "left").fillna(
        0, ["row_count", "invalid_rows"]
    )


def get_delivery_rows(feed: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    """Filter the feed to the given deliveries (at most one per day) and add ``input_data_date``."""
    day_by_id = {delivery.delivery_id: delivery.day for delivery in deliveries}
    # Predicate pushdown lets the scan skip the files of other deliveries.
    rows = feed.filter(col("delivery_id").isin(list(day_by_id)))
    if len(deliveries) == 1:
        return rows.withColumn(INPUT_DATE, lit(deliveries[0].day))
    lookup = create_local_df(
        feed.sparkSession, day_by_id.items(), f"delivery_id bigint, {INPUT_DATE} date"
    )
    return rows.join(broadcast(lookup), "delivery_id")


def read_snapshots(
    spark: SparkSession, data_dir: str, source: Source, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Read the valid, typed rows of the given deliveries, with their ``input_data_date``."""
    return get_valid_rows(
        get_delivery_rows(read_feed(spark, data_dir, source), deliveries), source
    )
