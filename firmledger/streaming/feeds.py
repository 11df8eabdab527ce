"""Streaming deduplication and load monitoring for the delivered extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    datediff,
    lit,
    trunc,
    when,
)

from firmledger.functions.dates import utc_day
from firmledger.functions.hashing import fingerprint
from firmledger.operators.combine import union_by_name
from firmledger.plans.periods import ENTRY_COLUMNS
from firmledger.sources.deliveries import INPUT_DATE, read_delivery_log
from firmledger.sources.schemas import REGISTER, SOURCES
from firmledger.sources.validation import is_valid, get_valid_rows
from firmledger.streaming.jobs import TriggerConfig, StreamJob

# A delivery is late if it is received more than this many days after its logical date.
GRACE_DAYS = 7


def stream_registry_dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate register entries across full extracts that largely overlap.

    Streaming ``dropDuplicates`` shuffles without partial aggregation, so one task would receive
    every duplicate of an entry. An aggregation combines them before the shuffle. Its state tracks
    when each entry was first and last seen, and an entry is new if both are in the same batch.
    Detecting duplicates never requires reading the output table.
    """
    job = StreamJob(spark, "registry_dedup", data_dir, warehouse_dir, trigger_config)
    entries_table = job.keyed_table("entries", ["fingerprint"])
    new_entries_df = (
        get_valid_rows(job.read_feed(REGISTER), REGISTER)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*ENTRY_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*ENTRY_COLUMNS, fingerprint(ENTRY_COLUMNS).alias("fingerprint"))
    )
    job.for_each_batch(new_entries_df, entries_table.merge, "update")
    return entries_table.read().select(*ENTRY_COLUMNS)


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count total, invalid and late rows for each of the three feeds by UTC month of receipt.

    The stream keeps two counters per source and delivery. Only these aggregates are joined to the
    delivery log, not the individual rows.
    """
    job = StreamJob(spark, "load_monitor", data_dir, warehouse_dir, trigger_config)
    delivery_table = job.table("deliveries")
    monthly_table = job.table("months")
    feeds_df = union_by_name(
        job.read_feed(source).select(
            lit(source.name).alias("source_name"),
            "delivery_id",
            is_valid(source).alias("is_valid"),
        )
        for source in SOURCES
    )
    counts_df = feeds_df.groupBy("source_name", "delivery_id").agg(
        count("*").alias("rows"), count_if(~col("is_valid")).alias("invalid")
    )
    received_date = utc_day("received_at")
    is_late = datediff(received_date, INPUT_DATE) > GRACE_DAYS

    def process_batch(batch_df: DataFrame) -> None:
        monthly_table.replace(
            delivery_table.replace(batch_df)
            .join(read_delivery_log(spark, data_dir), "delivery_id")
            .groupBy("source_name", trunc(received_date, "month").alias("month_start"))
            .agg(
                F.sum("rows").alias("row_count"),
                F.sum("invalid").alias("invalid_rows"),
                F.sum(when(is_late, col("rows")).otherwise(0)).alias("late_rows"),
                F.max(INPUT_DATE).alias("latest_data_date"),
            )
        )

    job.for_each_batch(counts_df, process_batch, "complete")
    return monthly_table.read()
