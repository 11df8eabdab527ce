"""Streaming jobs that maintain the yearly fact tables.

The state store holds one fixed-size summary per organization and year, which records conflicts
permanently. Each micro-batch emits the updated summaries, and only those are merged into the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from firmledger.operators.changes import IS_DELETE
from firmledger.operators.versions import summarize_versions
from firmledger.plans.facts import (
    METRIC_COLUMNS,
    FINANCE_FACT,
    ORG_YEAR_KEY,
    summarize_metrics,
    mask_conflicting_metrics,
)
from firmledger.sources.schemas import FINANCE, HEADCOUNT
from firmledger.streaming.jobs import TriggerConfig, StreamJob


def stream_finance_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the finance fact table, deleting a year's row when a conflicting version arrives."""
    job = StreamJob(spark, "finance_fact", data_dir, warehouse_dir, trigger_config)
    table = job.keyed_table("fact", ["org_sk", "year"])
    summaries_df = summarize_versions(
        job.read_valid(FINANCE), ORG_YEAR_KEY, FINANCE.values
    )
    changes_df = summaries_df.select(
        *FINANCE_FACT.columns(), (~col("unanimous")).alias(IS_DELETE)
    )
    job.for_each_batch(changes_df, table.merge, "update")
    return table.read()


def stream_finance_headcount_join(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join finance and headcount on organization and year, regardless of arrival order.

    A stream-stream outer join requires a watermark and cannot retract rows. A single aggregation
    over both streams needs no watermark, and a late conflict retracts only the affected side.
    """
    job = StreamJob(
        spark, "finance_headcount_join", data_dir, warehouse_dir, trigger_config
    )
    table = job.keyed_table("joined", ORG_YEAR_KEY)
    has_finance = col("has_finance")
    has_headcount = col("has_headcount")
    sides = (
        when(has_finance & has_headcount, "both")
        .when(has_finance, "finance")
        .when(has_headcount, "headcount")
    )
    employees = col("employees_count")
    summaries_df = summarize_metrics(job.read_valid(FINANCE), job.read_valid(HEADCOUNT))
    changes_df = mask_conflicting_metrics(summaries_df).select(
        *ORG_YEAR_KEY,
        sides.alias("sides"),
        *METRIC_COLUMNS,
        when(employees > 0, col("revenue") / employees).alias("revenue_per_employee"),
        sides.isNull().alias(IS_DELETE),
    )
    job.for_each_batch(changes_df, table.merge, "update")
    return table.read()
