"""Pre-load data quality checks on the raw sources and deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    sqrt,
    when,
)

from firmledger.operators.combine import union_by_name
from firmledger.operators.constraints import find_key_violations
from firmledger.plans.ods import DEFAULT_RUN_DATE, parse_run_date, quarantine_rows
from firmledger.plans.warehouse import Warehouse
from firmledger.runtime import run_concurrently
from firmledger.sources.deliveries import (
    INPUT_DATE,
    count_delivery_rows,
    get_delivery_rows,
    read_delivery_log,
    get_latest_deliveries,
)
from firmledger.sources.extracts import read_all_raw, read_feed
from firmledger.sources.schemas import SOURCES
from firmledger.sources.validation import (
    compute_column_counts,
    build_column_report,
    require_valid,
)


def load_gate_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report whether each source column passes its type and required-value rules.

    With ``strict``, a failing column raises ``InvalidRowsError``. A strict load runs the same
    check before it writes anything.
    """
    raw = read_all_raw(spark, data_dir)
    if strict:
        require_valid(raw)
    return build_column_report(raw)


def rejected_values(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Quarantine the invalid source rows, and list each missing or malformed value in them."""
    warehouse = Warehouse(spark, warehouse_dir)
    parsed_date = parse_run_date(run_date)
    raw = read_all_raw(spark, data_dir)
    writes = [
        partial(quarantine_rows, warehouse, raw[source], source, parsed_date)
        for source in raw
    ]
    return union_by_name(
        rejected.select(lit(source.name).alias("source_name"), "tin", inline("faults"))
        for source, rejected in zip(raw, run_concurrently(spark, writes))
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the primary keys in the raw sources that are duplicated or have a null component.

    The key is the taxpayer number plus ``key_part`` (the start date or year), compared as strings.
    """
    return union_by_name(
        find_key_violations(df, source.key)
        .withColumnRenamed(source.key[1], "key_part")
        .select(lit(source.name).alias("source_name"), "*")
        for source, df in read_all_raw(spark, data_dir).items()
    )


def delivery_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify deliveries as ``refused``, ``replaced`` or ``current`` for each source and date."""
    delivery_log = read_delivery_log(spark, data_dir)
    counts = union_by_name(
        count_delivery_rows(
            delivery_log, read_feed(spark, data_dir, source), source
        ).withColumn("source_name", lit(source.name))
        for source in SOURCES
    )
    is_rejected = col("invalid_rows") > 0
    priority_window = Window.partitionBy("source_name", INPUT_DATE).orderBy(
        is_rejected, desc("received_at"), desc("delivery_id")
    )
    verdict = (
        when(is_rejected, "refused")
        .when(row_number().over(priority_window) == 1, "current")
        .otherwise("replaced")
    )
    return counts.select(
        "delivery_id",
        "source_name",
        INPUT_DATE,
        "row_count",
        "invalid_rows",
        verdict.alias("verdict"),
    )


def delivery_drift(
    spark: SparkSession,
    data_dir: str,
    min_shift: float = 0.01,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Detect drift in the rate of null or malformed values for each delivery date and column.

    This catches a supplier that stops populating an optional column, which passes validation.
    Each rate is compared with that of the previous date that has rows. It is flagged as ``drifted``
    if it changed by at least ``min_shift`` and at least ``min_z_score`` standard errors.
    """
    deliveries = get_latest_deliveries(read_delivery_log(spark, data_dir))
    counts = union_by_name(
        compute_column_counts(
            get_delivery_rows(read_feed(spark, data_dir, source), deliveries),
            source,
            [INPUT_DATE],
        )
        for source in SOURCES
    )
    window = Window.partitionBy("source_name", "column_name").orderBy(INPUT_DATE)
    row_count = col("row_count")
    unusable_count = col("null_count") + col("malformed_count")
    prev_row_count = lag(row_count).over(window)
    prev_unusable_count = lag(unusable_count).over(window)
    rate = unusable_count / row_count
    prev_rate = prev_unusable_count / prev_row_count
    pooled_rate = (unusable_count + prev_unusable_count) / (row_count + prev_row_count)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / prev_row_count)
    )
    threshold = greatest(lit(min_shift), min_z_score * standard_error)
    return counts.select(
        "source_name",
        INPUT_DATE,
        "column_name",
        row_count,
        rate.alias("unusable_share"),
        prev_rate.alias("previous_share"),
        coalesce(F.abs(rate - prev_rate) >= threshold, lit(False)).alias("drifted"),
    )
