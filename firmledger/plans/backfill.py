"""Point-in-time backfill of the yearly mart for each delivery date."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from firmledger.plans.facts import (
    ORG_YEAR_KEY,
    get_consistent_metrics,
    summarize_metrics,
)
from firmledger.plans.mart import build_mart
from firmledger.plans.ods import parse_run_date
from firmledger.plans.periods import ORGANIZATION_KEY, build_valid_periods
from firmledger.plans.profile import SOURCE_ATTRIBUTES, build_profile, year_range
from firmledger.plans.warehouse import Warehouse
from firmledger.sources.deliveries import (
    INPUT_DATE,
    Delivery,
    read_delivery_log,
    read_snapshots,
    get_latest_deliveries,
)
from firmledger.sources.schemas import SOURCES


def build_daily_marts(
    register: DataFrame, finance: DataFrame, headcount: DataFrame
) -> DataFrame:
    """Build the mart for every ``input_data_date`` in the typed snapshots.

    The date is part of every key, so all dates are processed independently in a single query plan.
    """
    entity = (INPUT_DATE, *ORGANIZATION_KEY)
    key = (INPUT_DATE, *ORG_YEAR_KEY)
    metrics = get_consistent_metrics(summarize_metrics(finance, headcount, key), key)
    year_bounds_by_date = broadcast(metrics.groupBy(INPUT_DATE).agg(year_range()))
    periods = build_valid_periods(register, SOURCE_ATTRIBUTES, entity).join(
        year_bounds_by_date, INPUT_DATE
    )
    return build_mart(
        build_profile(periods, metrics, entity, col("years")), scope=[INPUT_DATE]
    )


def metrics_by_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    redo_day: str | None = None,
    days_per_pass: int = 16,
) -> DataFrame:
    """Backfill the yearly mart for each delivery date, reproducing what was known at the time.

    Date partitions are written in batches, so a restart resumes with the unfinished dates. A
    completed date is rebuilt only if it has been redelivered or is passed as ``redo_day``.
    """
    table = Warehouse(spark, warehouse_dir).table(
        "dm", "metrics_by_snapshot", partition_by=INPUT_DATE
    )
    reprocess_date = parse_run_date(redo_day) if redo_day else None

    def write_batch(deliveries: Sequence[Delivery]) -> None:
        snapshots = (
            read_snapshots(spark, data_dir, source, deliveries) for source in SOURCES
        )
        ids_by_date = {
            str(delivery.day): delivery.delivery_id for delivery in deliveries
        }
        table.replace(
            build_daily_marts(*snapshots),
            partitions=ids_by_date,
            note=table.note() | ids_by_date,
        )

    completed = table.note()
    pending = [
        delivery
        for delivery in get_latest_deliveries(read_delivery_log(spark, data_dir))
        if delivery.day == reprocess_date
        or completed.get(str(delivery.day)) != delivery.delivery_id
    ]
    for deliveries in batched(pending, days_per_pass):
        write_batch(deliveries)
    if not table.exists():
        write_batch([])
    return table.read()
