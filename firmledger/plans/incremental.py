"""Incremental loads that apply deliveries to stored tables by writing only the changes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, max_by, struct, zeroifnull

from firmledger.operators.changes import IS_DELETE, diff_to_changes, diff_by_key
from firmledger.operators.constraints import require_valid_key
from firmledger.operators.versions import summarize_versions
from firmledger.plans.dimensions import CATEGORY_HISTORY, build_history
from firmledger.plans.facts import (
    ORG_YEAR_KEY,
    get_consistent_metrics,
    summarize_metrics,
)
from firmledger.plans.mart import MART, MEASURES, build_mart
from firmledger.plans.periods import build_valid_periods
from firmledger.plans.profile import (
    PROFILE,
    SOURCE_ATTRIBUTES,
    build_profile,
    to_stored_profile,
)
from firmledger.plans.warehouse import TableSpec, Warehouse
from firmledger.runtime import materialize, run_concurrently
from firmledger.sources.deliveries import (
    INPUT_DATE,
    Delivery,
    deliveries_to_metadata,
    get_delivery_rows,
    deliveries_from_metadata,
    read_delivery_log,
    read_snapshots,
    get_latest_deliveries,
    filter_newer_deliveries,
)
from firmledger.sources.extracts import read_feed
from firmledger.sources.schemas import FINANCE, REGISTER, SOURCES
from firmledger.sources.tables import Table, with_load_timestamp
from firmledger.sources.validation import get_valid_rows


def sync_table(warehouse: Warehouse, spec: TableSpec, target: DataFrame) -> DataFrame:
    """Update a stored table to match ``target`` and return the diff between them.

    Only inserts, updates and deletes are written, in a single merge, so unchanged rows keep their
    ``load_ts``. An invalid primary key in ``target`` raises ``PrimaryKeyViolationError`` before any
    write. ``target`` is evaluated more than once and should be cheap to read.
    """
    table = warehouse.table_of(spec)
    require_valid_key(target, spec.key)
    diff = diff_by_key(table.read(), target, spec.key)
    table.merge(spec.as_stored(diff_to_changes(diff, spec.key)), spec.key)
    return diff


def dim_org_cat_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the latest delivery into the category history and return each row's merge action.

    If the table does not exist, it is first initialized from the previous delivery date.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    spec = CATEGORY_HISTORY.spec
    deliveries = get_latest_deliveries(read_delivery_log(spark, data_dir))

    def build_category_history(batch: Sequence[Delivery]) -> DataFrame:
        return build_history(
            read_snapshots(spark, data_dir, REGISTER, batch), CATEGORY_HISTORY
        )

    def initialize_if_missing() -> None:
        if not warehouse.table_of(spec).exists():
            warehouse.publish(spec, build_category_history(deliveries[-2:-1]))

    _, latest_history = run_concurrently(
        spark,
        [
            initialize_if_missing,
            lambda: materialize(build_category_history(deliveries[-1:])),
        ],
    )
    diff = sync_table(warehouse, spec, latest_history).withColumn(
        "row", coalesce("new", "old")
    )
    return diff.select(*spec.key, "row.*", "merge_action")


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the profile and mart from the latest delivery and return the old and new totals.

    Missing tables are first initialized from the previous delivery date. Each delivery is a full
    extract that shifts the end date of open periods, and a new fact year affects every
    organization. The profile is therefore rebuilt and diffed, which is cheaper than detecting
    changed organizations first. Mart aggregates are recomputed rather than adjusted by deltas, so
    rounding errors do not accumulate.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = get_latest_deliveries(read_delivery_log(spark, data_dir))

    def build_delivery_profile(batch: Sequence[Delivery]) -> DataFrame:
        register, *facts = (
            read_snapshots(spark, data_dir, source, batch) for source in SOURCES
        )
        metrics = get_consistent_metrics(summarize_metrics(*facts))
        return to_stored_profile(
            build_profile(build_valid_periods(register, SOURCE_ATTRIBUTES), metrics)
        )

    def initialize_if_missing() -> None:
        if not warehouse.table_of(PROFILE).exists():
            warehouse.publish(PROFILE, build_delivery_profile(deliveries[-2:-1]))
        if not warehouse.table_of(MART).exists():
            warehouse.publish(MART, build_mart(warehouse.table_of(PROFILE).read()))

    _, profile = run_concurrently(
        spark,
        [
            initialize_if_missing,
            lambda: materialize(build_delivery_profile(deliveries[-1:])),
        ],
    )
    _, mart_diff = run_concurrently(
        spark,
        [
            partial(sync_table, warehouse, PROFILE, profile),
            lambda: sync_table(warehouse, MART, materialize(build_mart(profile))),
        ],
    )
    count_col, *sum_cols = MEASURES
    return mart_diff.select(
        *MART.key,
        zeroifnull(f"new.{count_col}").alias(count_col),
        *(f"new.{sum_col}" for sum_col in sum_cols),
        zeroifnull(f"old.{count_col}").alias(f"previous_{count_col}"),
        col("old.revenue_sum").alias("previous_revenue_sum"),
    )


def upsert_finance(table: Table, feed: DataFrame, delivery: Delivery) -> None:
    """Upsert one delivery of a typed finance feed in a single merge, allowing out-of-order arrival.

    A conflicting year is stored as a tombstone (``unanimous`` is false), so a late-arriving older
    delivery cannot reinsert it. If the date has already been applied, years missing from the
    redelivery revert to the feed's latest version from earlier dates, or are deleted if none exists.
    """
    applied = deliveries_from_metadata(table.note())
    key = list(ORG_YEAR_KEY)
    changes = summarize_versions(
        get_delivery_rows(feed, [delivery]), [*key, INPUT_DATE], FINANCE.values
    )
    if any(d.day > delivery.day for d in applied):
        changes = changes.join(
            table.read().filter(col(INPUT_DATE) > delivery.day), key, "left_anti"
        )
    if any(d.day == delivery.day for d in applied):
        same_date_keys = (
            table.read().filter(col(INPUT_DATE) == delivery.day).select(*key)
        )
        retracted_keys = same_date_keys.join(changes, key, "left_anti")
        earlier_rows = get_delivery_rows(
            feed, [d for d in applied if d.day < delivery.day]
        )
        latest_version = max_by(
            struct(INPUT_DATE, *FINANCE.values, "unanimous"), INPUT_DATE
        ).alias("latest")
        versions = summarize_versions(
            earlier_rows.join(retracted_keys, key, "left_semi"),
            [*key, INPUT_DATE],
            FINANCE.values,
        )
        restored = retracted_keys.join(
            versions.groupBy(*key).agg(latest_version), key, "left"
        )
        changes = changes.unionByName(restored.select(*key, "latest.*"))
    changes = with_load_timestamp(changes).withColumn(IS_DELETE, isnull(INPUT_DATE))
    table.merge(changes, key, deliveries_to_metadata([*applied, delivery]))


def fct_finance_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a cumulative finance fact table with the latest version of each organization-year.

    Each run processes only deliveries not yet applied to the table, so the delivery log may hold
    either the full history or just the new entries.
    """
    table = Warehouse(spark, warehouse_dir).table("dds", "fct_finance_cumulative")
    feed = get_valid_rows(read_feed(spark, data_dir, FINANCE), FINANCE)
    latest_deliveries = get_latest_deliveries(read_delivery_log(spark, data_dir))
    for delivery in filter_newer_deliveries(
        latest_deliveries, deliveries_from_metadata(table.note())
    ):
        upsert_finance(table, feed, delivery)
    if not table.exists():
        empty_df = get_delivery_rows(feed, [])
        table.replace(
            with_load_timestamp(
                summarize_versions(
                    empty_df, [*ORG_YEAR_KEY, INPUT_DATE], FINANCE.values
                )
            )
        )
    return table.read().filter("unanimous").select(*FINANCE.columns, INPUT_DATE)
