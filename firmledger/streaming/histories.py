"""Streaming jobs that maintain history tables and the mart, where late data can change past results.

One row can merge, split or invalidate any of its organization's periods, so the whole organization
must be recomputed. Raw rows are not retained for this. Instead, a state table holds the same summary
per start month that the batch jobs use, and the batch operators run on the affected organizations.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, struct

from firmledger.operators.combine import union_by_name
from firmledger.operators.overlaps import merge_start_summaries, drop_overlapping
from firmledger.operators.timelines import START, merge_adjacent_periods
from firmledger.operators.versions import merge_version_summaries
from firmledger.plans.facts import (
    METRIC_COLUMNS,
    ORG_YEAR_KEY,
    get_consistent_metrics,
    union_metric_sources,
)
from firmledger.plans.mart import MART, MEASURES, build_mart
from firmledger.plans.periods import ORGANIZATION_KEY, to_entry_summaries
from firmledger.plans.profile import SOURCE_ATTRIBUTES, build_profile
from firmledger.runtime import run_concurrently
from firmledger.sources.schemas import FINANCE, HEADCOUNT, REGISTER
from firmledger.streaming.jobs import TriggerConfig, StreamJob, cache_batch
from firmledger.streaming.state import BUCKET


def stream_category_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the SCD Type 2 history of size categories from a stream of register rows.

    A late row can bridge two published periods or invalidate those it overlaps, so each batch
    rewrites the history of the affected organizations.
    """
    job = StreamJob(spark, "category_history", data_dir, warehouse_dir, trigger_config)
    state_table, history_table = (
        job.keyed_table(name, ORGANIZATION_KEY) for name in ("starts", "history")
    )
    attributes = ["category"]
    merge_summaries = partial(
        merge_start_summaries, entity=ORGANIZATION_KEY, attributes=attributes
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cache_batch(batch_df):
            affected_df = state_table.fold_in(
                batch_df, state_table.buckets_of(batch_df), merge_summaries
            )
        periods_df = merge_adjacent_periods(
            drop_overlapping(affected_df, ORGANIZATION_KEY),
            ORGANIZATION_KEY,
            attributes,
        )
        history_table.rewrite(affected_df, periods_df.drop("periods"))

    job.for_each_batch(
        to_entry_summaries(job.read_valid(REGISTER), attributes), process_batch
    )
    return history_table.read()


class _IncrementalMart:
    """Maintains the mart incrementally from stored summaries, the profile and per-bucket totals.

    The totals are written after the other state tables, and their metadata records the first and
    last fact year of each bucket.
    """

    def __init__(self, job: StreamJob):
        self._starts = job.keyed_table("starts", ORGANIZATION_KEY)
        self._summaries = job.keyed_table("figures", ORGANIZATION_KEY)
        self._profile = job.keyed_table("profile", ORGANIZATION_KEY)
        self._totals = job.table("totals", BUCKET)
        self.mart = job.table("mart")

    def update(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch of period starts and metrics, then refresh the mart."""
        with cache_batch(batch_df):
            buckets = self._starts.buckets_of(batch_df)
            affected_df = self._update_state(batch_df, buckets)
        stored_years = self._totals.note()
        years_by_bucket = stored_years | self._fact_years(buckets)
        if self._totals.exists() and _get_overall_year_range(
            years_by_bucket
        ) == _get_overall_year_range(stored_years):
            self._profile.rewrite(
                affected_df, self._profile_of(years_by_bucket, buckets, affected_df)
            )
        else:
            self._profile.replace(self._profile_of(years_by_bucket))
            buckets = None
        # Recompute instead of applying deltas, so retracting a huge value leaves no rounding error.
        profile_df = self._profile.read(buckets).select("*", self._profile.bucket)
        self._totals.replace(
            build_mart(profile_df, [BUCKET]).repartition(BUCKET),
            buckets,
            years_by_bucket,
        )
        sums = [F.sum(measure).alias(measure) for measure in MEASURES]
        self.mart.replace(self._totals.read().groupBy(*MART.key).agg(*sums))

    def _update_state(self, batch_df: DataFrame, buckets: list[int]) -> DataFrame:
        """Merge the batch into both state tables and return the affected organization keys."""
        merge_starts = partial(
            merge_start_summaries, entity=ORGANIZATION_KEY, attributes=SOURCE_ATTRIBUTES
        )
        merge_metrics = partial(
            merge_version_summaries, key=ORG_YEAR_KEY, values=METRIC_COLUMNS
        )
        is_period = isnotnull(START)
        merge_tasks = [
            partial(
                self._starts.fold_in, batch_df.filter(is_period), buckets, merge_starts
            ),
            partial(
                self._summaries.fold_in,
                batch_df.filter(~is_period),
                buckets,
                merge_metrics,
            ),
        ]
        written_dfs = run_concurrently(batch_df.sparkSession, merge_tasks)
        return union_by_name(
            df.select(*ORGANIZATION_KEY) for df in written_dfs
        ).distinct()

    def _fact_years(self, buckets: list[int]) -> dict[str, list[int]]:
        metrics_df = get_consistent_metrics(self._summaries.read(buckets))
        year_ranges = (
            metrics_df.groupBy(self._summaries.bucket)
            .agg(F.min("year"), F.max("year"))
            .collect()
        )
        return {str(bucket): [] for bucket in buckets} | {
            str(bucket): years for bucket, *years in year_ranges
        }

    def _profile_of(
        self,
        years_by_bucket: dict,
        buckets: list[int] | None = None,
        affected_df: DataFrame | None = None,
    ) -> DataFrame:
        """Build the profile for the organizations in ``affected_df``, or for all if omitted."""
        starts_df, metrics_df = self._starts.read(buckets), get_consistent_metrics(
            self._summaries.read(buckets)
        )
        if affected_df is not None:
            starts_df, metrics_df = (
                df.join(affected_df, "tin", "left_semi")
                for df in (starts_df, metrics_df)
            )
        bounds = (
            lit(year).cast("int").alias(name)
            for name, year in _get_overall_year_range(years_by_bucket).items()
        )
        return build_profile(
            drop_overlapping(starts_df, ORGANIZATION_KEY),
            metrics_df,
            years=struct(*bounds),
        )


def _get_overall_year_range(
    years_by_bucket: dict[str, list[int]],
) -> dict[str, int | None]:
    years = [year for bucket_years in years_by_bucket.values() for year in bucket_years]
    return {"first": min(years, default=None), "last": max(years, default=None)}


def stream_yearly_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the yearly mart from the three sources, correcting totals for late-arriving rows."""
    job = StreamJob(spark, "yearly_metrics", data_dir, warehouse_dir, trigger_config)
    incremental_mart = _IncrementalMart(job)
    starts_df = to_entry_summaries(job.read_valid(REGISTER), SOURCE_ATTRIBUTES)
    metrics_df = union_metric_sources(
        job.read_valid(FINANCE), job.read_valid(HEADCOUNT)
    )
    job.for_each_batch(union_by_name([starts_df, metrics_df]), incremental_mart.update)
    return incremental_mart.mart.read()
