"""Full refresh: rebuild all tables layer by layer, from raw sources to the mart."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from firmledger.errors import PrimaryKeyViolationError, NotBuiltError
from firmledger.filesystem import Journal
from firmledger.plans import dimensions
from firmledger.plans.facts import FACTS, build_fact
from firmledger.plans.mart import MART, build_mart
from firmledger.plans.ods import DEFAULT_RUN_DATE, load_sources, parse_run_date
from firmledger.plans.profile import (
    PROFILE,
    read_periods_from_dimensions,
    build_profile_from_facts,
    year_range,
)
from firmledger.plans.staging import stage_lines, get_staging_table
from firmledger.plans.warehouse import PendingTable, TableSpec, Warehouse
from firmledger.runtime import (
    get_text_compression_codec,
    create_local_df,
    materialize,
    run_concurrently,
)
from firmledger.sources.extracts import read_all_raw
from firmledger.sources.file_lines import read_lines
from firmledger.sources.schemas import REGISTER, SOURCES, Source
from firmledger.sources.tables import LOAD_TS
from firmledger.sources.validation import require_valid

logger = logging.getLogger(__name__)

LAYERS = ("ods", "dds", "cdm", "dm")


class TableReport(NamedTuple):
    """Refresh result for one table. ODS tables have no key, so their ``duplicate_keys`` is None."""

    table_name: str
    layer: str
    row_count: int
    duplicate_keys: int | None
    published: bool


class RefreshRun:
    """A single warehouse refresh for a run date.

    Reads the ``raw`` extracts if given, otherwise the staging tables. Invalid rows are quarantined.
    A table with primary key violations is not published, but later layers still use its written
    rows, so that one run reports every failure. If the location dimension is not published, neither
    is the location history that references it. With ``strict``, invalid rows or key violations stop
    the run before the affected layer publishes anything.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_date: str,
        raw: Mapping[Source, DataFrame] | None = None,
        strict: bool = False,
    ):
        self._warehouse = warehouse
        self._run_date = parse_run_date(run_date).isoformat()
        self._raw = raw
        self._strict = strict
        self._progress = Journal(warehouse.spark, warehouse.path("_progress"))
        self._written: dict[str, DataFrame] = {}
        self._timeline: DataFrame | None = None
        self._fact_years: DataFrame | None = None

    def run(self, resume: bool = False) -> list[TableReport]:
        """Build all layers and return a report for each table.

        With ``resume``, an interrupted run for the same date continues after its last finished
        layer. A run that has already ended is always rerun in full.
        """
        progress = self._progress.latest()
        was_interrupted = (
            progress.get("run_date") == self._run_date and not progress["ended"]
        )
        finished = progress["finished"] if resume and was_interrupted else {}
        reports = []
        for layer in LAYERS:
            if layer in finished:
                reports += map(TableReport._make, finished[layer])
            else:
                reports += self._build(layer)
        return reports

    def run_layer(self, layer: str) -> list[TableReport]:
        """Build one layer from the stored upstream layer, which must be fully published."""
        upstream = LAYERS[: LAYERS.index(layer)]
        if len(self._finished_before(layer)) < len(upstream):
            raise NotBuiltError(
                f"{layer} needs a finished {upstream[-1]} layer of {self._run_date}"
            )
        return self._build(layer)

    def rows(self, layer: str, name: str) -> DataFrame:
        """Return the rows this run wrote to a table, falling back to the published version."""
        if name in self._written:
            return self._written[name]
        return self._warehouse.table(layer, name).read().drop(LOAD_TS)

    def _finished_before(self, layer: str) -> dict[str, list]:
        progress = self._progress.latest()
        finished = (
            progress["finished"] if progress.get("run_date") == self._run_date else {}
        )
        return {
            name: finished[name]
            for name in LAYERS[: LAYERS.index(layer)]
            if name in finished
        }

    def _build(self, layer: str) -> list[TableReport]:
        """Build a layer, first marking it and all downstream layers as unfinished."""
        if layer == "ods" and self._strict:
            require_valid(self._sources())
        finished = self._finished_before(layer)
        progress = {"run_date": self._run_date, "finished": finished, "ended": False}
        self._progress.record(progress)
        steps = {
            "ods": self._type,
            "dds": self._model,
            "cdm": self._profile,
            "dm": self._total,
        }
        reports = steps[layer]()
        unpublished = [report.table_name for report in reports if not report.published]
        should_abort = bool(unpublished) and self._strict
        if not unpublished and len(finished) == LAYERS.index(layer):
            finished[layer] = reports
        # Mark an aborted run as ended: its sources need correcting, so it must not be resumed.
        self._progress.record(progress | {"ended": should_abort or layer == LAYERS[-1]})
        if should_abort:
            raise PrimaryKeyViolationError(
                f"null or repeated keys in {', '.join(unpublished)}"
            )
        return reports

    def _sources(self) -> Mapping[Source, DataFrame]:
        return self._raw or {
            source: get_staging_table(self._warehouse, source).read()
            for source in SOURCES
        }

    def _type(self) -> list[TableReport]:
        observations = {source: Observation() for source in SOURCES}
        loaded = load_sources(
            self._warehouse, self._sources(), self._run_date, counts=observations
        )
        self._written |= {source.name: df for source, df in loaded.items()}
        counts = [observations[source].get["row_count"] for source in loaded]
        return [
            TableReport(
                f"ods_{source.name}", "ods", count, duplicate_keys=None, published=True
            )
            for source, count in zip(loaded, counts)
        ]

    def _model(self) -> list[TableReport]:
        ods_dfs = {source: self.rows("ods", source.name) for source in SOURCES}
        observations = {fact: Observation() for fact in FACTS}

        def prepare_histories() -> list[PendingTable]:
            timeline = dimensions.compact_timeline(
                dimensions.build_marked_timeline(ods_dfs[REGISTER])
            )
            self._timeline = materialize(
                timeline, get_text_compression_codec(self._warehouse.spark)
            )
            extract_rows = partial(dimensions.extract_history_rows, self._timeline)
            return self._prepare(
                {
                    history.spec: extract_rows(history)
                    for history in dimensions.HISTORIES
                }
            )

        def prepare_dimensions_and_facts() -> list[PendingTable]:
            facts = {
                fact.spec: build_fact(ods_dfs[fact.source], fact).observe(
                    observation, year_range()
                )
                for fact, observation in observations.items()
            }
            return self._prepare(
                {
                    dimensions.ORGANIZATIONS: dimensions.organizations(
                        ods_dfs.values()
                    ),
                    dimensions.LOCATIONS: dimensions.build_locations(ods_dfs[REGISTER]),
                    **facts,
                }
            )

        history_tables, other_tables = run_concurrently(
            self._warehouse.spark, [prepare_histories, prepare_dimensions_and_facts]
        )
        year_bounds = [
            (year,)
            for observation in observations.values()
            for year in observation.get["years"]
        ]
        self._fact_years = create_local_df(
            self._warehouse.spark, year_bounds, "year int"
        )
        return self._publish(history_tables + other_tables)

    def _profile(self) -> list[TableReport]:
        periods = self._timeline
        if periods is None:
            periods = read_periods_from_dimensions(self._warehouse)
        finance, headcount = (self.rows("dds", fact.name) for fact in FACTS)
        profile = build_profile_from_facts(
            periods, finance, headcount, self._fact_years
        )
        return self._publish(self._prepare({PROFILE: profile}))

    def _total(self) -> list[TableReport]:
        mart = build_mart(self.rows(PROFILE.layer, PROFILE.name))
        return self._publish(self._prepare({MART: mart}))

    def _prepare(self, tables: Mapping[TableSpec, DataFrame]) -> list[PendingTable]:
        actions = [
            partial(self._warehouse.prepare, spec, df) for spec, df in tables.items()
        ]
        return run_concurrently(self._warehouse.spark, actions)

    def _publish(self, pending: list[PendingTable]) -> list[TableReport]:
        failed = {table.spec.name for table in pending if not table.check.passed}
        blocked = (
            {table.spec.name for table in pending}
            if failed and self._strict
            else set(failed)
        )
        if dimensions.LOCATIONS.name in failed:
            blocked.add(dimensions.LOCATION_HISTORY.name)
        reports = []
        for spec, df, check, publish in pending:
            self._written[spec.name] = df
            if spec.name in blocked:
                logger.error(
                    "%s is withheld: broken keys in %s", spec.name, sorted(failed)
                )
            else:
                publish()
            counts = check.row_count, check.duplicate_keys
            reports.append(
                TableReport(spec.name, spec.layer, *counts, spec.name not in blocked)
            )
        return reports


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
    strict: bool = False,
    resume: bool = True,
) -> DataFrame:
    """Rebuild the warehouse from the extracts and report row and duplicate key counts per table.

    An interrupted run continues after its last finished layer. Disable ``resume`` if the extracts
    have changed since that run.
    """
    raw = read_all_raw(spark, data_dir)
    reports = RefreshRun(Warehouse(spark, warehouse_dir), run_date, raw, strict).run(
        resume
    )
    schema = "table_name string, layer string, row_count bigint, duplicate_keys bigint"
    return create_local_df(spark, reports, f"{schema}, published boolean").drop(
        "published"
    )


def yearly_smb_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Build the yearly mart from the extracts, storing every intermediate layer.

    The mart counts organizations and sums their revenue, expenditure and headcount by year,
    size category, region and activity class.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return _run_to_mart(
        RefreshRun(warehouse, run_date, read_all_raw(spark, data_dir), strict)
    )


def warehouse_from_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Stage records from delimited files, then build the yearly mart from them."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh = RefreshRun(warehouse, run_date, strict=strict)
    stage_lines(warehouse, read_lines(spark, data_dir))
    return _run_to_mart(refresh)


def _run_to_mart(refresh: RefreshRun) -> DataFrame:
    refresh.run()
    return refresh.rows(MART.layer, MART.name)
