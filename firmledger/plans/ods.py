"""Operational data store (ODS): each source's valid, typed rows as of a run date."""

import datetime as dt
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, when

from firmledger.plans.warehouse import Warehouse
from firmledger.runtime import run_concurrently
from firmledger.sources.deliveries import INPUT_DATE
from firmledger.sources.extracts import read_raw
from firmledger.sources.schemas import FINANCE, HEADCOUNT, REGISTER, Source
from firmledger.sources.tables import LOAD_TS, Table, with_load_timestamp
from firmledger.sources.validation import (
    REJECTED,
    get_invalid_rows,
    cast_and_validate_rows,
    get_rejected_raw_rows,
    require_valid,
)

DEFAULT_RUN_DATE = "2025-07-10"


def parse_run_date(text: str) -> dt.date:
    """Parse a ``YYYY-MM-DD`` date, raising ``ValueError`` for any other input."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"the run date must be written YYYY-MM-DD, not {text!r}")
    return dt.date.fromisoformat(text)


def get_typed_table(warehouse: Warehouse, source: Source) -> Table:
    """Return the ODS table holding a source's typed rows from the latest run."""
    return warehouse.table("ods", source.name)


def get_snapshot_table(warehouse: Warehouse, source: Source) -> Table:
    """Return a source's snapshot history table, partitioned by ``input_data_date``."""
    return warehouse.table("snps", source.name, partition_by=INPUT_DATE)


def load_sources(
    warehouse: Warehouse,
    raw: Mapping[Source, DataFrame],
    run_date: str,
    strict: bool = False,
    counts: Mapping[Source, Observation] | None = None,
) -> dict[Source, DataFrame]:
    """Cast raw extracts and store each as the run date's snapshot and as its typed table.

    Invalid rows are quarantined. With ``strict``, an invalid row in any extract raises
    ``InvalidRowsError`` instead, before anything is written. A source's observation in ``counts``
    records the ``row_count`` of its typed table during the write.
    """
    day, counts = parse_run_date(run_date), counts or {}
    if strict:
        require_valid(raw)
    load_tasks = [
        partial(_load_source, warehouse, raw[source], source, day, counts.get(source))
        for source in raw
    ]
    return dict(zip(raw, run_concurrently(warehouse.spark, load_tasks)))


def quarantine_rows(
    warehouse: Warehouse, raw: DataFrame, source: Source, day: dt.date
) -> DataFrame:
    """Overwrite the quarantine partition for ``day`` with the full invalid rows and their errors."""
    table = warehouse.table("quarantine", source.name, partition_by=INPUT_DATE)
    return table.replace(
        with_load_timestamp(
            get_invalid_rows(raw, source).withColumn(INPUT_DATE, lit(day))
        ),
        [day],
    )


def _load_source(
    warehouse: Warehouse,
    raw: DataFrame,
    source: Source,
    day: dt.date,
    count: Observation | None,
) -> DataFrame:
    snapshot_table = get_snapshot_table(warehouse, source)
    # Scan the extract once: invalid rows get a null date and land in a separate partition.
    validated_df = with_load_timestamp(
        cast_and_validate_rows(raw, source).withColumn(
            INPUT_DATE, when(isnull(REJECTED), day)
        )
    )
    if count is not None:
        validated_df = validated_df.observe(
            count, F.count(INPUT_DATE).alias("row_count")
        )
    staged = snapshot_table.write(validated_df)
    quarantine_rows(
        warehouse,
        get_rejected_raw_rows(staged.rows.filter(isnull(INPUT_DATE)), source),
        source,
        day,
    )
    snapshot = snapshot_table.narrow(
        staged, day, [*source.columns, INPUT_DATE, LOAD_TS]
    )
    # The rows are written once and published to both tables. Publish the snapshot first so the
    # typed table never exposes rows missing from the snapshot history.
    snapshot_table.publish(snapshot, [day], snapshot_table.note())
    get_typed_table(warehouse, source).publish(snapshot)
    return snapshot.rows


def _load_extract(
    source: Source, warehouse: Warehouse, data_dir: str, run_date: str, strict: bool
) -> DataFrame:
    raw = {source: read_raw(warehouse.spark, data_dir, source)}
    return load_sources(warehouse, raw, run_date, strict)[source].drop(LOAD_TS)


def ods_smb(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Cast the register extract, store it as the run date's snapshot and publish it.

    Invalid rows are quarantined with their validation errors. With ``strict``, they fail the load
    before anything is written.
    """
    return _load_extract(
        REGISTER, Warehouse(spark, warehouse_dir), data_dir, run_date, strict
    )


def ods_revexp(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Cast the finance extract, store it as the run date's snapshot and publish it.

    Duplicates and conflicts are left for the fact jobs. Invalid rows are handled as in ``ods_smb``.
    """
    return _load_extract(
        FINANCE, Warehouse(spark, warehouse_dir), data_dir, run_date, strict
    )


def ods_empl(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Cast the headcount extract, store it as the run date's snapshot and publish it.

    A missing count is valid; a malformed one is not. Invalid rows are handled as in ``ods_smb``.
    """
    return _load_extract(
        HEADCOUNT, Warehouse(spark, warehouse_dir), data_dir, run_date, strict
    )
