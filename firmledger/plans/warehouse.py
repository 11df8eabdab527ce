"""Warehouse layout (a folder per layer, a subfolder per table) and pre-publish key validation.

==========  ==========================================================
stg         delivered files, with all values as strings
ods, snps   valid, typed rows: the latest run and daily snapshots
dds         dimensions and facts
cdm         one profile per organization and year
dm          marts
quarantine  lines and rows rejected during a load
streams     each streaming job's tables and checkpoints
==========  ==========================================================
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from firmledger.errors import PrimaryKeyViolationError
from firmledger.filesystem import Folder
from firmledger.operators.constraints import KeyCheckResult, check_key
from firmledger.runtime import create_scratch_dir
from firmledger.sources.tables import LOAD_TS, RELEASES_DIR, Table, with_load_timestamp

logger = logging.getLogger(__name__)


class TableSpec(NamedTuple):
    """A table's layer, name and primary key."""

    layer: str
    name: str
    key: Sequence[str]

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Convert rows to the stored schema, adding ``load_ts`` for dimensions and facts."""
        return with_load_timestamp(df) if self.layer == "dds" else df


class PendingTable(NamedTuple):
    """A table's newly written rows, their key check result, and a callback to publish them."""

    spec: TableSpec
    rows: DataFrame
    check: KeyCheckResult
    publish: Callable[[], None]


class Warehouse:
    """The tables under one root folder, which defaults to an application-scoped scratch directory.

    No setup is required: layers and history tables are created on first write.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or create_scratch_dir(spark)).rstrip("/")

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join((self.root, *parts))

    def table(self, layer: str, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to a warehouse table, which need not exist yet."""
        return Table(self.spark, self.path(layer, name), partition_by)

    def table_of(self, spec: TableSpec) -> Table:
        """Return the table identified by ``spec``."""
        return self.table(spec.layer, spec.name)

    def tables(self) -> dict[str, Table]:
        """Return all published tables keyed by relative path, such as ``dds/dim_regions``."""
        root = Folder(self.spark, self.root)
        journals = root.names(f"*/*/{RELEASES_DIR}") + root.names(
            f"streams/*/*/{RELEASES_DIR}"
        )
        table_paths = [journal.removesuffix(f"/{RELEASES_DIR}") for journal in journals]
        tables = {path: Table(self.spark, self.path(path)) for path in table_paths}
        return {path: table for path, table in tables.items() if table.exists()}

    def register_views(self) -> None:
        """Register each table's current version as a temp view, such as ``dds_dim_regions``."""
        for path, table in self.tables().items():
            table.read().createOrReplaceTempView(path.replace("/", "_"))

    def unused_folders(self) -> list[str]:
        """List data folders that no table references. Cleanup is left to the warehouse's owner."""
        tables = self.tables().values()
        written = {folder for table in tables for folder in table.written_folders()}
        return sorted(written.difference(*(table.used_folders() for table in tables)))

    def publish(
        self, spec: TableSpec, df: DataFrame, strict: bool = False
    ) -> PendingTable:
        """Overwrite a table if its key check passes; otherwise readers keep the previous version.

        A failed check is logged or, with ``strict``, raises ``PrimaryKeyViolationError``. The check
        reads the written key columns, so the rows are computed only once.
        """
        pending = self.prepare(spec, df)
        violation_count = pending.check.broken_keys
        if pending.check.passed:
            pending.publish()
        elif strict:
            raise PrimaryKeyViolationError(
                f"{spec.name} has {violation_count} null or repeated key(s)"
            )
        else:
            logger.error("%s is withheld: %d broken key(s)", spec.name, violation_count)
        return pending

    def prepare(self, spec: TableSpec, df: DataFrame) -> PendingTable:
        """Write a table's new rows and check the primary key, leaving publishing to the caller."""
        table = self.table_of(spec)
        draft = table.write(spec.as_stored(df))
        check = check_key(draft.rows, spec.key)
        return PendingTable(
            spec, draft.rows.drop(LOAD_TS), check, partial(table.publish, draft)
        )
