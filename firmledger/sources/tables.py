"""Parquet tables updated with the write-audit-publish pattern.

Spark's overwrite deletes a table before writing the new data, and dynamic partition overwrite
leaves a stale partition in place when the new input is empty. Here each write goes to its own
folder, and a small release manifest, written last, lists the folders that make up the table. A job
that stops or fails a check before that commit has no effect on readers.
"""

import posixpath
from collections import Counter
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructType

from firmledger.errors import NotBuiltError
from firmledger.filesystem import Folder, Journal, escape_glob
from firmledger.operators.changes import CHANGE_NO, IS_DELETE, apply_changes
from firmledger.runtime import get_text_compression_codec

LOAD_TS = "load_ts"

RELEASES_DIR = "_releases"
# Hidden from direct reads of the table's folder, which would otherwise mix several releases.
_WRITES_DIR = "_writes"
_WRITE_PREFIX = "write=id-"
# Maximum number of change folders per partition that are merged on read.
_MAX_PENDING_MERGES = 10


def with_load_timestamp(rows: DataFrame) -> DataFrame:
    """Add a ``load_ts`` column with the time of the write."""
    return rows.withColumn(LOAD_TS, current_timestamp())


@dataclass(frozen=True)
class PendingWrite:
    """Staged rows that can be validated but are not yet published.

    ``folders`` are relative to ``home``, the writes directory of the table that staged them.
    """

    rows: DataFrame
    home: str
    folders: list[str]


class Table:
    """A stored table, optionally partitioned by one column. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.partition_by = partition_by
        self.path = str(path).rstrip("/")
        self._home = f"{self.path}/{_WRITES_DIR}"
        self._folder = Folder(spark, self._home)
        self._releases = Journal(spark, f"{self.path}/{RELEASES_DIR}")
        self._retired: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has been published."""
        return bool(self._releases.latest())

    def note(self) -> dict:
        """Return the metadata stored with the current release, such as its loaded deliveries."""
        return self._releases.latest().get("note", {})

    def partitions(self) -> set[str]:
        """Return the partition values that have a folder, as strings."""
        return {
            folder.rpartition("=")[2]
            for folder in self._releases.latest().get("folders", [])
        }

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current release, pruning to ``partitions``, if given, before listing files."""
        release = self._releases.latest()
        if not release:
            raise NotBuiltError(f"{self.path} has not been published")
        if partitions is not None:
            release = _filter_release_partitions(
                release, {f"{self.partition_by}={value}" for value in partitions}
            )
        return self._rows(release)

    def write(self, rows: DataFrame) -> PendingWrite:
        """Stage rows in a new folder without publishing them."""
        name = self._folder.new_child(_WRITE_PREFIX)
        writer = rows.write.option(
            "compression", get_text_compression_codec(self.spark)
        )
        writer.parquet(f"{self._home}/{name}", partitionBy=self.partition_by)
        folders = [name]
        if self.partition_by:
            partition_names = Folder(self.spark, f"{self._home}/{name}").names(
                f"{self.partition_by}=*"
            )
            folders = [f"{name}/{partition}" for partition in partition_names]
        if not folders:
            self._folder.discard_own({name})
        return PendingWrite(
            self._read(self._home, folders, rows.schema), self._home, folders
        )

    def narrow(
        self, pending_write: PendingWrite, partition: object, columns: Sequence[str]
    ) -> PendingWrite:
        """Restrict a pending write to one partition and ``columns``, deleting other partitions."""
        retained_folders = [
            folder
            for folder in pending_write.folders
            if folder.endswith(f"={partition}")
        ]
        self._folder.discard_own(set(pending_write.folders) - set(retained_folders))
        schema = pending_write.rows.select(*columns).schema
        return PendingWrite(
            self._read(self._home, retained_folders, schema),
            self._home,
            retained_folders,
        )

    def publish(
        self,
        pending_write: PendingWrite,
        partitions: Iterable | None = None,
        note: dict | None = None,
    ) -> None:
        """Commit a pending write, overwriting the whole table or only the given partitions.

        A given partition with no staged rows becomes empty. A whole table may also be replaced by
        another table's pending write, in which case the two tables share its files.
        """
        folders = list(pending_write.folders)
        if partitions is not None:
            replaced_suffixes = tuple(
                f"/{self.partition_by}={value}" for value in partitions
            )
            if pending_write.home != self._home or not all(
                folder.endswith(replaced_suffixes) for folder in folders
            ):
                raise ValueError(
                    f"the rows for {self.path} lie outside the partitions to replace"
                )
            existing_folders = self._releases.latest().get("folders", [])
            folders += [
                folder
                for folder in existing_folders
                if not folder.endswith(replaced_suffixes)
            ]
        relative_home = posixpath.relpath(pending_write.home, self._home)
        schema = pending_write.rows.schema.jsonValue()
        self._release(
            {"home": relative_home, "folders": folders, "schema": schema}, note
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable | None = None,
        note: dict | None = None,
    ) -> DataFrame:
        """Write and publish in one step, and return the written rows."""
        pending_write = self.write(rows)
        self.publish(pending_write, partitions, note)
        return pending_write.rows

    def append(self, rows: DataFrame, note: dict | None = None) -> None:
        """Append rows, creating the table if needed. Do not use on tables updated by ``merge``."""
        pending_write = self.write(rows)
        existing_folders = self._releases.latest().get("folders", [])
        self.publish(
            PendingWrite(
                pending_write.rows,
                pending_write.home,
                existing_folders + pending_write.folders,
            ),
            note=note,
        )

    def merge(
        self, changes: DataFrame, key: Sequence[str], note: dict | None = None
    ) -> DataFrame:
        """Upsert ``changes``, replacing all rows with matching keys, or create the table.

        A change whose optional ``is_delete`` column is true deletes its key's rows and adds none.
        In a partitioned table, the key must determine the partition. Only the changes are written,
        and the written rows are returned. The merge is idempotent, so a batch can safely be
        replayed.
        """
        if IS_DELETE not in changes.columns:
            changes = changes.withColumn(IS_DELETE, lit(False))
        release = self._releases.latest()
        if release.get("key", list(key)) != list(key):
            raise ValueError(f"{self.path} cannot be merged by {tuple(key)}")
        if not release:
            return self.replace(
                changes.filter(~col(IS_DELETE)).drop(IS_DELETE), note=note
            )
        release, change_no = self._tidied(release), release.get("merged", 0)
        columns = StructType.fromJson(release["schema"]).names
        pending_write = self.write(
            changes.select(*columns, lit(change_no).alias(CHANGE_NO), IS_DELETE)
        )
        change_folders = release.get("merges", []) + pending_write.folders
        self._release(
            release
            | {"merges": change_folders, "merged": change_no + 1, "key": list(key)},
            note,
        )
        return pending_write.rows.select(*columns)

    def written_folders(self) -> set[str]:
        """Return the paths of all of this table's write folders, published or not."""
        return {
            self._folder.resolve(name)
            for name in self._folder.names(f"{_WRITE_PREFIX}*")
        }

    def used_folders(self) -> set[str]:
        """Return the paths of the write folders referenced by the current release."""
        release = self._releases.latest()
        names = [f"{release['home']}/{name}" for name in _writes(release, "folders")]
        return set(map(self._folder.resolve, [*names, *_writes(release, "merges")]))

    def _rows(self, release: dict) -> DataFrame:
        schema = StructType.fromJson(release["schema"])
        base_rows = self._read(
            self._folder.resolve(release["home"]), release["folders"], schema
        )
        if not release.get("merges"):
            return base_rows
        return apply_changes(base_rows, self._changes(release), release["key"])

    def _changes(self, release: dict) -> DataFrame:
        schema = StructType.fromJson(release["schema"])
        change_schema = schema.add(CHANGE_NO, "integer").add(IS_DELETE, "boolean")
        return self._read(self._home, release["merges"], change_schema)

    def _tidied(self, release: dict) -> dict:
        """Compact partitions that have too many change folders and return the updated release.

        A partition is rewritten only once its changes reach half the size of its base data. Until
        then they are compacted into one folder, so small changes never trigger a large rewrite.
        """

        def needs_rewrite(partition: str) -> bool:
            partition_release = _filter_release_partitions(release, {partition})
            base_size = sum(
                self._folder.size(f"{partition_release['home']}/{folder}")
                for folder in partition_release["folders"]
            )
            return (
                2 * sum(map(self._folder.size, partition_release["merges"]))
                >= base_size
            )

        merge_counts = Counter(map(_part, release.get("merges", [])))
        to_compact = {
            partition
            for partition, count in merge_counts.items()
            if count >= _MAX_PENDING_MERGES
        }
        to_rewrite = set(filter(needs_rewrite, to_compact))
        compacted_release = release | {
            "merges": _filter_release_partitions(
                release, merge_counts.keys() - to_compact
            )["merges"]
        }
        if to_compact - to_rewrite:
            changes = self._changes(
                _filter_release_partitions(release, to_compact - to_rewrite)
            )
            compacted_release["merges"] += self.write(changes).folders
        if to_rewrite:
            unchanged_folders = [
                folder
                for folder in release["folders"]
                if _part(folder) not in to_rewrite
            ]
            pending_write = self.write(
                self._rows(_filter_release_partitions(release, to_rewrite))
            )
            compacted_release |= {
                "home": ".",
                "folders": unchanged_folders + pending_write.folders,
            }
        return compacted_release

    def _release(self, release: dict, note: dict | None) -> None:
        previous = self._releases.latest()
        self._releases.record(release | {"note": note or {}})
        # A long-running job deletes its own superseded writes, delayed by one rewrite to protect
        # in-flight readers.
        superseded = _writes(previous, "folders", "merges") - _writes(
            release, "folders", "merges"
        )
        if superseded:
            self._folder.discard_own(self._retired)
            self._retired = superseded

    def _read(self, home: str, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [escape_glob(f"{home}/{folder}") for folder in folders]
        reader = self.spark.read.schema(schema).option("basePath", home)
        return reader.parquet(*paths).select(*schema.names)


def _part(folder: str) -> str:
    """Return a folder's partition, such as ``day=1``, or an empty string if unpartitioned."""
    return folder.partition("/")[2]


def _filter_release_partitions(release: dict, partitions: Container[str]) -> dict:
    folders_by_kind = {kind: release.get(kind, []) for kind in ("folders", "merges")}
    return release | {
        kind: [f for f in folders_by_kind[kind] if _part(f) in partitions]
        for kind in folders_by_kind
    }


def _writes(release: dict, *kinds: str) -> set[str]:
    return {
        folder.partition("/")[0] for kind in kinds for folder in release.get(kind, [])
    }
