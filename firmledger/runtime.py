"""Session set-up, shared scratch space and concurrent job submission."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmledger.filesystem import Folder, escape_glob

# AQE uses a shuffled hash join, avoiding a sort, when all partitions are smaller than this.
SHUFFLED_HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **SHUFFLED_HASH_JOIN_SETTINGS,
    # Concurrent writers let a load write valid and invalid rows to two folders without a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Limit generated methods to the maximum size that the JVM will JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One refresh generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with recommended settings, leaving master and sizing to ``spark-submit``."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("firmledger")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings without overriding any that are already set on the session."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmledger-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory that lasts until the application exits."""
    shared_dir = Folder(spark, get_shared_dir(spark))
    return f"{shared_dir.path}/{shared_dir.new_child('firmledger-', temporary=True)}"


def get_text_compression_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for text-heavy data: the session's codec if set, otherwise zstd.

    Names, addresses and UUIDs use few distinct bytes, which Spark's default codec does not exploit.
    """
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write rows to shared scratch space and read them back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so the result is broadcast in a join only if it is small. Otherwise Spark uses a
    shuffle join, whose skewed partitions adaptive execution can split.
    """
    return _written(rows, f"{create_scratch_dir(rows.sparkSession)}/rows", codec)


class Scratch:
    """Manages a job's intermediate tables, each of which can be deleted once no longer needed.

    When used as a context manager, it deletes all remaining tables on exit.
    """

    def __init__(self, spark: SparkSession, codec: str | None = None):
        self._codec = codec
        self._folder = Folder(spark, create_scratch_dir(spark))
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.free_all_but()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize rows as an intermediate table and track it for cleanup."""
        name = self._folder.new_child("rows-")
        materialized_df = self._tables[name] = _written(
            rows, f"{self._folder.path}/{name}", self._codec
        )
        return materialized_df

    def free(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``keep``."""
        names = {name for name, table in self._tables.items() if table in tables}
        self._folder.discard_own(names)
        self._tables = {
            name: table for name, table in self._tables.items() if name not in names
        }

    def free_all_but(self, *retained_tables: DataFrame) -> None:
        """Delete all tables except the given ones, which the job's result still depends on."""
        self.free(
            *(table for table in self._tables.values() if table not in retained_tables)
        )

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize rows and delete all earlier tables, e.g. between loop iterations."""
        materialized_df = self.keep(rows)
        self.free_all_but(materialized_df)
        return materialized_df


def _written(rows: DataFrame, path: str, codec: str | None) -> DataFrame:
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, actions: Sequence[Callable]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
