"""Helpers for running NumPy code on size-bounded batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from firmledger.filesystem import Folder
from firmledger.llm.arrays import run_bounds
from firmledger.llm.tables import sanitized_text
from firmledger.runtime import Scratch, create_scratch_dir

Batches = Iterator[pa.RecordBatch]

# Text chunk size. The arrays derived from a chunk use roughly a dozen times as much memory.
CHUNK_BYTES = 1 << 19
# The JVM and Python hold several off-heap copies of each text batch.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# Each thread of a vectored read holds its own off-heap buffer.
_NON_VECTORED_IO_CONF = {"parquet.hadoop.vectored.io.enabled": "false"}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_app_ids: set[str] = set()


class Workspace(Scratch):
    """Scratch tables whose shuffle files are deleted as soon as the write succeeds.

    By default Spark retains shuffle files until its next garbage collection, which would leave
    several shuffles of the corpus on disk at once.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return super().keep(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def use_small_buffers(spark: SparkSession) -> None:
    """Configure small executor buffers for text, without overriding existing session settings.

    The settings are not restored, since Spark reads them only at execution time. They do not
    affect results.
    """
    for name, value in (SMALL_BATCH_CONF | _NON_VECTORED_IO_CONF).items():
        if all(
            spark.conf.get(conf_key, None) is None
            for conf_key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields its columns as plain lists or arrays."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrow_columns = [
                pa.array(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrow_columns, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Build a ``return_type`` column for ``docs`` by applying ``func`` to chunks of whole texts."""
    _ship_library(docs.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def per_text(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[text_slice]), arrow_type)
            for text_slice in text_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return per_text(sanitized_text())


def sum_arrays(
    df: DataFrame, func: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Compute an array of the given shape for each partition and return the element-wise sum.

    The sum is computed in a shuffle, so the driver collects one array regardless of task count.
    """

    def emit_nonzero_cells(batches: Batches) -> Iterator[Sequence]:
        values = func(batches).ravel()
        nonzero_indices = np.flatnonzero(values)
        yield nonzero_indices, values[nonzero_indices].astype(np.float64)

    sums = (
        map_batches(df, emit_nonzero_cells, "cell int, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def text_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Group texts into slices of about ``size`` bytes, without splitting any individual text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return [slice(*bounds) for bounds in pairwise(run_bounds(ends // size).tolist())]


def iter_chunks(
    batches: Batches, column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks that each hold about ``size`` bytes of ``column``."""
    for batch in batches:
        for text_slice in text_slices(batch[column], size):
            yield batch[text_slice]


def rebatch_by_key(batches: Batches, key: str, size: int) -> Batches:
    """Coalesce batches sorted by an integer key to about ``size`` bytes, never splitting a key."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        if buffered and buffered_bytes >= size:
            split_index = np.searchsorted(
                batch[key].to_numpy(), buffered[-1][key][-1].as_py(), "right"
            )
            if split_index < batch.num_rows:
                yield pa.concat_batches([*buffered, batch[:split_index]])
                buffered = []
                buffered_bytes = 0
                batch = batch[split_index:]
        buffered.append(batch)
        buffered_bytes += batch.nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Group by an integer key and apply ``func``, which returns one NumPy array per column.

    Unlike ``applyInArrow``, this sends many small groups to Python at once. The caller must ensure
    that every group is bounded in size.
    """

    def map_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in rebatch_by_key(batches, key, size=0):
            bounds = run_bounds(batch[key].to_numpy()).tolist()
            results = [func(batch[start:end]) for start, end in pairwise(bounds)]
            yield [np.concatenate(column) for column in zip(*results)]

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), map_partition, schema
    )


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert non-null numeric columns to NumPy arrays."""
    return [batch[name].to_numpy() for name in names]


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors via shared storage, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_dir(spark))
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.create_bytes(zip_name, zip_buffer.getvalue())
    sc.addPyFile(folder.address(zip_name))
    _shipped_app_ids.add(sc.applicationId)
