"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmledger.runtime import create_local_df

SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu".split()
# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMNS = """anchor all blocks cell component component_id copies count digest first grade ids kept
    labelled lang_pred lead length matches node number offset owner piece root row score secrets
    segment sequence_id severity size slice span spans start text_hash ties tile weight""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "1 2 3 ...",
    "\0 \0",
    "straße 𝔘ni 東京 x y",
]


def words(count: int, seed: object, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    """Generate random words, with short words repeating most often."""
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    count: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(count, seed, syllables))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Repartition ``df`` and add columns whose names collide with those the operators use."""
    return df.repartition(3).withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit("extra")))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, with extra colliding columns."""
    return with_colliding_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def write_tables(data_dir: Path, **tables: dict[str, list]) -> str:
    """Write each table, given as a dict of columns, to Parquet and return the data directory."""
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def query_documents(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the documents table in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.execute(sql).fetchall()


def find_component_roots(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest ID in each ID's connected component. Edges are index pairs into ``ids``."""
    labels = list(ids)
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
