"""Readers for the corpus input tables, and the key columns that identify documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from firmledger.sources.extracts import read_input

# Replaces null ids in sort and join keys, so that those rows sort last.
NULL_ID_SENTINEL = 2**63 - 1
DOCUMENT_KEY = ["owner", "text_hash"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text`` and any metadata columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual ``toxic`` labels for a subset of documents, where 0 means non-toxic."""
    return read_input(spark, data_dir, "labels", "doc_id bigint, toxic int")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items: ``item_id``, ``text`` and an optional ``answer``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def id_or_sentinel(col_name: str) -> Column:
    """Cast an id column to long, replacing null with ``NULL_ID_SENTINEL``."""
    return coalesce(col(col_name).cast("long"), lit(NULL_ID_SENTINEL))


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns, which distinguish texts despite duplicate or null ids."""
    return [
        id_or_sentinel("doc_id").alias("owner"),
        xxhash64(sanitized_text()).alias("text_hash"),
    ]
