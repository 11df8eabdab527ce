"""Queries that run each operator on a data directory's full tables and summarize results per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from firmledger.llm.decontamination import BenchmarkIndex, find_contamination
from firmledger.llm.embedding_dedup import embedding_components
from firmledger.llm.language_id import fit_language_model, identify_languages
from firmledger.llm.minhash import near_duplicate_components
from firmledger.llm.packing import tokenize_and_split, pack_pieces
from firmledger.llm.secret_scan import PATTERN_KINDS, find_secrets
from firmledger.llm.sharding import assign_shards
from firmledger.llm.signatures import MinHash
from firmledger.llm.substring_dedup import remove_repeated_passages
from firmledger.llm.suffix_dedup import remove_repeated_strings
from firmledger.llm.tables import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
    sanitized_text,
)
from firmledger.llm.toxicity import fit_severity_model, grade_severity

_FOLDS = 5
# Per-row storage overhead in addition to the text.
_ID_BYTES = 8


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets, with counts and a digest of the pattern-based matches.

    Spans cover the full regex match, so an assignment's span includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return find_secrets(read_documents(spark, data_dir), with_names=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% and all null ids ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = zeroifnull(crc32(col("doc_id").cast("string"))) % _FOLDS == 0
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        greatest(size("spans") - 1, lit(0)).alias("n_switches"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity with a model trained on the labelled documents."""
    docs = read_documents(spark, data_dir)
    return grade_severity(docs, fit_severity_model(docs, read_labels(spark, data_dir)))


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster documents by word shingle similarity and mark the first of each cluster as kept."""
    return near_duplicate_components(
        read_documents(spark, data_dir), MinHash(threshold)
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Cluster same-label embeddings by cosine similarity and keep the first of each cluster."""
    return embedding_components(read_embeddings(spark, data_dir), threshold)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to byte-balanced shards that can be pruned by language, source and size.

    Identical texts with the same language and source are placed next to each other.
    """
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (octet_length(sanitized_text()).cast("long") + _ID_BYTES).alias("size"),
        crc32(sanitized_text()).alias("text_crc32"),
    )
    dimensions = ["lang", "source", "size"]
    tiebreakers = ["text_crc32", "doc_id"]
    return assign_shards(
        doc_stats, dimensions, shards, tiebreakers, weight=col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = tokenize_and_split(read_documents(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and maximum overlap."""
    docs = read_documents(spark, data_dir)
    return find_contamination(
        docs, BenchmarkIndex(docs, read_benchmark(spark, data_dir))
    ).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
        zeroifnull(array_max("matches.overlap")).alias("overlap"),
    )


def repeated_strings(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Summarize each document after removing all occurrences of long duplicate substrings."""
    return remove_repeated_strings(read_documents(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 20
) -> DataFrame:
    """Summarize each document after deduplicating passages, keeping the first occurrence."""
    return remove_repeated_passages(read_documents(spark, data_dir), min_words).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _total_length(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )
