"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

The cheap toxicity filter runs first, so deduplication never keeps a toxic copy over a clean one.
Secrets are redacted after deduplication and decontamination, so both match on the original text.

Executors retain one stage's buffers during the next. Since stages can also be called on their own,
each one configures the session to use small buffers.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from firmledger.llm.decontamination import BenchmarkIndex, drop_contaminated
from firmledger.llm.minhash import drop_near_duplicates
from firmledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from firmledger.llm.secret_scan import redact_secrets
from firmledger.llm.tables import read_benchmark, read_documents, read_labels
from firmledger.llm.tasks import Workspace, use_small_buffers
from firmledger.llm.toxicity import drop_toxic, fit_severity_model
from firmledger.runtime import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a severity model fit on the labelled documents in ``sf_dir``."""
    use_small_buffers(spark)
    model = fit_severity_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    use_small_buffers(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that reproduce an item from the benchmark in ``sf_dir``."""
    use_small_buffers(spark)
    return drop_contaminated(docs, BenchmarkIndex(docs, read_benchmark(spark, sf_dir)))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any documents."""
    use_small_buffers(spark)
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum and packed position."""
    use_small_buffers(spark)
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each result.

    Null or empty text passes every filter and is packed as just the end token id. Rows with the
    same id and text are deduplicated. Null ids and extra columns are preserved up to the packing
    stage, and empty input produces empty output.
    """
    workspace = Workspace(spark)
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = workspace.advance(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Build and write padded training sequences from a data folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="holds documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args(argv)
    assemble_sequences(run(build_session(), arguments.data)).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
