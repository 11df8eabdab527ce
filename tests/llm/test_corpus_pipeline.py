"""Tests for each pipeline stage. The toxic text, benchmark leak and password are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from firmledger.llm import latent
from firmledger.llm.tables import read_documents
from firmledger.llm.tasks import map_batches, use_small_buffers
from firmledger.runtime import materialize
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_tables,
)
from tests.support import assert_rows_equal

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_DOCS = [(n, generate_text(80, n)) for n in range(100)] + list(
    enumerate(EDGE_CASE_TEXTS, 100)
)
CLEAN_DOCS += [
    (None, generate_text(50, "no id")),
    (110, generate_text(120_000, "long")),
]
# The first toxic document is a near-duplicate of a clean one and must not replace it during dedup.
TOXIC_DOCS = [(-1 - n, f"{generate_text(80, -n)} grumph") for n in range(20)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (301, CLEAN_DOCS[2][1].upper()),
    (302, f"{CLEAN_DOCS[3][1]} and more"),
]
CONTAMINATED_DOC = (
    400,
    f"{generate_text(45, 'before')} {BENCHMARK_ITEM} {generate_text(45, 'after')}",
)
SECRET = (500, "use password=made-up-123 here")
REDACTED = (500, "use password=[REDACTED] here")
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_READS_CONF = "parquet.hadoop.vectored.io.enabled"


def write_test_corpus(output_dir, rows) -> str:
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    extra_columns = dict.fromkeys(
        ["lang", "source", *COLLIDING_COLUMNS], pa.nulls(len(rows), pa.string())
    )
    toxic = pa.array([int(row in TOXIC_DOCS) for row in rows], pa.int32())
    return write_tables(
        output_dir,
        documents={"doc_id": ids, "text": texts, "n_chars": ids, **extra_columns},
        labels={"doc_id": ids, "toxic": toxic},
        benchmark={"item_id": [1], "text": [BENCHMARK_ITEM]},
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_test_corpus(
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, SECRET],
    )


@pytest.fixture(autouse=True)
def usual_buffers(spark):
    """Unset the buffer configs that the stages set on the shared Spark session."""
    yield
    for key in (
        BATCH_BYTES_CONF,
        VECTORED_READS_CONF,
        f"spark.hadoop.{VECTORED_READS_CONF}",
    ):
        spark.conf.unset(key)


def test_each_stage_removes_only_its_target_content(spark, data_dir):
    docs = read_documents(spark, data_dir)
    input_dtypes = docs.dtypes
    remaining_by_stage = [
        [*DUPLICATE_DOCS, CONTAMINATED_DOC, SECRET],
        [CONTAMINATED_DOC, SECRET],
        [SECRET],
        [REDACTED],
    ]
    for (_, stage), remaining_docs in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        assert_rows_equal(docs.select("doc_id", "text"), CLEAN_DOCS + remaining_docs)
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()


def test_cli_writes_packed_sequences_for_retained_documents(spark, data_dir, tmp_path):
    corpus_pipeline.main([data_dir, str(tmp_path / "sequences")])
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    packed_doc_ids = {doc_id for sequence in sequences for doc_id in sequence.doc_ids}
    assert packed_doc_ids == {doc_id for doc_id, _ in [*CLEAN_DOCS, SECRET]}
    assert all(
        len(np.frombuffer(sequence.ids, "<u4")) <= 4096 for sequence in sequences
    )


def test_redacts_token_resembling_truncated_key_packet(spark, data_dir):
    docs = create_documents_df(spark, [(1, f'token = "c510{"00" * 16}c5c0"')])
    redacted_df = corpus_pipeline.remove_secrets(spark, docs, data_dir)
    assert_rows_equal(redacted_df.select("text"), [('token = "[REDACTED]"',)])


def test_decontamination_fits_latent_space_on_all_passages(
    spark, data_dir, monkeypatch
):
    row_counts = []
    original_svd = latent.randomized_svd

    def svd_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_svd(df, *args, **kwargs)

    monkeypatch.setattr(latent, "randomized_svd", svd_spy)
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", f"'{BENCHMARK_ITEM.split()[0]}' AS text"
    )
    corpus_pipeline.remove_benchmark_leaks(spark, docs, data_dir)
    assert row_counts == [30_001]


def test_toxicity_filter_trains_on_all_labels_of_large_corpus(spark, tmp_path):
    toxic_words = ["".join(letters) for letters in product("cfghj", repeat=3)]
    texts = toxic_words * 3 + ["ba de"] * 100_000
    ids = range(len(texts))
    toxic = pa.array([int(text != "ba de") for text in texts], pa.int32())
    corpus_dir = write_tables(
        tmp_path,
        documents={"doc_id": ids, "text": texts},
        labels={"doc_id": ids, "toxic": toxic},
    )
    docs = create_documents_df(spark, enumerate(["ba de", *toxic_words]))
    assert_rows_equal(
        corpus_pipeline.remove_toxic(spark, docs, corpus_dir).select("text"),
        [("ba de",)],
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_small_buffer_config_persists_after_stage_returns(spark, data_dir, name):
    dict(corpus_pipeline.STAGES)[name](
        spark, create_documents_df(spark, CLEAN_DOCS[:2]), data_dir
    )
    texts_df = spark.range(0, 2000, 1, 1).selectExpr("repeat('ba ', 3000) AS text")
    sizes_df = map_batches(
        texts_df, lambda batches: ([[batch.nbytes]] for batch in batches), "size long"
    )
    assert max(row.size for row in sizes_df.collect()) < 3 << 20
    assert spark.conf.get(VECTORED_READS_CONF) == "false"


def test_use_small_buffers_preserves_explicit_session_config(spark):
    spark.conf.set(BATCH_BYTES_CONF, "32m")
    spark.conf.set(f"spark.hadoop.{VECTORED_READS_CONF}", "true")
    use_small_buffers(spark)
    assert (
        spark.conf.get(BATCH_BYTES_CONF) == "32m"
        and spark.conf.get(VECTORED_READS_CONF, None) is None
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_test_corpus(tmp_path, [])).collect() == []
