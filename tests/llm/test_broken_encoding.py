"""Tests for handling invalid UTF-8. All text is synthetic and deliberately corrupted."""

import pyarrow as pa
import pytest

from firmledger.llm import queries
from tests.llm.corpora import generate_text, write_tables
from tests.support import assert_rows_equal

INVALID_UTF8_BYTES = [b"\xff", b"caf\xe9", b"\xe6\x9d", b"\x80\x80", b""]
CONTENTS = [
    invalid_bytes
    + f" {generate_text(90, n % 3)} token=made-up-123 ".encode()
    + invalid_bytes
    for n, invalid_bytes in enumerate(INVALID_UTF8_BYTES)
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    def write_corpus(texts: pa.Array) -> str:
        ids = list(range(len(texts)))
        names = ["en"] * len(texts)
        return write_tables(
            tmp_path_factory.mktemp("corpus"),
            documents={"doc_id": ids, "text": texts, "lang": names, "source": names},
            labels={"doc_id": ids, "toxic": pa.array([n % 2 for n in ids], pa.int32())},
            benchmark={"item_id": [1], "text": texts[:1]},
        )

    sanitized_texts = [content.decode(errors="replace") for content in CONTENTS]
    return write_corpus(pa.array(CONTENTS).view(pa.string())), write_corpus(
        pa.array(sanitized_texts)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_report,
        queries.document_languages,
        queries.toxicity_grades,
        queries.near_duplicates,
        queries.document_shards,
        queries.packed_pieces,
        queries.benchmark_contamination,
        queries.repeated_strings,
        queries.repeated_passages,
    ],
)
def test_invalid_utf8_is_decoded_as_replacement_character(spark, folders, query):
    corrupt_dir, sanitized_dir = folders
    assert_rows_equal(query(spark, corrupt_dir), query(spark, sanitized_dir))
