"""Tests for tokenization and sequence packing: plan optimality and exact token ID round trips."""

import os
import random
import tracemalloc
import weakref
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from firmledger.llm import tokenizing, words
from firmledger.llm.pack_plan import filling_combinations, plan_patterns, solve_repeats
from firmledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from firmledger.llm.queries import packed_pieces
from firmledger.llm.tasks import map_batches
from firmledger.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    *"aZJIİΣß'.,!|<>07 \t\n\x0b\x1c\x85\xa0 ̸́̌\0é東😀",
    *["'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", " Word", "word."],
]


def read_tokenizer_definition(filename: str = "word_bpe_49k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def get_reference_token_ids(
    texts: list[str | None], filename: str = "word_bpe_49k.json"
) -> list[list[int]]:
    encode = Tokenizer.from_str(read_tokenizer_definition(filename)).encode_batch
    return [
        encoding.ids
        for encoding in encode([text or "" for text in texts], add_special_tokens=False)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 100_000)
    rng = random.Random(1)
    encoder = tokenizing.Encoder(read_tokenizer_definition(name))
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(5000)
    ]
    actual = []
    for start in range(0, len(texts), 500):
        ids, bounds = encoder.encode(pa.array(texts[start : start + 500]))
        actual += [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])]
    assert actual == get_reference_token_ids(texts, name)


@pytest.mark.parametrize("memory_bytes", [200, 4000, 100_000])
def test_token_ids_are_unaffected_by_hash_collisions_or_full_cache(
    memory_bytes, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", memory_bytes)
    monkeypatch.setattr(tokenizing.xxhash, "xxh32_intdigest", len)
    encoder = tokenizing.Encoder(read_tokenizer_definition())
    texts = [generate_text(n, n % 7) for n in range(60)] + [
        "7" * 900,
        "zu" * 600,
        generate_text(900, "many"),
    ]
    actual = [encoder.encode(pa.array([text]))[0].tolist() for text in texts * 2]
    assert actual == get_reference_token_ids(texts * 2)


def test_encoding_does_not_copy_word_cache():
    encoder = tokenizing.Encoder(read_tokenizer_definition())
    rng = random.Random(2)
    rare_words = ["".join(rng.choices("abcdefghijklm", k=9)) for _ in range(60_000)]
    encoder.encode(pa.array(rare_words))
    texts = pa.array([f"{rare_words[0]} {generate_text(20, 'new')}"])
    default_pool = pa.default_memory_pool()
    tracking_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(tracking_pool)
    tracemalloc.start()
    try:
        encoder.encode(texts)
        peak_bytes = tracking_pool.max_memory() + tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)
        # Arrow buffers must not outlive the memory pool that allocated them.
        del encoder
    assert peak_bytes < 100_000


def test_worker_caches_tokenizer_or_word_tables_but_not_both():
    powers_ref = weakref.ref(words._get_cached_powers()[0])
    words.extract_letter_words(pa.array(["ba de"]))
    assert powers_ref() is words._get_cached_powers()[0]

    encoder_ref = weakref.ref(
        tokenizing.get_shared_encoder(read_tokenizer_definition())
    )
    encoder_ref().encode(pa.array(["ba de"]))
    assert encoder_ref() is tokenizing.get_shared_encoder(read_tokenizer_definition())
    assert powers_ref() is None

    words.extract_letter_words(pa.array(["ba de"]))
    assert encoder_ref() is None


def test_uses_small_arrow_batches_while_materializing_pieces(spark):
    def emit_pieces_with_batch_size(batches):
        for batch in batches:
            yield batch["doc_id"], *(
                [value] * len(batch) for value in (0, 1, batch.nbytes)
            )

    docs = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('ba ', 3000) AS text"
    )
    pieces_df = map_batches(
        docs,
        emit_pieces_with_batch_size,
        "doc_id long, start long, length long, batch_bytes long",
    )
    batch_sizes = [piece.batch_bytes for piece in pack_pieces(pieces_df).collect()]
    assert len(batch_sizes) == 2000 and max(batch_sizes) < 3 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_combinations_fill_the_window():
    expected = [
        (6, 0, 0),
        (5, 1, 0),
        (4, 2, 0),
        (4, 1, 1),
        (3, 3, 0),
        (3, 2, 1),
        (2, 2, 2),
    ]
    assert list(filling_combinations(6, 3, 6)) == expected


@pytest.mark.parametrize("seed", range(8))
def test_repeat_counts_are_optimal_and_plan_assigns_each_piece_once(seed):
    rng = np.random.default_rng(seed)
    histogram = rng.integers(10 ** (seed + 1), size=49) * (rng.random(49) < 0.6)
    histogram[0] = 0
    combinations = np.array(list(filling_combinations(48, 3, 48)))
    lengths = np.arange(49)
    matrix = np.array(
        [
            np.bincount(combination, minlength=49) * lengths
            for combination in combinations
        ]
    )
    repeats = solve_repeats(combinations, histogram)
    neg_gradient = matrix @ (lengths * histogram - repeats @ matrix) / histogram.max()
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-4
        and abs(neg_gradient[repeats > 0]).max() < 1e-4
    )

    for pattern, count in plan_patterns(histogram, 3):
        assert count > 0 and sum(pattern.elements()) <= 48
        histogram = histogram - count * np.bincount(
            list(pattern.elements()), minlength=49
        )
    assert not histogram.any()


def test_least_squares_beats_longest_first():
    # Longest-first packing pairs 4 + 4 and packs the rest as 3 + 3 + 3, using 117 sequences.
    histogram = np.bincount([4] * 100 + [3] * 200, minlength=11)
    assert plan_patterns(histogram, 3) == [({4: 1, 3: 2}, 100)]


def test_sequences_contain_each_token_once_for_edge_case_rows(spark, many_tasks):
    rows = [(n, generate_text(n % 40, n)) for n in range(150)] + [(200, "ba de")] * 80
    rows += [(None, text) for text in EDGE_CASE_TEXTS] + [
        (201, generate_text(20_000, 1)),
        (202, "a " * 127),
    ]
    expected = [
        (doc_id, (ids + [2])[start : start + 64])
        for (doc_id, _), ids in zip(
            rows, get_reference_token_ids([text for _, text in rows])
        )
        for start in range(0, len(ids) + 1, 64)
    ]
    packed_df = pack_pieces(
        tokenize_and_split(create_documents_df(spark, rows), window=64),
        window=64,
        granule=2,
    )
    sequences = assemble_sequences(packed_df, window=64, pad_id=70_000).collect()
    actual = []
    for sequence in sequences:
        *pieces, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        token_count = sum(sequence.lengths)
        assert padding.tolist() == (
            [] if token_count.bit_count() == 1 else [70_000] * (64 - token_count)
        )
        actual += [
            (doc_id, piece.tolist()) for doc_id, piece in zip(sequence.doc_ids, pieces)
        ]
    assert_rows_equal(actual, expected)
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_split(create_documents_df(spark, [])))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="1 to 4096 tokens"):
        pack_pieces(
            create_local_df(
                spark, [(1, 0, 4097)], "doc_id long, start long, length long"
            )
        )


def test_query_covers_all_tokens_with_low_padding_overhead(spark, sample_dir):
    doc_ids, texts = zip(*read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    tokens_by_doc = {
        n: np.array([*token_ids, 2], "<u4")
        for n, token_ids in zip(doc_ids, get_reference_token_ids(texts))
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in packed_pieces(spark, sample_dir).collect():
        doc_token_ids = tokens_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(doc_token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            doc_token_ids[piece.start : piece.start + piece.length]
        )
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def get_contiguous_length(spans: list[tuple]) -> int:
        starts, lengths = zip(*sorted(spans))
        assert starts == (0, *accumulate(lengths[:-1]))
        return sum(lengths)

    assert all(
        get_contiguous_length(spans_by_doc[n]) == len(tokens_by_doc[n])
        for n in tokens_by_doc
    )
    sequence_lengths = list(map(get_contiguous_length, spans_by_sequence.values()))
    assert max(sequence_lengths) <= 4096 and np.mean(sequence_lengths) >= 0.985 * 4096
