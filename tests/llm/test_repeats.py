"""Test substring and passage deduplication against brute-force sliding-window references."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from firmledger.llm.definitions import REPEATED_PASSAGES_SQL
from firmledger.llm.fm_index import FMIndex, WaveletTree
from firmledger.llm.queries import repeated_passages, repeated_strings
from firmledger.llm.substring_dedup import remove_repeated_passages
from firmledger.llm.suffix_dedup import multikey_quicksort, remove_repeated_strings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    query_documents,
    read_stored_rows,
    words,
)
from tests.support import assert_rows_equal


def remove_repeated_windows(
    tokens, repeated_starts: list[int], window_size: int
) -> tuple[list[tuple], list]:
    """Return the maximal spans covered by repeated windows and the tokens outside them."""
    removal_mask = np.zeros(len(tokens), bool)
    for start in repeated_starts:
        removal_mask[start : start + window_size] = True
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
        if is_removed
    ]
    return [(run[0], run[-1] + 1) for run in runs], [
        token for token, is_removed in zip(tokens, removal_mask) if not is_removed
    ]


def sliding_windows(tokens, size: int) -> list:
    return [tokens[start : start + size] for start in range(len(tokens) - size + 1)]


def reference_substring_dedup(rows: list[tuple], size: int) -> list[tuple]:
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, content in contents for window in sliding_windows(content, size)
    )
    results = []
    for doc_id, content in contents:
        repeated_starts = [
            n
            for n, window in enumerate(sliding_windows(content, size))
            if counts[window] > 1
        ]
        spans, retained_bytes = remove_repeated_windows(content, repeated_starts, size)
        results.append((doc_id, len(content), spans, bytes(retained_bytes)))
    return results


def reference_passage_dedup(rows: list[tuple], size: int) -> list[tuple]:
    first_seen, results = {}, []
    for doc_id, text in sorted(rows):
        tokens = tuple((text or "").encode().split())
        indexed_windows = enumerate(sliding_windows(tokens, size))
        repeated_starts = [
            n
            for n, window in indexed_windows
            if first_seen.setdefault(window, (doc_id, n)) != (doc_id, n)
        ]
        spans, retained_tokens = remove_repeated_windows(tokens, repeated_starts, size)
        results.append(
            (doc_id, len(tokens), spans, b" ".join(retained_tokens).decode())
        )
    return results


def collect_as_tuples(df) -> list[tuple]:
    return [
        (doc_id, size, list(map(tuple, spans)), retained)
        for doc_id, size, spans, retained in df.collect()
    ]


@pytest.fixture(scope="module")
def tangled_rows():
    """Build documents with overlaps, frequent duplicates, periodic text and a tiny vocabulary."""
    rng = random.Random(1)
    source = words(1500, "source")

    def sample_excerpt() -> str:
        start = rng.randrange(1400)
        return rng.choice(" \n").join(source[start : start + rng.randrange(120)])

    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{sample_excerpt()} é{generate_text(n % 30, n)} {sample_excerpt()}"
            for n in range(80)
        ),
        *(
            f"{generate_text(n % 9, n)} {generate_text(75, 'hot')} {generate_text(n % 7, -n)}"
            for n in range(200)
        ),
        *[generate_text(90, "copied")] * 100,
        *[
            "a" * 399,
            "b" * 400,
            "c" * 401,
            "do " * 500,
            "re mi fa " * 70,
            "\0" * 450 + "x",
        ],
        *(" ".join(rng.choices("xy", k=300)) for _ in range(20)),
    ]
    return list(zip(rng.sample(range(-100, 5000), len(texts)), texts))


@pytest.mark.parametrize("length", [1, 7, 230])
def test_multikey_quicksort_sorts_each_range_and_marks_ties(length):
    rng = random.Random(length)
    content = b"".join(rng.choices([b"\0", b"\xff", b"a" * 150, b"\0" * 90], k=40))
    starts = np.array(rng.sample(range(len(content) - length + 1), 900))
    bounds = [0, 1, 400, 900]
    order, is_tied = multikey_quicksort(content, starts, np.array(bounds), length)
    strings = [content[start : start + length] for start in starts]
    for segment in map(slice, bounds, bounds[1:]):
        assert [strings[n] for n in order[segment]] == sorted(strings[segment])
        assert is_tied[segment].tolist() == [
            strings[segment].count(strings[n]) > 1 for n in order[segment]
        ]


@pytest.mark.parametrize("size, buckets", [(400, 8), (400, 40), (24, 40), (1, 3)])
def test_substring_dedup_matches_reference(
    spark, settings, tangled_rows, size, buckets
):
    settings({"spark.sql.shuffle.partitions": str(buckets)})
    result_df = remove_repeated_strings(create_documents_df(spark, tangled_rows), size)
    assert_rows_equal(
        collect_as_tuples(result_df), reference_substring_dedup(tangled_rows, size)
    )


def test_substring_dedup_handles_long_texts_and_null_or_duplicate_ids(spark):
    long_text = generate_text(110_000, "long")
    rows = [
        (1, long_text),
        (1, long_text[-40:]),
        (None, "q" + long_text[99:138]),
        (None, None),
    ]
    rows += [(2, generate_text(30, 2))] * 2
    result_df = remove_repeated_strings(create_documents_df(spark, rows), 40)
    assert_rows_equal(collect_as_tuples(result_df), reference_substring_dedup(rows, 40))


def test_repeated_strings_query_matches_reference(spark, sample_dir):
    small_sample_dir = sample_dir.replace("sf0.01", "sf0.001")
    reference_rows = reference_substring_dedup(
        read_stored_rows(small_sample_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_rows
    ]
    assert_rows_equal(repeated_strings(spark, small_sample_dir), expected)


@pytest.mark.parametrize("size, alphabet", [(1, 1), (64, 2), (128, 5), (333, 70)])
def test_wavelet_tree_rank_matches_prefix_counts(size, alphabet):
    sequence = np.random.default_rng(size).integers(alphabet, size=size)
    symbols, ends = np.indices((alphabet, size + 1)).reshape(2, -1)
    expected = [
        np.count_nonzero(sequence[:end] == symbol) for symbol, end in zip(symbols, ends)
    ]
    assert WaveletTree(sequence, alphabet).rank(symbols, ends).tolist() == expected


@pytest.mark.parametrize("occurrences", [1, 2])
@pytest.mark.parametrize("seed", range(5))
def test_matching_statistics_match_brute_force_search(seed, occurrences):
    rng = random.Random(seed)
    text, other_text = (
        (*rng.choices(range(4), [1, 20, 5, 1], k=200), 4, 0) for _ in range(2)
    )
    queries = other_text + text
    counts = Counter(
        window
        for size in range(1, 200)
        for window in sliding_windows(text, size)
        if all(window)
    )
    lengths, _ = FMIndex(np.array(text)).matching_statistics(
        np.array(queries), occurrences
    )
    for start, length in enumerate(lengths):
        assert length == 0 or counts[queries[start : start + length]] >= occurrences
        assert counts[queries[start : start + length + 1]] < occurrences


@pytest.mark.parametrize(
    "size, crowded_lead", [(20, 1000), (20, 3), (8, 10), (1, 1000)]
)
def test_passage_dedup_matches_reference(spark, tangled_rows, size, crowded_lead):
    result_df = remove_repeated_passages(
        create_documents_df(spark, tangled_rows), size, crowded_lead
    )
    assert_rows_equal(
        collect_as_tuples(result_df), reference_passage_dedup(tangled_rows, size)
    )


def test_passage_dedup_handles_long_texts_and_null_or_duplicate_ids(spark):
    long_text = " ".join(f"w{n}" for n in range(120_000))
    rows = [
        (None, "a b c d"),
        (7, "a  b c"),
        (7, "a  b c"),
        (9, long_text),
        (None, None),
    ]
    rows += [(8, "w119997 w119998 w119999"), (5, "x y z"), (5, "x y\tz")]
    expected = [
        (None, "d"),
        (7, "a b c"),
        (7, "a b c"),
        (9, long_text[:-24]),
        (None, ""),
    ]
    expected += [rows[5], (5, "x y z"), (5, "")]
    result_df = remove_repeated_passages(create_documents_df(spark, rows), 3)
    assert_rows_equal(result_df.select("doc_id", "kept"), expected)


def test_repeated_passages_query_matches_sql_definition(spark, sample_dir):
    assert_rows_equal(
        repeated_passages(spark, sample_dir),
        query_documents(REPEATED_PASSAGES_SQL, sample_dir),
    )


@pytest.mark.parametrize("remove", [remove_repeated_strings, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []
