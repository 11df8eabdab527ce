"""Tests for MinHash deduplication, checked against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from firmledger.llm.definitions import NEAR_DUPLICATES_SQL
from firmledger.llm.minhash import drop_near_duplicates, near_duplicate_components
from firmledger.llm.queries import near_duplicates
from firmledger.llm.signatures import MinHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    query_documents,
    find_component_roots,
    words,
)
from tests.support import assert_rows_equal


def get_shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))} - {()}


def brute_force_dedup(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]
    links = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    roots = find_component_roots(ids, links)
    return [
        (n, len(shingles), root, n == root)
        for n, shingles, root in zip(ids, shingle_sets, roots)
    ]


def mutate_text(original: list[str], num_edits: int, rng: random.Random) -> str:
    mutated = list(original)
    for pos in rng.sample(range(len(mutated)), num_edits):
        mutated[pos] = f"x{rng.randrange(3)}"
    return " ".join(mutated)


def generate_adversarial_texts() -> list[str | None]:
    rng = random.Random(1)
    chain_words = words(400, "chain")
    threshold_words = words(104, "edge")
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(4096))
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["One  TWO\tthree", "one two three\n", "É x", "é x"],
        *[thue_morse, thue_morse.translate(str.maketrans("ab", "ba"))],
        *[
            " ".join(threshold_words),
            " ".join(threshold_words[:89]),
            " ".join(threshold_words[-88:]),
        ],
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(mutate_text(words(150, "hot"), rng.randrange(5), rng) for _ in range(250)),
        *(
            mutate_text(words(100, n % 30), rng.randrange(1, 3), rng)
            for n in range(150)
        ),
        *(f"{generate_text(60, 'shared')} {generate_text(n, n)}" for n in range(40)),
    ]


@pytest.mark.parametrize("percent, block_size", [(85, 512), (85, 8), (80, 20)])
def test_components_match_brute_force(spark, percent, block_size):
    texts = generate_adversarial_texts()
    rows = list(zip(random.Random(2).sample(range(-500, 5000), len(texts)), texts))
    components_df = near_duplicate_components(
        create_documents_df(spark, rows), MinHash(percent / 100), block_size
    )
    assert_rows_equal(components_df, brute_force_dedup(rows, percent))


def test_collision_counts_follow_distribution_assumed_by_match_threshold():
    minhash = MinHash(0.8)
    word_lists = [words(104, n) for n in range(2000)]
    texts = pa.array(
        " ".join(excerpt)
        for tokens in word_lists
        for excerpt in (tokens[:94], tokens[10:])
    )
    signatures = minhash.signatures(minhash.shingle_sets(texts))
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(96 * 0.8, abs=0.3)
    assert collisions.std() == pytest.approx(np.sqrt(96 * 0.8 * 0.2), rel=0.06)
    assert collisions.min() >= minhash.min_matches


def test_handles_null_ids_duplicate_ids_and_long_texts(spark):
    long_text = generate_text(150_000, 1)
    rows = [
        (5, long_text),
        (3, f"{long_text} x"),
        (None, long_text),
        (None, "a"),
        (None, "a"),
    ]
    docs = create_documents_df(
        spark, [*rows, (7, "b"), (7, "b"), (7, "c"), (8, None), (9, None)]
    )
    expected_components = [
        (5, 3),
        (3, 3),
        (None, 3),
        *[(None, None)] * 2,
        *[(7, 7)] * 3,
        (8, 8),
        (9, 9),
    ]
    components_df = near_duplicate_components(docs).drop("n_shingles")
    assert_rows_equal(
        components_df,
        [(doc_id, root, doc_id == root) for doc_id, root in expected_components],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [rows[1], (None, "a"), (7, "b"), (7, "c"), (8, None), (9, None)]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert near_duplicate_components(create_documents_df(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_signature_length():
    with pytest.raises(ValueError, match="coordinates"):
        MinHash(0.1, coordinates=16)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        near_duplicates(spark, sample_dir),
        query_documents(NEAR_DUPLICATES_SQL, sample_dir),
    )
