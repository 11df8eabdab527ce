"""Tests for benchmark decontamination, using synthetic benchmark items and paraphrases."""

import io
import random
import re
from collections import Counter
from contextlib import redirect_stdout

import numpy as np
import pyarrow as pa
import pytest

from firmledger.llm import benchmark, latent, phrases
from firmledger.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from firmledger.llm.latent import randomized_svd
from firmledger.llm.queries import benchmark_contamination
from firmledger.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_stored_rows,
    with_colliding_columns,
    words,
)
from tests.support import assert_rows_equal

BENCHMARK_ITEMS = [words(8 + n % 57, ("item", n)) for n in range(300)]
QUESTION = words(30, "question")
LONG_ITEM = words(500, "long item")


def items(spark, rows):
    return with_colliding_columns(
        create_local_df(spark, rows, "item_id long, text string, answer string")
    )


def pad_with_random_words(passage: list[str], seed: int) -> str:
    return " ".join(
        [*words(seed % 61, ("before", seed)), *passage, *words(seed % 47, seed)]
    )


def find_matched_item_ids(spark, index, texts: list[str]) -> list[list[int]]:
    rows = find_contamination(
        create_documents_df(spark, enumerate(texts)), index
    ).collect()
    return [[match.item_id for match in row.matches] for row in sorted(rows)]


def find_short_item_ids(text: str) -> list[int]:
    """Return a list with the two-word item's ID if the text contains it by chance, else []."""
    return [903] if re.search(r"\bba\W+de\b", text.lower()) else []


@pytest.fixture(scope="module")
def index(spark):
    rows = [(n, " ".join(item), None) for n, item in enumerate(BENCHMARK_ITEMS)]
    rows += [(900, " ".join(QUESTION), "Forty-2"), (901, " ".join(LONG_ITEM), None)]
    rows += [(902, None, None), (903, "ba de", None), (None, "", ""), rows[0]]
    corpus = [(n, generate_text(200, n)) for n in range(500)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    return BenchmarkIndex(
        create_documents_df(spark, corpus), items(spark, rows), sample_passages=1000
    )


def test_randomized_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(600, 5)) @ rng.normal(size=(5, 70))
    dense = np.where(abs(dense) > 0.2, dense, 0)
    rows = [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in dense]
    sparse_df = create_local_df(
        spark, rows, "terms array<int>, weights array<float>"
    ).repartition(2)
    values, vectors = randomized_svd(sparse_df, 70, rank=5)
    _, exact_values, exact_vectors = np.linalg.svd(dense)
    assert np.allclose(values, exact_values[:5], rtol=1e-3)
    assert np.allclose(abs(exact_vectors[:5] @ vectors), np.eye(5), atol=1e-2)


def test_lcs_lengths_match_dynamic_programming_reference(spark):
    rng = random.Random(1)
    passages = [rng.choices("abcd", k=length) for length in range(1, 65)]
    texts = [rng.choices("abcde", k=rng.randrange(150)) for _ in passages]

    def compute_lcs_length(left: list[str], right: list[str]) -> int:
        table = np.zeros((len(left) + 1, len(right) + 1), int)
        for i, j in np.ndindex(len(left), len(right)):
            matched = table[i, j] + (left[i] == right[j])
            table[i + 1, j + 1] = max(matched, table[i, j + 1], table[i + 1, j])
        return table[-1, -1]

    rows = [(n, " ".join(passage), None) for n, passage in enumerate(passages)]
    tokenized = benchmark.split_normalized_words(pa.array(map(" ".join, texts)))
    lcs_lengths = benchmark.Benchmark(
        items(spark, rows), min_words=1
    ).common_subsequence(
        np.arange(64), tokenized.hashes, tokenized.bounds[:-1], tokenized.bounds[1:]
    )
    assert lcs_lengths.tolist() == list(map(compute_lcs_length, passages, texts))


def test_matches_all_items_regardless_of_position_and_punctuation(spark, index):
    texts = [
        pad_with_random_words(
            [f"{word.title()}," for word in BENCHMARK_ITEMS[n % 300]], n
        )
        for n in range(1500)
    ]
    expected = [[n % 300, *find_short_item_ids(text)] for n, text in enumerate(texts)]
    assert find_matched_item_ids(spark, index, texts) == expected


def test_matches_paraphrases_but_not_reversed_items(spark, index):
    def paraphrase(item: list[str]) -> list[str]:
        edits = {3: "", 7: "{} indeed", 9: "otherwise"}
        return [edits.get(pos % 11, "{}").format(word) for pos, word in enumerate(item)]

    texts = [
        pad_with_random_words(paraphrase(item), n)
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    matched_ids = find_matched_item_ids(spark, index, texts)
    assert (
        np.mean(
            [
                ids == [n, *find_short_item_ids(texts[n])]
                for n, ids in enumerate(matched_ids)
            ]
        )
        > 0.98
    )
    reversed_texts = [
        pad_with_random_words(item[::-1], n) for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    assert find_matched_item_ids(spark, index, reversed_texts) == list(
        map(find_short_item_ids, reversed_texts)
    )


def test_loose_paraphrase_matches_only_with_answer(spark, index):
    paraphrase = [word if pos % 3 else "else" for pos, word in enumerate(QUESTION)]
    texts = [
        [*paraphrase, "Answer: FORTY 2."],
        paraphrase,
        ["forty 2"],
        LONG_ITEM[200:330],
    ]
    matched_ids = find_matched_item_ids(
        spark, index, [pad_with_random_words(text, 100) for text in texts]
    )
    assert matched_ids == [[900], [], [], [901]]


def test_matches_long_item_excerpts_at_every_offset(spark, index):
    excerpts = [
        LONG_ITEM[n : n + size] for size in (48, 60, 80) for n in range(501 - size)
    ]
    matched_ids = find_matched_item_ids(
        spark,
        index,
        [pad_with_random_words(excerpt, n) for n, excerpt in enumerate(excerpts)],
    )
    assert (
        Counter(
            len(excerpt)
            for excerpt, ids in zip(excerpts, matched_ids)
            if 901 not in ids
        )
        == {}
    )


def test_short_item_requires_exact_match_including_any_answer(spark):
    question = "Which river flows through the old town?"
    rows = [
        (1, question, "The Velna"),
        (2, "Name three blue fruits", None),
        (3, "Zorvex", None),
    ]
    expected = {
        f"Quiz. {question.upper()} Answer: the Velna!": [1],
        f"{question} Nobody knows.": [],
        "Which river flows through the new town? The Velna.": [],
        "Which river flows through the very old town? The Velna.": [],
        "Name three blue": [],
        "fruits and zorvexes": [],
        "name, three; blue fruits": [2],
        pad_with_random_words(["zorvex"], 40): [3],
    }
    index = BenchmarkIndex(
        create_documents_df(spark, enumerate(expected)), items(spark, rows)
    )
    assert find_matched_item_ids(spark, index, list(expected)) == list(
        expected.values()
    )


def test_matches_items_embedded_in_unsegmented_scripts(spark):
    chinese = "小明有五个苹果，吃掉两个以后还剩下几个苹果"
    japanese = "この町でいちばん長い川はどれですか"
    thai = "แม่น้ำสายใดยาวที่สุดในเมืองนี้"
    rows = [
        (1, chinese, None),
        (2, japanese, None),
        (3, thai, None),
        (4, "求x的值", "42"),
    ]
    rows.append((5, "赤い花はどれですか", None))
    expected = {
        f"老师问{chinese}呢": [1],
        f"老师问{chinese.replace('，吃掉', '吃了')}呢": [1],
        chinese[::-1]: [],
        f"では{japanese}と聞いた": [2],
        f"ครูถามว่า{thai}ครับ": [3],
        "请求 X 的值答案是42": [4],
        "请求xy的值答案是42": [],
        "さて赤い花はどれですかね": [5],
        "あなたの傘はどれですか": [],
    }
    index = BenchmarkIndex(
        create_documents_df(spark, enumerate(expected)), items(spark, rows)
    )
    assert find_matched_item_ids(spark, index, list(expected)) == list(
        expected.values()
    )


def test_retains_edge_case_rows_and_scans_long_texts_in_full(spark, index):
    with_short_item = generate_text(150_000, "long")
    leak = " ".join(BENCHMARK_ITEMS[30])
    long_text = re.sub(r"\bba de\b", "ba do", with_short_item)
    item_fragments = [
        (n, " ".join(BENCHMARK_ITEMS[31][n * 13 : n * 13 + 13])) for n in range(3)
    ]
    clean_rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        *item_fragments,
        *item_fragments,
        (5, long_text),
    ]
    contaminated_rows = [(6, f"{long_text} {leak}"), (None, leak), (7, with_short_item)]
    docs = create_documents_df(spark, [*clean_rows, *contaminated_rows])
    decontaminated_df = drop_contaminated(
        docs.coalesce(1).sortWithinPartitions("doc_id"), index
    )
    assert decontaminated_df.columns == docs.columns
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, generate_text(20, 1))])
    assert_rows_equal(
        find_contamination(
            single_doc_df, BenchmarkIndex(single_doc_df, items(spark, []))
        ),
        [(1, [])],
    )
    empty_corpus_index = BenchmarkIndex(
        empty_df, items(spark, [(None, generate_text(20, 1), None)])
    )
    assert find_contamination(empty_df, empty_corpus_index).collect() == []
    assert drop_contaminated(single_doc_df, empty_corpus_index).collect() == []


def test_partition_items_deduplicates_and_bounds_partition_size(spark):
    rows = [(7, " ".join(item), "") for item in [*BENCHMARK_ITEMS[:40], LONG_ITEM]]
    partition_dfs = benchmark.partition_items(
        items(spark, rows + rows[:1] * 500), part_bytes=2500
    )
    partitions = [df.collect() for df in partition_dfs]
    assert_rows_equal([row for partition in partitions for row in partition], rows)
    assert all(
        sum(sorted(len(row.text) for row in partition)[:-1]) <= 2500
        for partition in partitions
    )


def test_benchmark_too_large_to_broadcast_is_searched_by_partition(spark):
    rows = [
        (n % 10, " ".join(item), None) for n, item in enumerate(BENCHMARK_ITEMS[20:40])
    ]
    clean_rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (1, generate_text(300, 1)),
        (1, generate_text(300, 1)),
    ]
    contaminated_rows = [
        (1, rows[3][1]),
        (None, rows[14][1]),
        *[(2, " ".join(row[1] for row in rows))] * 2,
    ]
    docs = create_documents_df(spark, clean_rows + contaminated_rows)
    assert len(benchmark.partition_items(items(spark, rows), 2500)) > 1
    index = BenchmarkIndex(docs, items(spark, rows), part_bytes=2500)
    expected = [
        (1, [3]),
        (None, [4]),
        *[(2, list(range(10)))] * 2,
        *((n, []) for n, _ in clean_rows),
    ]
    assert_rows_equal(
        find_contamination(docs, index).select("doc_id", "matches.item_id"), expected
    )
    decontaminated_df = drop_contaminated(docs, index)
    assert decontaminated_df.dtypes == docs.dtypes
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_matches_rare_word_items_when_vocabulary_exceeds_max_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(latent, "MAX_COLUMNS", 256)
    rare_word_items = [[f"rare{n}x{pos}" for pos in range(20)] for n in range(60)]
    rows = [
        (n, " ".join(item), None)
        for n, item in enumerate(rare_word_items + BENCHMARK_ITEMS)
    ]
    index = BenchmarkIndex(
        create_documents_df(spark, [(1, generate_text(5000, 1))]), items(spark, rows)
    )
    texts = [" ".join(["Quote:", *item, "- end of quote"]) for item in rare_word_items]
    assert find_matched_item_ids(spark, index, texts) == [[n] for n in range(60)]


def test_matches_verbatim_items_surrounded_by_high_weight_terms(spark):
    common_word_items = [words(9, ("common", n)) for n in range(40)]
    rows = [(n, " ".join(item), None) for n, item in enumerate(common_word_items)]
    rows.append((40, "heavy " * 20 + " ".join(QUESTION), None))
    corpus = [(n, " ".join(common_word_items[n % 40])) for n in range(400)]
    index = BenchmarkIndex(create_documents_df(spark, corpus), items(spark, rows))
    texts = [
        "heavy " * (20 + n) + " ".join(item) + " heavy" * 20
        for n, item in enumerate(common_word_items)
    ]
    assert find_matched_item_ids(spark, index, texts) == [[n] for n in range(40)]


def test_terms_with_equal_corpus_frequency_have_equal_weight(spark):
    rows = [(n, " ".join(item), None) for n, item in enumerate(BENCHMARK_ITEMS)]
    eval_set = benchmark.Benchmark(items(spark, rows), min_words=8)
    space = latent.fit_latent_space(
        create_documents_df(spark, [(1, "unrelated")]), eval_set, 16, 100
    )
    assert np.allclose(np.linalg.norm(space.vectors[:-1], axis=1), np.log(3))


def test_latent_space_uses_every_passage_of_large_corpus(spark):
    pairs = [f"left{n} right{n}" for n in range(20)]
    rows = [(n, word, None) for n, word in enumerate(" ".join(pairs).split())]
    filler_df = spark.range(60_000).selectExpr("id AS doc_id", "'filler' AS text")
    corpus_df = create_local_df(
        spark, enumerate(pairs), "doc_id long, text string"
    ).union(filler_df)
    eval_set = benchmark.Benchmark(items(spark, rows), min_words=1)
    space = latent.fit_latent_space(corpus_df, eval_set, rank=24)
    hashes = benchmark.split_normalized_words(pa.array(pairs)).hashes
    vectors = space.vectors[space.terms.columns_of(hashes)]
    # Each word pair co-occurs in exactly one passage, so it spans a direction no other word shares.
    projection = vectors @ np.linalg.pinv(vectors)
    blocks = [projection[n : n + 2, n : n + 2] for n in range(0, len(hashes), 2)]
    assert np.allclose(np.linalg.eigvalsh(blocks)[:, -1], 1, atol=1e-3)


def test_phrase_index_returns_all_matches_without_crossing_text_boundaries(monkeypatch):
    monkeypatch.setattr(phrases, "_PAIRS_AT_ONCE", 7)
    passages = benchmark.split_normalized_words(
        pa.array(f"item{n} a b c" for n in range(50))
    )
    index = phrases.PhraseIndex(passages.hashes, passages.bounds, np.arange(50), 3)
    texts = benchmark.split_normalized_words(pa.array(["a b", "c", "", "x x a b c"]))
    assert np.concatenate(list(index.alignments(texts))).tolist() == [
        [3, n, 4] for n in range(50)
    ]
    assert not list(index.alignments(benchmark.split_normalized_words(pa.array(["a"]))))


def test_single_partition_benchmark_is_searched_once_without_shuffle(spark, index):
    docs = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    for result_df in (find_contamination(docs, index), drop_contaminated(docs, index)):
        with redirect_stdout(io.StringIO()) as plan:
            result_df.explain()
        assert (
            plan.getvalue().count("EvalPython") == 1
            and "Exchange" not in plan.getvalue()
        )


def test_query_matches_naive_substring_search(spark, sample_dir):
    def read_normalized_texts(table: str, id_column: str) -> list[tuple[int, str]]:
        rows = sorted(read_stored_rows(sample_dir, table, id_column, "text"))
        return [(n, " ".join(re.findall(r"\w+", text.lower()))) for n, text in rows]

    benchmark_items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (
            doc_id,
            ",".join(str(item_id) for item_id, item in benchmark_items if item in text),
        )
        for doc_id, text in read_normalized_texts("documents", "doc_id")
    ]
    assert any(matched_ids for _, matched_ids in expected)
    assert_rows_equal(
        benchmark_contamination(spark, sample_dir).select("doc_id", "items"), expected
    )
