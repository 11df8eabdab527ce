"""Tests for the ordinal severity model. The toxic words and their grades are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32

from firmledger.llm import arrays, toxicity
from firmledger.llm.tables import read_documents, read_labels
from firmledger.llm.toxicity import (
    drop_toxic,
    fit_cumulative_link,
    fit_severity_model,
    grade_severity,
)
from firmledger.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal

WORD_BY_GRADE = {0: "", 1: "grumph", 2: "snarlk", 5: "blaxxt"}


def create_labels_df(spark, rows):
    return with_colliding_columns(
        create_local_df(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = list(enumerate([0, 0, 0, 0, 0, 1, 2, 5] * 60))
    docs = [
        (n, f"{generate_text(20 + n % 50, n)} {WORD_BY_GRADE[grade]}")
        for n, grade in grades
    ]
    edge_case_labels = [(None, 5), (0, None), (10**6, 7), (7, 0), *grades[:9]]
    edge_case_docs = [(None, "ba de"), (0, None), *docs[:9]]
    return fit_severity_model(
        create_documents_df(spark, docs + edge_case_docs),
        create_labels_df(spark, grades + edge_case_labels),
    )


def test_cumulative_link_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([0, 0.5, 1.5, 3])
    thresholds = np.array([1, 2, 4.5])
    feature_mask = rng.random((20_000, 4)) < 0.4
    ranks = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=20_000)
    )
    samples, counts = np.unique(
        np.column_stack([feature_mask, ranks]), axis=0, return_counts=True
    )
    feature_indices = samples[:, :4].nonzero()[1]
    bounds = arrays.lengths_to_bounds(samples[:, :4].sum(axis=1))
    fitted = fit_cumulative_link(
        feature_indices, bounds, samples[:, 4], counts, 4, penalty=0
    )
    assert np.allclose(np.concatenate(fitted), [*weights, *thresholds], atol=0.1)


@pytest.mark.parametrize("thresholds", [[], [3], [2, 3, 5.5]])
def test_distributed_fit_matches_local_fit(spark, many_tasks, monkeypatch, thresholds):
    monkeypatch.setattr(toxicity, "_NEW_WEIGHTS_AT_ONCE", 3)
    rng = np.random.default_rng(2)
    toxic_words = np.array(["grr", "snarlk", "bah", "ugh"])
    feature_mask = rng.random((4000, 4)) < 0.3
    latent_scores = feature_mask @ [1, 1.5, 3, 12] + rng.logistic(size=4000)
    docs_df = create_documents_df(
        spark, enumerate(" ".join(toxic_words[row]).ljust(20) for row in feature_mask)
    )
    labels_df = create_labels_df(
        spark, enumerate((2 * np.searchsorted(thresholds, latent_scores)).tolist())
    )
    local_model, distributed_model = (
        fit_severity_model(docs_df, labels_df, local_cases=n) for n in (4000, 0)
    )
    assert len(local_model.features) == (8 if thresholds else 0)
    assert distributed_model.features.tolist() == local_model.features.tolist()
    assert distributed_model.grades.tolist() == local_model.grades.tolist()
    assert np.allclose(distributed_model.weights, local_model.weights, atol=1e-2)
    assert np.allclose(distributed_model.thresholds, local_model.thresholds, atol=1e-3)


@pytest.mark.parametrize("id_type, local_cases", [("int", 0), ("string", 2)])
def test_threshold_matches_log_odds_of_all_labels(spark, id_type, local_cases):
    docs_df = spark.range(60_000).selectExpr(
        f"CAST(id AS {id_type}) AS doc_id", "'' AS text"
    )
    labels_df = spark.range(50_000).selectExpr("id AS doc_id", "int(id < 7) AS toxic")
    model = fit_severity_model(docs_df, labels_df, local_cases=local_cases)
    assert model.thresholds == pytest.approx([np.log(49_993 / 7)], abs=1e-3)


def test_unseen_texts_are_graded_by_their_toxic_words(spark, model):
    docs = [
        (grade, f"{word.upper()}! {generate_text(40, 'new')}")
        for grade, word in WORD_BY_GRADE.items()
    ]
    for row in grade_severity(create_documents_df(spark, docs), model).collect():
        assert (row.grade, row.is_toxic) == (row.doc_id, row.doc_id > 0)
        assert row.severity == pytest.approx(row.doc_id, abs=0.15)


def test_drop_toxic_keeps_edge_case_rows_and_is_robust_to_text_length(spark, model):
    long_text = generate_text(150_000, "long")
    clean_rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (1, "ba"),
        (1, "ba"),
        (2, long_text),
    ]
    docs_df = create_documents_df(
        spark, [*clean_rows, (3, f"{long_text} grumph"), (None, "blaxxt")]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)
    assert grade_severity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("given, grade", [([], 0), ([(1, 0)], 0), ([(1, 2)], 2)])
def test_fit_handles_fewer_than_two_grades(spark, given, grade):
    docs_df = create_documents_df(spark, [(1, "ba de")])
    graded_df = grade_severity(
        docs_df, fit_severity_model(docs_df, create_labels_df(spark, given))
    )
    assert_rows_equal(graded_df, [(1, float(grade), grade, grade > 0)])


def test_held_out_precision_and_recall(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs_df = read_documents(spark, large_sample_dir)
    labels_df = read_labels(spark, large_sample_dir)
    fold, rows = crc32(col("doc_id").cast("string")) % 4, []
    for held_out_fold in range(4):
        model = fit_severity_model(docs_df, labels_df.filter(fold != held_out_fold))
        held_out_df = docs_df.join(labels_df.filter(fold == held_out_fold), "doc_id")
        rows += grade_severity(held_out_df, model).join(held_out_df, "doc_id").collect()
    precision = np.mean([row.toxic for row in rows if row.is_toxic])
    recall = np.mean([row.is_toxic for row in rows if row.toxic])
    print(f"precision {precision:.3f}, recall {recall:.3f}")
    assert precision >= 0.95 and recall >= 0.85

    # Some texts labelled toxic contain no common toxic word. Require higher recall on those that do.
    vocabularies = [set(re.findall(r"\w+", row.text.lower())) for row in rows]
    doc_counts = Counter(
        (word, row.toxic)
        for row, vocabulary in zip(rows, vocabularies)
        for word in vocabulary
    )
    common_toxic_words = {
        word
        for word, _ in doc_counts
        if doc_counts[word, 1] >= 50 and not doc_counts[word, 0]
    }
    assert (
        np.mean(
            [
                row.is_toxic
                for row, vocabulary in zip(rows, vocabularies)
                if common_toxic_words & vocabulary
            ]
        )
        >= 0.95
    )
