"""Tests for language identification, using synthetic languages that share some syllables."""

from itertools import pairwise, product

import numpy as np
import pytest

from firmledger.llm.language_id import (
    fit_language_model,
    forward_backward,
    identify_languages,
    word_marginals,
)
from firmledger.llm.queries import document_languages
from firmledger.runtime import create_local_df
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    read_stored_rows,
    with_colliding_columns,
    write_tables,
)
from tests.support import assert_rows_equal

SYLLABLES_BY_LANGUAGE = {
    "aa": "ta to ki ku an en".split(),
    "bb": "sch ung ö ber an en".split(),
    "cc": "жи ло ны ва".split(),
}


def create_labelled_df(spark, rows):
    return with_colliding_columns(
        create_local_df(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    counts = {"aa": 400, "bb": 40, "cc": 4}
    rows = [
        (lang, generate_text(40, n, SYLLABLES_BY_LANGUAGE[lang]))
        for lang in counts
        for n in range(counts[lang])
    ]
    uninformative_rows = [
        (None, "ta to"),
        ("dd", None),
        ("dd", "123"),
        *[rows[0]] * 300,
    ]
    return fit_language_model(
        create_labelled_df(spark, rows + uninformative_rows), max_examples=90
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 2, 3, 8, 10])
    scores = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)))
        emission_scores = scores[range(start, end), paths].sum(axis=1)
        path_weights = np.exp(
            emission_scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[range(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, transitions, bounds)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


@pytest.mark.parametrize("telling_share", [1, 0.003])
def test_long_text_marginals_match_unchunked_forward_backward(telling_share):
    rng = np.random.default_rng(1)
    bounds = np.array([0, 1, 130, 130, 2000, 2128, 3000])
    scores = 4 * rng.normal(size=(3000, 3)) * (rng.random((3000, 1)) < telling_share)
    transitions = rng.normal(scale=0.01, size=(3, 3)) + 7 * np.eye(3) + np.eye(3, k=1)
    expected, _ = forward_backward(scores, transitions, bounds)
    assert np.allclose(word_marginals(scores, transitions, bounds), expected, atol=1e-4)


def test_model_learns_rare_languages_and_favours_self_transitions(model):
    assert model.languages == list(SYLLABLES_BY_LANGUAGE)
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_segments_code_switched_text_and_labels_ambiguous_words_by_context(
    spark, model
):
    segments = [
        "Taki kuto an toku kita taku",
        "berung schö an öber ungsch",
        "жило ваны лова",
    ]
    text = "𝟙 " + ", ".join(segments) + "!"
    (row,) = identify_languages(
        create_documents_df(spark, [(1, text)]), model
    ).collect()
    assert [(lang, text[start:end]) for lang, start, end in row.spans] == [
        *zip(SYLLABLES_BY_LANGUAGE, segments)
    ]
    assert row.lang_pred == "aa" and row.score == pytest.approx(6 / 14, abs=0.05)


def test_handles_edge_case_rows_and_scores_long_texts_in_full(spark, model):
    long_text = f"{generate_text(60_000, 1, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(90_000, 2, SYLLABLES_BY_LANGUAGE['bb'])}"
    rows_without_words = [(2, text) for text in (None, "", " ", "12 + 3", "́")]
    predictions_df = identify_languages(
        create_documents_df(spark, [(None, long_text), *rows_without_words]), model
    )
    assert_rows_equal(predictions_df.filter("doc_id = 2"), [(2, "und", 0.0, [])] * 5)
    long_text_row = predictions_df.filter("doc_id IS NULL").first()
    assert long_text_row.lang_pred == "bb" and long_text_row.score == pytest.approx(
        0.6, abs=0.02
    )
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("aa", "ta")], ("aa", 1.0))]
)
def test_with_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(create_labelled_df(spark, rows))
    assert (
        identify_languages(create_documents_df(spark, [(1, "ber ö")]), model).first()[
            1:3
        ]
        == expected
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text", "lang")
    predictions = document_languages(spark, sample_dir).collect()
    held_out = {row.doc_id: row.lang_pred for row in predictions if row.held_out}
    is_correct = [
        held_out[doc_id] == lang for doc_id, _, lang in rows if doc_id in held_out
    ]
    assert np.mean(is_correct) >= 0.97 and all(
        0 <= row.score <= 1 for row in predictions
    )

    ids, texts, _ = zip(*rows)
    masked_labels = ["xx" if doc_id in held_out else lang for doc_id, _, lang in rows]
    data_dir = write_tables(
        tmp_path, documents={"doc_id": ids, "text": texts, "lang": masked_labels}
    )
    assert_rows_equal(document_languages(spark, data_dir), predictions)
