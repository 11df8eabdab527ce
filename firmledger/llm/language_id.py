"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its spelling, affixes, character trigrams and entry in a learned lexicon. The
learned transitions resolve ambiguous words from their neighbours, while a few unambiguous words
still signal a language switch. A document's language is the one with the highest expected word count.

The model is fitted on a bounded sample and has a fixed size. Inference needs no shuffle.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    isnotnull,
    lit,
    pmod,
    substring,
    xxhash64,
)

from firmledger.llm import arrays
from firmledger.llm.tables import sanitized_text
from firmledger.llm.tasks import map_texts
from firmledger.llm.words import Words, extract_letter_words
from firmledger.runtime import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NUM_FEATURE_BUCKETS = 1 << 17
_AFFIX_LENGTHS = (1, 2, 3)
_NGRAM_SIZE = 3
# Longer texts are split into several chains, so each step can be vectorised over a chunk's chains.
_CHAIN_WORDS = 128
# Recompute a chain if the messages from its neighbours change by more than this relative tolerance.
_MESSAGE_TOLERANCE = 1e-4
# Minimum count and share of occurrences in one language for a word to enter the lexicon.
_LEXICON_COUNT, _LEXICON_SHARE = 3, 0.8
# Mean length of the word runs that are concatenated into training chains.
_MEAN_RUN_WORDS = 16
_TRAINING_CHAIN_WORDS = 32
_BATCH_WORDS = 2048
_LEAST_STEPS = 60
_LEARNING_RATE = 0.15
_RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double,"
    " spans: array<struct<lang: string, start: bigint, end: bigint>>>"
)


@dataclass
class LanguageModel:
    """CRF emission weights per feature bucket and language, and transition weights per language pair."""

    languages: list[str]
    lexicon: pd.Series
    weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, words: Words, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed feature buckets of the selected words, and each word's bounds in them."""
        starts = words.starts[indices]
        ends = words.ends[indices]
        hashes = words.hashes[indices]
        lexicon_labels = self.lexicon.reindex(hashes, fill_value=len(self.languages))
        fixed_features = [hashes, lexicon_labels.to_numpy(np.uint64)]
        for length in _AFFIX_LENGTHS:
            fixed_features.append(
                words.spans.between(starts, np.minimum(starts + length, ends))
            )
            fixed_features.append(
                words.spans.between(np.maximum(ends - length, starts), ends)
            )
        ngram_counts = np.maximum(ends - starts - _NGRAM_SIZE + 1, 0)
        ngram_starts = arrays.concat_ranges(starts, ngram_counts)
        bounds = arrays.lengths_to_bounds(ngram_counts + len(fixed_features))
        feature_hashes = np.empty(bounds[-1], np.uint64)
        for feature_index, values in enumerate(fixed_features):
            feature_hashes[bounds[:-1] + feature_index] = values + (feature_index + 1)
        ngram_positions = arrays.concat_ranges(
            bounds[:-1] + len(fixed_features), ngram_counts
        )
        feature_hashes[ngram_positions] = words.spans.between(
            ngram_starts, ngram_starts + _NGRAM_SIZE
        )
        return (feature_hashes & (_NUM_FEATURE_BUCKETS - 1)).astype(np.int64), bounds

    def scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each word and language."""
        return np.add.reduceat(self.weights.take(buckets, axis=0), bounds[:-1])


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 4000,
    excerpt_chars: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Samples at most ``max_examples`` distinct excerpts of ``excerpt_chars`` characters from any
    offset in the texts, stratified evenly by language. Since labels are per document, code-switched
    training text is synthesised by concatenating word runs from different excerpts.
    """
    examples = _sample_excerpts(labelled_df, max_examples, excerpt_chars, seed)
    labels, languages = pd.factorize(examples["lang"].to_numpy(), sort=True)
    words = extract_letter_words(examples["text"].combine_chunks())
    labels = labels[arrays.parent_indices(words.bounds)]
    model = LanguageModel(
        list(languages),
        _build_lexicon(words.hashes, labels),
        np.zeros((_NUM_FEATURE_BUCKETS, len(languages)), np.float32),
        np.zeros((len(languages), len(languages)), np.float32),
    )
    if len(labels):
        _train(model, words, labels, np.random.default_rng(seed))
    return model


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` per row, using only its own full text.

    ``score`` is the expected fraction of words in the predicted language; ties are broken by
    language name. ``spans`` are the runs of words in one language, as code point offsets. Texts that
    are null or have no letters get ``und`` with score 0 and no spans, as do all texts if the model
    has no languages. Null and duplicate ids are passed through.
    """
    prediction = map_texts(
        docs_df, lambda texts: _predict_languages(model, texts), _RESULT_SCHEMA
    )
    return docs_df.select("doc_id", prediction.alias("labelled")).select(
        "doc_id", "labelled.*"
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's marginal label probabilities and the expected transition counts.

    The chains delimited by ``bounds`` are processed together. Words are packed in time-major order,
    longest chain first, so the chains that remain active always come first in each step.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    num_active = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    steps = arrays.lengths_to_bounds(num_active)
    packed_indices = bounds[
        longest_first[arrays.concat_ranges(0, num_active)]
    ] + arrays.parent_indices(steps)
    step_slices = [
        (
            slice(steps[step], steps[step] + count),
            slice(steps[step + 1], steps[step + 2]),
        )
        for step, count in enumerate(num_active[1:])
    ]
    packed_scores = np.ascontiguousarray(scores.take(packed_indices, axis=0).T)
    emissions = np.exp(packed_scores - packed_scores.max(axis=0))
    exp_transitions = np.exp(transitions)

    forward = emissions / emissions.sum(axis=0)
    for prev_step, next_step in step_slices:
        unscaled = (exp_transitions.T @ forward[:, prev_step]) * emissions[:, next_step]
        scale = unscaled.sum(axis=0)
        forward[:, next_step] = unscaled / scale
        emissions[:, next_step] /= scale
    backward = np.ones_like(forward)
    pair_sums = np.zeros_like(exp_transitions)
    for prev_step, next_step in reversed(step_slices):
        message = emissions[:, next_step] * backward[:, next_step]
        backward[:, prev_step] = exp_transitions @ message
        pair_sums += forward[:, prev_step] @ message.T
    marginals = np.empty_like(scores)
    marginals[packed_indices] = (forward * backward).T
    return marginals, pair_sums * exp_transitions


def word_marginals(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute ``forward_backward`` marginals for texts of any length in few sequential steps.

    Texts are split into short chains that exchange forward and backward messages at their boundaries
    until convergence. A message's influence decays quickly, so two passes are usually enough.
    """
    chain_bounds, text_indices = arrays.subdivide(bounds, _CHAIN_WORDS)
    successors = np.flatnonzero(text_indices[1:] == text_indices[:-1]) + 1
    exp_transitions = np.exp(transitions)
    marginals = np.empty_like(scores)
    messages = np.full(
        (2, len(text_indices), len(exp_transitions)),
        1 / len(exp_transitions),
        scores.dtype,
    )
    from_left, from_right = messages
    stale = np.arange(len(text_indices))
    for _ in range(np.bincount(text_indices).max(initial=0)):
        lengths = np.diff(chain_bounds)[stale]
        indices = arrays.concat_ranges(chain_bounds[stale], lengths)
        local_bounds = arrays.lengths_to_bounds(lengths)
        adjusted_scores = scores.take(indices, axis=0)
        adjusted_scores[local_bounds[:-1]] += np.log(from_left[stale])
        adjusted_scores[local_bounds[1:] - 1] += np.log(from_right[stale])
        marginals[indices], _ = forward_backward(
            adjusted_scores, transitions, local_bounds
        )

        updated = messages.copy()
        updated[0, successors] = (
            marginals[chain_bounds[successors] - 1] / from_right[successors - 1]
        ) @ exp_transitions
        updated[1, successors - 1] = (
            marginals[chain_bounds[successors]] / from_left[successors]
        ) @ exp_transitions.T
        updated /= updated.sum(axis=2, keepdims=True)
        stale = np.flatnonzero(
            (abs(updated - messages) > _MESSAGE_TOLERANCE * messages).any(axis=(0, 2))
        )
        if not len(stale):
            break
        messages[:, stale] = updated[:, stale]
    return marginals


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array | list[tuple]:
    words = extract_letter_words(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
    )
    if not (model.languages and len(words.hashes)):
        return [(UNDETERMINED, 0.0, [])] * len(texts)
    word_ids, unique_hashes = pd.factorize(words.hashes)
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[word_ids] = np.arange(len(word_ids))
    scores = model.scores(*model.features(words, unique_indices)).take(word_ids, axis=0)
    marginals = word_marginals(scores, model.transitions, words.bounds)

    text_indices = arrays.parent_indices(words.bounds)
    labels = marginals.argmax(axis=1)
    expected_counts = np.array(
        [np.bincount(text_indices, probs, len(texts)) for probs in marginals.T]
    )
    total = expected_counts.sum(axis=0)
    names = pa.array([*model.languages, UNDETERMINED])
    run_bounds = arrays.run_bounds(text_indices, labels)
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    text_offsets = words.text_starts[text_indices[first]]
    spans = arrays.to_struct_array(
        lang=names.take(labels[first]),
        start=words.starts[first] - text_offsets,
        end=words.ends[last] - text_offsets,
    )
    return arrays.to_struct_array(
        lang_pred=names.take(
            np.where(total > 0, expected_counts.argmax(axis=0), len(model.languages))
        ),
        score=expected_counts.max(axis=0) / np.where(total > 0, total, 1),
        spans=arrays.to_list_array(text_indices[first], len(texts), spans),
    )


def _sample_excerpts(
    labelled_df: DataFrame, max_examples: int, excerpt_chars: int, seed: int
) -> pa.Table:
    valid_df = labelled_df.select("lang", sanitized_text()).where(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    text_hash = pmod(xxhash64("text", lit(seed)), lit(1 << 52))
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct(text_hash))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can tell at most {MAX_LANGUAGES} languages apart")
    lang_counts = create_local_df(
        labelled_df.sparkSession, lang_counts, "lang string, texts bigint"
    )
    # Approximate rank within each language: about one text falls below 1, two below 2, and so on.
    approx_rank = text_hash / (1 << 52) * col("texts")
    start = (
        pmod(text_hash, greatest(F.length("text") - excerpt_chars + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    return (
        valid_df.join(broadcast(lang_counts), "lang")
        .where(approx_rank <= max_examples)
        .select(
            approx_rank.alias("turn"),
            "lang",
            substring("text", start, excerpt_chars).alias("text"),
        )
        .distinct()
        .orderBy("turn", "lang", "text")
        .limit(max_examples)
        .toArrow()
    )


def _build_lexicon(hashes: np.ndarray, labels: np.ndarray) -> pd.Series:
    """Map the hash of each frequent word to its dominant language, if it has one."""
    counts = (
        pd.DataFrame({"word": hashes, "label": labels}).value_counts().reset_index()
    )
    share = counts["count"] / counts.groupby("word")["count"].transform("sum")
    entries = counts[(counts["count"] >= _LEXICON_COUNT) & (share >= _LEXICON_SHARE)]
    return entries.set_index("word")["label"]


def _train(
    model: LanguageModel, words: Words, labels: np.ndarray, rng: np.random.Generator
):
    """Maximise the conditional likelihood of synthetic code-switched chains with Adagrad."""
    num_labels = len(model.languages)
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones_like(model.transitions)
    batch_bounds, _ = arrays.subdivide(np.array([0, len(labels)]), _BATCH_WORDS)
    for _ in range(max(2, _LEAST_STEPS // (len(batch_bounds) - 1))):
        order = _shuffle_word_runs(words.bounds, rng)
        for start, end in pairwise(batch_bounds):
            indices = order[start:end]
            targets = labels[order[start:end]]
            chain_bounds, _ = arrays.subdivide(
                np.array([0, len(indices)]), _TRAINING_CHAIN_WORDS
            )
            buckets, bounds = model.features(words, indices)
            marginals, expected_counts = forward_backward(
                model.scores(buckets, bounds), model.transitions, chain_bounds
            )
            errors = (np.eye(num_labels)[targets] - marginals).repeat(
                np.diff(bounds), axis=0
            )
            bucket_codes, active_buckets = pd.factorize(buckets)
            grad = np.column_stack(
                [np.bincount(bucket_codes, label_errors) for label_errors in errors.T]
            )
            weight_grad_sq[active_buckets] += grad**2
            model.weights[active_buckets] += (
                _LEARNING_RATE * grad / np.sqrt(weight_grad_sq[active_buckets])
            )

            transition_ids = np.delete(
                targets[:-1] * num_labels + targets[1:], chain_bounds[1:-1] - 1
            )
            grad = (
                np.bincount(transition_ids, minlength=num_labels**2).reshape(
                    num_labels, num_labels
                )
                - expected_counts
            )
            transition_grad_sq += grad**2
            model.transitions += _LEARNING_RATE * grad / np.sqrt(transition_grad_sq)


def _shuffle_word_runs(bounds: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a permutation of word indices that interleaves short runs from different texts."""
    run_bounds = np.union1d(
        bounds, np.flatnonzero(rng.random(bounds[-1]) < 1 / _MEAN_RUN_WORDS)
    )
    run_order = rng.permutation(len(run_bounds) - 1)
    return arrays.concat_ranges(run_bounds[run_order], np.diff(run_bounds)[run_order])
