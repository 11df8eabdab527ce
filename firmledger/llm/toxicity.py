"""Toxicity grading with cumulative-link ordinal regression on bag-of-words features.

A text's score is the sum of its feature weights, and ordered thresholds map the score to a grade:
P(grade > k) = sigmoid(score - threshold k). Features are binary indicators for words and word
stems, and weights are non-negative, so adding harmless text can never lower the score.

The model is trained on all labelled documents and has a bounded size. Inference needs no shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    desc,
    getbit,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    shiftright,
    substring,
    when,
    xxhash64,
)

from firmledger.llm import arrays
from firmledger.llm.tables import sanitized_text
from firmledger.llm.tasks import (
    Batches,
    Workspace,
    iter_chunks,
    map_batches,
    map_texts,
    sum_arrays,
)
from firmledger.llm.words import extract_letter_words

_STEM_LENGTH = 4
# Critical value of the likelihood-ratio statistic at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
_STEPS, _LEAST_GAP = 300, 1e-3
# The distributed fit converges when the possible relative gain in log-likelihood is at most this.
_TOLERANCE = 1e-9
_CASES_AT_ONCE, _NEW_WEIGHTS_AT_ONCE = 512, 128
# Number and size of the Spark bitmaps used to prefilter labelled ids (8 MB in total).
_BITMAPS, _BITMAP_BITS = 1 << 11, 1 << 15
_RESULT_SCHEMA = "struct<severity: double, grade: int, is_toxic: boolean>"


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with a weight per feature hash and thresholds between its ascending grades."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text's grade lies above each threshold."""
        text_idx, feature_idx = _find_text_feature_pairs(texts, self.features)
        scores = np.bincount(text_idx, self.weights[feature_idx], len(texts))
        return _sigmoid(scores[:, None] - self.thresholds)


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "toxic",
    local_cases: int = 20_000,
    max_features: int = 2048,
    penalty: float = 0.3,
) -> SeverityModel:
    """Fit a model on the documents with an integer ``grade`` in ``labels``; 0 means non-toxic.

    No sampling is applied. Spark selects the ``max_features`` features most associated with toxic
    texts and aggregates texts with the same features and grade into one case. Up to ``local_cases``
    cases are fitted on the driver; above that, the same likelihood is maximised on the cluster.

    ``penalty`` is the L2 regularisation strength, which spreads weight evenly across words that
    tend to co-occur. It applies in full to a barely significant feature and decreases as
    significance grows, so that one strongly supported word can determine the grade.

    Labels without an id, a grade or a document are ignored. Duplicate ids keep their highest grade
    and their last text in sort order. Without labels, the model predicts grade 0 for every text.
    """
    deduped_labels = (
        labels.select("doc_id", col(grade).cast("int").alias("grade"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.keep(
            _prefilter_labelled(docs.select("doc_id", sanitized_text()), deduped_labels)
            .join(deduped_labels, "doc_id")
            .groupBy("doc_id", "grade")
            .agg(F.max("text").alias("text"))
        )
        features, g_stats = _select_significant_features(examples, max_features)

        def featurize(texts: pa.Array) -> pa.Array:
            text_idx, feature_idx = _find_text_feature_pairs(texts, features)
            return arrays.to_list_array(text_idx, len(texts), feature_idx)

        cases = examples.select(
            map_texts(examples, featurize, "array<int>").alias("used"), "grade"
        )
        cases = workspace.advance(cases.groupBy("used", "grade").count())
        grade_counts = cases.groupBy("grade").count().toArrow().sort_by("grade")
        if not grade_counts.num_rows:
            return SeverityModel(
                features, np.zeros(0), np.zeros(1, np.int32), np.zeros(0)
            )
        grades = grade_counts["grade"].to_numpy()
        penalties = penalty * _CHI_SQUARE_THRESHOLD / g_stats
        fits_on_driver = grade_counts["count"].to_numpy().sum() <= local_cases
        fit = _fit_on_driver if fits_on_driver else _fit_distributed
        weights, thresholds = fit(cases, grades, penalties)
    return SeverityModel(
        features[weights > 0], weights[weights > 0], grades, thresholds
    )


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, expected ``severity``, median ``grade`` and ``is_toxic`` (grade > 0).

    Texts are not truncated. A null or empty text scores the same as one with no model features.
    Ties resolve to the lower grade, and rows with null or duplicate ids are preserved.
    """
    return docs.select("doc_id", _predict_severity(docs, model).alias("all")).select(
        "doc_id", "all.*"
    )


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out the rows that ``grade_severity`` classifies as toxic, keeping all columns."""
    return docs.where(~_predict_severity(docs, model)["is_toxic"])


def fit_cumulative_link(
    feature_idx: np.ndarray,
    bounds: np.ndarray,
    ranks: np.ndarray,
    counts: np.ndarray,
    feature_count: int,
    penalty: float | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and ascending thresholds that maximise the penalised likelihood.

    Case i occurs ``counts[i]`` times, with features ``feature_idx[bounds[i]:bounds[i + 1]]`` and
    grade index ``ranks[i]``. Thresholds are parameterised as the first one plus successive gaps, so
    all constraints are lower bounds. Updates use the sign of the gradient (Rprop), which works
    well when feature frequencies differ by orders of magnitude.
    """
    case_idx = arrays.parent_indices(bounds)
    threshold_count = ranks.max()

    def compute_gradient(values: np.ndarray) -> np.ndarray:
        scores = np.bincount(case_idx, values[feature_idx], len(ranks))
        edges = np.concatenate([[-np.inf], np.cumsum(values[feature_count:]), [np.inf]])
        lower_cdf = _sigmoid(edges[ranks] - scores)
        upper_cdf = _sigmoid(edges[ranks + 1] - scores)
        scale = counts / np.maximum(upper_cdf - lower_cdf, 1e-300)
        edge_grad = np.bincount(
            ranks + 1, scale * upper_cdf * (1 - upper_cdf), threshold_count + 2
        )
        edge_grad -= np.bincount(
            ranks, scale * lower_cdf * (1 - lower_cdf), threshold_count + 2
        )
        score_grad = counts * (upper_cdf + lower_cdf - 1)
        shrinkage = penalty * values[:feature_count]
        weight_grad = (
            np.bincount(feature_idx, score_grad[case_idx], feature_count) - shrinkage
        )
        return np.concatenate([weight_grad, np.cumsum(edge_grad[-2:0:-1])[::-1]])

    values = _gradient_ascent(
        compute_gradient, *_init_params_and_bounds(feature_count, threshold_count)
    )
    return values[:feature_count], np.cumsum(values[feature_count:])


def _init_params_and_bounds(
    feature_count: int, threshold_count: int
) -> tuple[np.ndarray, np.ndarray]:
    lower_bounds = np.concatenate(
        [np.zeros(feature_count), [-np.inf], np.full(threshold_count, _LEAST_GAP)]
    )[:-1]
    return (
        np.concatenate([np.zeros(feature_count), np.ones(threshold_count)]),
        lower_bounds,
    )


def _gradient_ascent(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    values: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    step_sizes = np.full(len(values), 0.1)
    prev_direction = np.zeros(len(values))
    for _ in range(_STEPS):
        direction = np.sign(gradient_fn(values).round(9))
        agreement = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 0.5
        )
        prev_direction = np.where(agreement < 0, 0, direction)
        values = np.maximum(values + prev_direction * step_sizes, lower_bounds)
    return values


def _fit_on_driver(
    cases: DataFrame, grades: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    table = cases.toArrow()
    feature_idx, bounds = arrays.flatten_lists(table["used"])
    ranks = np.searchsorted(grades, table["grade"].to_numpy())
    counts = table["count"].to_numpy()
    return fit_cumulative_link(
        feature_idx, bounds, ranks, counts, len(penalties), penalties
    )


def _fit_distributed(
    cases: DataFrame, grades: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the ``fit_cumulative_link`` objective by Newton's method, without collecting cases.

    One pass aggregates the log-likelihood and gradient, and a second the Hessian. Each step
    maximises the quadratic approximation and is halved until the likelihood improves. Most weights
    stay 0, so an active set keeps the Hessian small: each iteration adds a limited number of
    weights, largest gradient first, until none would improve the fit.
    """
    feature_count = len(penalties)
    threshold_count = len(grades) - 1
    values, lower_bounds = _init_params_and_bounds(feature_count, threshold_count)
    penalties = np.pad(penalties, (0, threshold_count))
    is_threshold = np.arange(len(values)) >= feature_count
    step = np.zeros(len(values))
    best_objective = -np.inf
    while True:
        trial = values + step
        sums = sum_arrays(
            cases,
            partial(_gradient_and_log_likelihood, trial, grades),
            (len(trial) + 1,),
        )
        objective = sums[-1] - penalties @ trial**2 / 2
        if objective > best_objective:
            values = trial
            best_objective = objective
            gradient = sums[:-1] - penalties * trial
            is_free = is_threshold | (values > 0)
            candidates = np.flatnonzero(~is_free & (gradient > 0))
            is_free[
                candidates[np.argsort(-gradient[candidates])[:_NEW_WEIGHTS_AT_ONCE]]
            ] = True
            free = np.flatnonzero(is_free)
            neg_hessian = sum_arrays(
                cases,
                partial(_negative_hessian, values, grades, free),
                (len(free),) * 2,
            )
            neg_hessian += np.diag(penalties[free])
            step = np.zeros(len(values))
            step[free] = _maximize_quadratic(
                gradient[free], neg_hessian, (lower_bounds - values)[free]
            )
        else:
            step /= 2
        if step @ gradient <= _TOLERANCE * (1 - best_objective):
            return values[:feature_count], np.cumsum(values[feature_count:])


def _maximize_quadratic(
    gradient: np.ndarray, neg_hessian: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Maximise a quadratic subject to lower bounds.

    Gradient ascent finds the binding constraints but converges slowly on ill-conditioned problems,
    so a least-squares solve refines the remaining variables.
    """
    step = _gradient_ascent(
        lambda x: gradient - neg_hessian @ x, np.zeros(len(gradient)), lower_bounds
    )
    free = np.flatnonzero(step > lower_bounds)
    correction = np.linalg.lstsq(
        neg_hessian[np.ix_(free, free)], (gradient - neg_hessian @ step)[free]
    )[0]
    step[free] += correction / np.max(
        correction / (lower_bounds - step)[free], initial=1
    )
    return np.maximum(step, lower_bounds)


def _margins(
    values: np.ndarray, grades: np.ndarray, batches: Batches
) -> Iterator[tuple]:
    """Yield chunks of cases with each case's margins to its lower and upper thresholds.

    A case's probability is the product of the sigmoids of both margins and 1 - exp(-gap), where
    gap is the distance between the two thresholds.
    """
    edges = np.concatenate(
        [[-np.inf], values[len(values) - len(grades) + 1 :].cumsum(), [np.inf]]
    )
    for batch in batches:
        for start in range(0, batch.num_rows, _CASES_AT_ONCE):
            chunk = batch.slice(start, _CASES_AT_ONCE)
            feature_idx, bounds = arrays.flatten_lists(chunk["used"])
            case_idx = arrays.parent_indices(bounds)
            ranks = np.searchsorted(grades, chunk["grade"])
            scores = np.bincount(case_idx, values[feature_idx], len(ranks))
            margins = np.stack([scores - edges[ranks], edges[ranks + 1] - scores])
            yield feature_idx, case_idx, ranks, chunk["count"].to_numpy(), margins


def _gradient_and_log_likelihood(
    values: np.ndarray, grades: np.ndarray, batches: Batches
) -> np.ndarray:
    """Return the gradient of the log-likelihood, with the log-likelihood itself appended."""
    sums = np.zeros(len(values) + 1)
    threshold_idx = np.arange(len(grades) - 1)
    threshold_pos = len(values) - len(threshold_idx) + threshold_idx
    gap_factors = -np.expm1(-values[threshold_pos[1:]])
    for feature_idx, case_idx, ranks, counts, margins in _margins(
        values, grades, batches
    ):
        lower_grad, upper_grad = counts * _sigmoid(-margins)
        interior_counts = np.bincount(ranks, counts, len(grades))[1:-1]
        sums[:-1] += np.bincount(
            feature_idx, (lower_grad - upper_grad)[case_idx], len(values)
        )
        sums[threshold_pos] += upper_grad @ (
            threshold_idx <= ranks[:, None]
        ) - lower_grad @ (threshold_idx < ranks[:, None])
        sums[threshold_pos[1:]] += interior_counts * (1 - gap_factors) / gap_factors
        sums[-1] += interior_counts @ np.log(gap_factors) - np.sum(
            counts * np.logaddexp(0, -margins)
        )
    return sums


def _negative_hessian(
    values: np.ndarray, grades: np.ndarray, free: np.ndarray, batches: Batches
) -> np.ndarray:
    """Return the negative Hessian of the log-likelihood with respect to the ``free`` parameters.

    ``free`` must end with the indices of all threshold parameters.
    """
    sums = np.zeros((len(free),) * 2)
    threshold_idx = np.arange(len(grades) - 1)
    param_pos = pd.Index(free).get_indexer(range(len(values)))
    threshold_pos = len(free) - len(threshold_idx) + threshold_idx
    gap_pos = threshold_pos[1:]
    gap_factors = -np.expm1(-values[free[gap_pos]])
    for feature_idx, case_idx, ranks, counts, margins in _margins(
        values, grades, batches
    ):
        design_matrix = np.zeros((len(ranks), len(free)))
        feature_pos = param_pos[feature_idx]
        design_matrix[case_idx[feature_pos >= 0], feature_pos[feature_pos >= 0]] = 1
        for side, variance in enumerate(
            counts * _sigmoid(margins) * _sigmoid(-margins)
        ):
            design_matrix[:, threshold_pos] = np.where(
                threshold_idx < ranks[:, None] + side, -1, 0
            )
            sums += (design_matrix.T * variance) @ design_matrix
        sums[gap_pos, gap_pos] += (
            np.bincount(ranks, counts, len(grades))[1:-1]
            * (1 - gap_factors)
            / gap_factors**2
        )
    return sums


def _prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop most unlabelled documents before the shuffle, using broadcast bitmaps of id hashes.

    All labelled documents are retained, along with a few false positives.
    """
    id_type = docs.select("doc_id").union(labels.select("doc_id")).schema[0].dataType
    id_hash = xxhash64(col("doc_id").cast(id_type))
    bucket = pmod(shiftright(id_hash, 32), lit(_BITMAPS))
    bit = pmod(id_hash, lit(_BITMAP_BITS))
    bitmaps = (
        labels.select(bucket.alias("bitmap"), bit.alias("bit"))
        .repartition("bitmap")
        .groupBy("bitmap")
        .agg(bitmap_construct_agg("bit").alias("bits"))
    )
    byte = conv(F.hex(substring("bits", shiftright(bit, 3).cast("int") + 1, 1)), 16, 10)
    is_bit_set = getbit(byte.cast("int"), (bit % 8).cast("int")) == 1
    return docs.join(broadcast(bitmaps), (bucket == col("bitmap")) & is_bit_set, "semi")


def _predict_severity(docs: DataFrame, model: SeverityModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        exceedance = model.exceedance(texts)
        severity = model.grades[0] + exceedance @ np.diff(model.grades)
        grade = model.grades[(exceedance > 0.5).sum(axis=1)]
        return arrays.to_struct_array(
            severity=severity, grade=grade, is_toxic=grade > 0
        )

    return map_texts(docs, predict, _RESULT_SCHEMA)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word and stem hashes, and each text's bounds within it."""
    words = extract_letter_words(texts)
    stems = words.spans.between(
        words.starts, np.minimum(words.starts + _STEM_LENGTH, words.ends)
    )
    return (
        np.column_stack([words.hashes, ~stems]).ravel().view(np.int64),
        2 * words.bounds,
    )


def _find_text_feature_pairs(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs for the features found in each text."""
    hashes, bounds = _hash_features(texts)
    return _distinct_pairs(pd.Index(features).get_indexer(hashes), bounds)


def _distinct_pairs(
    feature_idx: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    matched = np.flatnonzero(feature_idx >= 0)
    text_idx = arrays.parent_indices(np.searchsorted(matched, bounds))
    return np.divmod(
        arrays.value_counts((text_idx << 32) + feature_idx[matched])[0], 1 << 32
    )


def _feature_counts(batches: Batches) -> Iterator[Sequence]:
    for chunk in iter_chunks(batches):
        hashes, bounds = _hash_features(chunk["text"])
        codes, features = pd.factorize(hashes)
        text_idx, feature_idx = _distinct_pairs(codes, bounds)
        is_toxic = chunk["grade"].to_numpy() > 0
        yield features, np.bincount(feature_idx), np.bincount(
            feature_idx, is_toxic[text_idx]
        )


def _select_significant_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features significantly associated with toxicity and their G-test statistics."""
    is_toxic = (col("grade") > 0).cast("long")
    size = octet_length("text") + 1
    # Under the null hypothesis, a rare word's toxic rate is the toxic fraction of bytes, while a
    # common word's is the toxic fraction of texts. Use the larger as the base rate.
    base_rate = examples.select(
        greatest(avg(is_toxic), F.sum(is_toxic * size) / F.sum(size))
    ).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0)

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (col("texts") * expected_rate))
        ).otherwise(0)

    counts = map_batches(
        examples, _feature_counts, "feature long, texts long, toxic double"
    )
    toxic_count = col("toxic")
    text_count = col("texts")
    top_features = (
        counts.groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .withColumn(
            "evidence",
            g_test_term(toxic_count, base_rate)
            + g_test_term(text_count - toxic_count, 1 - base_rate),
        )
        .where(
            (toxic_count > text_count * base_rate)
            & (col("evidence") >= _CHI_SQUARE_THRESHOLD)
        )
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()
