"""Plan which piece lengths to pack into each sequence, using only the length histogram.

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost
depends on the window size, not the corpus size.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

# (piece counts by length for one sequence, number of sequences that use this pattern)
Pattern = tuple[Counter, int]


def plan_patterns(histogram: np.ndarray, depth: int) -> list[Pattern]:
    """Return packing patterns that cover exactly ``histogram[n]`` pieces of each length n >= 1.

    The last histogram index is the window size. Repeat counts are solved for all combinations of up
    to ``depth`` lengths that fill the window, then rounded. Remaining pieces are packed greedily.
    """
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    combinations = np.array(list(filling_combinations(window, depth, window)))
    repeats = np.rint(solve_repeats(combinations, histogram)).astype(np.int64)
    patterns = []

    def add_pattern(lengths: Counter, max_repeats: int) -> None:
        count = int(
            min(max_repeats, *(remaining[length] // n for length, n in lengths.items()))
        )
        remaining[list(lengths)] -= count * np.array(list(lengths.values()))
        if count:
            patterns.append((lengths, count))

    for idx in np.flatnonzero(repeats):
        add_pattern(Counter(filter(None, combinations[idx].tolist())), repeats[idx])
    while remaining[1:].any():
        add_pattern(_fill_longest_first(remaining), remaining.max())
    return patterns


def filling_combinations(
    capacity: int, depth: int, max_length: int
) -> Iterator[tuple[int, ...]]:
    """Yield all descending ``depth``-tuples of lengths 0 to ``max_length`` summing to ``capacity``."""
    if not depth:
        yield ()
        return
    for first in range(min(capacity, max_length), -(-capacity // depth) - 1, -1):
        for rest in filling_combinations(capacity - first, depth - 1, first):
            yield first, *rest


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts to the histogram by non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. Residuals are weighted by piece length, since short
    pieces are easy to pack afterwards. The full matrix is never materialized: a combination's
    gradient is the sum of the residuals of its lengths.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    target = weights * histogram
    support = np.zeros(0, np.int64)
    coefs = np.zeros(0)
    columns = np.zeros((0, len(histogram)))
    gram = np.zeros((0, 0))
    for _ in range(6 * len(histogram)):
        neg_gradient = (
            (weights * (target - coefs @ columns)).take(combinations.T).sum(axis=0)
        )
        best = neg_gradient.argmax()
        if neg_gradient[best] <= 1e-8 * target.max():
            break
        column = weights * np.bincount(combinations[best], minlength=len(histogram))
        support = np.append(support, best)
        coefs = np.append(coefs, 0)
        columns = np.vstack([columns, column])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ column
        while ((unconstrained := np.linalg.solve(gram, columns @ target)) < 0).any():
            # Step towards the unconstrained solution until a coefficient reaches 0, then drop it.
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = coefs[infeasible] / (
                coefs[infeasible] - unconstrained[infeasible]
            )
            mask = np.arange(len(support)) != infeasible[step_sizes.argmin()]
            coefs = (coefs + step_sizes.min() * (unconstrained - coefs))[mask].clip(0)
            support = support[mask]
            columns = columns[mask]
            gram = gram[mask][:, mask]
        coefs = unconstrained
    return np.bincount(support, coefs, len(combinations))


def _fill_longest_first(remaining: np.ndarray) -> Counter:
    """Greedily fill one window with the longest remaining pieces that fit."""
    lengths, capacity = Counter(), len(remaining) - 1
    for length in np.flatnonzero(remaining)[::-1].tolist():
        if 0 < length <= capacity:
            lengths[length] = int(min(remaining[length], capacity // length))
            capacity -= length * lengths[length]
    return lengths
