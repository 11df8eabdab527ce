"""Shingling, MinHash signatures and an inverted-index similarity join within a document tile."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from firmledger.llm import arrays
from firmledger.llm.tasks import lists_to_matrix, columns_to_numpy, text_slices
from firmledger.llm.words import SpanHashes, mix_hashes, split_on_whitespace

# Long posting lists are probed in this many stages. After each stage, candidates that can no
# longer reach the minimum match count are pruned.
_SKIP_STAGES = 2


@dataclass(frozen=True)
class MinHash:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` is the maximum false negative probability for a pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    coordinates: int = 96
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not self.min_matches:
            raise ValueError(
                f"{self.coordinates} coordinates cannot serve this threshold"
            )

    @cached_property
    def min_matches(self) -> int:
        """The number of coordinates in which two signatures must match, from the binomial tail."""
        n, p = self.coordinates, self.threshold
        probabilities = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(tail <= self.miss_rate for tail in accumulate(probabilities))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        sets = []
        for text_slice in text_slices(texts):
            words = split_on_whitespace(texts[text_slice], fold_ascii=True)
            lengths = np.diff(words.bounds)
            widths = np.clip(lengths, 1, self.shingle_words)
            counts = lengths - widths + 1
            starts = arrays.concat_ranges(words.bounds[:-1], counts)
            hashes = SpanHashes(words.hashes).between(
                starts, starts + widths.repeat(counts)
            )
            for start, end in pairwise(arrays.lengths_to_bounds(counts).tolist()):
                sorted_hashes = np.sort(hashes[start:end])
                sets.append(
                    np.concatenate(
                        [
                            sorted_hashes[:1],
                            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                        ]
                    )
                )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature per non-empty set, hashing each coordinate with its minimum."""
        hashes = np.concatenate([np.zeros(0, np.uint64), *sets])
        starts = arrays.lengths_to_bounds(
            [len(shingles) for shingles in sets if len(shingles)]
        )[:-1]
        coordinates = np.arange(1, self.coordinates + 1, dtype=np.uint64)
        min_hashes = [
            np.minimum.reduceat(hashes * factor, starts)
            for factor in mix_hashes(coordinates) | 1
        ]
        return mix_hashes(np.column_stack(min_hashes) + coordinates).view(np.int64)

    def link_tile(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return ``component`` edges that connect all near-duplicates in a tile, as two arrays.

        Documents already known to be connected are not compared, so a clique costs one probe.
        """
        component, side = columns_to_numpy(tile, "component", "side")
        index = _InvertedIndex(lists_to_matrix(tile["signature"]))
        labels = component.copy()
        sets = None
        prefixes, bounds = arrays.flatten_lists(tile["prefix"])
        for probe in range(1, len(labels)):
            is_eligible = (labels[:probe] != labels[probe]) & (
                side[:probe] == -side[probe]
            )
            if not is_eligible.any():
                continue
            prefix = prefixes[bounds[probe] : bounds[probe + 1]]
            candidates = index.colliding(probe, prefix, is_eligible, self.min_matches)
            if len(candidates):
                sets = sets or _ShingleSets(
                    self.shingle_sets(tile["text"]), self.threshold
                )
                labels[np.isin(labels, labels[sets.similar(probe, candidates)])] = (
                    labels[probe]
                )
        return np.unique(np.array([component, labels])[:, component != labels], axis=1)


class _InvertedIndex:
    """Maps each (coordinate, value) pair of the signatures to a posting list of documents."""

    def __init__(self, signatures: np.ndarray):
        self._signatures = signatures
        order = np.argsort(signatures, axis=None)
        self._postings = signatures.ravel()[order]
        self._documents = order // signatures.shape[1]

    def colliding(
        self, probe: int, prefix: np.ndarray, is_eligible: np.ndarray, min_matches: int
    ) -> np.ndarray:
        """Return eligible earlier documents that share at least ``min_matches`` posting lists.

        A match must appear in one of the short lists of the probe's prefix, which are merged. Long
        lists are never scanned: each remaining candidate's entry is looked up directly, as in
        DivideSkip (Li, Lu and Lu, 2008).
        """
        starts = np.searchsorted(self._postings, prefix)
        lengths = np.searchsorted(self._postings, prefix, "right") - starts
        counts = np.bincount(self._documents[arrays.concat_ranges(starts, lengths)])[
            :probe
        ]
        candidates = np.flatnonzero(is_eligible & (counts > 0))
        probe_signature = self._signatures[probe]
        long_lists = np.flatnonzero((probe_signature[:, None] != prefix).all(axis=1))
        slack = counts[candidates] + len(long_lists) - min_matches
        for stage in np.array_split(long_lists, _SKIP_STAGES):
            slack -= (
                self._signatures[candidates[:, None], stage] != probe_signature[stage]
            ).sum(axis=1)
            candidates = candidates[slack >= 0]
            slack = slack[slack >= 0]
        return candidates


class _ShingleSets:
    """A tile's full shingle sets, for exact Jaccard verification in integer arithmetic."""

    def __init__(self, sets: list[np.ndarray], threshold: float):
        self._shingles, distinct = pd.factorize(np.concatenate(sets))
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._bounds = arrays.lengths_to_bounds(self._sizes)
        self._is_marked = np.zeros(len(distinct), bool)
        self._part, self._whole = (
            Fraction(threshold).limit_denominator().as_integer_ratio()
        )

    def similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the probe meets the threshold."""
        probe_shingles = self._shingles[self._bounds[probe] : self._bounds[probe + 1]]
        sizes = self._sizes[candidates]
        self._is_marked[probe_shingles] = True
        is_shared = self._is_marked[
            self._shingles[arrays.concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._is_marked[probe_shingles] = False
        overlap = np.add.reduceat(
            is_shared, arrays.lengths_to_bounds(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            self._whole * overlap
            >= self._part * (sizes + len(probe_shingles) - overlap)
        ]
