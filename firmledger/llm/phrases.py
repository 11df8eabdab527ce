"""Exact word n-gram matching between texts and a set of indexed passages."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from firmledger.llm import arrays
from firmledger.llm.words import SpanHashes, Words

_PAIRS_AT_ONCE = 1 << 16


class PhraseIndex:
    """Inverted index of the ``size``-word n-grams in the passages selected by ``passage_ids``.

    Passage i is ``word_hashes[bounds[i]:bounds[i + 1]]``. Every selected passage must contain at
    least ``size`` words.
    """

    def __init__(
        self,
        word_hashes: np.ndarray,
        bounds: np.ndarray,
        passage_ids: np.ndarray,
        size: int,
    ):
        counts = np.diff(bounds)[passage_ids] - size + 1
        ngram_passages = np.repeat(passage_ids, counts)
        offsets = arrays.concat_ranges(0, counts)
        ngram_hashes = SpanHashes(word_hashes).sliding(size)[
            bounds[ngram_passages] + offsets
        ]
        order = np.argsort(ngram_hashes, kind="stable")
        order = order[
            arrays.run_bounds(ngram_hashes[order], ngram_passages[order])[:-1]
        ]
        self._size = size
        self._bounds = arrays.run_bounds(ngram_hashes[order]).astype(np.int32)
        self._phrases = pd.Index(ngram_hashes[order[self._bounds[:-1]]])
        self._passages = ngram_passages[order].astype(np.int32)
        self._offsets = offsets[order].astype(np.min_scalar_type(counts.max()))

    def alignments(self, words: Words) -> Iterator[np.ndarray]:
        """Yield batches of (text, passage, start) rows for texts and passages sharing an n-gram.

        The start is the passage's implied position in the flattened word array, based on the
        n-gram's first occurrence in the passage. Every passage containing the n-gram is returned,
        with no cap on the number of matches.
        """
        ngram_ids = self._phrases.get_indexer(
            SpanHashes(words.hashes).sliding(self._size)
        )
        positions = np.flatnonzero(ngram_ids >= 0)
        text_ids = np.searchsorted(words.bounds, positions, "right") - 1
        within_text = positions + self._size <= words.bounds[text_ids + 1]
        positions = positions[within_text]
        text_ids = text_ids[within_text]
        posting_starts = self._bounds[ngram_ids[positions]]
        bounds = arrays.lengths_to_bounds(
            self._bounds[ngram_ids[positions] + 1] - posting_starts
        )
        for batch_start in range(0, bounds[-1], _PAIRS_AT_ONCE):
            pairs = np.arange(
                batch_start, min(batch_start + _PAIRS_AT_ONCE, bounds[-1])
            )
            hits = np.searchsorted(bounds, pairs, "right") - 1
            entries = posting_starts[hits] + pairs - bounds[hits]
            starts = positions[hits] - self._offsets[entries]
            matches = np.stack([text_ids[hits], self._passages[entries], starts])
            matches = matches[:, np.lexsort(matches)]
            yield matches[:, arrays.run_bounds(*matches)[:-1]].T
