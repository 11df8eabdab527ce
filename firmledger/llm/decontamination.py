"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Sliding windows of three sizes cover each full text and are projected into a latent space (see
``latent``). A window is a candidate if it has high cosine similarity with a benchmark passage of
similar length. Any span that shares a word n-gram with a passage is also a candidate (see
``phrases``), so detecting verbatim copies never depends on the latent space. A candidate is
confirmed if the surrounding text contains most of the passage's words in order, or meets a lower
overlap threshold and contains the item's answer.

The benchmark is broadcast to every task, so the search needs no shuffle. To bound task memory, a
large benchmark is partitioned, with one latent space and one pass over the corpus per partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    explode,
    sort_array,
    struct,
)

from firmledger.llm import arrays
from firmledger.llm.benchmark import (
    PART_BYTES,
    PASSAGE_WORDS,
    Benchmark,
    partition_items,
    split_normalized_words,
)
from firmledger.llm.latent import fit_latent_space
from firmledger.llm.phrases import PhraseIndex
from firmledger.llm.tables import DOCUMENT_KEY, document_key
from firmledger.llm.tasks import Workspace, map_texts
from firmledger.llm.words import Words
from firmledger.operators.combine import union_by_name

# Windows start at every block and are 2, 4 and 8 blocks long, for passages up to these lengths.
_BLOCK_WORDS = 8
_LONGEST_PASSAGES = (20, 40, PASSAGE_WORDS)
_PHRASE_WORDS = 4
_BLOCKS_AT_ONCE = 4096
_PASSAGES_AT_ONCE = 1024
_CANDIDATES_AT_ONCE = 4096
_MATCHES_SCHEMA = "array<struct<item_id: bigint, overlap: double, cosine: double, has_answer: boolean>>"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for selecting candidate windows and confirming matches.

    Overlap is the longest common subsequence length divided by the passage's word count. For items
    shorter than ``min_words``, a partial match is indistinguishable from chance, so the whole item
    must appear verbatim, with its answer nearby if it has one.
    """

    min_cosine: float = 0.5
    min_overlap: float = 0.75
    min_overlap_with_answer: float = 0.5
    min_words: int = 8


class BenchmarkIndex:
    """An index of the passages of ``items`` in a latent space fitted to a corpus.

    Items have ``item_id``, ``text`` and an optional ``answer``. Items with null text never match,
    and items that share an id are reported as one. The space has ``rank`` dimensions and is fitted
    on the items and the full corpus, or a sample if ``sample_passages`` is set. Any number of items
    is supported: they are indexed and searched in partitions of about ``part_bytes``.
    """

    def __init__(
        self,
        docs: DataFrame,
        items: DataFrame,
        criteria: MatchCriteria = MatchCriteria(),
        rank: int = 128,
        sample_passages: int | None = None,
        part_bytes: int = PART_BYTES,
    ):
        broadcast = docs.sparkSession.sparkContext.broadcast
        self._parts = [
            broadcast(_PartIndex(docs, partition, criteria, rank, sample_passages))
            for partition in partition_items(items, part_bytes)
        ]

    def search(self, docs: DataFrame) -> DataFrame:
        """Return each document as a ``row`` struct, with its best match per item in ``matches``."""

        def find_matches(partition: Broadcast) -> Column:
            return map_texts(
                docs, lambda texts: partition.value.matches(texts), _MATCHES_SCHEMA
            )

        row = struct("*").alias("row")
        if len(self._parts) == 1:
            return docs.select(row, find_matches(self._parts[0]).alias("matches"))
        workspace = Workspace(docs.sparkSession)
        all_matches = union_by_name(
            workspace.keep(
                docs.select(
                    *document_key(), explode(find_matches(partition)).alias("match")
                )
            )
            for partition in self._parts
        )
        best_matches = workspace.advance(
            all_matches.groupBy(*DOCUMENT_KEY, "match.item_id")
            .agg(F.max("match").alias("match"))
            .groupBy(*DOCUMENT_KEY)
            .agg(collect_list("match").alias("matches"))
        )
        docs_with_matches = docs.select(row, *document_key()).join(
            best_matches, DOCUMENT_KEY, "left"
        )
        return docs_with_matches.select(
            "row", coalesce("matches", array()).alias("matches")
        )


class _PartIndex:
    """The passages and embeddings of one benchmark partition, broadcast to each task."""

    def __init__(
        self,
        docs: DataFrame,
        items: DataFrame,
        criteria: MatchCriteria,
        rank: int,
        sample_passages: int | None,
    ):
        self._criteria = criteria
        self._benchmark = benchmark = Benchmark(items, criteria.min_words)
        lengths = benchmark.lengths
        is_short = benchmark.is_short
        self._scales = np.where(
            is_short, -1, np.searchsorted(_LONGEST_PASSAGES, lengths)
        )
        ngram_sizes = np.where(is_short, lengths, np.minimum(lengths, _PHRASE_WORDS))
        self._phrases = [
            PhraseIndex(
                benchmark.words,
                benchmark.bounds,
                np.flatnonzero(ngram_sizes == size),
                size,
            )
            for size in np.unique(ngram_sizes).tolist()
        ]
        self._space = self._vectors = None
        if len(benchmark.words):
            self._space = fit_latent_space(docs, benchmark, rank, sample_passages)
            vectors = self._space.embed(benchmark.words, benchmark.bounds)
            self._vectors = vectors / _norms(vectors)[:, None]

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best match per benchmark item for each text."""
        words = split_normalized_words(texts)
        best_matches = [{} for _ in range(len(texts))]
        for candidates in (
            chain(self._similar(words), self._quoting(words)) if self._space else ()
        ):
            for text_index, passage, *scores in self._confirmed(words, *candidates):
                item_id = self._benchmark.item_ids[passage]
                best_matches[text_index][item_id] = max(
                    scores, best_matches[text_index].get(item_id, scores)
                )
        return [
            [(item_id, *scores) for item_id, scores in text_matches.items()]
            for text_matches in best_matches
        ]

    def _windows(self, words: Words) -> Iterator[tuple]:
        """Yield batches of sliding windows as (scale, text indices, starts, ends, vectors)."""
        block_bounds, block_to_text = arrays.subdivide(words.bounds, _BLOCK_WORDS)
        lookahead = 1 << len(_LONGEST_PASSAGES)
        for batch_start in range(0, len(block_to_text), _BLOCKS_AT_ONCE):
            text_indices = block_to_text[
                batch_start : batch_start + _BLOCKS_AT_ONCE + lookahead
            ]
            bounds = block_bounds[batch_start : batch_start + len(text_indices) + 1]
            vectors = self._space.embed(
                words.hashes[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            start_blocks = np.arange(min(len(text_indices), _BLOCKS_AT_ONCE))
            for scale in range(len(_LONGEST_PASSAGES)):
                half_width = 1 << scale
                vectors[:-half_width] += (
                    vectors[half_width:]
                    * (text_indices[half_width:] == text_indices[:-half_width])[:, None]
                )
                ends = bounds.take(start_blocks + 2 * half_width, mode="clip")
                yield scale, text_indices[start_blocks], bounds[
                    start_blocks
                ], ends, vectors[: len(start_blocks)]

    def _similar(self, words: Words) -> Iterator[tuple]:
        """Yield batches of candidates that meet the cosine similarity threshold.

        Each batch is (text indices, passages, cosines, starts, ends).
        """
        for scale, text_indices, starts, ends, vectors in self._windows(words):
            passages_at_scale = np.flatnonzero(self._scales == scale)
            norms = _norms(vectors)
            for passages in _iter_slices(passages_at_scale, _PASSAGES_AT_ONCE):
                cosines = self._vectors[passages] @ vectors.T / norms
                candidates = np.flatnonzero(cosines >= self._criteria.min_cosine)
                for batch in _iter_slices(candidates, _CANDIDATES_AT_ONCE):
                    rows, cols = np.divmod(batch, len(vectors))
                    yield text_indices[cols], passages[rows], cosines[
                        rows, cols
                    ], starts[cols], ends[cols]

    def _quoting(self, words: Words) -> Iterator[tuple]:
        """Yield spans that share an n-gram with a passage, regardless of cosine similarity.

        Batches have the same format as in ``_similar``.
        """
        for alignments in chain.from_iterable(
            index.alignments(words) for index in self._phrases
        ):
            for batch in _iter_slices(alignments, _CANDIDATES_AT_ONCE):
                text_indices, passages, starts = batch.T
                text_starts, text_ends = words.bounds[[text_indices, text_indices + 1]]
                ends = np.minimum(starts + self._benchmark.lengths[passages], text_ends)
                starts = np.maximum(starts, text_starts)
                span_hashes = words.hashes[arrays.concat_ranges(starts, ends - starts)]
                vectors = self._space.embed(
                    span_hashes, arrays.lengths_to_bounds(ends - starts)
                )
                cosines = np.einsum(
                    "ij,ij->i", vectors, self._vectors[passages]
                ) / _norms(vectors)
                yield text_indices, passages, cosines, starts, ends

    def _confirmed(
        self, words: Words, text_indices, passages, cosines, starts, ends
    ) -> Iterator[tuple]:
        """Yield (text index, passage, overlap, cosine, has_answer) for each confirmed match."""
        benchmark = self._benchmark
        criteria = self._criteria
        lengths, text_starts, text_ends = (
            benchmark.lengths[passages],
            *words.bounds[[text_indices, text_indices + 1]],
        )
        is_short = benchmark.is_short[passages]
        margins = np.where(is_short, 0, lengths)
        starts = np.maximum(starts - margins, text_starts)
        ends = np.minimum(ends + margins, text_ends)
        overlaps = (
            benchmark.common_subsequence(passages, words.hashes, starts, ends) / lengths
        )
        min_overlaps = np.where(is_short, 1, criteria.min_overlap_with_answer)
        for i in np.flatnonzero(overlaps >= min_overlaps):
            text_hashes = words.hashes[text_starts[i] : text_ends[i]]
            offset = text_starts[i]
            has_answer = benchmark.has_answer(
                passages[i], text_hashes, starts[i] - offset, ends[i] - offset
            )
            if has_answer or (overlaps[i] >= criteria.min_overlap and not is_short[i]):
                yield text_indices[i], passages[i], overlaps[i], float(
                    cosines[i]
                ), has_answer


def find_contamination(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return each row's ``doc_id`` and its ``matches``, sorted by item id.

    Null or empty texts have no matches, and an empty benchmark matches nothing. Null and duplicate
    ids are passed through, and no other column is read.
    """
    return index.search(docs).select(
        "row.doc_id", sort_array("matches").alias("matches")
    )


def drop_contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Drop the rows for which ``find_contamination`` finds a match, preserving all columns."""
    return index.search(docs).filter(F.size("matches") == 0).select("row.*")


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, plus a small epsilon to avoid division by zero."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) + 1e-12


def _iter_slices(values: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )
