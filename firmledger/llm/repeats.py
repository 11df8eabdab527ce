"""Shared steps for substring deduplication: shuffling windows cheaply and removing repeated spans.

A window is a fixed number of consecutive units (bytes or words). Shuffling every window would
multiply the corpus size by that number. Instead, each window is keyed by its *minimizer* (the
``lead`` column): its lowest-hashing substring of a third of its length. Identical windows share a
minimizer, as do long *runs* of adjacent windows, which can be shuffled as one text *segment*.

1. Shuffle only the minimizer hashes. A run with a unique minimizer cannot be a duplicate.
2. Extract the remaining runs as segments and deduplicate them before the shuffle.
3. Run the search, which compares the segment text and returns the windows to retain.
4. Remove the text covered by any other window from the documents.

Hash collisions only send extra segments to step 3, so results are exact.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten, struct

from firmledger.llm import arrays
from firmledger.llm.tables import DOCUMENT_KEY, document_key, sanitized_text
from firmledger.llm.tasks import (
    Batches,
    Workspace,
    iter_chunks,
    map_batches,
    columns_to_numpy,
)
from firmledger.llm.words import SpanHashes, encode_utf8, split_on_whitespace

# Consecutive windows of one document. A span is bit-packed as (start << 32) + window count.
SPANS_SCHEMA = "owner long, text_hash long, span long"
POSITION_KEY = [*DOCUMENT_KEY, "start"]
_SEGMENTS_SCHEMA = (
    "lead long, anchor int, width int, segment binary, copies long,"
    " owner long, text_hash long, start long"
)
_RESULT_SCHEMA = (
    "length long, removed array<struct<start: long, end: long>>, kept binary"
)
_LOW_BITS = (1 << 32) - 1


@dataclass(frozen=True)
class TextUnit:
    """A window's unit: how to encode a chunk of texts as integers, and split or join one text."""

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes


def _byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = encode_utf8(texts)
    return np.frombuffer(b"".join(encoded), np.uint8), arrays.lengths_to_bounds(
        list(map(len, encoded))
    )


def _word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(texts)
    return words.hashes, words.bounds


BYTES = TextUnit(_byte_symbols, bytes, bytes, b"")
WORDS = TextUnit(_word_symbols, bytes.split, b" ".join, b" ")


class Runs(NamedTuple):
    """Per-run arrays: text index, first window, window count, minimizer hash and its offset."""

    text: np.ndarray
    start: np.ndarray
    width: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def remove_repeats(
    docs: DataFrame,
    unit: TextUnit,
    window: int,
    search: Callable[[DataFrame, Workspace], DataFrame],
) -> DataFrame:
    """Return ``doc_id``, ``length`` in units, maximal ``removed`` spans and ``kept`` bytes per row.

    ``search`` receives each distinct ``segment`` with its minimizer hash (``lead``), minimizer
    offset (``anchor``), window count (``width``), occurrence count (``copies``) and the
    ``POSITION_KEY`` of its first occurrence. It returns the windows that should not trigger removal
    as ``SPANS_SCHEMA`` rows.
    """
    if window < 1:
        raise ValueError("a window holds at least one unit")
    workspace = Workspace(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), *document_key(), sanitized_text())
    minimizers = map_batches(
        texts,
        partial(_extract_minimizers, unit, window),
        f"lead long, copies long, {SPANS_SCHEMA}",
    )
    unique_spans = workspace.keep(
        _group_spans_by_document(filter_unique_spans(minimizers, "lead"))
    )
    with_unique_spans = texts.join(unique_spans, DOCUMENT_KEY, "left")
    segments = workspace.keep(
        map_batches(
            with_unique_spans,
            partial(_extract_segments, unit, window),
            _SEGMENTS_SCHEMA,
        )
        .groupBy("lead", "anchor", "width", "segment")
        .agg(
            F.sum("copies").alias("copies"), F.min(struct(*POSITION_KEY)).alias("first")
        )
        .select("lead", "anchor", "width", "segment", "copies", "first.*")
    )
    retained_spans = workspace.advance(
        unique_spans.union(_group_spans_by_document(search(segments, workspace)))
        .groupBy(*DOCUMENT_KEY)
        .agg(flatten(collect_list("spans")).alias("spans"))
    )
    with_retained_spans = texts.join(retained_spans, DOCUMENT_KEY, "left")
    return map_batches(
        with_retained_spans,
        partial(_remove_repeated_spans, unit, window),
        f"doc_id long, {_RESULT_SCHEMA}",
    )


def filter_unique_spans(spans: DataFrame, key: str) -> DataFrame:
    """Return the ``SPANS_SCHEMA`` rows whose key occurs once. Hot keys are combined map-side."""
    columns = [*DOCUMENT_KEY, "span"]
    aggregated = spans.groupBy(key).agg(
        F.sum("copies").alias("copies"), *(F.min(name).alias(name) for name in columns)
    )
    return aggregated.filter(col("copies") == 1).select(*columns)


def windows_to_spans(
    segments: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Merge windows into ``SPANS_SCHEMA`` columns. Input must be sorted by segment and offset."""
    owner, text_hash, start = columns_to_numpy(segments, *POSITION_KEY)
    bounds = arrays.run_bounds(rows, offsets - np.arange(len(offsets)))
    rows = rows[bounds[:-1]]
    offsets = offsets[bounds[:-1]]
    return [
        owner[rows],
        text_hash[rows],
        ((start[rows] + offsets) << 32) + np.diff(bounds),
    ]


def find_runs(symbols: np.ndarray, bounds: np.ndarray, window: int) -> Runs:
    """Group each text's windows into runs that share the same minimizer position."""
    if len(symbols) < window:
        return Runs(*np.zeros((5, 0), np.int64))
    minimizer_length = -(-window // 3)
    hashes = SpanHashes(symbols).sliding(minimizer_length).view(np.int64)
    # Pack each hash's position into its low bits so the sliding minimum also gives the argmin.
    minima = hashes & ~_LOW_BITS
    minima |= np.arange(len(hashes))
    covered = 1
    hashes_per_window = window - minimizer_length + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    start_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    splits, _ = arrays.value_counts(
        np.concatenate([arrays.run_bounds(minima), bounds, start_limits])
    )
    text_idx = np.searchsorted(bounds, splits[:-1], "right") - 1
    is_valid = splits[:-1] < start_limits[text_idx]
    text_idx = text_idx[is_valid]
    start = splits[:-1][is_valid]
    width = np.diff(splits)[is_valid]
    min_pos = minima[start] & _LOW_BITS
    return Runs(
        text_idx, start - bounds[text_idx], width, hashes[min_pos], min_pos - start
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect ``spans`` per document. With at most one per unit, text length bounds row size."""
    grouped = spans.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY)
    return grouped.agg(collect_list("span").alias("spans"))


def _extract_minimizers(
    unit: TextUnit, window: int, batches: Batches
) -> Iterator[Sequence]:
    for chunk in iter_chunks(batches):
        runs = find_runs(*unit.symbols(chunk["text"]), window)
        minimizers, first_idx, counts = np.unique(
            runs.lead, return_index=True, return_counts=True
        )
        key = [
            column[runs.text[first_idx]]
            for column in columns_to_numpy(chunk, *DOCUMENT_KEY)
        ]
        yield minimizers, counts, *key, (runs.start[first_idx] << 32) + runs.width[
            first_idx
        ]


def _flatten_spans(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return arrays.flatten_lists(chunk["spans"].fill_null([]))


def _extract_segments(
    unit: TextUnit, window: int, batches: Batches
) -> Iterator[Sequence]:
    for chunk in iter_chunks(batches):
        chunk = chunk.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
        runs = find_runs(*unit.symbols(chunk["text"]), window)
        unique_spans, bounds = _flatten_spans(chunk)
        unique_starts = (arrays.parent_indices(bounds) << 32) + (unique_spans >> 32)
        unique_runs = np.searchsorted((runs.text << 32) + runs.start, unique_starts)
        runs = Runs(*np.delete(runs, unique_runs, axis=1))

        texts = encode_utf8(chunk["text"])
        segment_to_id = {}
        segment_ids = []
        starts = runs.start.tolist()
        ends = (runs.start + runs.width + window - 1).tolist()
        for first_idx, end_idx in pairwise(arrays.run_bounds(runs.text).tolist()):
            units = unit.split(texts[runs.text[first_idx]])
            for start, end in zip(starts[first_idx:end_idx], ends[first_idx:end_idx]):
                segment_ids.append(
                    segment_to_id.setdefault(
                        unit.join(units[start:end]), len(segment_to_id)
                    )
                )
        _, first_idx, counts = np.unique(
            segment_ids, return_index=True, return_counts=True
        )
        runs = Runs(*np.take(runs, first_idx, axis=1))
        key = [column[runs.text] for column in columns_to_numpy(chunk, *DOCUMENT_KEY)]
        yield runs.lead, runs.anchor, runs.width, list(
            segment_to_id
        ), counts, *key, runs.start


def _remove_repeated_spans(
    unit: TextUnit, window: int, batches: Batches
) -> Iterator[Sequence]:
    for chunk in iter_chunks(batches):
        retained_spans, bounds = _flatten_spans(chunk)
        rows = []
        for text, (lo, hi) in zip(encode_utf8(chunk["text"]), pairwise(bounds)):
            units = unit.split(text)
            removed = _find_covered_spans(
                np.sort(retained_spans[lo:hi]), len(units), window
            )
            edges = [0, *chain.from_iterable(removed), len(units)]
            parts = filter(
                None, (unit.join(units[start:end]) for start, end in batched(edges, 2))
            )
            rows.append((len(units), removed, unit.separator.join(parts)))
        yield chunk["doc_id"], *zip(*rows)


def _find_covered_spans(
    retained_spans: np.ndarray, length: int, window: int
) -> list[tuple[int, int]]:
    """Return the merged text intervals covered by windows outside ``retained_spans``."""
    starts = retained_spans >> 32
    gap_starts = np.concatenate([[0], starts + (retained_spans & _LOW_BITS)])
    gap_ends = np.concatenate([starts, [length - window + 1]])
    is_gap = gap_starts < gap_ends
    intervals = []
    for start, end in zip(gap_starts[is_gap].tolist(), gap_ends[is_gap].tolist()):
        if intervals and start <= intervals[-1][1]:
            start, _ = intervals.pop()
        intervals.append((start, end + window - 1))
    return intervals
