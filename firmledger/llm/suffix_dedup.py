"""Remove all long duplicate substrings using a distributed sample sort of suffixes.

Only the first ``min_bytes`` of each suffix are compared. The sort key is the ``lead`` of those
bytes (see ``repeats``), its offset, the bytes themselves and their position. Equal suffixes are
then adjacent, as in any suffix array, and consecutive suffixes of a text usually land in the same
bucket, so their overlapping bytes are shuffled only once.

Splitters sampled from the suffixes range partition them into balanced buckets, splitting a hot
passage if necessary. Each bucket is sorted with multikey quicksort and adjacent suffixes are
compared; its first and last suffixes are also compared across bucket boundaries.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, substring, xxhash64

from firmledger.llm import arrays, repeats
from firmledger.llm.tables import DOCUMENT_KEY
from firmledger.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Workspace,
    iter_chunks,
    map_batches,
    columns_to_numpy,
    rebatch_by_key,
)

# These limit the size of the collected sample and the broadcast splitters.
_MAX_BUCKETS, _SAMPLES_PER_BUCKET = 1 << 14, 12
_SUFFIXES_PER_SORT = 1 << 16
_DIGIT_BYTES = 100


def remove_repeated_strings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within a single document.
    Returns each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte spans and ``kept`` bytes.
    ``kept`` is binary because a span boundary may fall inside a multi-byte character.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Ids are only
    passed through: rows with null or duplicate ids are treated like any others, so a duplicated
    row loses its text. No other columns are read.
    """
    search_fn = partial(_find_unique_suffixes, min_bytes)
    deduped_df = repeats.remove_repeats(docs, repeats.BYTES, min_bytes, search_fn)
    return deduped_df.withColumnRenamed("length", "n_bytes")


def multikey_quicksort(
    content: bytes, starts: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``length`` bytes at ``starts``, within each range between ``bounds``.

    Returns the sort order and a mask of the sorted positions whose string equals an adjacent one.

    Uses the three-way partitioning of Bentley and Sedgewick (1997) with multi-byte digits,
    vectorised over all unsorted ranges. Only strings that match the pivot's digit advance to the
    next digit.
    """
    width = min(_DIGIT_BYTES, length)
    digits = np.ndarray(len(content) - width + 1, f"S{width}", content, strides=1)
    order = np.arange(len(starts))
    is_tied = np.zeros(len(starts), bool)
    first, size, depth = (
        bounds[:-1],
        np.diff(bounds),
        np.zeros(len(bounds) - 1, np.int64),
    )
    while True:
        is_active, is_exhausted = size > 1, depth >= length
        is_tied[
            arrays.concat_ranges(
                first[is_active & is_exhausted], size[is_active & is_exhausted]
            )
        ] = True
        first, size, depth = (
            values[is_active & ~is_exhausted] for values in (first, size, depth)
        )
        if not len(first):
            return order, is_tied
        positions = arrays.concat_ranges(first, size)
        offset = np.minimum(depth, length - width)
        string_indices = order[positions]
        digit = digits[starts[string_indices] + offset.repeat(size)]
        pivot = digits[starts[order[first + size // 2]] + offset].repeat(size)
        partition_ids = 3 * np.arange(len(size)).repeat(size) + 1
        mismatches = np.flatnonzero(digit != pivot)
        partition_ids[mismatches] += np.where(
            digit[mismatches] < pivot[mismatches], -1, 1
        )
        order[positions] = string_indices[np.argsort(partition_ids, kind="stable")]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(size)).reshape(
            -1, 3
        )
        first = (
            first[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        size, depth = partition_sizes.ravel(), (depth[:, None] + [0, width, 0]).ravel()


def _find_unique_suffixes(
    length: int, segments: DataFrame, workspace: Workspace
) -> DataFrame:
    splitters = _sample_splitters(segments, length)
    broadcast_splitters = segments.sparkSession.sparkContext.broadcast(splitters)
    schema = f"{segments.schema.toDDL()}, bucket int"
    bucketed_df = (
        map_batches(
            segments, partial(_assign_buckets, broadcast_splitters, length), schema
        )
        .repartitionById(len(splitters) + 1, "bucket")
        .sortWithinPartitions("lead")
    )
    spans_df = workspace.keep(
        map_batches(
            bucketed_df,
            partial(_sort_bucket, length),
            f"edge binary, copies long, {repeats.SPANS_SCHEMA}",
        )
    )
    interior_df = spans_df.filter(isnull("edge")).select(*DOCUMENT_KEY, "span")
    return interior_df.union(
        repeats.filter_unique_spans(spans_df.filter(isnotnull("edge")), "edge")
    )


def _sample_splitters(segments: DataFrame, length: int) -> list[tuple]:
    """Sample sort keys that split the suffixes into roughly one bucket per shuffle partition."""
    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(num_partitions, _MAX_BUCKETS) * _SAMPLES_PER_BUCKET
    num_suffixes = segments.agg(F.sum("width")).first()[0] or 0
    offset = pmod(
        xxhash64(*repeats.POSITION_KEY), lit(max(num_suffixes // sample_size, length))
    )
    sample_df = segments.filter(offset < col("width")).select(
        "lead",
        offset - col("anchor"),
        substring("segment", offset.cast("int") + 1, length),
        *DOCUMENT_KEY,
        col("start") + offset,
    )
    return sorted(map(tuple, sample_df.collect()))[
        _SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET
    ]


def _assign_buckets(
    splitters: Broadcast, length: int, batches: Batches
) -> Iterator[Sequence]:
    """Add each segment's bucket. Only segments sharing a splitter's ``lead`` may need splitting."""
    splitter_leads = np.array([splitter[0] for splitter in splitters.value], np.int64)
    for chunk in iter_chunks(batches, "segment", CHUNK_BYTES // 4):
        lead = chunk["lead"].to_numpy()
        bucket = np.searchsorted(splitter_leads, lead)
        in_single_bucket = bucket == np.searchsorted(splitter_leads, lead, "right")
        yield *chunk.filter(in_single_bucket).columns, bucket[in_single_bucket]
        rows_to_split = chunk.filter(~in_single_bucket).to_pylist()
        subsegments = [
            subsegment
            for row in rows_to_split
            for subsegment in _split_segment(row, splitters.value, length)
        ]
        if subsegments:
            yield list(zip(*(subsegment.values() for subsegment in subsegments)))


def _split_segment(row: dict, splitters: list[tuple], length: int) -> Iterator[dict]:
    """Split a segment at bucket boundaries. Its suffixes are already in ascending key order."""

    def find_bucket(offset: int) -> int:
        text = row["segment"][offset : offset + length]
        start = row["start"] + offset
        sort_key = (
            row["lead"],
            offset - row["anchor"],
            text,
            row["owner"],
            row["text_hash"],
            start,
        )
        return bisect_left(splitters, sort_key)

    start_offset = 0
    while start_offset < row["width"]:
        bucket = find_bucket(start_offset)
        end_offset = bisect_right(
            range(row["width"]), bucket, start_offset, key=find_bucket
        )
        yield row | {
            "anchor": row["anchor"] - start_offset,
            "width": end_offset - start_offset,
            "segment": row["segment"][start_offset : end_offset + length - 1],
            "start": row["start"] + start_offset,
            "bucket": bucket,
        }
        start_offset = end_offset


def _sort_bucket(length: int, batches: Batches) -> Iterator[Sequence]:
    """Sort a bucket in chunks, each covering a few ``lead`` keys and a range of offsets."""
    for segments in rebatch_by_key(
        iter_chunks(batches, "segment"), "lead", CHUNK_BYTES
    ):
        texts = segments["segment"].to_pylist()
        content = b"".join(texts)
        segment_bounds = arrays.lengths_to_bounds(list(map(len, texts)))
        lead, anchor, width, copies = columns_to_numpy(
            segments, "lead", "anchor", "width", "copies"
        )
        lead_rank = arrays.parent_indices(arrays.run_bounds(lead))
        num_passes = min(-(-width.sum() // _SUFFIXES_PER_SORT), length)
        for low, high in pairwise(
            np.linspace(1 - length, 1, num_passes + 1).astype(np.int64)
        ):
            start_offsets = np.clip(anchor + low, 0, width)
            end_offsets = np.clip(anchor + high, 0, width)
            row_indices = arrays.parent_indices(
                arrays.lengths_to_bounds(end_offsets - start_offsets)
            )
            if not len(row_indices):
                continue
            offsets = arrays.concat_ranges(start_offsets, end_offsets - start_offsets)
            starts = segment_bounds[row_indices] + offsets
            group_keys = lead_rank[row_indices] * length + offsets - anchor[row_indices]
            group_order = np.argsort(group_keys, kind="stable")
            order, is_tied = multikey_quicksort(
                content,
                starts[group_order],
                arrays.run_bounds(group_keys[group_order]),
                length,
            )
            order = group_order[order]
            is_unique = copies[row_indices] == 1
            is_unique[order[is_tied]] = False
            for boundary in {order[0], order[-1]}:
                text = content[starts[boundary] : starts[boundary] + length]
                span = repeats.windows_to_spans(
                    segments, row_indices[[boundary]], offsets[[boundary]]
                )
                yield [text], [1 if is_unique[boundary] else 2], *span
                is_unique[boundary] = False
            spans = repeats.windows_to_spans(
                segments, row_indices[is_unique], offsets[is_unique]
            )
            yield pa.nulls(len(spans[0])), np.ones(len(spans[0]), np.int64), *spans
