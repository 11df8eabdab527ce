"""Deduplicate repeated passages using matching statistics from a per-shard FM-index.

Querying every shard with every document would be quadratic, so shards are partitioned by content:
documents are split into segments by the ``lead`` key of their windows (see ``repeats``), and equal
windows always land in the same shard. Each shard indexes its segments and queries the index with
them in corpus order. Where the matching statistic reaches the threshold, the index interval
identifies the window, and only the first occurrence in each interval is retained.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    lit,
    sequence,
    split,
    struct,
    xxhash64,
)

from firmledger.llm import arrays, repeats
from firmledger.llm.fm_index import FMIndex
from firmledger.llm.tables import DOCUMENT_KEY
from firmledger.llm.tasks import (
    Batches,
    Workspace,
    iter_chunks,
    map_batches,
    rebatch_by_key,
)

_SHARD_BYTES = 1 << 20


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, crowded_lead: int = 1000
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same
    document. Words are split on ASCII whitespace and compared without normalisation. Returns each
    row's ``doc_id``, ``n_words``, maximal ``removed`` word spans and space-joined ``kept`` words.
    A ``lead`` with more than ``crowded_lead`` distinct segments is treated as a hot key and spread
    across shards, which does not affect the result.

    Null text has no words, and null ids sort last. Rows with the same id and text count as one
    document and get the same result; different texts with the same id are ordered by hash. No
    other columns are read.
    """
    search_fn = partial(_find_first_occurrences, min_words, crowded_lead)
    deduped_df = repeats.remove_repeats(docs, repeats.WORDS, min_words, search_fn)
    retained_text = col("kept").cast("string")
    return deduped_df.select(
        "doc_id", col("length").alias("n_words"), "removed", retained_text
    )


def _find_first_occurrences(
    window: int, crowded_lead: int, segments: DataFrame, workspace: Workspace
) -> DataFrame:
    hot_keys_df = workspace.keep(
        segments.groupBy("lead").count().filter(col("count") > crowded_lead)
    )
    sharded_df = (
        segments.join(hot_keys_df, "lead", "left_anti")
        .select("lead", "segment", *repeats.POSITION_KEY)
        .union(
            _explode_windows(segments.join(hot_keys_df, "lead", "left_semi"), window)
        )
        .repartition("lead")
        .sortWithinPartitions("lead")
    )
    return map_batches(
        sharded_df, partial(_search_shards, window), repeats.SPANS_SCHEMA
    )


def _explode_windows(segments: DataFrame, window: int) -> DataFrame:
    """Emit each distinct window as its own segment, with a hash of its full text as ``lead``."""
    words = split(col("segment").cast("string"), " ")
    window_text = array_join(F.slice("words", col("shift") + 1, window), " ").cast(
        "binary"
    )
    position = struct(*DOCUMENT_KEY, (col("start") + col("shift")).alias("start"))
    return (
        segments.withColumn("words", words)
        .withColumn("shift", explode(sequence(lit(0), col("width") - 1)))
        .groupBy(window_text.alias("segment"))
        .agg(F.min(position).alias("first"))
        .select(xxhash64("segment").alias("lead"), "segment", "first.*")
    )


def _search_shards(window: int, batches: Batches) -> Iterator[Sequence]:
    for shard in rebatch_by_key(iter_chunks(batches, "segment"), "lead", _SHARD_BYTES):
        shard = shard.sort_by([(name, "ascending") for name in repeats.POSITION_KEY])
        words = pc.split_pattern(shard["segment"], b" ")
        word_counts = pc.list_value_length(words).to_numpy()
        symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
        text = np.insert(symbols, np.cumsum(word_counts), 0)
        index = FMIndex(text)
        # Every string matches itself, so a duplicate needs at least two occurrences.
        match_lengths, index_rows = index.matching_statistics(text, occurrences=2)

        repeat_starts = np.flatnonzero(match_lengths >= window)
        _, first_occurrences = np.unique(
            index.prefix_numbers(index_rows[repeat_starts], window), return_index=True
        )
        is_duplicate = np.zeros(len(text), bool)
        is_duplicate[np.delete(repeat_starts, first_occurrences)] = True
        window_counts = word_counts - window + 1
        row_indices = arrays.parent_indices(arrays.lengths_to_bounds(window_counts))
        offsets = arrays.concat_ranges(0, window_counts)
        is_first = ~is_duplicate[
            arrays.lengths_to_bounds(word_counts + 1)[row_indices] + offsets
        ]
        yield repeats.windows_to_spans(shard, row_indices[is_first], offsets[is_first])
