"""Benchmark passage extraction and exact checks for whether a text reproduces a passage."""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from firmledger.llm import arrays
from firmledger.llm.tables import sanitized_text
from firmledger.llm.tasks import text_slices
from firmledger.llm.words import Words, extract_letter_words, mix_hashes

# Target size of the benchmark partition held in memory and broadcast to tasks at one time.
PART_BYTES = 8 << 20
_ID_BYTES = 8
# A passage must fit in a 64-bit mask, with one bit per word.
PASSAGE_WORDS = 64
_STEPS_PER_PASSAGE = 4
_CLOSING_WORDS = 5
_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}\p{Bopomofo}\p{Yi}\p{Thai}"
    r"\p{Lao}\p{Khmer}\p{Myanmar}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Javanese}\p{Balinese}]\pM*"
)
# Characters in unspaced scripts carry less information than words, so an item needs more of them
# to rule out a chance match.
_WORDS_PER_CHARACTER = 0.5


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into words, ignoring case and punctuation since copies may differ in both.

    In scripts written without spaces, each character and its combining marks form one word.
    """
    spaced = pc.replace_substring_regex(texts, _UNSPACED_CHARACTER, r" \0 ")
    return extract_letter_words(spaced, with_digits=True)


def partition_items(items: DataFrame, part_bytes: int = PART_BYTES) -> list[DataFrame]:
    """Deduplicate and hash-partition the benchmark items.

    Each partition holds at most ``part_bytes``, excluding its largest item. Empty input produces
    one empty partition.
    """
    if part_bytes < 1:
        raise ValueError("a part of a benchmark holds at least one byte")
    distinct_items, num_partitions = _select_item_columns(items).distinct(), 1
    item_bytes = octet_length("text") + octet_length("answer") + _ID_BYTES
    while True:
        partition_id = pmod(xxhash64(*distinct_items.columns), lit(num_partitions))
        partition_sizes = distinct_items.groupBy(partition_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        max_size = partition_sizes.agg(F.max("load")).first()[0] or 0
        if max_size <= part_bytes:
            return [
                distinct_items.where(partition_id == i) for i in range(num_partitions)
            ]
        num_partitions = math.ceil(num_partitions * max_size / part_bytes)


class Benchmark:
    """One partition from ``partition_items``, split into passages. Items with no words are skipped.

    Passage i has the word hashes ``words[bounds[i]:bounds[i + 1]]`` and belongs to ``item_ids[i]``.
    An item without an ``answer`` is treated as a completion task whose last words are the answer.
    ``is_short[i]`` indicates whether the item has fewer than ``min_words`` words.
    """

    def __init__(self, items: DataFrame, min_words: int):
        table = _collect_items(items)
        texts = _word_hashes(table["text"])
        answers = _word_hashes(table["answer"])
        non_empty_rows = [row for row, text in enumerate(texts) if len(text)]
        words = np.concatenate(
            [np.zeros(0, np.uint64), *(texts[row] for row in non_empty_rows)]
        )
        item_bounds = arrays.lengths_to_bounds(
            [len(texts[row]) for row in non_empty_rows]
        )
        starts, self.lengths, item_indices = _overlapping_passages(item_bounds)
        self.words = words[arrays.concat_ranges(starts, self.lengths)]
        self.bounds = arrays.lengths_to_bounds(self.lengths)
        rows = np.array(non_empty_rows, np.int64)[item_indices]
        self.item_ids = table["item_id"].take(rows).to_pylist()
        word_counts = np.diff(item_bounds)[item_indices]
        unspaced_counts = pc.count_substring_regex(
            table["text"], _UNSPACED_CHARACTER
        ).to_numpy()[rows]
        weighted_counts = word_counts - np.minimum(unspaced_counts, word_counts) * (
            1 - _WORDS_PER_CHARACTER
        )
        self.is_short = weighted_counts < min_words
        self._answers = [
            answers[row] if len(answers[row]) else texts[row][-round(suffix_length) :]
            for row, suffix_length in zip(
                rows, _CLOSING_WORDS * word_counts / weighted_counts
            )
        ]
        position_bits = np.uint64(1) << arrays.concat_ranges(0, self.lengths).astype(
            np.uint64
        )
        keys = _passage_word_keys(arrays.parent_indices(self.bounds), self.words)
        self._places_of_word = pd.Series(position_bits).groupby(keys).sum()

    def common_subsequence(
        self,
        passages: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common subsequence length of each passage and ``words[start:end]``.

        Uses the bit-parallel recurrence of Crochemore et al. (2001), vectorized over all pairs.
        """
        positions = starts + np.arange((ends - starts).max(initial=0))[:, None]
        in_bounds = positions < ends
        keys = _passage_word_keys(passages, words.take(positions, mode="clip"))[
            in_bounds
        ]
        masks = np.zeros(positions.shape, np.uint64)
        masks[in_bounds] = self._places_of_word.reindex(keys, fill_value=0).to_numpy()
        unmatched = ~np.zeros(len(passages), np.uint64)
        for mask in masks:
            matched = unmatched & mask
            unmatched = (unmatched + matched) | (unmatched - matched)
        return np.bitwise_count(~unmatched)

    def has_answer(self, passage: int, words: np.ndarray, start: int, end: int) -> bool:
        """Check whether the answer occurs within ``PASSAGE_WORDS`` of ``words[start:end]``."""
        answer = self._answers[passage]
        margin = PASSAGE_WORDS + len(answer)
        return (
            answer.tobytes() in words[max(start - margin, 0) : end + margin].tobytes()
        )


def _overlapping_passages(
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split non-empty items into passages and return their starts, lengths and item indices.

    Long items use the passage length of an even split, with a stride of a quarter of that length.
    Any 48-word excerpt therefore covers three quarters of some passage.
    """
    lengths = np.diff(bounds)
    steps = -(-lengths // PASSAGE_WORDS) * _STEPS_PER_PASSAGE
    passage_counts = steps - _STEPS_PER_PASSAGE + 1
    item_indices = arrays.parent_indices(arrays.lengths_to_bounds(passage_counts))
    start_steps = arrays.concat_ranges(0, passage_counts)
    starts, ends = (
        np.stack([start_steps, start_steps + _STEPS_PER_PASSAGE])
        * lengths[item_indices]
        // steps[item_indices]
    )
    return bounds[item_indices] + starts, ends - starts, item_indices


def _passage_word_keys(passages: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix_hashes(passages.astype(np.uint64)) + words


def _select_item_columns(items: DataFrame) -> DataFrame:
    answer = col("answer").cast("string") if "answer" in items.columns else lit(None)
    answer = coalesce(answer, lit("")).alias("answer")
    return items.select(col("item_id").cast("long"), sanitized_text(), answer)


def _collect_items(items: DataFrame) -> pa.Table:
    selected = _select_item_columns(items)
    return selected.toArrow().sort_by(
        [(name, "ascending") for name in selected.columns]
    )


def _word_hashes(column: pa.ChunkedArray) -> list[np.ndarray]:
    texts = column.combine_chunks()
    chunks = (
        split_normalized_words(texts[text_slice]) for text_slice in text_slices(texts)
    )
    return [
        words.hashes[start:end]
        for words in chunks
        for start, end in pairwise(words.bounds)
    ]
