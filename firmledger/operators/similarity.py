"""Exact Jaccard set-similarity self-join that avoids an all-pairs comparison.

Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). With tokens sorted by ascending frequency, the first token shared by two similar sets falls
within a short prefix of both, as do the second and third. Sets are therefore bucketed by prefix
token, and oversized buckets are repeatedly split on the next prefix token. Buckets are never
truncated, so there are no false negatives.

Each bucket entry represents a set by its ID and a 64-bit token bitmap (Sandes et al., "Bitmap
Filter", 2017). The bitmaps prune nearly all pairs; only the rest are compared token by token.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from firmledger.functions.dates import explode_range
from firmledger.operators.combine import union_by_name
from firmledger.runtime import Scratch

_MAX_DEPTH = 4
_ROWS_PER_BLOCK = 2_000
# Floating-point tolerance, so a product such as 0.7 * 10 is not treated as greater than 7.
_TOLERANCE = 1e-9


def find_similar_pairs(
    items: DataFrame,
    group_cols: Sequence[str],
    threshold: float,
    split_cost: float = 100.0,
) -> DataFrame:
    """Find all pairs within a group whose ``tokens`` have Jaccard similarity >= ``threshold``.

    ``items`` has one row per group and ``item``, with a non-empty array of distinct ``tokens``. The
    result contains pairs with ``item_a`` < ``item_b`` and their ``similarity``. ``split_cost`` is
    the cost of one extra bucket entry, measured in comparisons; it only affects performance.
    """
    scratch = Scratch(items.sparkSession)
    token_sets = scratch.keep(items.withColumn("id", monotonically_increasing_id()))
    sorted_sets = _sort_tokens_by_frequency(token_sets, group_cols, scratch)
    entries = scratch.keep(_assign_buckets(sorted_sets, threshold, split_cost, scratch))
    overlap = size(array_intersect("a.tokens", "b.tokens"))
    similarity = overlap / (size("a.tokens") + size("b.tokens") - overlap)
    return scratch.advance(
        _find_candidate_pairs(entries, threshold)
        .join(token_sets.alias("a"), col("id_a") == col("a.id"))
        .join(
            token_sets.withColumnRenamed("id", "id_b").alias("b"), [*group_cols, "id_b"]
        )
        .select(
            *group_cols,
            least("a.item", "b.item").alias("item_a"),
            greatest("a.item", "b.item").alias("item_b"),
            similarity.alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _find_candidate_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    """Return ``id_a`` and ``id_b`` for sets that share a bucket and pass the bitmap filter."""
    # Buckets that remain oversized contain truly similar sets. Salt them to spread the work.
    larger = entries.withColumn("block", pmod(F.hash("id"), "blocks")).alias("a")
    smaller = entries.filter("fits_as_smaller")
    smaller = smaller.withColumn(
        "block", explode_range(lit(0), col("blocks") - 1)
    ).alias("b")
    # Each token in the symmetric difference flips at most one bit.
    hamming_distance = bit_count(col("a.bitmap").bitwiseXOR(col("b.bitmap")))
    max_diff_ratio = (1 - threshold) / (1 + threshold) + _TOLERANCE
    size_a, size_b = col("a.size"), col("b.size")
    return (
        larger.join(smaller, ["bucket", "block"])
        .filter(hamming_distance <= (size_a + size_b) * max_diff_ratio)
        .filter((size_b < size_a) | ((size_b == size_a) & (col("b.id") < col("a.id"))))
        .select(col("a.id").alias("id_a"), col("b.id").alias("id_b"))
        .distinct()
    )


def _sort_tokens_by_frequency(
    token_sets: DataFrame, group_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Sort each set's tokens rarest first and add ``size``, ``bitmap`` and initial ``bucket``."""
    exploded = token_sets.select(
        "id", xxhash64(*group_cols).alias("bucket"), explode("tokens").alias("token")
    )
    frequencies = scratch.keep(exploded.groupBy("token").count())
    token_bit = expr("shiftleft(1L, pmod(hash(token), 64))")
    return scratch.keep(
        exploded.join(frequencies, "token")
        .groupBy("id", "bucket")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("tokens"),
            count("*").cast("int").alias("size"),
            bit_xor(token_bit).alias("bitmap"),
        )
    )


def _assign_buckets(
    token_sets: DataFrame, threshold: float, split_cost: float, scratch: Scratch
) -> DataFrame:
    """Return one row per set and ``bucket``, a hash of the set's group and a few prefix tokens."""

    def prefix_length(overlap_ratio: float, depth: int) -> Column:
        """Return the maximum position of the ``depth``-th shared token for this overlap ratio."""
        return (
            col("size")
            - ceil(col("size") * overlap_ratio - _TOLERANCE).cast("int")
            + depth
        )

    smaller_overlap_ratio = 2 * threshold / (1 + threshold)
    entries = token_sets.withColumn("at", lit(0))
    finalized_entries = []
    for depth in range(1, _MAX_DEPTH + 1):
        next_positions = explode_range(col("at") + 1, prefix_length(threshold, depth))
        entries = entries.withColumn("at", next_positions).withColumns(
            {
                # Small sets that run out of tokens are bucketed together under a null token.
                "bucket": xxhash64("bucket", try_element_at("tokens", "at")),
                "fits_as_smaller": col("at")
                <= prefix_length(smaller_overlap_ratio, depth),
                "blocks": lit(1),
            }
        )
        comparison_count = count("*") * count_if("fits_as_smaller").cast("double")
        split_entry_count = F.sum(prefix_length(threshold, depth + 1) - col("at"))
        oversized_buckets = scratch.keep(
            entries.groupBy("bucket")
            .agg(
                (comparison_count > split_cost * split_entry_count).alias("is_crowded"),
                ceil(count("*") / _ROWS_PER_BLOCK).cast("int").alias("blocks"),
            )
            .filter("is_crowded")
            .select("bucket", "blocks")
        )
        if oversized_buckets.isEmpty():
            break
        finalized_entries.append(entries.join(oversized_buckets, "bucket", "left_anti"))
        entries = entries.drop("blocks").join(oversized_buckets, "bucket")
    return union_by_name([*finalized_entries, entries]).drop("tokens", "at")
