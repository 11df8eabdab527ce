"""Cluster near-duplicate documents with an inverted-index join on their MinHash signatures.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes are indexed by each (coordinate, value) pair, and the posting list sizes are counted. Two
   signatures with enough collisions must share one of their shortest posting lists, their prefix.
   Most nodes share none of these with another node and are pruned (prefix filtering).
3. The remaining nodes are compared in tiles of one or two bounded-size blocks, where collisions
   are counted and edges are verified on the full shingle sets (see ``signatures``). Each tile
   emits only enough edges to connect its nodes.

Comparison runs in two passes. The first compares nodes within the blocks of each family, the nodes
whose prefix lists have the same minimum node. This connects even a huge cluster of near duplicates
in linear time. The second compares every pair of blocks that still has unconnected nodes in a
shared posting list, so no candidate is missed. In this pass, each large component gets dedicated
blocks and its neighbouring nodes are pooled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from firmledger.llm import arrays
from firmledger.llm.linking import tile_columns, with_component_min
from firmledger.llm.signatures import MinHash
from firmledger.llm.tables import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    document_key,
    sanitized_text,
)
from firmledger.llm.tasks import (
    Batches,
    Workspace,
    iter_chunks,
    map_batches,
    map_groups,
)
from firmledger.operators.combine import aggregate_for_skewed_join
from firmledger.operators.graphs import connected_components

_SKETCH_SCHEMA = (
    "owner long, text_hash long, n_shingles long, digest binary, signature array<long>"
)
# Documents longer than this take up proportionally more of a block's capacity.
_BYTES_PER_PLACE = 8192


def near_duplicate_components(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size
    yields one shingle; a null or blank text yields none and matches nothing. A component's id is
    its smallest document id, and the rows with that id are kept.

    Ids are not used for matching: each row is a separate document, even with a duplicate id. Null
    ids sort last, so a component id is null only if all its document ids are. No other column is
    read. ``block_size`` is the average number of documents per block and does not affect results.
    """
    labelled = _label_components(docs, minhash, block_size)
    return labelled.select(
        nullif("owner", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "n_shingles",
        nullif("first.owner", lit(NULL_ID_SENTINEL)).alias("component_id"),
        (col("owner") == col("first.owner")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 512
) -> DataFrame:
    """Keep exactly one row per component, one with the smallest id, preserving all columns."""
    canonical_keys = (
        _label_components(docs, minhash, block_size).select("first.*").distinct()
    )
    return (
        docs.select(*document_key(), struct("*").alias("row"))
        .dropDuplicates(DOCUMENT_KEY)
        .join(canonical_keys, DOCUMENT_KEY)
        .select("row.*")
    )


def _label_components(docs: DataFrame, minhash: MinHash, block_size: int) -> DataFrame:
    """Return each row's key, ``n_shingles`` and its component's minimum key as ``first``."""
    workspace = Workspace(docs.sparkSession)
    texts = docs.select(*document_key(), sanitized_text())
    doc_key = struct(*DOCUMENT_KEY)
    sketches = workspace.keep(
        map_batches(texts, partial(_compute_sketches, minhash), _SKETCH_SCHEMA)
    )
    nodes = workspace.keep(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min(doc_key).alias("first"), first("signature").alias("signature"))
        .withColumn("node", monotonically_increasing_id())
    )
    prefixes = workspace.keep(_build_prefixes(nodes, minhash.min_matches))
    candidates = workspace.keep(
        prefixes.join(texts, DOCUMENT_KEY)
        .dropDuplicates(["node"])
        .withColumn("places", greatest(octet_length("text") / _BYTES_PER_PLACE, lit(1)))
    )
    roots = _find_component_roots(candidates, minhash, block_size, workspace)
    labels = workspace.keep(
        with_component_min(nodes.select("digest", "node", "first"), roots)
    )
    workspace.free_all_but(sketches, labels)
    min_key = coalesce("first", doc_key).alias("first")
    return sketches.join(labels, "digest", "left").select(
        *DOCUMENT_KEY, "n_shingles", min_key
    )


def _compute_sketches(minhash: MinHash, batches: Batches) -> Iterator[Sequence]:
    for chunk in iter_chunks(batches):
        shingle_sets = minhash.shingle_sets(chunk["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bounds = arrays.lengths_to_bounds((sizes > 0) * minhash.coordinates)
        signatures = pa.ListArray.from_arrays(
            bounds, minhash.signatures(shingle_sets).ravel()
        )
        digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
        yield chunk["owner"], chunk["text_hash"], sizes, digests, signatures


def _build_prefixes(nodes: DataFrame, min_matches: int) -> DataFrame:
    """Return candidate nodes with their ``family`` and the shared postings in their ``prefix``.

    A prefix omits only the ``min_matches - 1`` longest posting lists, so no match is missed.
    """
    postings = nodes.select("node", explode("signature").alias("posting"))
    posting_stats = aggregate_for_skewed_join(
        postings, ["posting"], count("*").alias("size"), F.min("node").alias("head")
    )
    prefix = F.slice("lists", 1, size("lists") - min_matches + 1)
    return (
        postings.join(posting_stats.filter(col("size") > 1), "posting")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("size", "posting", "head"))).alias("lists"))
        .filter(size("lists") >= min_matches)
        .withColumns({"prefix": prefix["posting"], "family": array_min(prefix["head"])})
        .join(nodes, "node")
        .select("node", "first.*", "signature", "prefix", "family")
    )


def _find_component_roots(
    candidates: DataFrame, minhash: MinHash, block_size: int, workspace: Workspace
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller node."""

    def with_block_count(df: DataFrame, group_key: str) -> DataFrame:
        num_blocks = ceil(F.sum("places") / block_size).alias("blocks")
        return df.join(workspace.keep(df.groupBy(group_key).agg(num_blocks)), group_key)

    def find_edges(tiles: DataFrame) -> DataFrame:
        projected = tiles.select(
            "tile", "side", "component", "signature", "prefix", "text"
        )
        return map_groups(projected, "tile", minhash.link_tile, "node long, root long")

    families = with_block_count(candidates, "family")
    roots = connected_components(find_edges(_build_family_tiles(families)))

    labelled = families.join(roots, "node", "left").withColumn(
        "component", coalesce("root", "node")
    )
    weights = aggregate_for_skewed_join(
        labelled, ["component"], F.sum("places").alias("weight")
    )
    # A large component gets a negative group id. Its blocks need not be compared with each other.
    is_large = col("weight") > block_size
    members = workspace.keep(
        labelled.join(weights, "component").select(
            "node",
            "component",
            "prefix",
            "places",
            when(is_large, -1 - col("component"))
            .otherwise(col("family"))
            .alias("group"),
            when(col("blocks") == 1, col("family")).alias("compared_in"),
        )
    )
    unresolved = workspace.keep(_find_unresolved_nodes(members))
    if unresolved.isEmpty():
        return roots
    group_pairs = _find_candidate_groups(with_block_count(unresolved, "group"))
    return connected_components(
        roots.union(find_edges(_build_cross_group_tiles(group_pairs, candidates)))
    )


def _build_family_tiles(families: DataFrame) -> DataFrame:
    """Hash each family into blocks, twice if it is large so that the overlaps connect them."""
    num_blocks = col("blocks")
    hash_rounds = explode(sequence(lit(1), least(num_blocks, lit(2))))
    block = xxhash64("family", "deal", pmod(xxhash64("node", "deal"), num_blocks))
    replicated = families.withColumn("deal", hash_rounds).withColumn(
        "component", col("node")
    )
    return replicated.withColumns(tile_columns(block, block))


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return nodes whose posting lists may yield more edges, with those lists as their ``prefix``.

    A node outside the large components is reassigned to a pool keyed by the lowest group in these
    lists. The many small families adjacent to a large component then share a few blocks, which
    avoids replicating the component once per family.
    """
    postings = members.withColumn("posting", explode("prefix"))
    is_connected = F.min("component") == F.max("component")
    is_compared = every(isnotnull("compared_in")) & (
        F.min("compared_in") == F.max("compared_in")
    )
    is_resolved = (is_connected | is_compared).alias("is_settled")
    posting_stats = aggregate_for_skewed_join(
        postings, ["posting"], is_resolved, F.min("group").alias("lowest")
    )
    return (
        postings.join(posting_stats.filter(~col("is_settled")), "posting")
        .groupBy("node", "component", "places", "group")
        .agg(
            collect_list("posting").alias("prefix"),
            F.abs(F.min("lowest")).alias("pool"),
        )
        .withColumn(
            "group", when(col("group") < 0, col("group")).otherwise(col("pool"))
        )
    )


def _find_candidate_groups(unresolved: DataFrame) -> DataFrame:
    """Pair each node with every ``other_group`` it shares a posting list with."""
    postings = unresolved.withColumn("posting", explode("prefix"))
    groups = postings.select("posting", "group", "blocks").distinct()
    return (
        postings.join(groups.toDF("posting", "other_group", "other_blocks"), "posting")
        .filter((col("group") != col("other_group")) | (col("group") >= 0))
        .select("node", "component", "group", "blocks", "other_group", "other_blocks")
        .distinct()
    )


def _build_cross_group_tiles(
    group_pairs: DataFrame, candidates: DataFrame
) -> DataFrame:
    own_block = xxhash64("group", pmod(xxhash64("node"), "blocks"))
    return (
        group_pairs.join(candidates, "node")
        .withColumn("other", explode(sequence(lit(0), col("other_blocks") - 1)))
        .withColumns(tile_columns(own_block, xxhash64("other_group", "other")))
    )
