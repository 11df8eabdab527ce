"""Cluster near-duplicate embeddings using spherical k-means cells and blocked matrix products.

Identical vectors are deduplicated into one node. Each node is assigned to its few nearest cells, so
neighbours across a cell boundary are still compared, and a pair is counted only in its first shared
cell. Cells larger than the block size are split into blocks that are compared pairwise in tiles: no
task holds more than two blocks, and no pair is skipped. A tile returns one row per node, never the
pairs themselves.

Near-duplicate centroids are removed, so a large group of near duplicates is not split across cells.
A *dense cluster* is more than one block of nodes within the threshold angle of a centroid. It gets
a dedicated cell, which every node within twice that angle joins as a visitor, so no link is lost.
Its *core*, the nodes within half the angle, is fully connected by the triangle inequality, so those
links are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from firmledger.functions.hashing import fingerprint
from firmledger.llm import arrays
from firmledger.llm.linking import tile_columns, with_component_min
from firmledger.llm.tasks import (
    Batches,
    Workspace,
    map_batches,
    map_groups,
    lists_to_matrix,
    columns_to_numpy,
    sum_arrays,
)
from firmledger.operators.graphs import connected_components

# Cap the total size of the centroid matrix, since it is sent to every task.
_MAX_CENTROID_VALUES = 1 << 23
_MAX_SCORES_PER_BATCH = 1 << 22
# Roles within a cell. Members are compared with all roles; core and visitors only with other roles.
_ROLES = _MEMBER, _CORE, _VISITOR = range(3)


def embedding_components(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    probes: int = 4,
    cells: int | None = None,
    sample_per_cell: int = 64,
    iterations: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Rows are linked if they have the same ``label``, the double-precision cosine similarity of their
    ``embedding`` is at least ``threshold``, and they share one of their ``probes`` nearest cells.
    The search is exhaustive when ``probes`` equals ``cells``. By default, the number of cells is at
    most the square root of the distinct vector count. Centroids are fitted on about
    ``sample_per_cell`` vectors each.

    A component is identified by its minimum id, and rows with that id are kept. Rows are never
    linked if the label is null, or the vector is null, empty, zero or has a null or non-finite
    element; nor are vectors of different lengths. Rows with duplicate ids count as separate vectors,
    and ``component_id`` is null only if all ids in the component are null. No other column is read.
    """
    embedding = col("embedding")
    is_valid = (
        isnotnull("label")
        & forall(embedding, lambda value: F.abs(value) < math.inf)
        & exists(embedding, lambda value: value != 0)
    )
    digest = when(is_valid, fingerprint(["label", "embedding"])).alias("digest")
    hashed_df = vectors_df.select(
        col("vec_id").cast("long"), "label", embedding, digest
    )

    workspace = Workspace(vectors_df.sparkSession)
    nodes_df = workspace.keep(
        hashed_df.filter(is_valid)
        .groupBy("digest", "label")
        .agg(
            first(embedding).alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        )
        .withColumns({"node": monotonically_increasing_id(), "length": size(embedding)})
    )
    centroids = _spherical_kmeans(
        nodes_df, threshold, cells, sample_per_cell, iterations, workspace
    )
    assigned_df = workspace.keep(_assign_cells(nodes_df, centroids, threshold, probes))
    clusters_df = workspace.keep(_find_dense_clusters(assigned_df, block_size))
    tiles_df = _build_tiles(
        _build_cell_memberships(assigned_df, clusters_df), block_size, workspace
    )
    links_df = workspace.keep(
        map_groups(
            tiles_df,
            "tile",
            partial(_compare_tile, threshold),
            "node long, root long, links long",
        ).union(_build_core_links(assigned_df, clusters_df))
    )
    roots_df = connected_components(links_df.select("node", "root"))
    components_df = workspace.advance(
        with_component_min(
            nodes_df.select("digest", "node", "first", "copies"), roots_df
        ).join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
    )
    component_id = coalesce("first", "vec_id")
    return hashed_df.join(components_df, "digest", "left").select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _spherical_kmeans(
    nodes_df: DataFrame,
    threshold: float,
    cells: int | None,
    sample_per_cell: int,
    iterations: int,
    workspace: Workspace,
) -> np.ndarray:
    """Fit unit centroids of the most common dimension with Lloyd's algorithm on a distributed sample."""
    num_nodes, length = nodes_df.agg(
        count("*"), mode("length", deterministic=True)
    ).first()
    if not num_nodes:
        return np.ones((1, 1), np.float32)
    cells = min(cells or math.isqrt(num_nodes), max(_MAX_CENTROID_VALUES // length, 1))
    hash_bucket = pmod("digest.low", lit(num_nodes))
    candidates_df = nodes_df.filter(hash_bucket < cells * sample_per_cell).select(
        "digest", "embedding"
    )
    num_partitions = math.ceil(
        cells * cells * sample_per_cell / _MAX_SCORES_PER_BATCH / 64
    )
    sample_df = workspace.keep(candidates_df.repartition(num_partitions))
    seeds = (
        sample_df.filter(hash_bucket < 2 * cells + 64)
        .orderBy("digest")
        .limit(cells)
        .toArrow()
    )
    centroids = _to_unit_vectors(seeds["embedding"].combine_chunks(), length).astype(
        np.float32
    )
    for _ in range(iterations):
        centroids = _deduplicate_centroids(centroids, threshold)
        sums = sum_arrays(sample_df, partial(_cell_sums, centroids), centroids.shape)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids that are near duplicates of an earlier centroid."""
    batch_size = max(_MAX_SCORES_PER_BATCH // len(centroids), 1)
    duplicate_masks = []
    for start in range(0, len(centroids), batch_size):
        is_similar = (
            centroids[start : start + batch_size] @ centroids[: start + batch_size].T
            >= threshold
        )
        duplicate_masks.append(np.tril(is_similar, start - 1).any(axis=1))
    return centroids[~np.concatenate(duplicate_masks)]


def _to_unit_vectors(embeddings: pa.Array, length: int) -> np.ndarray:
    """L2-normalise embeddings in double precision, then truncate or zero-pad them to ``length``."""
    values, bounds = arrays.flatten_lists(embeddings)
    sizes = np.diff(bounds)
    values = values.astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), bounds[:-1]).repeat(sizes)
    values /= np.sqrt(np.add.reduceat(values**2, bounds[:-1])).repeat(sizes)
    unit_vectors = np.zeros((len(sizes), length))
    unit_vectors[np.arange(length) < sizes[:, None]] = values[
        arrays.concat_ranges(0, sizes) < length
    ]
    return unit_vectors


def _score_batches(centroids: np.ndarray, batches: Batches) -> Iterator[tuple]:
    """Yield size-limited batches with their unit vectors and cosine similarity to every centroid."""
    batch_size = max(_MAX_SCORES_PER_BATCH // max(centroids.shape), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            chunk = batch[start : start + batch_size]
            unit_vectors = _to_unit_vectors(
                chunk["embedding"], centroids.shape[1]
            ).astype(np.float32)
            yield chunk, unit_vectors, unit_vectors @ centroids.T


def _cell_sums(centroids: np.ndarray, batches: Batches) -> np.ndarray:
    sums = np.zeros(centroids.shape)
    for _, unit_vectors, cosines in _score_batches(centroids, batches):
        np.add.at(sums, cosines.argmax(axis=1), unit_vectors)
    return sums


def _assign_cells(
    nodes_df: DataFrame, centroids: np.ndarray, threshold: float, probes: int
) -> DataFrame:
    """Assign each node to its nearest ``cells`` and add the columns used to find dense clusters.

    ``home`` is the nearest centroid if it is within the threshold angle, ``is_core`` is true if it
    is within half that angle, and ``nearby`` lists all centroids within twice the angle.
    """
    probes, angle = min(probes, len(centroids)), math.acos(np.clip(threshold, -1, 1))
    # These cosines are single precision, so each cutoff allows for the worst-case rounding error.
    tolerance = (centroids.shape[1] + 4) * float(np.finfo(np.float32).eps)
    core_cutoff = math.cos(angle / 2) + tolerance
    nearby_cutoff = math.cos(min(2 * angle, math.pi)) - tolerance

    def assign_batches(batches: Batches) -> Iterator[Sequence]:
        for chunk, _, cosines in _score_batches(centroids, batches):
            nearest_cells = np.argpartition(cosines, -probes, axis=1)[
                :, -probes:
            ].ravel()
            max_cosines, (row_indices, nearby_cells) = cosines.max(axis=1), np.nonzero(
                cosines >= nearby_cutoff
            )
            yield (
                *chunk.columns,
                pa.FixedSizeListArray.from_arrays(nearest_cells, probes),
                pa.array(
                    cosines.argmax(axis=1), mask=max_cosines < threshold + tolerance
                ),
                max_cosines >= core_cutoff,
                arrays.to_list_array(row_indices, len(cosines), nearby_cells),
            )

    blocking_key = xxhash64("label", "length").alias("kind")
    input_df = nodes_df.select("node", "copies", blocking_key, "embedding")
    assignment_schema = "cells array<int>, home int, is_core boolean, nearby array<int>"
    return map_batches(
        input_df, assign_batches, f"{input_df.schema.toDDL()}, {assignment_schema}"
    )


def _find_dense_clusters(assigned_df: DataFrame, block_size: int) -> DataFrame:
    """Return (``kind``, ``home``) groups larger than a block, with core row count and minimum core node."""
    return (
        assigned_df.filter(isnotnull("home"))
        .groupBy("kind", "home")
        .agg(
            count("*").alias("nodes"),
            F.sum(when(col("is_core"), col("copies"))).alias("core_rows"),
            F.min(when(col("is_core"), col("node"))).alias("root"),
        )
        .filter(col("nodes") > block_size)
    )


def _build_core_links(assigned_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Return each core ``node`` with the core's minimum node id and its link count within the core."""
    core_df = assigned_df.filter("is_core").join(clusters_df, ["kind", "home"])
    return core_df.select(
        "node", "root", (col("core_rows") - col("copies")).alias("links")
    )


def _build_cell_memberships(
    assigned_df: DataFrame, clusters_df: DataFrame
) -> DataFrame:
    """Return one row per node and ``cell`` it belongs to, with its ``role`` in that cell.

    Dense clusters have negative cell ids. Two clusters are compared only in the lower ``home``'s cell.
    """
    cluster_keys_df = clusters_df.select("kind", "home")
    clustered_df = assigned_df.join(
        cluster_keys_df, cluster_keys_df.columns, "left_semi"
    )
    unclustered_df = assigned_df.join(
        cluster_keys_df, cluster_keys_df.columns, "left_anti"
    )
    visitors_df = (
        clustered_df.withColumn(
            "nearby", F.filter("nearby", lambda cell: cell < col("home"))
        )
        .unionByName(unclustered_df)
        .withColumn("home", explode("nearby"))
        .join(cluster_keys_df, cluster_keys_df.columns, "left_semi")
    )

    def with_membership(df: DataFrame, cell: Column, role: Column) -> DataFrame:
        passthrough_cols = "node", "copies", "kind", "cells", "embedding"
        return df.select(*passthrough_cols, cell.alias("cell"), role.alias("role"))

    cluster_cell = -1 - col("home")
    return (
        with_membership(unclustered_df, explode("cells"), lit(_MEMBER))
        .union(
            with_membership(
                clustered_df,
                cluster_cell,
                when(col("is_core"), _CORE).otherwise(_MEMBER),
            )
        )
        .union(with_membership(visitors_df, cluster_cell, lit(_VISITOR)))
    )


def _build_tiles(
    memberships_df: DataFrame, block_size: int, workspace: Workspace
) -> DataFrame:
    """Replicate each membership for every single-role block it is compared with in its cell."""
    role = col("role")
    blocks_per_role = array(
        *(ceil(count_if(role == role_id) / block_size) for role_id in _ROLES)
    )
    block_counts_df = workspace.keep(
        memberships_df.groupBy("kind", "cell").agg(blocks_per_role.alias("blocks"))
    )
    block_id = xxhash64(
        "kind", "cell", role, pmod(xxhash64("node"), col("blocks")[role])
    )
    return (
        memberships_df.join(block_counts_df, ["kind", "cell"])
        .select("*", posexplode("blocks").alias("other_role", "other_blocks"))
        .filter(
            (col("other_blocks") > 0)
            & ((role != col("other_role")) | (role == _MEMBER))
        )
        .withColumn("other", explode(sequence(lit(0), col("other_blocks") - 1)))
        .withColumns(
            tile_columns(block_id, xxhash64("kind", "cell", "other_role", "other"))
        )
        .select("tile", "side", "node", "copies", "cell", "cells", "embedding")
    )


def _compare_tile(threshold: float, tile: pa.RecordBatch) -> list[np.ndarray]:
    """Return the tile's linked nodes, each with its local component root and link count."""
    sides, node_ids, copies, cell_ids = columns_to_numpy(
        tile, "side", "node", "copies", "cell"
    )
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    unit_vectors = _to_unit_vectors(tile["embedding"], len(tile["embedding"][0]))
    is_linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
    is_linked &= left[:, None] != right
    link_counts, roots = np.zeros(len(node_ids), np.int64), node_ids.copy()
    if is_linked.any():
        cells = lists_to_matrix(tile["cells"])
        for left_cells in np.where(cells[left] < cell_ids[0], cells[left], -1).T:
            for right_cells in cells[right].T:
                is_linked &= left_cells[:, None] != right_cells
        link_counts[left], link_counts[right] = (
            is_linked @ copies[right],
            copies[left] @ is_linked,
        )
        roots = _propagate_min_labels(node_ids, is_linked, left, right)
    return [column[link_counts > 0] for column in (node_ids, roots, link_counts)]


def _propagate_min_labels(
    labels: np.ndarray, is_linked: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum label in each node's component, given the left-right adjacency matrix."""
    while True:
        updated, sentinel = labels.copy(), labels.max()
        for dst, src, adjacency in (
            (left, right, is_linked),
            (right, left, is_linked.T),
        ):
            updated[dst] = np.minimum(
                updated[dst], np.where(adjacency, updated[src], sentinel).min(axis=1)
            )
        if np.array_equal(updated, labels):
            return labels
        labels = updated
