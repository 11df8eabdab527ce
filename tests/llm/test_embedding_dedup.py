"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from firmledger.llm import embedding_dedup
from firmledger.llm.embedding_dedup import embedding_components
from firmledger.llm.queries import embedding_duplicates
from firmledger.llm.tasks import map_groups
from firmledger.runtime import create_local_df
from tests.llm.corpora import (
    find_component_roots,
    read_stored_rows,
    with_colliding_columns,
    write_tables,
)
from tests.support import assert_rows_equal


def vectors(spark, rows):
    return with_colliding_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>, label int")
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, points, labels = map(np.array, zip(*rows))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (points @ points.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = find_component_roots(ids.tolist(), np.argwhere(adjacency).tolist())
    link_counts = adjacency.sum(axis=1).tolist()
    return [
        (n, count, root, n == root)
        for n, count, root in zip(ids.tolist(), link_counts, roots)
    ]


@pytest.fixture(scope="module")
def crowded_rows():
    """Generate loose clusters, one oversized cluster with exact duplicates, and a chain along an arc."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(100, 16))
    points = centroids[[*rng.integers(100, size=400), *[0] * 200]]
    points += rng.normal(scale=0.13, size=points.shape)
    angles = np.arange(15)[:, None] * 0.12
    points = [
        *points,
        *[points[-1]] * 50,
        *np.cos(angles) * centroids[1] + np.sin(angles),
    ]
    ids = rng.permutation(len(points)).tolist()
    return [(n, point.tolist(), int(n % 10 == 0)) for n, point in zip(ids, points)]


def test_probing_all_cells_counts_each_link_once_across_tiles(spark, crowded_rows):
    components_df = embedding_components(
        vectors(spark, crowded_rows), cells=3, probes=3, block_size=50
    )
    assert_rows_equal(components_df, brute_force_dedup(crowded_rows))


def test_overlapping_clusters_count_each_link_once(spark):
    rng = np.random.default_rng(1)
    angles = np.concatenate([rng.choice([0, 0.3, 0.6], 500), rng.uniform(-2, 2, 100)])
    points = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((600, 2))])
    points += rng.normal(size=points.shape) * rng.choice([0.01, 0.07], (600, 1))
    rows = [
        (n, point.tolist(), n % 5 // 4)
        for n, point in enumerate([*points, *points[:40]])
    ]
    components_df = embedding_components(
        vectors(spark, rows), cells=30, probes=30, block_size=25
    )
    assert_rows_equal(components_df, brute_force_dedup(rows))


def test_tight_clusters_are_counted_without_pairwise_comparison(spark, monkeypatch):
    row_counts = []

    def map_groups_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", map_groups_spy)
    points = np.tile(np.eye(2, 8), (10_000, 1))
    points += np.random.default_rng(1).normal(scale=0.01, size=points.shape)
    rows = [(n, point.tolist(), 1) for n, point in enumerate(points)]
    components_df = embedding_components(vectors(spark, rows))
    assert sorted(components_df.collect()) == [
        (n, 9999, n % 2, n < 2) for n in range(20_000)
    ]
    assert row_counts == [0]


def assert_recall(components_df, rows):
    actual = {row.vec_id: row.n_links for row in components_df.collect()}
    expected = {vec_id: count for vec_id, count, *_ in brute_force_dedup(rows)}
    assert actual.keys() == expected.keys() and all(
        actual[n] <= expected[n] for n in actual
    )
    assert sum(actual.values()) >= 0.99 * sum(expected.values()) > 0


def test_probing_nearest_cells_has_high_recall(spark, crowded_rows):
    assert_recall(embedding_components(vectors(spark, crowded_rows)), crowded_rows)


@pytest.mark.parametrize("noise", [0.02, 0.12])
def test_recall_when_one_third_of_vectors_are_near_duplicates(spark, noise):
    points = np.random.default_rng(1).normal(size=(3000, 64))
    points[:1000] = 1 + noise * points[:1000]
    rows = [(n, point.tolist(), 1) for n, point in enumerate(points)]
    assert_recall(embedding_components(vectors(spark, rows), block_size=200), rows)


def test_query_recall_for_neighbours_at_similarity_threshold(
    spark, sample_dir, tmp_path
):
    columns = ["vec_id", "embedding", "label"]
    rng = np.random.default_rng(1)
    rows = read_stored_rows(sample_dir, "embeddings", *columns)
    for vec_id, vector, label in list(rows):
        noise = rng.normal(scale=0.2 * np.std(vector), size=len(vector))
        rows.append((-1 - vec_id, (vector + noise).tolist(), label))
    data_dir = write_tables(tmp_path, embeddings=dict(zip(columns, zip(*rows))))
    assert_recall(embedding_duplicates(spark, data_dir), rows)


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [-math.inf, 1],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1, 0], None),
        (21, [1, 0], None),
        (22, [1, 0, 0], 1),
        (23, [1, 0], 2),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1, 0], 1),
        (30, [1, 0], 1),
        (31, [1e300, 1], 1),
        (None, [1e-300, 0], 1),
    ]
    duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    components_df = embedding_components(vectors(spark, [*rows, (None, [0, 1], 1)]))
    assert_rows_equal(components_df, [*singletons, *duplicates, (None, 0, None, True)])


def test_empty_input(spark):
    assert embedding_components(vectors(spark, [])).collect() == []
