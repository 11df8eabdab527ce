"""Check the key, ranking, graph and set similarity operators against brute-force results."""

import random
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import lit

from firmledger.errors import PrimaryKeyViolationError
from firmledger.operators import similarity
from firmledger.operators.changes import (
    CHANGE_NO,
    apply_changes,
    diff_to_changes,
    diff_by_key,
)
from firmledger.operators.constraints import (
    check_key,
    find_key_violations,
    require_valid_key,
)
from firmledger.operators.graphs import connected_components, find_roots
from firmledger.operators.ranking import with_lower_count, with_position
from firmledger.operators.versions import deduplicate_and_drop_conflicts
from firmledger.runtime import create_local_df
from tests.support import assert_rows_equal


def test_deduplication_drops_conflicting_keys_and_treats_null_as_value(
    spark, many_tasks
):
    all_versions = list(product([None, 1, 2], repeat=2))
    cases = dict(enumerate(product(all_versions, repeat=3)))
    rows = [(key, *version) for key, versions in cases.items() for version in versions]
    deduplicated_df = deduplicate_and_drop_conflicts(
        create_local_df(spark, rows, "key int, a int, b int"), ["key"], ["a", "b"]
    )
    assert_rows_equal(
        deduplicated_df,
        [
            (key, *versions[0])
            for key, versions in cases.items()
            if len(set(versions)) == 1
        ],
    )


def test_detects_null_and_duplicate_keys(spark):
    rows = [(1, 1, "x"), (1, 2, "x"), (1, 2, "x"), (1, 2, None), (None, 1, "x")]
    df = create_local_df(spark, rows, "a int, b int, value string")
    expected = [(1, 2, "duplicate", 3, 2), (None, 1, "null_key", 1, 1)]
    assert_rows_equal(find_key_violations(df, ["a", "b"]), expected)
    assert check_key(df, ["a", "b"]) == (5, 2, 2)
    assert check_key(df.limit(0), ["a"]).passed
    with pytest.raises(PrimaryKeyViolationError):
        require_valid_key(df.filter("b = 1"), ["a"])


def test_applying_diff_reproduces_new_state(spark):
    old_df = create_local_df(
        spark, [(1, None), (2, "a"), (3, "a")], "key int, value string"
    )
    new_df = create_local_df(
        spark, [(1, None), (2, None), (4, "a")], "key int, value string"
    )
    diff_df = diff_by_key(old_df, new_df, ["key"])
    expected_actions = enumerate(["keep", "update", "delete", "insert"], start=1)
    assert_rows_equal(diff_df.select("key", "merge_action"), expected_actions)
    changes_df = diff_to_changes(diff_df, ["key"]).withColumn(CHANGE_NO, lit(0))
    assert_rows_equal(apply_changes(old_df, changes_df, ["key"]), new_df)


def test_ranks_are_exact_when_groups_and_ties_span_partitions(spark, many_tasks):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaaab"), rng.choice([0, rng.randrange(-9, 9)]), n)
        for n in range(600)
    ]
    rows.append(("c", 1, 600))
    df = create_local_df(spark, rows, "team string, score int, player int")
    rows_by_team = {team: [row for row in rows if row[0] == team] for team in "abc"}

    def compute_expected_ranks(precedes) -> list[tuple]:
        return [
            (
                *row,
                sum(precedes(other, row) for other in rows_by_team[row[0]]),
                len(rows_by_team[row[0]]),
            )
            for row in rows
        ]

    assert_rows_equal(
        with_position(df, ["team"], ["score", "player"]),
        compute_expected_ranks(lambda a, b: a < b),
    )
    lower_count_df = with_lower_count(df, ["team"], "score", "player")
    assert_rows_equal(lower_count_df, compute_expected_ranks(lambda a, b: a[1] < b[1]))


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(300, 600), 300)),
        *((leaf, 999) for leaf in range(600, 999)),
        *((rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(350)),
        (2000, 2000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    roots = [(node, min(component)) for node, component in components.items()]
    components_df = connected_components(
        create_local_df(spark, edges + edges[:9], "a int, b int")
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots if node != root]
    )


def test_find_roots_returns_root_and_depth(spark):
    edges = [*((node + 1, node) for node in range(70)), (100, 5), (201, 200)]
    expected = [*((node, 0, node) for node in range(1, 71)), (100, 0, 6), (201, 200, 1)]
    assert_rows_equal(
        find_roots(create_local_df(spark, edges, "child int, parent int")), expected
    )


@pytest.mark.parametrize(
    ("threshold", "split_cost"), [(0.7, 100.0), (0.7, 0.1), (0.5, 2.0)]
)
def test_finds_all_similar_pairs_regardless_of_bucket_splits(
    spark, monkeypatch, threshold, split_cost
):
    monkeypatch.setattr(similarity, "_ROWS_PER_BLOCK", 10)
    rng = random.Random(7)
    sizes = [1, 2, 3, 7, 10, 10, 12]
    rows = [
        (rng.choice("ab"), n, rng.sample(range(14), rng.choice(sizes)))
        for n in range(300)
    ]
    rows += [("a", 300 + n, list(range(40 * n, 40 * n + 400))) for n in range(5)]
    scored_pairs = [
        (
            group,
            item,
            other_item,
            len({*tokens} & {*other_tokens}) / len({*tokens, *other_tokens}),
        )
        for (group, item, tokens), (
            other_group,
            other_item,
            other_tokens,
        ) in combinations(rows, 2)
        if group == other_group
    ]
    items_df = create_local_df(spark, rows, "shelf string, item int, tokens array<int>")
    similar_pairs_df = similarity.find_similar_pairs(
        items_df, ["shelf"], threshold, split_cost
    )
    assert_rows_equal(
        similar_pairs_df, [pair for pair in scored_pairs if pair[-1] >= threshold]
    )
