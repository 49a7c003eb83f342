"""Test subtree totals and lowest common ancestors against naive traversal and on deep hierarchies."""

import random
from collections import Counter

import pytest

from musterbook.operators.trees import find_lowest_common_ancestors, aggregate_subtrees
from musterbook.settings import HEAVY_KEY_ROWS_CONF
from tests.support.rows import collect_tuples

CHAIN, LOOP = 100_000, 3_000


def make_cyclic_parent_map():
    """Build a parent map with trees, cycles of several sizes with subtrees, and dangling references."""
    rng = random.Random(4)
    parents = {0: None, 1: 999, 2: 2, 3: 4, 4: 3} | {
        n: 5 + (n + 2) % 11 for n in range(5, 16)
    }
    return parents | {n: rng.choice([n - 1, rng.randrange(n)]) for n in range(16, 90)}


def line(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


@pytest.fixture
def tangled(spark, configure):
    configure({HEAVY_KEY_ROWS_CONF: "3"})
    return spark.createDataFrame(
        list(make_cyclic_parent_map().items()), "node long, parent long"
    )


@pytest.fixture
def deep(spark):
    """Return a chain from node 99,999 up to 0, attached at node -1 to a cycle of negative IDs."""
    parent_expr = f"if(id = {-LOOP}, -1, id - 1) AS parent"
    return spark.range(-LOOP, CHAIN).selectExpr(
        "id AS node", parent_expr, "1L AS people"
    )


def test_subtree_totals_and_heights_match_naive_traversal(tangled):
    parents = make_cyclic_parent_map()
    totals = Counter()
    heights = Counter()
    for start_node in parents:
        for distance, node in enumerate(line(parents, start_node)):
            totals[node] += start_node
            heights[node] = max(heights[node], distance)
    result_df = aggregate_subtrees(
        tangled.selectExpr("*", "node AS amount"), ["amount"], heights=True
    )
    assert sorted(collect_tuples(result_df)) == [
        (node, totals[node], heights[node]) for node in parents
    ]


def test_common_ancestors_match_naive_traversal(spark, tangled):
    def find_expected_ancestor(a, b):
        path_a = line(parents, a)
        path_b = line(parents, b)
        common_ancestors = (
            (node, path_a.index(node), path_b.index(node))
            for node in path_a
            if node in path_b
        )
        return a, b, *next(common_ancestors, [None] * 3)

    parents = make_cyclic_parent_map()
    pairs = [(a, b) for a in parents for b in parents]
    pairs_df = spark.createDataFrame(
        [*pairs, (0, 0), (0, 999), (None, 1)], "a long, b long"
    )
    result_df = find_lowest_common_ancestors(tangled, pairs_df)
    assert sorted(collect_tuples(result_df)) == [
        find_expected_ancestor(*pair) for pair in pairs
    ]


def test_subtree_totals_have_no_depth_limit(deep):
    result_df = aggregate_subtrees(deep, ["people"], heights=True).filter(
        "node IN (99999, 40000, 0, -1, -7)"
    )
    assert sorted(collect_tuples(result_df)) == [
        (-7, CHAIN + LOOP, CHAIN + 6),
        (-1, CHAIN + LOOP, CHAIN),
        (0, CHAIN, CHAIN - 1),
        (40_000, 60_000, 59_999),
        (99_999, 1, 0),
    ]


def test_common_ancestors_have_no_depth_limit(spark, deep):
    pairs_df = spark.createDataFrame(
        [(99_999, 1_695), (-7, 99_999), (99_999, -7)], "a long, b long"
    )
    assert sorted(collect_tuples(find_lowest_common_ancestors(deep, pairs_df))) == [
        (-7, 99_999, -7, 0, CHAIN + 6),
        (99_999, -7, -1, CHAIN, LOOP - 6),
        (99_999, 1_695, 1_695, 98_304, 0),
    ]
