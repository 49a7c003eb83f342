"""Test the operators against brute-force results, covering skewed keys, deep chains and cycles."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from musterbook.operators.chains import (
    find_ancestor_paths,
    find_cycle_members,
    find_nearest_marked,
)
from musterbook.operators.components import connected_components
from musterbook.operators.constraints import find_constraint_violations
from musterbook.operators.joins import as_of_join, lookup_join, repeat_rows
from musterbook.operators.ordered import exact_median, with_ordered_columns
from musterbook.operators.series import fill_calendar
from musterbook.settings import HEAVY_KEY_ROWS_CONF
from tests.support.rows import collect_tuples

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_skewed_df(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 30_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS step"
    )


@pytest.mark.parametrize("heavy_rows", [3, 100_000])
def test_ordered_columns_match_brute_force_per_key(spark, configure, heavy_rows):
    configure({HEAVY_KEY_ROWS_CONF: str(heavy_rows)})
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, *"abcdefghijkl"]
    # Non-null values are sparse, so they must propagate across all-null ranges.
    rows = [
        (rng.choice(keys), step, step if rng.random() < 0.03 else None)
        for step in range(600)
    ]
    expected = set()
    for key in set(keys):
        group = [row for row in rows if row[0] == key]
        for i, row in enumerate(group):
            prev_value = next(
                (value for *_, value in reversed(group[:i]) if value is not None), None
            )
            next_value = next(
                (value for *_, value in group[i + 1 :] if value is not None), None
            )
            expected.add((*row, prev_value, next_value, i + 1, len(group)))
    result_df = with_ordered_columns(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, step int, value int"
        ),
        "key",
        ["step"],
        previous={"before": "value"},
        following={"after": "value"},
        position="place",
        size="total",
    )
    assert Counter(collect_tuples(result_df)) == Counter(expected)


def test_ordered_columns_split_hot_key_with_identical_sort_values(spark, configure):
    configure(
        {
            HEAVY_KEY_ROWS_CONF: "1000",
            "spark.sql.shuffle.partitions": "16",
            **NO_PARTITION_COALESCING,
        }
    )
    tied_df = make_skewed_df(spark).selectExpr("key", "0 AS step")
    assert (
        largest_task_share(
            with_ordered_columns(tied_df, "key", ["step"], position="place")
        )
        < 0.15
    )


def test_lookup_join_on_aggregate_splits_hot_key_unlike_plain_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            **NO_PARTITION_COALESCING,
        }
    )
    skewed_df = make_skewed_df(spark)
    counts_df = skewed_df.groupBy("key").count()
    assert largest_task_share(skewed_df.join(counts_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(skewed_df, counts_df, "key")) < 0.1


def test_repeat_rows_produces_exact_counts_and_limits_skew(spark, configure):
    configure({HEAVY_KEY_ROWS_CONF: "100"})
    counts_df = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 100), (4, 5001)], "id long, times long"
    )
    repeated_df = repeat_rows(counts_df, "id", "times")
    assert Counter(collect_tuples(repeated_df)) == {(2,): 1, (3,): 100, (4,): 5001}
    assert largest_task_share(repeated_df) < 0.3


def test_median_is_exact_when_hot_keys_are_split(spark, configure):
    configure({HEAVY_KEY_ROWS_CONF: "10"})
    rng = random.Random(2)
    groups = {
        size: [float(rng.randrange(40)) for _ in range(size)]
        for size in (1, 2, 7, 300, 301)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    medians_df = exact_median(
        spark.createDataFrame(rows, "key int, value double"), "key", "value"
    )
    assert dict(collect_tuples(medians_df)) == {
        size: statistics.median(groups[size]) for size in groups
    }


def test_as_of_join_selects_latest_event_and_breaks_ties_by_value(spark):
    events = [("a", 2, "second"), ("a", 2, "first"), ("a", 4, None), ("a", 6, "third")]
    probes = [("a", 1), ("a", 2), ("a", 5), ("a", 9), ("b", 9)]
    joined_df = as_of_join(
        spark.createDataFrame(probes, "key string, tick int"),
        spark.createDataFrame(events, "key string, tick int, value string"),
        ["key"],
        "tick",
        "value",
    )
    assert [row[2] for row in sorted(collect_tuples(joined_df))] == [
        None,
        "first",
        "first",
        "third",
        None,
    ]


def test_fill_calendar_starts_at_first_period_per_key(spark):
    rows = [
        ("a", date(2023, 12, 1), 1),
        ("a", date(2024, 2, 1), 2),
        ("b", date(2024, 4, 1), 3),
    ]
    monthly_df = spark.createDataFrame(rows, "key string, month date, value int")
    filled_rows = sorted(
        collect_tuples(
            fill_calendar(monthly_df, ["key"], "month", "month", "DATE '2024-03-01'")
        )
    )
    assert [(month.month, value) for _, month, value in filled_rows] == [
        (12, 1),
        (1, None),
        (2, 2),
        (3, None),
    ]


def test_constraints_support_arbitrary_key_and_required_columns(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, None), (None, 1), (None, 1), (2, 1)], "day int, n1 int"
    )
    assert set(
        collect_tuples(find_constraint_violations(df, "day", ["day", "n1"]))
    ) == {
        ("duplicate_key", 1, 2),
        ("null_n1", 1, 1),
        ("null_day", None, 2),
    }


@pytest.fixture(scope="module")
def parents():
    """Map nodes to parents: a 150-node chain, varied cycles, missing parents and random branches."""
    links = {f"chain{i}": f"chain{i - 1}" if i else None for i in range(150)}
    for size in (1, 2, 5, 25, 26, 64):
        links |= {
            f"loop{size}-{i}": f"loop{size}-{(i + 1) % size}" for i in range(size)
        }
    links |= {f"a-tail{i}": f"a-tail{i - 1}" if i else "loop5-3" for i in range(40)}
    rng = random.Random(3)
    for branch_id in range(200):
        links[f"branch{branch_id}"] = rng.choice([*links, *["nobody"] * 20])
    return links


def make_parent_links_df(spark, parents, marked=()):
    rows = [(node, parent, node in marked or None) for node, parent in parents.items()]
    return spark.createDataFrame(rows, "node string, parent string, marked boolean")


def walk_ancestors(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_ancestor_paths_have_no_depth_limit_and_never_revisit_nodes(spark, parents):
    path_rows = find_ancestor_paths(make_parent_links_df(spark, parents)).collect()
    assert {row.node: row.line for row in path_rows} == {
        node: walk_ancestors(parents, node) for node in parents
    }
    for row in path_rows:
        next_parent = parents[row.line[-1]]
        assert (
            row.beyond in row.line
            if next_parent in row.line
            else row.beyond == next_parent
        )


def test_finds_nearest_marked_node_at_any_depth(spark, parents):
    marked = {"chain2", "chain140", "loop26-7", "branch5"}
    expected = {}
    for node in parents:
        matches = [
            (ancestor, hops)
            for hops, ancestor in enumerate(walk_ancestors(parents, node))
            if ancestor in marked
        ]
        if matches:
            expected[node] = matches[0]
    actual = collect_tuples(
        find_nearest_marked(make_parent_links_df(spark, parents, marked))
    )
    assert {node: (target, hops) for node, target, hops in actual} == expected


def test_cycle_members_exclude_nodes_that_only_lead_into_cycles(spark, parents):
    paths = {node: walk_ancestors(parents, node) for node in parents}
    expected = {
        node: min(path) for node, path in paths.items() if parents[path[-1]] == node
    }
    assert (
        dict(collect_tuples(find_cycle_members(make_parent_links_df(spark, parents))))
        == expected
    )


def test_connected_components_match_brute_force(spark):
    rng = random.Random(4)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((399, leaf) for leaf in range(200, 399)),
    ]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
    actual = collect_tuples(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    )
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        ([(1, 1)], []),
        ([(1, 2), (3, 1)], [(2, 1), (3, 1)]),
        ([(1, 2), (2, 1)], [(2, 1)]),
        ([(3, 1), (3, 2)], [(2, 1), (3, 1)]),
        ([(3, 2), (2, 1)], [(2, 1), (3, 1)]),
    ],
)
def test_connected_components_converge_to_stars_rooted_at_min_node(
    spark, edges, expected
):
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert sorted(collect_tuples(components_df)) == expected
