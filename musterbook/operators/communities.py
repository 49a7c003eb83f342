"""Community detection on a weighted graph, using a parallel variant of the Louvain method.

Blondel et al., "Fast unfolding of communities in large networks" (2008). Nodes move to the
neighbouring community with the highest modularity gain; each community is then collapsed into one
node and the process repeats. Modularity alone would merge any two adjacent communities in a large
enough graph (the resolution limit), so a move also needs a minimum share of the node's edge weight.

Each level takes dozens of sweeps, so its edges (``ties``) are partitioned into blocks and
materialized once. A sweep only sends each block the communities of the nodes its edges reference.
Nodes are shuffled as integer ids.
"""

import math
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod

from musterbook.functions.sql import exprs
from musterbook.operators.joins import lookup_join
from musterbook.operators.ordered import with_ordered_columns
from musterbook.settings import heavy_key_rows, temporary_setting
from musterbook.sources.buckets import BucketSpec
from musterbook.workspace import (
    detach_from_scope,
    materialize,
    materialize_bucketed,
    release,
    scratch_scope,
)

# At any level, a node only joins a community that holds at least this share of its edge weight.
MIN_ATTACHMENT = 0.05
# Edge weight must exceed its expected value by this factor, so a node connected equally to all
# others remains a singleton.
RESOLUTION = 1.5
# Sweeps and levels continue while the modularity gain exceeds this value.
TOLERANCE = 1e-4

# Use one block per core, subject to these block size limits.
_MIN_BLOCK_EDGES = 10_000
_MAX_BLOCK_TIES = 2_000_000
# Must be disabled, or a join on (block, peer) reshuffles rows already co-partitioned by block.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


class _NodeIndex(NamedTuple):
    """A ``(community, name)`` lookup from integer id to node name, bucketed by ``buckets``."""

    rows: DataFrame
    buckets: BucketSpec


class _Graph(NamedTuple):
    """One level's edges, bucketed by ``blocks``, each with its node's weighted degree (``strength``).

    Every node has one zero-weight self-loop, whose ``readers`` column lists the blocks that need
    the node's community.
    """

    ties: DataFrame
    blocks: BucketSpec
    has_hubs: bool


@scratch_scope()
def communities(ties: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return ``(node, community)`` from ``(node, peer, weight)`` edges listed in both directions.

    Each community is labelled by a node name. The result is deterministic for integer weights.
    ``ties`` is read many times, so materialize it first.
    """
    total = ties.selectExpr("coalesce(sum(weight), 1)").first()[0]
    node_index = _build_node_index(ties)
    edges = materialize(
        _relabel_nodes(
            ties, node_index.rows.select("name", "community"), "node", "peer"
        )
    )
    members, gain = _optimize_modularity(edges, node_index, total, tolerance)
    level_members = members
    while gain > tolerance:
        prev_edges = edges
        edges = materialize(_aggregate_graph(edges, level_members))
        release(prev_edges)
        level_members, gain = _optimize_modularity(edges, node_index, total, tolerance)
        members = _relabel_nodes(members, level_members, "community")
    return detach_from_scope(
        materialize(_relabel_nodes(members, node_index.rows, "node", "community"))
    )


def with_communities(ties: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``node_community`` and ``peer_community`` to each edge."""
    for endpoint in ("node", "peer"):
        ties = lookup_join(
            ties, members.toDF(endpoint, f"{endpoint}_community"), endpoint
        )
    return ties


def _build_node_index(ties: DataFrame) -> _NodeIndex:
    """Assign integer ids in node name order, so tie-breaking by id matches tie-breaking by name."""
    nodes = (
        ties.filter("node IS NOT NULL")
        .selectExpr("0 AS graph", "node AS name")
        .distinct()
    )
    indexed = with_ordered_columns(nodes, "graph", ["name"], position="community")
    buckets = BucketSpec("community", _block_count(ties.sparkSession, ties.count()))
    return _NodeIndex(
        materialize_bucketed(buckets, indexed.select("community", "name")), buckets
    )


def _block_count(spark: SparkSession, ties: int) -> int:
    parallelism = min(spark.sparkContext.defaultParallelism, ties // _MIN_BLOCK_EDGES)
    return max(parallelism, math.ceil(ties / _MAX_BLOCK_TIES), 1)


def _assign_round_robin(spark: SparkSession, number: str, blocks: BucketSpec) -> Column:
    """Assign ids to blocks round-robin, using block labels that hash to distinct buckets."""
    labels = (
        spark.range(32 * blocks.count)
        .groupBy(pmod(F.hash("id"), blocks.count))
        .min("id")
    )
    labels = sorted(label for _, label in labels.collect())
    return lit(labels)[expr(f"int({number} % {len(labels)})")].cast("bigint")


def _partition_graph(ties: DataFrame) -> _Graph:
    """Partition edges into blocks by node, or by peer for hub nodes to avoid skew."""
    spark = ties.sparkSession
    agg_exprs = exprs(
        "sum(weight) AS strength", f"count(*) > {heavy_key_rows(spark)} AS is_hub"
    )
    nodes = materialize(ties.filter("node IS NOT NULL").groupBy("node").agg(*agg_exprs))
    blocks = BucketSpec("block", _block_count(spark, ties.count()))
    block = _assign_round_robin(spark, "if(is_hub, peer, node)", blocks)
    peer_edges = lookup_join(ties.filter("node != peer"), nodes, "node").withColumn(
        "block", block
    )
    readers = peer_edges.groupBy(expr("peer AS node")).agg(
        collect_set("block").alias("readers")
    )
    self_loops = (
        nodes.join(readers, "node", "left")
        .selectExpr("*", "node AS peer", "0L AS weight")
        .withColumn("block", block)
        .withColumn(
            "readers", expr("array_union(array(block), coalesce(readers, array()))")
        )
    )
    bucketed_edges = materialize_bucketed(
        blocks, self_loops.unionByName(peer_edges, allowMissingColumns=True)
    )
    has_hubs = not nodes.filter("is_hub").isEmpty()
    release(nodes)
    return _Graph(bucketed_edges, blocks, has_hubs)


def _optimize_modularity(
    ties: DataFrame, names: _NodeIndex, total: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Return one level's community assignments and their modularity gain over singletons."""
    graph = _partition_graph(ties)
    members = graph.ties.filter("node = peer").selectExpr("*", "node AS community")
    best_members, modularities = None, []
    for sweep in count():
        with temporary_setting(
            ties.sparkSession, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"
        ):
            next_members = _sweep(graph, names, members, total, sweep)
            prev_members, members = members, materialize(
                next_members, compression="zstd"
            )
        if prev_members is not best_members:
            release(prev_members)
        # Check convergence every other sweep, since it takes two to cover both move directions.
        if sweep % 2:
            continue
        modularity, num_unstable = members.selectExpr(
            f"coalesce(sum(home_gain), 0) / {total}", "count_if(restless)"
        ).first()
        gain = modularity - modularities[-1] if modularities else math.inf
        if gain > 0:
            release(best_members)
            best_members = members
            modularities = [*modularities, modularity]
        if gain <= tolerance or not num_unstable:
            release(graph.ties)
            return (
                best_members.selectExpr("node", "home AS community"),
                modularities[-1] - modularities[0],
            )


def _sweep(
    graph: _Graph, names: _NodeIndex, members: DataFrame, total: int, sweep: int
) -> DataFrame:
    """Move nodes to the neighbouring community with the highest modularity gain.

    ``home`` is a node's community before the sweep. Up to a constant, ``home_gain`` summed over
    all nodes is the modularity of that earlier assignment.
    """
    volumes = members.groupBy("community").agg(expr("sum(strength) AS volume"))
    named_volumes = names.rows.join(
        names.buckets.arrange(volumes).hint("shuffle_hash"), "community"
    )
    # Simultaneous moves would make neighbours swap communities indefinitely. Rank communities
    # pseudo-randomly, and alternate between allowing only moves down the ranking and only moves up.
    ranked = named_volumes.selectExpr(
        "community", "volume", f"xxhash64(name, {sweep // 2}) AS rank"
    )
    # A sort-merge join keeps each community's members adjacent, so their messages compress well.
    messages = lookup_join(members, ranked.hint("merge"), "community").selectExpr(
        "node AS peer", "explode(readers) AS block", "community", "volume", "rank"
    )
    labelled_edges = graph.ties.join(
        graph.blocks.arrange(messages).hint("shuffle_hash"), ["block", "peer"]
    )
    best_moves = _find_best_communities(
        labelled_edges.filter("NOT is_hub"), total, "block"
    )
    if graph.has_hubs:
        best_moves = best_moves.unionByName(
            _find_best_communities(labelled_edges.filter("is_hub"), total)
        )
    return best_moves.selectExpr(
        "node",
        "strength",
        "readers",
        "home",
        "home_gain",
        f"if((choice.rank < home_rank) = {sweep % 2 == 0}, choice.community, home) AS community",
        "choice.community != home AS restless",
    )


def _find_best_communities(
    ties: DataFrame, total: int, *partition_cols: str
) -> DataFrame:
    """Find each node's best community, with no shuffle if ``partition_cols`` co-locate its edges."""
    candidates = ties.groupBy(
        *partition_cols, "node", "strength", "community", "volume", "rank"
    ).agg(
        *exprs(
            "sum(weight) AS pull",
            "any(node = peer) AS is_home",
            "max(readers) AS readers",
        )
    )
    expected_weight = f"strength / {total} * (volume - if(is_home, strength, 0))"
    return (
        candidates.filter(f"is_home OR pull >= {MIN_ATTACHMENT}D * strength")
        .selectExpr("*", f"pull - {RESOLUTION}D * {expected_weight} AS gain")
        .groupBy(*partition_cols, "node", "strength")
        .agg(
            *exprs(
                "max(struct(gain, is_home, community, rank)) AS choice",
                "max(community) FILTER (WHERE is_home) AS home",
                "max(gain) FILTER (WHERE is_home) AS home_gain",
                "max(rank) FILTER (WHERE is_home) AS home_rank",
                "max(readers) AS readers",
            )
        )
        .drop(*partition_cols)
    )


def _aggregate_graph(ties: DataFrame, members: DataFrame) -> DataFrame:
    """Collapse each community into one node. Intra-community edges become a self-loop."""
    relabelled = _relabel_nodes(ties, members, "node", "peer")
    return relabelled.groupBy("node", "peer").agg(expr("sum(weight) AS weight"))


def _relabel_nodes(
    rows: DataFrame, label_mapping: DataFrame, *node_cols: str
) -> DataFrame:
    """Replace the labels in ``node_cols`` using the (old, new) pairs in ``label_mapping``."""
    for column in node_cols:
        joined = lookup_join(rows, label_mapping.toDF(column, "_label"), column)
        rows = joined.withColumn(column, col("_label")).select(rows.columns)
    return rows
