"""Traverse parent hierarchies of any depth, including cycles, by pointer jumping.

``links`` always has one row per ``node`` with its ``parent``, which may be null or dangling. Each
node tracks the ``target`` its walk has reached. Every pass self-joins the table to extend each walk
by its target's walk. The distance covered grows geometrically, so a chain of length n takes about
log(n) passes and there is no depth limit.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from musterbook.operators.joins import lookup_join
from musterbook.workspace import materialize_with_counts, release

# Joins between materializations. Each pass multiplies the distance covered by this value plus one.
HOPS_PER_PASS = 4


def find_ancestor_paths(links: DataFrame) -> DataFrame:
    """Add ``line``, the node followed by its ancestors, and ``beyond``, the last node's parent.

    ``beyond`` is null at a root, a node in ``line`` for a cycle, and otherwise the missing parent.
    """
    initial_walks = links.selectExpr(
        "*",
        "array(node) AS line",
        "parent AS target",
        "(parent != node) IS TRUE AS walking",
    )
    update_exprs = {
        # Every node after the first repeat is also a repeat, so deduplicating truncates correctly.
        "line": "coalesce(array_union(line, onward.line), line)",
        "target": "if(onward IS NULL, target, onward.target)",
        "walking": "(onward.walking AND NOT array_contains(line, onward.target)) IS TRUE",
    }
    walks = _filter_referenced_walks(initial_walks).select("node", *update_exprs)
    prev_walks = None
    while True:
        walks, counts = materialize_with_counts(walks, walking="walking")
        release(prev_walks)
        if not counts["walking"]:
            return (
                _advance_one_hop(initial_walks, walks, update_exprs)
                .drop("walking")
                .withColumnRenamed("target", "beyond")
            )
        walks, prev_walks = _advance_walks(walks, update_exprs), walks


def find_nearest_marked(links: DataFrame) -> DataFrame:
    """Return ``(node, target, steps)`` for the nearest ``marked`` node at or above each node.

    Nodes that reach no marked node are omitted. State is one pointer per node, regardless of depth.
    """
    initial_walks = links.selectExpr(
        "node",
        "if(marked, node, parent) AS target",
        "if(marked, 0L, 1L) AS steps",
        "marked IS NOT TRUE AS walking",
    )
    update_exprs = {
        "target": "onward.target",
        "steps": "steps + onward.steps",
        "walking": "onward.walking IS TRUE",
    }
    is_resolved = "NOT walking AND target IS NOT NULL"
    walks = _filter_referenced_walks(initial_walks)
    prev_walks = None
    prev_resolved_count = 0
    while True:
        walks, counts = materialize_with_counts(
            walks, walking="walking", arrived=is_resolved
        )
        release(prev_walks)
        # If this pass resolved no walks, no later pass will: the rest are cycles or dead ends.
        if not counts["walking"] or counts["arrived"] == prev_resolved_count:
            resolved_walks = _advance_one_hop(
                initial_walks, walks, update_exprs
            ).filter(is_resolved)
            return resolved_walks.selectExpr("node", "target", "int(steps) AS steps")
        walks, prev_walks, prev_resolved_count = (
            _advance_walks(walks, update_exprs),
            walks,
            counts["arrived"],
        )


def find_cycle_members(links: DataFrame) -> DataFrame:
    """Return ``(node, loop)`` for nodes on a cycle, where ``loop`` is the cycle's minimum node.

    Each pass prunes nodes with no outgoing or no incoming link until only cycles remain, while
    propagating the minimum label around each cycle.
    """
    update_exprs = {
        "target": "onward.target",
        "loop": "least(loop, onward.loop)",
        "renamed": "renamed OR onward.loop < loop",
        "walking": "onward IS NOT NULL",
    }
    initial_walks = links.selectExpr(
        "node", "parent AS target", "node AS loop", "true AS renamed"
    )
    walks = _filter_referenced_walks(initial_walks)
    prev_walks = None
    prev_size = None
    while True:
        walks, counts = materialize_with_counts(walks, size="true", renamed="renamed")
        release(prev_walks)
        if not counts["renamed"] and counts["size"] in (0, prev_size):
            return walks.select("node", "loop")
        prev_walks, prev_size = walks, counts["size"]
        snapshot = walks.selectExpr(
            "node", "target", "loop", "false AS renamed", "true AS walking"
        )
        walks = _filter_referenced_walks(snapshot)
        for _ in range(HOPS_PER_PASS):
            walks = _advance_one_hop(walks, snapshot, update_exprs).filter("walking")


def _filter_referenced_walks(walks: DataFrame) -> DataFrame:
    """Keep walks whose node is a walk's target. Most nodes are leaves, which no pass needs."""
    return walks.join(walks.selectExpr("target AS node").distinct(), "node", "semi")


def _advance_walks(snapshot: DataFrame, update_exprs: Mapping[str, str]) -> DataFrame:
    walks = snapshot.filter("walking")
    for _ in range(HOPS_PER_PASS):
        walks = _advance_one_hop(walks, snapshot, update_exprs)
    return walks.unionByName(snapshot.filter("NOT walking"))


def _advance_one_hop(
    walks: DataFrame, snapshot: DataFrame, update_exprs: Mapping[str, str]
) -> DataFrame:
    """Update each unfinished walk from ``onward``, its target's row in ``snapshot``."""
    target_walks = snapshot.selectExpr(
        "node AS via", f"struct({', '.join(update_exprs)}) AS onward"
    )
    # Finished walks often share a target, so use their own node as the join key to avoid skew.
    joined = lookup_join(
        walks.selectExpr("*", "if(walking, target, node) AS via"), target_walks, "via"
    )
    return joined.selectExpr(
        *(
            (
                f"if(walking, {update_exprs[name]}, {name}) AS {name}"
                if name in update_exprs
                else name
            )
            for name in walks.columns
        )
    )
