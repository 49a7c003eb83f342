"""Subtree aggregates and lowest common ancestors for hierarchies of any depth, including cycles.

``edges`` has one row per ``node`` with its ``parent``, which may be null or dangling. Cycle members
are treated as roots, which leaves a forest; each cycle's contribution has a closed form. Each pass
over the forest doubles the distance covered (pointer jumping), for O(nodes * log(depth)) work.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.functions.sql import exprs
from musterbook.operators.chains import find_cycle_members, find_nearest_marked
from musterbook.operators.joins import lookup_join
from musterbook.settings import heavy_key_rows
from musterbook.workspace import materialize, materialize_with_counts, release


def aggregate_subtrees(
    edges: DataFrame, measures: Sequence[str], heights: bool = False
) -> DataFrame:
    """Sum ``measures`` for each ``node`` over itself and all its descendants.

    If ``heights`` is set, also return ``height``, the distance to the farthest descendant.
    """
    cycle_members = find_cycle_members(edges)
    sum_exprs = [f"sum({name}) AS {name}" for name in measures]
    partials = _build_forest(edges, cycle_members).selectExpr(
        "node", "parent AS target", *measures, "0 AS height"
    )
    current, stride = None, 1
    while True:
        # A row aggregates nodes fewer than ``stride`` hops below; ``target`` is ``stride`` hops up.
        previous, (current, counts) = current, materialize_with_counts(
            partials, open="target IS NOT NULL"
        )
        release(previous)
        if not counts["open"]:
            break
        active = current.filter("target IS NOT NULL")
        advanced = lookup_join(
            active, current.selectExpr("node AS target", "target AS next"), "target"
        )
        partials = (
            current.filter("target IS NULL")
            .union(advanced.select("node", "next", *measures, "height"))
            .union(active.selectExpr("target", "NULL", *measures, f"height + {stride}"))
            .groupBy("node")
            .agg(*exprs("max(target) AS target", *sum_exprs, "max(height) AS height"))
        )
        stride *= 2

    cycle_totals = (
        cycle_members.join(current, "node").groupBy("loop").agg(*exprs(*sum_exprs))
    )
    if heights:
        cycle_members = _compute_cycle_heights(
            _compute_cycle_positions(edges, cycle_members).join(current, "node")
        )
    columns = ["node", *measures, *["height"] * heights]
    member_totals = lookup_join(cycle_members, cycle_totals, "loop").select(*columns)
    return (
        current.join(cycle_members, "node", "anti")
        .select(*columns)
        .union(member_totals)
    )


def find_lowest_common_ancestors(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(a, b, ancestor, a_steps, b_steps)`` for each distinct node pair ``(a, b)``.

    ``ancestor`` is the first node on the upward path from ``a`` (inclusive) that is also reachable
    from ``b``. It and the step counts are null if there is none. Pairs that reference an unknown
    node are dropped.
    """
    cycle_members = find_cycle_members(edges)
    jump_table = _build_jump_table(_build_forest(edges, cycle_members))
    cycle_positions = _compute_cycle_positions(edges, cycle_members).withColumnRenamed(
        "node", "root"
    )
    node_info = lookup_join(jump_table, cycle_positions, "root")
    pairs = pairs.select("a", "b").distinct()
    for side in "ab":
        info_expr = f"struct(root, depth, loop, place, size) AS of_{side}"
        pairs = lookup_join(
            pairs, node_info.selectExpr(f"node AS {side}", info_expr), side, how="inner"
        )
    pairs = materialize(pairs)

    # For different trees on the same cycle, ``b`` follows the cycle to where ``a`` enters it.
    same_cycle = "of_a.loop = of_b.loop"
    cross_tree_results = pairs.filter("of_a.root != of_b.root").selectExpr(
        "a",
        "b",
        f"if({same_cycle}, of_a.root, NULL) AS ancestor",
        f"if({same_cycle}, of_a.depth, NULL) AS a_steps",
        f"if({same_cycle}, of_b.depth + pmod(of_b.place - of_a.place, of_a.size), NULL) AS b_steps",
    )
    same_tree_pairs = pairs.filter("of_a.root = of_b.root").selectExpr(
        "a",
        "b",
        "a AS a_at",
        "0 AS a_steps",
        "0 AS b_steps",
        "b AS b_at",
        "of_a.depth - of_b.depth AS gap",
    )
    unresolved = True
    while unresolved:
        previous = same_tree_pairs
        lifted = _lift_pairs(previous.filter("a_at != b_at"), jump_table).union(
            previous.filter("a_at = b_at")
        )
        same_tree_pairs, counts = materialize_with_counts(lifted, apart="a_at != b_at")
        unresolved = counts["apart"]
        release(previous)
    release(jump_table)
    return cross_tree_results.union(same_tree_pairs.drop("b_at", "gap"))


def _build_forest(edges: DataFrame, cycle_members: DataFrame) -> DataFrame:
    """Return the edges with ``parent`` set to null for cycle members and dangling references."""
    known_nodes = edges.selectExpr("node AS parent", "true AS _known")
    joined = lookup_join(edges, known_nodes, "parent").join(
        cycle_members, "node", "left"
    )
    return joined.withColumn(
        "parent", expr("if(_known AND loop IS NULL, parent, NULL)")
    )


def _compute_cycle_positions(edges: DataFrame, cycle_members: DataFrame) -> DataFrame:
    """Return each member's ``loop``, its ``size`` and ``place`` (hops up to its smallest node)."""
    cycle_edges = cycle_members.join(edges, "node").selectExpr(
        "node", "parent", "node = loop AS marked"
    )
    positions = materialize(
        find_nearest_marked(cycle_edges).toDF("node", "loop", "place")
    )
    return lookup_join(
        positions, positions.groupBy("loop").agg(expr("int(count(*)) AS size")), "loop"
    )


def _compute_cycle_heights(cycle_members: DataFrame) -> DataFrame:
    """Extend each member's height from its own tree to all trees attached to its cycle.

    A tree at an earlier position reaches the member only by wrapping past the smallest node, which
    adds the cycle's size. The running maximum is chunked so no task gets all of a long cycle.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    chunk_expr = f"place div {heavy_key_rows(cycle_members.sparkSession)} AS stretch"
    cycle_members = cycle_members.selectExpr("*", "height + place AS reach", chunk_expr)
    chunk_maxima = cycle_members.groupBy("loop", "stretch").agg(
        expr("max(reach) AS reach")
    )
    carry_df = chunk_maxima.selectExpr(
        "loop",
        "stretch",
        "max(reach) OVER (PARTITION BY loop) AS anywhere",
        f"max(reach) OVER (PARTITION BY loop ORDER BY stretch {preceding_frame}) AS carried",
    )
    chunk_running_max = (
        f"max(reach) OVER (PARTITION BY loop, stretch ORDER BY place {preceding_frame})"
    )
    return lookup_join(cycle_members, carry_df, "loop", "stretch").selectExpr(
        "node",
        "loop",
        f"greatest(anywhere, size + greatest(carried, {chunk_running_max})) - place AS height",
    )


def _build_jump_table(forest: DataFrame) -> DataFrame:
    """Return each ``node``'s ``root``, ``depth`` and ``jumps`` (ancestors 1, 2, 4... hops up)."""
    jump_table = forest.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "int(parent IS NOT NULL) AS depth",
        "array_compact(array(parent)) AS jumps",
    )
    current, stride = None, 1
    while True:
        # Until a row is complete, its ``root`` is the ancestor ``stride`` hops up.
        previous, (current, counts) = current, materialize_with_counts(
            jump_table, open=f"depth = {stride}"
        )
        release(previous)
        if not counts["open"]:
            return current
        ancestors = current.selectExpr(
            "node AS root", "root AS next", "depth AS further"
        )
        extended = lookup_join(
            current.filter(f"depth = {stride}"), ancestors, "root"
        ).selectExpr(
            "node",
            "next",
            "depth + further",
            f"if(further = {stride}, jumps || array(next), jumps)",
        )
        jump_table = current.filter(f"depth < {stride}").union(extended)
        stride *= 2


def _lift_pairs(pairs: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Apply one step of binary lifting to pairs that have not converged yet.

    The deeper side takes the longest jump that does not overshoot the other's depth. At equal
    depth, both take the longest jump that keeps them distinct, or else step to their common parent.
    """
    for side in "ab":
        jumps = jump_table.selectExpr(f"node AS {side}_at", f"jumps AS {side}_jumps")
        pairs = lookup_join(pairs, jumps, f"{side}_at")
    mismatch_count = "size(array_except(a_jumps, b_jumps))"
    jump_index = (
        f"if(gap = 0, greatest({mismatch_count}, 1), length(bin(abs(gap)))) - 1"
    )
    return pairs.selectExpr(
        "*", f"{jump_index} AS rung", "shiftleft(1, rung) AS stride"
    ).selectExpr(
        "a",
        "b",
        "if(gap >= 0, a_jumps[rung], a_at) AS a_at",
        "a_steps + if(gap >= 0, stride, 0) AS a_steps",
        "b_steps + if(gap <= 0, stride, 0) AS b_steps",
        "if(gap <= 0, b_jumps[rung], b_at) AS b_at",
        "gap - int(sign(gap)) * stride AS gap",
    )
