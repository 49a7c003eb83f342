"""Repair conversations so that user and assistant alternate after an optional system turn.

Spark sorts the turns, detects faults and groups the turns into blocks of bounded size. Tasks align
a one-letter code per turn (see ``alignment``), and Spark applies the resulting edits.

A typical conversation fits in one block and is shuffled once. A longer one is range-partitioned,
and its blocks are aligned in parallel from every grammar state. Their costs are merged up a tree
with bounded fan-in, and the state at each block boundary is propagated back down, so group size
does not grow with conversation length.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import accumulate, batched, groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lag,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from musterbook.functions.sql import exprs
from musterbook.llm.alignment import (
    CLOSING_EDITS,
    STATES,
    START,
    Aligner,
    EditCosts,
    Transition,
    find_min_cost_chains,
)
from musterbook.llm.corpus import store
from musterbook.operators.joins import lookup_join
from musterbook.operators.ordered import with_ordered_columns

BLOCK_TURNS = 4096
FAULTS = ("blank", "duplicate", "truncated")

_SORT_COLUMNS = ("turn", "role", "text")
_LAG_COLUMNS = {"turn_before": "turn", "initial_before": "initial"}
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_ROLES = {"u": "user", "a": "assistant"}

_EDITS_SCHEMA = "array<struct<edit: string, source: int, role: string>>"
_TRANSITION_FIELDS = "entry: string, exit: string, cost: bigint, edits: bigint"
_TRANSITIONS_SCHEMA = f"array<struct<{_TRANSITION_FIELDS}, audit: string>>"
_CHAINS_SCHEMA = f"array<struct<{_TRANSITION_FIELDS}, links: array<struct<choice: int, steps_before: bigint>>>>"
_MAX_FAN_IN = 256


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Return one edit row per input turn (``conv_id, turn, role, text``) and per inserted turn.

    The rows whose ``edit`` is not ``D``, ordered by ``step``, form the repaired conversation:

    - ``edit``: ``K`` keeps a turn, ``R`` reassigns it to the user or assistant, ``D`` deletes it,
      and ``I`` inserts an empty user or assistant turn. A conversation's edits minimize the total
      ``cost``; ties go to the lexicographically smallest edit sequence.
    - ``role`` and ``text`` after the edit, and the original ``turn`` and ``given_role``.
    - ``fault``: the first that applies of ``blank``, ``duplicate`` (same role and text as an earlier
      turn) and ``truncated`` (does not end in ``.``, ``!`` or ``?``). The first two force a deletion.
    - ``gap``: the count of turn numbers missing before this turn; null on 64-bit overflow.
    - ``illegal``: whether the original role is invalid after the previous turn's role.

    Roles are matched on their first character. Turns are ordered by number, then by role and text,
    nulls first, so all but one of a set of identical rows are duplicates. A null text is blank, a
    null role is never valid, and rows with a null ID form one conversation. There is no limit on
    text or conversation length, other columns are ignored, and empty input returns no rows.
    """
    df = turns.selectExpr(
        "struct(conv_id) AS key",
        "bigint(turn) AS turn",
        "string(role) AS role",
        "string(text) AS text",
        "coalesce(nullif(left(role, 1), ''), ' ') AS initial",
    )
    long_counts = store(df.groupBy("key").count().where(col("count") > block_turns))
    long_keys, (max_turns,) = (
        long_counts.select("key"),
        long_counts.agg(F.max("count")).first(),
    )
    if max_turns is None:
        return _apply_edits(_align_single_block(df, costs, block_turns), costs)
    single_block = _align_single_block(
        lookup_join(df, long_keys, "key", how="anti"), costs, block_turns
    )
    multi_block = _align_multi_block(
        lookup_join(df, long_keys, "key", how="semi"), costs, block_turns, max_turns
    )
    return _apply_edits(single_block.unionByName(multi_block), costs)


def summarize_repairs(
    edits: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` by ``conv_id``.

    The columns are the totals ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal`` and
    ``cost``; the ``audit`` string of all edits; and ``repaired_sha256``, over the ``role:text`` lines.
    If ``conversations`` is given, each of its IDs gets a row, with zeros if it has no turns.

    Blocks of edits are aggregated in parallel. A digest must be computed sequentially, so the blocks
    of a long conversation then stream through one task, which holds one batch of them at a time.
    """
    collect_sorted_sql = "sort_array(collect_list(struct(step, {} AS value))).value"
    line_sql = "if(edit = 'D', NULL, concat(role, ':', text))"
    blocks = edits.groupBy("conv_id", expr(f"step div {BLOCK_TURNS} AS block")).agg(
        *exprs(
            "if(count(gap) = count(*), try_sum(gap), NULL) AS gaps",
            *(f"count_if(fault = '{fault}') AS {fault}" for fault in FAULTS),
            "count_if(illegal) AS illegal",
            "sum(cost) AS cost",
            f"max(step) < {BLOCK_TURNS - 1} AS is_whole",
            f"array_join({collect_sorted_sql.format('edit')}, '') AS audit",
            rf"binary(array_join({collect_sorted_sql.format(line_sql)}, '\n')) AS lines",
        )
    )
    totals_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    schema = DataType.fromDDL(
        f"conv_id {dict(edits.dtypes)['conv_id']}, {totals_ddl}, audit string, repaired_sha256 string"
    )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            _summarize_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(summaries, 10_000):
            yield pa.RecordBatch.from_pylist(list(chunk), to_arrow_schema(schema))

    blocks = store(blocks)
    short_summaries = blocks.where("is_whole").withColumn(
        "repaired_sha256", sha2("lines", 256)
    )
    partials = blocks.where("NOT is_whole").repartition("conv_id")
    long_summaries = partials.sortWithinPartitions("conv_id", "block").mapInArrow(
        summarize_partition, schema
    )
    report = short_summaries.select(*schema.names).union(long_summaries)
    if conversations is None:
        return report
    ids = conversations.selectExpr("conv_id AS wanted").distinct()
    joined = ids.join(report.hint("shuffle_hash"), expr("wanted <=> conv_id"), "left")
    return joined.select(
        *(
            when(isnull("audit"), default).otherwise(col(name)).alias(name)
            for name, default in _summarize_conversation(
                col("wanted"), iter(())
            ).items()
        )
    )


def _align_single_block(df: DataFrame, costs: EditCosts, block_turns: int) -> DataFrame:
    """Align conversations that fit in a single block."""
    window = Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS)
    ordered = df.withColumn("conv_id", col("key.conv_id")).withColumns(
        {"position": row_number().over(window).cast("bigint")}
        | {name: lag(source).over(window) for name, source in _LAG_COLUMNS.items()}
    )
    first_position = F.min("position").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    blocks = _build_turn_blocks(
        ordered.withColumn("first_position", first_position), block_turns
    )

    def compute_edits(aligner: Aligner, codes: str) -> list[tuple]:
        return _decode_edits(codes, START, aligner.repair(codes).audit)

    edits = _apply_aligner_udf(compute_edits, _EDITS_SCHEMA, costs, "codes").alias(
        "edits"
    )
    return blocks.select("conv_id", "turns", expr("0L AS first_step"), edits)


def _align_multi_block(
    df: DataFrame, costs: EditCosts, block_turns: int, max_turns: int
) -> DataFrame:
    """Align conversations that span multiple blocks. The longest has ``max_turns`` turns."""
    ordered = store(
        with_ordered_columns(
            df, "key", _SORT_COLUMNS, previous=_LAG_COLUMNS, position="position"
        )
    )
    keyed = ordered.selectExpr("*", "key.conv_id", "struct(key, role, text) AS saying")
    first_positions = keyed.groupBy("saying").agg(
        F.min("position").alias("first_position")
    )
    blocks = _build_turn_blocks(
        lookup_join(keyed, first_positions, "saying"), block_turns
    )

    def compute_transitions(aligner: Aligner, codes: str) -> list[tuple]:
        transitions = (
            (entry_state, exit_state, cost, len(audit), audit)
            for entry_state in STATES
            for exit_state, (cost, audit) in aligner.through(codes, entry_state).items()
        )
        return sorted(transitions, key=itemgetter(-1))

    transitions = _apply_aligner_udf(
        compute_transitions, _TRANSITIONS_SCHEMA, costs, "codes"
    )
    blocks = store(blocks.withColumns({"key": struct("conv_id"), "ways": transitions}))
    fan_in = min(max(block_turns, 2), _MAX_FAN_IN)
    blocks = _with_chosen_transitions(
        blocks, costs, -(-max_turns // block_turns), fan_in
    )
    transition = col("ways")[col("choice")]
    udf_args = ("codes", transition["entry"], concat(transition["audit"], "closing"))
    edits = _apply_aligner_udf(
        lambda _, *args: _decode_edits(*args), _EDITS_SCHEMA, costs, *udf_args
    ).alias("edits")
    return blocks.select("conv_id", "turns", "first_step", edits)


def _with_chosen_transitions(
    blocks: DataFrame, costs: EditCosts, max_blocks: int, fan_in: int
) -> DataFrame:
    """Add each block's ``choice`` (an index into ``ways``), ``first_step`` and ``closing`` edits.

    No conversation has more than ``max_blocks`` blocks. Every ``fan_in`` blocks are recursively
    merged into a parent block, whose chosen transition determines those of its children.
    """
    if max_blocks == 1:
        closing_sql = " ".join(
            f"WHEN '{state}' THEN '{edits}'" for state, edits in CLOSING_EDITS.items()
        )
        closing_sql = f"CASE way.exit {closing_sql} END"
        best_sql = f"""array_min(transform(ways, (way, choice) -> struct(
            way.entry != '{START}' AS is_barred,
            way.cost + {costs.insert}L * length({closing_sql}) AS cost,
            named_struct('choice', choice, 'first_step', 0L, 'closing', {closing_sql}) AS chosen)))"""
        return blocks.selectExpr("*", f"inline(array({best_sql}.chosen))")

    transition_costs = transform(
        "ways", lambda transition: transition.dropFields("audit", "links")
    ).alias("ways")
    grouped = (
        blocks.select("key", struct("block", transition_costs).alias("member"))
        .groupBy("key", expr(f"member.block div {fan_in} AS block"))
        .agg(sort_array(collect_list("member"))["ways"].alias("members"))
    )
    chains = _apply_aligner_udf(
        lambda _, children: _build_chains(children), _CHAINS_SCHEMA, costs, "members"
    )
    parent_blocks = store(grouped.select("key", "block", chains.alias("ways")))
    choices = (
        _with_chosen_transitions(parent_blocks, costs, -(-max_blocks // fan_in), fan_in)
        .selectExpr(
            "key", "block", "first_step", "closing", "ways[choice].links AS links"
        )
        .selectExpr("*", "size(links) AS members", "posexplode(links) AS (place, link)")
        .selectExpr(
            "key",
            f"block * {fan_in} + place AS block",
            "link.choice",
            "first_step + link.steps_before AS first_step",
            "if(place = members - 1, closing, '') AS closing",
        )
    )
    return blocks.join(choices.hint("shuffle_hash"), ["key", "block"])


def _build_chains(children: list[list[dict]]) -> list[tuple]:
    """Return the min-cost chains across child blocks, with each child's choice and step offset."""
    blocks = [[Transition(**fields) for fields in child] for child in children]
    chains = []
    for choices, combined in find_min_cost_chains(blocks):
        edit_counts = (
            block[choice].edits for block, choice in zip(blocks, choices, strict=True)
        )
        chains.append(
            (
                *combined,
                list(zip(choices, accumulate(edit_counts, initial=0), strict=False)),
            )
        )
    return chains


def _build_turn_blocks(ordered: DataFrame, block_turns: int) -> DataFrame:
    """Flag faults and group consecutive turns into ``(conv_id, block, turns, codes)`` rows."""
    last_char_sql = r"right(rtrim(' \t\n\u000B\u000C\r', text), 1)"
    fault_sql = """CASE WHEN coalesce(ending, '') = '' THEN 'blank'
                    WHEN position > first_position THEN 'duplicate'
                    WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
    role_code_sql = "if(initial IN ('s', 'u', 'a'), initial, 'o')"
    turn_sql = f"""struct(
        position, turn, role, text, fault,
        CASE WHEN fault IS NULL THEN {role_code_sql}
             WHEN fault = 'truncated' THEN upper({role_code_sql})
             ELSE 'x' END AS code,
        if(turn > turn_before, try_subtract(turn - 1, turn_before), 0) AS gap,
        (concat(initial_before, initial) NOT IN ('su', 'ua', 'au')) IS TRUE AS illegal)"""
    return (
        ordered.selectExpr(
            "*",
            f"{last_char_sql} AS ending",
            f"(position - 1) div {block_turns} AS block",
        )
        .selectExpr("*", f"{fault_sql} AS fault")
        .groupBy("conv_id", "block")
        .agg(expr(f"sort_array(collect_list({turn_sql})) AS turns"))
        .selectExpr("*", "array_join(turns.code, '') AS codes")
    )


def _apply_aligner_udf(
    func: Callable, return_ddl: str, costs: EditCosts, *columns: Column | str
) -> Column:
    """Apply ``func(aligner, *row)`` to ``columns`` in an Arrow UDF, with one aligner per task."""
    return_type = DataType.fromDDL(return_ddl)

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(costs)
        for batch in batches:
            rows = zip(*(field.to_pylist() for field in batch.flatten()), strict=True)
            yield pa.array(
                [func(aligner, *row) for row in rows], to_arrow_type(return_type)
            )

    return apply(struct(*columns))


def _decode_edits(codes: str, state: str, audit: str) -> list[tuple]:
    """Decode ``audit`` into ``(edit, source turn index, assigned role)``, with None where not applicable."""
    edits, source_idx = [], 0
    for edit in audit:
        if edit == "K":
            state = codes[source_idx].lower()
        elif edit != "D":
            state = "a" if state == "u" else "u"
        role = _ROLES[state] if edit in "IR" else None
        edits.append((edit, None if edit == "I" else source_idx, role))
        source_idx += edit != "I"
    return edits


def _apply_edits(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    steps_sql = """transform(edits, (e, at) ->
        struct(first_step + at AS step, e.edit, e.role, get(turns, e.source) AS given))"""
    cost_sql = f"""CASE edit WHEN 'D' THEN {costs.delete}L WHEN 'I' THEN {costs.insert}L
        ELSE if(edit = 'R', {costs.rerole}, 0) + if(given.fault = 'truncated', {costs.truncated}, 0)
        END"""
    return blocks.selectExpr("conv_id", f"inline({steps_sql})").selectExpr(
        "conv_id",
        "step",
        "edit",
        "coalesce(role, given.role) AS role",
        "if(edit = 'I', '', given.text) AS text",
        "given.turn",
        "given.role AS given_role",
        "given.fault",
        "if(edit = 'I', 0, given.gap) AS gap",
        "given.illegal IS TRUE AS illegal",
        f"{cost_sql} AS cost",
    )


def _summarize_conversation(conv_id: object, blocks: Iterator[dict]) -> dict:
    totals, audit, digest, separator = (
        dict.fromkeys(_COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for block in blocks:
        for name in _COUNT_COLUMNS:
            totals[name] += inf if block[name] is None else block[name]
        audit.append(block["audit"])
        if block["lines"]:
            digest.update(separator + block["lines"])
            separator = b"\n"
    totals = {name: total if total < 2**63 else None for name, total in totals.items()}
    audit_fields = {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
    return {"conv_id": conv_id, **totals, **audit_fields}
