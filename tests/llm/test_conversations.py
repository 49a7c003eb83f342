"""Tests for conversation repair. All conversations are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import batched, pairwise, product

import pytest

from musterbook.llm.alignment import (
    STATES,
    Aligner,
    EditCosts,
    Transition,
    banded_alignment,
    find_min_cost_chains,
)
from musterbook.llm.conversations import repair_conversations, summarize_repairs
from tests.llm.support import sorted_tuples, with_conflicting_columns
from tests.support.rows import collect_tuples

WHITESPACE = " \t\n\x0b\x0c\r"


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.repartition(3)


def search(rows, costs=EditCosts()):
    """Find the cheapest valid repair of ``(role, text, fault)`` rows, breaking ties by audit."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, initials, lines = heapq.heappop(queue)
        if (position, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((position, initials))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        edits = [("I", costs.insert, role, "") for role in ("user", "assistant")]
        if position < len(rows):
            role, text, fault = rows[position]
            heapq.heappush(
                queue, (cost + costs.delete, audit + "D", position + 1, initials, lines)
            )
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits += [("K", penalty, role or " ", text)]
                edits += [
                    ("R", penalty + costs.rerole, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, role, text in edits:
            output = (initials + role[0], (*lines, f"{role}:{text}"))
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, position + (edit != "I"), *output),
            )


def decode_turns(codes):
    faults = dict.fromkeys("SUAO", "truncated") | {"x": "blank"}
    return [(code.lower(), "", faults.get(code)) for code in codes]


def reference_report(conv_id, rows):
    """Compute the expected report for one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    annotated_turns = []
    for index, (_, role, text) in enumerate(rows):
        last_char = (text or "").rstrip(WHITESPACE)[-1:]
        faults = {
            "blank": not last_char,
            "duplicate": (role, text) in [row[1:] for row in rows[:index]],
            "truncated": last_char not in ".!?",
        }
        annotated_turns.append((role, text, next(filter(faults.get, faults), None)))
    turn_ids = {row[0] for row in rows} - {None}
    gaps = max(turn_ids) - min(turn_ids) + 1 - len(turn_ids) if turn_ids else 0
    turn_faults = [fault for *_, fault in annotated_turns]
    initials = [(row[1] or " ")[0] for row in rows]
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
    )
    cost, audit, lines = search(annotated_turns)
    counts = (
        *map(turn_faults.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return conv_id, gaps if gaps < 2**63 else None, *counts, audit, digest


def test_repair_is_optimal_for_all_short_conversations():
    aligner = Aligner()
    for length in range(5):
        for codes in map("".join, product("suaoSUAx", repeat=length)):
            assert aligner.repair(codes) == search(decode_turns(codes))[:2]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(7, 9, 1, 2)]
)
@pytest.mark.parametrize("stretch", [1, 5, 100])
def test_banding_and_chunking_do_not_affect_results(costs, stretch):
    rng = random.Random(stretch)
    aligner = Aligner(costs, stretch)
    for _ in range(60):
        codes = "".join(rng.choices([*"suaoSUAx", *["ua"] * 5], k=rng.randrange(25)))
        assert aligner.repair(codes) == search(decode_turns(codes), costs)[:2]


def test_banded_alignment_excludes_paths_outside_band():
    shifted, target = "au" * 5, "ua" * 5
    assert banded_alignment(shifted, target, 0, EditCosts()) == (10, "R" * 10)
    assert banded_alignment(shifted, target, 1, EditCosts()) == (7, "I" + "K" * 9 + "D")


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(1, 1, 1, 0)])
def test_chained_blocks_match_single_block_transitions_in_order(costs):
    rng, aligner = random.Random(3), Aligner(costs)

    def get_transitions(codes):
        candidates = (
            (audit, Transition(entry_state, exit_state, cost, len(audit)))
            for entry_state in STATES
            for exit_state, (cost, audit) in aligner.through(
                "".join(codes), entry_state
            ).items()
        )
        return [transition for _, transition in sorted(candidates)]

    def sort_by_entry(transitions):
        return sorted(transitions, key=lambda transition: transition.entry)

    for _ in range(80):
        codes = rng.choices("suaoSUAxx", k=rng.randrange(1, 20))
        chains = find_min_cost_chains(
            [get_transitions(block) for block in batched(codes, rng.randint(1, 4))]
        )
        assert sort_by_entry(chain.whole for chain in chains) == sort_by_entry(
            get_transitions(codes)
        )


def test_edits_include_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 3, "assistant", "Hello! "),
        (1, 4, "assistant", " "),
    ]
    rows += [(1, 5, "tool", "Why?"), (1, 6, "agent", "Because")]
    edits = repair_conversations(turns(spark, rows), EditCosts(1, 9, 1, 2)).orderBy(
        "step"
    )
    assert collect_tuples(edits.drop("conv_id")) == [
        (0, "K", "system", "Be kind.", 0, "system", None, 0, False, 0),
        (1, "I", "user", "", None, None, None, 0, False, 1),
        (2, "K", "assistant", "Hello! ", 3, "assistant", None, 2, True, 0),
        (3, "D", "assistant", " ", 4, "assistant", "blank", 0, True, 9),
        (4, "R", "user", "Why?", 5, "tool", None, 0, True, 1),
        (5, "K", "agent", "Because", 6, "agent", "truncated", 0, True, 2),
    ]


@pytest.mark.parametrize("block_turns", [3, 4096])
def test_report_matches_reference_on_edge_cases(spark, configure, block_turns):
    configure({"spark.musterbook.heavyKeyRows": "20"})
    rng = random.Random(2)
    roles = ["user", "assistant"] * 4 + ["system", "User", "admin", "𠮷", "", None]
    texts = [
        "",
        None,
        WHITESPACE,
        "Same.",
        "cut {}",
        "𠮷 {}?" + WHITESPACE,
        "{}.\xa0",
        *["Fine {}!"] * 9,
    ]
    turn_ids = [None, *range(-2, 12)]
    conversations = {
        conv_id: [
            (
                rng.choice(turn_ids),
                rng.choice(roles),
                text and text.format(rng.random()),
            )
            for text in rng.choices(
                texts, k=70 if conv_id in (None, 0) else rng.randrange(9)
            )
        ]
        for conv_id in [None, *range(80)]
    }
    conversations[80] = [
        (-(2**63), "user", "long " * 200_000 + "."),
        (2**63 - 1, "a", "Far."),
    ] * 2
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    edits = repair_conversations(
        with_conflicting_columns(turns(spark, rows)), block_turns=block_turns
    )
    report = summarize_repairs(
        edits, turns(spark, [(n, None, None, None) for n in conversations])
    )
    expected = [
        reference_report(*conversation) for conversation in conversations.items()
    ]
    assert sorted_tuples(report.collect()) == sorted_tuples(expected)


def test_multi_block_repair_matches_single_block_repair(spark):
    df = spark.range(12_000).selectExpr(
        "'chat' AS conv_id",
        "id AS turn",
        "if(id % 2 = 0 OR xxhash64(id) % 9 = 0, 'user', 'assistant') AS role",
        "concat(id, if(xxhash64(id) % 7 = 0, '', '.')) AS text",
    )
    multi_level, multi_block, single_block = (
        summarize_repairs(
            repair_conversations(df, EditCosts(2, 3, 2), block_turns)
        ).collect()
        for block_turns in (20, 1000, 12_000)
    )
    assert multi_level == multi_block == single_block and set(
        single_block[0].audit
    ) == set("DIKR")


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="positive cost"):
        EditCosts(insert=0)
