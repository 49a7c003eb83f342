"""Find the minimum-cost edits that make a conversation's roles alternate.

Role initials must match ``(s?(ua)+)?``, so each length has only one target string. Turns are
aligned to each feasible target using Wagner and Fischer, "The String-to-String Correction
Problem" (1974). The best cost so far prunes targets whose length differs too much and restricts
the DP table for the rest to a diagonal band, following Ukkonen, "Algorithms for Approximate String
Matching" (1985). Ties go to the lexicographically smallest edit script (``audit``).

This takes cubic time, so long conversations are aligned in chunks. The grammar has only four
possible states at a chunk boundary, and trying each gives the same result as a full alignment.

Each turn is encoded as one letter: ``s``, ``u`` or ``a`` for its role's initial and ``o`` for any
other role, in upper case if the turn is truncated; or ``x`` if it must be deleted.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import inf
from typing import NamedTuple

# Grammar states: the role initial of the last emitted turn, or START if there is none.
START = ""
STATES = (START, "s", "u", "a")
# The insertions needed to complete a conversation from each state.
CLOSING_EDITS = {START: "", "s": "II", "u": "I", "a": ""}

_CACHE_SIZE = 1 << 15


@dataclass(frozen=True)
class EditCosts:
    """Edit costs. Keeping a turn is free; truncated turns add ``truncated`` unless deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must have a positive cost, and no cost may be negative"
            )


class Alignment(NamedTuple):
    """A cost and its edit script (``audit``): D(elete), I(nsert), K(eep) or R(erole) per edit."""

    cost: float
    audit: str


class Transition(NamedTuple):
    """The cost and edit count of aligning a block of turns from state ``entry`` to ``exit``."""

    entry: str
    exit: str
    cost: int
    edits: int


class TransitionChain(NamedTuple):
    """The transition index chosen for each block, and the combined transition (``whole``)."""

    choices: tuple[int, ...]
    whole: Transition


class Aligner:
    """Aligns encoded turns, caching recent chunks because most conversations are similar."""

    def __init__(self, costs: EditCosts = EditCosts(), chunk_size: int = 12):
        self._costs, self._stretch = costs, chunk_size
        self._by_exit = lru_cache(_CACHE_SIZE)(self._align_stretch)

    def repair(self, codes: str) -> Alignment:
        """Return the minimum-cost alignment of a complete conversation."""
        return min(
            Alignment(
                cost + self._costs.insert * len(CLOSING_EDITS[state]),
                audit + CLOSING_EDITS[state],
            )
            for state, (cost, audit) in self.through(codes, START).items()
        )

    def through(self, codes: str, entry_state: str) -> dict[str, Alignment]:
        """Return the best alignment of ``codes`` for each reachable exit state.

        Insertions are attributed to the following turn, so no edit script for these turns is a
        prefix of another. The smallest script therefore remains smallest whatever is appended.
        """
        usable, best = codes.replace("x", ""), {entry_state: Alignment(0, "")}
        for start in range(0, len(usable), self._stretch):
            turns, previous, best = usable[start : start + self._stretch], best, {}
            for state, (cost, audit) in previous.items():
                for exit_state, step in self._by_exit(turns, state).items():
                    candidate = Alignment(cost + step.cost, audit + step.audit)
                    best[exit_state] = min(candidate, best.get(exit_state, candidate))
        forced_delete_cost = self._costs.delete * (len(codes) - len(usable))
        return {
            state: Alignment(
                cost + forced_delete_cost, _with_forced_deletions(audit, codes)
            )
            for state, (cost, audit) in best.items()
        }

    def _align_stretch(self, turns: str, entry_state: str) -> dict[str, Alignment]:
        costs, best = self._costs, {}

        def lower_bound(target: str) -> int:
            excess = len(turns) - len(target)
            return max(excess * costs.delete, -excess * costs.insert)

        # Two consecutive insertions only change the state at the start of a conversation.
        for target in sorted(
            _valid_role_sequences(entry_state, 2 * len(turns) + 2), key=lower_bound
        ):
            state = target[-1:] or entry_state
            incumbent = best.get(state) or banded_alignment(turns, target, 0, costs)
            if lower_bound(target) <= incumbent.cost < inf:
                # Each additional diagonal costs one more deletion and one more insertion.
                margin = (incumbent.cost - lower_bound(target)) // (
                    costs.delete + costs.insert
                )
                best[state] = min(
                    incumbent, banded_alignment(turns, target, margin, costs)
                )
        return best


def banded_alignment(
    turns: str, target: str, margin: int, costs: EditCosts
) -> Alignment:
    """Return the best alignment in the corner-to-corner band, padded by ``margin`` diagonals.

    Each DP cell stores the remaining cost, so the traceback runs from the start and breaks ties
    by the alphabetically first edit. The cost is infinite if no alignment exists.
    """
    num_rows, num_cols = len(turns), len(target)
    min_diag = min(num_cols - num_rows, 0) - margin
    max_diag = max(num_cols - num_rows, 0) + margin
    table = [{} for _ in turns] + [{num_cols: (0, "")}]
    unreachable = (inf, "")
    for row in reversed(range(num_rows)):
        current_row = table[row]
        next_row = table[row + 1]
        role = turns[row].lower()
        truncation_cost = costs.truncated * turns[row].isupper()
        for col in range(min(row + max_diag, num_cols), max(row + min_diag, 0) - 1, -1):
            best = (next_row.get(col, unreachable)[0] + costs.delete, "D")
            if col < num_cols:
                keep_cost = next_row.get(col + 1, unreachable)[0] + truncation_cost
                if role == target[col]:
                    best = min(best, (keep_cost, "K"))
                if target[col] != "s":
                    insert_cost = (
                        current_row.get(col + 1, unreachable)[0] + costs.insert
                    )
                    best = min(
                        best, (insert_cost, "I"), (keep_cost + costs.rerole, "R")
                    )
            current_row[col] = best
    cost = table[0].get(0, unreachable)[0]
    audit = []
    row = 0
    col = 0
    while row < num_rows and cost < inf:
        audit.append(table[row][col][1])
        row = row + (audit[-1] != "I")
        col = col + (audit[-1] != "D")
    return Alignment(cost, "".join(audit))


def find_min_cost_chains(
    blocks: Sequence[Sequence[Transition]],
) -> list[TransitionChain]:
    """Find the cheapest chain through consecutive blocks for each reachable entry/exit pair.

    Each block's transitions must be sorted by edit script. The chains are returned in the same
    order, so they can be treated as one larger block.
    """
    best = {(state, state): (0, (), 0) for state in STATES}
    for transitions in blocks:
        previous, best = best, {}
        for (entry, state), (cost, choices, edits) in previous.items():
            for choice, step in enumerate(transitions):
                if step.entry == state:
                    candidate = (
                        cost + step.cost,
                        (*choices, choice),
                        edits + step.edits,
                    )
                    best[entry, step.exit] = min(
                        candidate, best.get((entry, step.exit), candidate)
                    )
    return sorted(
        TransitionChain(choices, Transition(*states, cost, edits))
        for states, (cost, choices, edits) in best.items()
    )


def _valid_role_sequences(entry_state: str, max_length: int) -> Iterator[str]:
    """Yield every role sequence the grammar allows after ``entry_state``, up to ``max_length``."""
    alternating = ("au" if entry_state == "u" else "ua") * max_length
    for length in range(max_length + 1):
        yield alternating[:length]
        if entry_state == START and length:
            yield "s" + alternating[: length - 1]


def _with_forced_deletions(audit: str, codes: str) -> str:
    """Add a deletion per ``x``, before any insertions in the same gap since D sorts before I."""
    if "x" not in codes:
        return audit
    edits = iter(re.findall("I*[DKR]", audit))
    return "".join("D" if code == "x" else next(edits) for code in codes)
