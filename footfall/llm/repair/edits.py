"""Minimum-cost edits that make a conversation well formed, using checkpointed dynamic programming.

A conversation is well formed if its role initials match ``(s?(ua)+)?``, which a four-state
automaton accepts. The backward pass computes a cost-to-go vector for each position: the minimum
cost of reaching the end from each state. The forward pass traces an optimal path, breaking ties
alphabetically by edit code. For n turns, only about sqrt(n) vectors are checkpointed. The rest are
recomputed one block at a time during the forward pass.

Each turn is encoded as one symbol: its role's initial or ``OTHER``, in upper case if the turn is
truncated; or ``DOOMED`` if it must be deleted.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

OTHER, DOOMED = "o", "x"
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATION_COST = 1

_STATES = _OPENING, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
# Indexed by state: the next state for each role initial, and the expected next role.
_TRANSITIONS = (
    {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    {"u": _AFTER_USER},
    {"a": _AFTER_ASSISTANT},
    {"u": _AFTER_USER},
)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = tuple(
    transitions[role[0]] for transitions, role in zip(_TRANSITIONS, _EXPECTED_ROLE)
)
_UNREACHABLE = 1 << 60

Costs = Sequence[int]


class Edit(NamedTuple):
    """A Delete, Insert, Keep or Rerole edit, with its turn index ``place`` and any ``new_role``."""

    edit: str
    place: int | None
    new_role: str | None


def cheapest_edits(symbols: str) -> list[Edit]:
    """Return the minimum-cost edits for a whole conversation, storing O(sqrt(n)) cost vectors."""
    block_size = math.isqrt(len(symbols)) + 1
    block_starts = range(0, len(symbols), block_size)
    checkpoints = [final_costs()]
    for start in reversed(block_starts[1:]):
        checkpoints.append(
            costs_before(symbols[start : start + block_size], checkpoints[-1])
        )
    edits, state = [], _OPENING
    for start in block_starts:
        new_edits, state = trace_edits(
            symbols[start : start + block_size], checkpoints.pop(), state, start
        )
        edits += new_edits
    return edits + _closing_insertions(state)


def final_costs() -> Costs:
    """Return the cost-to-go after the last turn, where only insertions are possible."""
    return _with_insertions([0, _UNREACHABLE, _UNREACHABLE, 0])


def costs_before(symbols: str, after: Costs) -> Costs:
    """Return the cost-to-go at the start of a block, given the cost-to-go at its end."""
    return reduce(_step_back, reversed(symbols), after)


def trace_edits(
    symbols: str, after: Costs, state: int, offset: int = 0
) -> tuple[list[Edit], int]:
    """Return the optimal edits and the exit state for a block entered in ``state``."""
    costs = list(accumulate(reversed(symbols), _step_back, initial=after))
    edits = []
    for position, symbol in enumerate(symbols, start=offset):
        current_costs, op = costs.pop(), "I"
        while op == "I":
            insertion = (
                "I",
                _NEXT_STATE[state],
                COSTS["I"] + current_costs[_NEXT_STATE[state]],
            )
            options = [*_consuming_edits(state, symbol, costs[-1]), insertion]
            op, next_state, _ = min(
                option for option in options if option[2] == current_costs[state]
            )
            new_role = _EXPECTED_ROLE[state] if op in "IR" else None
            edits.append(Edit(op, None if op == "I" else position, new_role))
            state = next_state
    return edits, state


def crossing_costs(symbols: str) -> list[Costs]:
    """Return a block's matrix of minimum transition costs, indexed by end and then start state."""
    terminal_costs = (
        [0 if state == end else _UNREACHABLE for state in _STATES] for end in _STATES
    )
    return [costs_before(symbols, costs) for costs in terminal_costs]


def checkpoint_costs(crossings: Sequence[Sequence[Costs]]) -> list[Costs]:
    """Return the cost-to-go at the end of each block, given the blocks' ``crossing_costs``."""

    def propagate_back(after: Costs, cost_matrix: Sequence[Costs]) -> Costs:
        return [
            min(cost_matrix[end][state] + after[end] for end in _STATES)
            for state in _STATES
        ]

    return list(
        accumulate(reversed(crossings[1:]), propagate_back, initial=final_costs())
    )[::-1]


def exit_states(symbols: str, after: Costs) -> list[int]:
    """Return a block's exit state for each possible entry state."""
    return [trace_edits(symbols, after, state)[1] for state in _STATES]


def entry_states(exits: Sequence[Sequence[int]]) -> list[int]:
    """Return each block's entry state on the optimal path, given the blocks' ``exit_states``."""
    return list(
        accumulate(
            exits[:-1], lambda state, block_exits: block_exits[state], initial=_OPENING
        )
    )


def block_edits(symbols: str, after: Costs, entry: int, is_last: bool) -> list[Edit]:
    """Return one block's part of ``cheapest_edits``, with positions relative to the block."""
    edits, state = trace_edits(symbols, after, entry)
    return edits + _closing_insertions(state) if is_last else edits


def _consuming_edits(
    state: int, symbol: str, after: Costs
) -> Iterator[tuple[str, int, int]]:
    """Yield (edit code, next state, cost-to-go) for each edit that consumes a turn."""
    yield "D", state, COSTS["D"] + after[state]
    if symbol == DOOMED:
        return
    for op, next_state in (
        ("K", _TRANSITIONS[state].get(symbol.lower())),
        ("R", _NEXT_STATE[state]),
    ):
        if next_state is not None:
            cost = COSTS[op] + TRUNCATION_COST * symbol.isupper()
            yield op, next_state, cost + after[next_state]


def _step_back(after: Costs, symbol: str) -> Costs:
    return _with_insertions(
        [
            min(option[2] for option in _consuming_edits(s, symbol, after))
            for s in _STATES
        ]
    )


def _with_insertions(costs: Costs) -> Costs:
    """Relax ``costs`` with up to two insertions. A third reaches the same state as the first."""
    return [
        min(
            cost,
            COSTS["I"] + costs[next_state],
            2 * COSTS["I"] + costs[_NEXT_STATE[next_state]],
        )
        for cost, next_state in zip(costs, _NEXT_STATE)
    ]


def _closing_insertions(state: int) -> list[Edit]:
    if not final_costs()[state]:
        return []
    return [
        Edit("I", None, _EXPECTED_ROLE[state]),
        *_closing_insertions(_NEXT_STATE[state]),
    ]
