"""Minimum-cost edits of a sequence of dialogue turns, using Knuth's agenda-based lightest derivation algorithm.

See Knuth, "A Generalization of Dijkstra's Algorithm" (1977). A chart *item* states that a span of positions can be
edited to take the dialogue from one state to another. Single transitions are the axioms, and two adjacent items
combine into one that covers both spans. A weight is a ``(cost, audit)`` pair, compared lexicographically, where the
audit is the edit script. Combining items adds their costs and concatenates their scripts. This is a superior function
in Knuth's sense: the result is never less than either argument, and two scripts for the same item and cost are never
prefixes of each other, so appending preserves their order. The minimum-weight item on the agenda is therefore final.

Each position in ``places`` is either one turn or a whole segment of turns summarised by :func:`crossings`.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

# States of the automaton that accepts dialogues of the form (system? (user assistant)+)?
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, FINISHED = range(5)

# Maps each state to the expected role and the next state.
EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}

DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for retaining a truncated turn. ``insert`` must be positive."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Transition(NamedTuple):
    """A state transition at one position. Every transition except an insertion advances to the next position."""

    entry: int
    exit: int
    cost: int
    letter: str


class ChartItem(NamedTuple):
    """A weighted derivation from state ``entry`` to state ``exit`` over the positions ``[start, end)``."""

    cost: int
    audit: str
    start: int
    end: int
    entry: int
    exit: int


def turn_transitions(
    role_initial: str, defect: str | None, costs: EditCosts
) -> list[Transition]:
    """Return all transitions for a turn whose role starts with ``role_initial``, including insertions before it."""
    transitions = _insertion_transitions(costs) + [
        Transition(state, state, costs.delete, DELETE) for state in EXPECTED_TRANSITIONS
    ]
    if defect in (BLANK, DUPLICATE):
        return transitions
    penalty = costs.truncated if defect == TRUNCATED else 0
    for state, (role, next_state) in EXPECTED_TRANSITIONS.items():
        role_matches = role_initial == role[0]
        transitions.append(
            Transition(state, next_state, penalty, KEEP)
            if role_matches
            else Transition(state, next_state, penalty + costs.rerole, REROLE)
        )
    return (
        [*transitions, Transition(START, AFTER_SYSTEM, penalty, KEEP)]
        if role_initial == "s"
        else transitions
    )


def final_transitions(costs: EditCosts) -> list[Transition]:
    """Return all transitions for the position after the last turn."""
    return _insertion_transitions(costs) + [
        Transition(state, FINISHED, 0, "") for state in (START, AFTER_ASSISTANT)
    ]


def iter_min_cost_items(
    places: Sequence[Sequence[Transition]], entry_states: Collection[int]
) -> Iterator[ChartItem]:
    """Yield items spanning all positions from any of ``entry_states`` as they are finalised, lowest weight first."""
    agenda = [
        ChartItem(
            transition.cost,
            transition.letter,
            position,
            position + (transition.letter != INSERT),
            transition.entry,
            transition.exit,
        )
        for position, transitions in enumerate(places)
        for transition in transitions
    ]
    # Spans are only extended left to right, starting from an empty span before the first position.
    agenda += [ChartItem(0, "", -1, 0, state, state) for state in entry_states]
    heapq.heapify(agenda)
    finalised = set()
    items_by_end = defaultdict(list)
    items_by_start = defaultdict(list)
    while agenda:
        item = heapq.heappop(agenda)
        if item[2:] in finalised:
            continue
        finalised.add(item[2:])
        if item.start < 0:
            items_by_end[item.end, item.exit].append(item)
            antecedents = [
                (item, right) for right in items_by_start[item.end, item.exit]
            ]
            if item.end == len(places):
                yield item
        else:
            items_by_start[item.start, item.entry].append(item)
            antecedents = [
                (left, item) for left in items_by_end[item.start, item.entry]
            ]
        for left, right in antecedents:
            weight = left.cost + right.cost, left.audit + right.audit
            heapq.heappush(
                agenda,
                ChartItem(*weight, left.start, right.end, left.entry, right.exit),
            )


def find_min_cost_path(
    places: Sequence[Sequence[Transition]], entry_state: int, goal_state: int
) -> list[tuple[int, Transition]]:
    """Return the position and transition of each step in the minimum-cost full edit script ending in ``goal_state``."""
    edit_script = next(
        item.audit
        for item in iter_min_cost_items(places, [entry_state])
        if item.exit == goal_state
    )
    position, state, path = 0, entry_state, []
    for op_code in edit_script:
        transition = next(
            candidate
            for candidate in places[position]
            if (candidate.entry, candidate.letter) == (state, op_code)
        )
        path.append((position, transition))
        position, state = position + (op_code != INSERT), transition.exit
    return path


def crossings(places: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Collapse a segment into a single position, with one minimum-cost transition per reachable pair of states.

    Each edit script is replaced by one letter that preserves its sort order among scripts from the same state. Every
    script ends by consuming the last position, so none is a prefix of another and the letters break ties exactly as
    the full scripts would.
    """
    items = sorted(
        iter_min_cost_items(places, EXPECTED_TRANSITIONS), key=lambda item: item.audit
    )
    return [
        Transition(item.entry, item.exit, item.cost, chr(ord("a") + rank))
        for rank, item in enumerate(items)
    ]


def _insertion_transitions(costs: EditCosts) -> list[Transition]:
    return [
        Transition(state, next_state, costs.insert, INSERT)
        for state, (_, next_state) in EXPECTED_TRANSITIONS.items()
    ]
