"""Find the minimum-cost edits that make a sequence of turns alternate, using bidirectional Dijkstra.

A lattice node is the number of rows consumed and the role state of the output so far. Each row is
encoded as a two-character *shape*: its role initial followed by its defect flag.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FINAL_STATES = (OPENING, AFTER_ASSISTANT)
STARTED_STATES = (AFTER_USER, AFTER_ASSISTANT)
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
DELETE, INSERT, KEEP, REROLE = "DIKR"

# Valid transitions by (state, role initial): an optional system turn, then user/assistant pairs.
_TRANSITIONS = {
    (OPENING, "s"): AFTER_SYSTEM,
    (OPENING, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

Node = tuple[int, int]
Edges = list[tuple[str, int, Node]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free; ``truncated`` is added per truncated row not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and no cost may be negative"
            )


class RepairStep(NamedTuple):
    """An output turn, with its source ``row`` (None if inserted) and new ``role`` (None if kept)."""

    edit: str
    row: int | None
    role: str | None


class Repair(NamedTuple):
    cost: int
    audit: str
    steps: list[RepairStep]


def find_min_cost_repair(
    shapes: str, costs: EditCosts, start: int = OPENING, end: int | None = None
) -> Repair | None:
    """Return the minimum-cost repair from state ``start`` to ``end``, or None if there is none.

    Ties are broken by the smallest audit string. If ``end`` is None, these rows end the conversation.
    Otherwise more rows follow, and insertions after the last row belong to the next part.
    """
    lattice = _EditLattice(shapes, costs, is_last=end is None)
    goals = [
        (lattice.n_rows, state) for state in (FINAL_STATES if end is None else [end])
    ]
    forward = _DijkstraSearch([(0, start)], lattice.leaving)
    reverse = _DijkstraSearch(goals, lattice.entering)
    best_cost = math.inf
    # Continue while the frontier sum equals the best cost, so that all tied meeting nodes are found.
    while (
        frontier_sum := forward.front + reverse.front
    ) <= best_cost and frontier_sum < math.inf:
        node = (forward if forward.front <= reverse.front else reverse).settle()
        best_cost = min(best_cost, forward.cost_of(node) + reverse.cost_of(node))
    if best_cost == math.inf:
        return None

    cost_to_goal = reverse.costs | _compute_remaining_costs(
        lattice, forward, reverse, best_cost
    )
    node, remaining_cost, audit, steps = (0, start), best_cost, [], []
    while node not in goals:
        row, state = node
        edit, cost, node = min(
            edge
            for edge in lattice.leaving(node)
            if cost_to_goal.get(edge[2]) == remaining_cost - edge[1]
        )
        remaining_cost -= cost
        audit.append(edit)
        if edit != DELETE:
            role = None if edit == KEEP else _get_expected_role(state)
            steps.append(RepairStep(edit, None if edit == INSERT else row, role))
    return Repair(best_cost, "".join(audit), steps)


def always_reaches_user_turn(shapes: str, costs: EditCosts) -> bool:
    """Return whether every minimum-cost repair has a user turn within these first rows, for any suffix.

    Any suffix that can follow a system turn can follow an assistant turn at the same cost. The same
    holds for a suffix that follows the opening state, apart from the deletion of one system turn.
    """
    empty_repair, system_repair, paired_repair = (
        find_min_cost_repair(shapes, costs, end=end)
        for end in (OPENING, AFTER_SYSTEM, AFTER_ASSISTANT)
    )
    return empty_repair.cost > paired_repair.cost + costs.delete and (
        not system_repair or system_repair.cost > paired_repair.cost
    )


def get_boundary_state_pairs(
    is_first: bool, is_last: bool, is_under_way: bool
) -> list[tuple[int, int | None]]:
    """Return the possible (``start``, ``end``) states of one conversation part in a minimum-cost repair.

    ``is_under_way`` is the result of :func:`always_reaches_user_turn` for the first part.
    """
    boundary_states = STARTED_STATES if is_under_way else STATES
    return [
        (start, end)
        for start in ([OPENING] if is_first else boundary_states)
        for end in ([None] if is_last else boundary_states)
        if end is None or end in STARTED_STATES or end >= start
    ]


def _compute_remaining_costs(
    lattice: _EditLattice,
    forward: _DijkstraSearch,
    reverse: _DijkstraSearch,
    best_cost: int,
) -> dict[Node, int]:
    """Return the cost to the goal for each node on a shortest path to a meeting node of ``best_cost``."""
    cost_to_goal = {}
    stack = [
        node
        for node, cost in forward.costs.items()
        if cost + reverse.cost_of(node) == best_cost
    ]
    while stack:
        if (node := stack.pop()) not in cost_to_goal:
            cost_to_goal[node] = best_cost - forward.costs[node]
            stack += [
                predecessor
                for _, cost, predecessor in lattice.entering(node)
                if forward.cost_of(predecessor) + cost == forward.costs[node]
            ]
    return cost_to_goal


class _DijkstraSearch:
    """One direction of Dijkstra's algorithm. ``front`` is the cost of the next node to settle."""

    def __init__(self, sources: Iterable[Node], get_edges: Callable[[Node], Edges]):
        self.costs = dict.fromkeys(sources, 0)
        self.front = 0
        self._edges = get_edges
        self._heap = sorted((0, node) for node in self.costs)

    def cost_of(self, node: Node) -> float:
        return self.costs.get(node, math.inf)

    def settle(self) -> Node:
        path_cost, node = heapq.heappop(self._heap)
        for _, cost, neighbour in self._edges(node):
            if path_cost + cost < self.cost_of(neighbour):
                self.costs[neighbour] = path_cost + cost
                heapq.heappush(self._heap, (path_cost + cost, neighbour))
        while self._heap and self._heap[0][0] > self.costs[self._heap[0][1]]:
            heapq.heappop(self._heap)
        self.front = self._heap[0][0] if self._heap else math.inf
        return node


class _EditLattice:
    """Edit graph that returns a node's outgoing and incoming edges as (edit, cost, adjacent node)."""

    def __init__(self, shapes: str, costs: EditCosts, is_last: bool):
        rows = [shapes[i : i + 2] for i in range(0, len(shapes), 2)]
        self.n_rows = len(rows)
        is_open = [True] * len(rows) + [is_last]
        self._gaps = [
            _build_gap_edges(*args, costs)
            for args in zip(["", *rows], [*rows, ""], is_open)
        ]

    def leaving(self, node: Node) -> Edges:
        row, state = node
        return [
            (edit, cost, (row + delta, dst))
            for edit, cost, delta, dst in self._gaps[row].leaving[state]
        ]

    def entering(self, node: Node) -> Edges:
        row, state = node
        return [
            (edit, cost, (row - delta, src))
            for edit, cost, delta, src in self._gaps[row].entering[state]
        ]


class _GapEdges(NamedTuple):
    """Edges at the gap between two rows, indexed by state, as (edit, cost, rows consumed, adjacent state)."""

    leaving: list[list[tuple[str, int, int, int]]]
    entering: list[list[tuple[str, int, int, int]]]


@cache
def _build_gap_edges(
    before: str, after: str, is_open: bool, costs: EditCosts
) -> _GapEdges:
    """Build the edges between two shapes (empty at either end). ``is_open`` allows insertions."""
    gap = _GapEdges([[] for _ in STATES], [[] for _ in STATES])
    for src in STATES if is_open else ():
        gap.leaving[src].append(
            (INSERT, costs.insert, 0, _get_state_after_expected_role(src))
        )
        gap.entering[_get_state_after_expected_role(src)].append(
            (INSERT, costs.insert, 0, src)
        )
    for src, edit, cost, dst in _moves(*after, costs) if after else ():
        gap.leaving[src].append((edit, cost, 1, dst))
    for src, edit, cost, dst in _moves(*before, costs) if before else ():
        gap.entering[dst].append((edit, cost, 1, src))
    return gap


def _moves(
    role_initial: str, defect: str, costs: EditCosts
) -> list[tuple[int, str, int, int]]:
    """Return the valid edits for a row as (source state, edit, cost, destination state)."""
    moves = [(state, DELETE, costs.delete, state) for state in STATES]
    if defect not in (BLANK, DUPLICATE):
        penalty = costs.truncated * (defect == TRUNCATED)
        moves += [
            (state, KEEP, penalty, dst)
            for (state, expected), dst in _TRANSITIONS.items()
            if expected == role_initial
        ]
        moves += [
            (
                state,
                REROLE,
                costs.rerole + penalty,
                _get_state_after_expected_role(state),
            )
            for state in STATES
        ]
    return moves


def _get_expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _get_state_after_expected_role(state: int) -> int:
    return _TRANSITIONS[state, _get_expected_role(state)[0]]
