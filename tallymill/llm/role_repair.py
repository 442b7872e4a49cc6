"""Minimum-cost repair of chat role sequences, using dynamic programming over a finite state machine.

The state is the role of the most recent turn, or ``START``.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, TypeVar

START = "start"

Move = TypeVar("Move")
# Maps each state to its outgoing transitions, as (cost, next state, move).
Choices = Mapping[str, Sequence[tuple[int, str, Move]]]


class RepairStep(NamedTuple):
    """Repair for one turn: its role, whether it merges into the previous turn, and empty turns inserted before it."""

    role: str
    merged: bool
    inserted: tuple[str, ...]


def _default_transitions() -> dict[str, tuple[str, ...]]:
    return {
        START: ("user", "system"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    }


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions, valid final roles and repair costs.

    By default, an optional system turn is followed by user/assistant pairs. Relabelling a turn whose role is
    missing or unknown uses the lower ``name_cost`` instead of ``relabel_cost``.
    """

    follows: Mapping[str, tuple[str, ...]] = field(default_factory=_default_transitions)
    final: tuple[str, ...] = ("assistant",)
    merge_cost: int = 2
    insert_cost: int = 3
    relabel_cost: int = 4
    name_cost: int = 1

    @property
    def roles(self) -> list[str]:
        return [state for state in self.follows if state != START]

    def paths(self, state: str) -> dict[str, tuple[str, ...]]:
        """Return the shortest non-empty path from ``state`` to each reachable role, using breadth-first search."""
        shortest_paths = {}
        queue = [(role,) for role in self.follows[state]]
        for path in queue:
            if path[-1] not in shortest_paths:
                shortest_paths[path[-1]] = path
                queue += [(*path, role) for role in self.follows[path[-1]]]
        return shortest_paths

    def choices(self, input_role: str | None) -> Choices[RepairStep]:
        """Return the candidate repairs from each state for a turn with ``input_role`` (None if unknown)."""
        transitions = {}
        for state in self.follows:
            steps = [RepairStep(state, True, ())] if state != START else []
            steps += [
                RepairStep(role, False, path[:-1])
                for role, path in self.paths(state).items()
            ]
            transitions[state] = [
                (self.cost(input_role, step), step.role, step) for step in steps
            ]
        return transitions

    def endings(self) -> Choices[tuple[str, ...]]:
        """Return the empty turns that can complete a conversation from each state, as transitions to ``START``."""
        transitions = {}
        for state in self.follows:
            paths = [
                path
                for role, path in (self.paths(state) | {state: ()}).items()
                if role in self.final
            ]
            transitions[state] = [
                (self.insert_cost * len(path), START, path) for path in paths
            ]
        return transitions

    def cost(self, input_role: str | None, step: RepairStep) -> int:
        label_cost = (
            0
            if input_role == step.role
            else self.name_cost if input_role is None else self.relabel_cost
        )
        return (
            label_cost
            + self.merge_cost * step.merged
            + self.insert_cost * len(step.inserted)
        )


def find_min_cost_paths(
    start_state: str, stages: Iterable[Choices[Move]]
) -> dict[str, tuple[int, list[Move]]]:
    """Return the minimum cost and its path for each end state reachable with one move per stage.

    Ties are resolved in favour of the first path found.
    """
    best = {start_state: (0, None)}
    for transitions in stages:
        next_best = {}
        for state, (path_cost, backpointer) in best.items():
            for cost, next_state, move in transitions.get(state, ()):
                if (
                    next_state not in next_best
                    or path_cost + cost < next_best[next_state][0]
                ):
                    next_best[next_state] = (path_cost + cost, (move, backpointer))
        best = next_best
    return {
        state: (cost, _backtrack(backpointer))
        for state, (cost, backpointer) in best.items()
    }


def _backtrack(backpointer: tuple | None) -> list:
    moves = []
    while backpointer:
        move, backpointer = backpointer
        moves.append(move)
    return moves[::-1]
