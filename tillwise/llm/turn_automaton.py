"""State machine for valid chat role sequences, with minimum-cost repair of invalid ones.

A conversation may start with a system turn. User and assistant turns then alternate, a tool turn may follow the
assistant instead of a user turn, and the last turn is the assistant's. Each state is the role of the latest turn.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

START, END = "<start>", "<end>"
ROLES = ("system", "user", "assistant", "tool")
STATES = (START, *ROLES, END)
ALLOWED_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant",),
    END: (),
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. `assign` fills in a missing role, and `relabel` changes an existing one."""

    merge: int = 3
    insert: int = 4
    relabel: int = 5
    assign: int = 1


class RepairStep(NamedTuple):
    """The repair for one turn: the roles of any empty turns inserted before it, and its final role."""

    cost: float
    inserted: tuple[str, ...]
    role: str
    is_merged: bool


class RoleRepair:
    """Repairs role sequences by dynamic programming. Each input is one of `ROLES`, None (unknown role) or `END`."""

    def __init__(self, costs: EditCosts) -> None:
        self._steps = {
            observed: [
                [_find_min_cost_step(observed, prev, role, costs) for role in STATES]
                for prev in STATES
            ]
            for observed in (*ROLES, None, END)
        }
        self._matrices = {
            observed: np.array([[step.cost for step in row] for row in steps])
            for observed, steps in self._steps.items()
        }

    def matrices(self, roles: Sequence[str | None]) -> list[np.ndarray]:
        """Return the state transition cost matrix for each turn."""
        return [self._matrices[role] for role in roles]

    def steps(
        self, roles: Sequence[str | None], start_state: int, end_state: int
    ) -> list[RepairStep]:
        """Return the minimum-cost repair steps from `start_state` to `end_state`, both indices into `STATES`."""
        transitions = pairwise(
            find_min_cost_path(self.matrices(roles), start_state, end_state)
        )
        return [
            self._steps[role][src][dst] for role, (src, dst) in zip(roles, transitions)
        ]


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Combine consecutive cost matrices into one using the min-plus product."""
    total = matrices[0]
    for matrix in matrices[1:]:
        total = (total[:, :, None] + matrix).min(axis=1)
    return total


def find_min_cost_path(
    matrices: Sequence[np.ndarray], start_state: int, end_state: int
) -> list[int]:
    """Return the state indices on a minimum-cost path, including both endpoints. Ties are broken by `STATES` order."""
    costs = np.where(np.arange(len(STATES)) == start_state, 0, math.inf)
    backpointers = []
    for matrix in matrices:
        path_costs = costs[:, None] + matrix
        backpointers.append(path_costs.argmin(axis=0))
        costs = path_costs.min(axis=0)
    states = [end_state]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]


def _find_min_cost_step(
    observed: str | None, prev_role: str, role: str, costs: EditCosts
) -> RepairStep:
    """Return the cheapest repair for a transition. Turns are relabelled only as user or assistant, not system or tool."""
    candidates = [RepairStep(math.inf, (), role, False)]
    if role == observed or (observed != END and role in ("user", "assistant")):
        label_cost = (
            0
            if role == observed
            else costs.assign if observed is None else costs.relabel
        )
        if role == prev_role != END:
            candidates.append(RepairStep(label_cost + costs.merge, (), role, True))
        for inserted in (
            roles
            for count in range(3)
            for roles in product(("user", "assistant"), repeat=count)
        ):
            if all(
                dst in ALLOWED_TRANSITIONS[src]
                for src, dst in pairwise((prev_role, *inserted, role))
            ):
                candidates.append(
                    RepairStep(
                        label_cost + costs.insert * len(inserted), inserted, role, False
                    )
                )
    return min(candidates)
