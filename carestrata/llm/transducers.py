"""Weighted finite-state transducers over the sum-product semiring, with one output per input."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

Arc = tuple[Hashable, Hashable, float]


class Transducer(NamedTuple):
    """A transducer whose ``arcs(state, symbol)`` yields (next state, output symbol, weight)."""

    start: Hashable
    arcs: Callable[[Hashable, Hashable], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def composed_arcs(state, symbol):
            for left_state, intermediate, left_weight in self.arcs(state[0], symbol):
                for right_state, output, right_weight in other.arcs(
                    state[1], intermediate
                ):
                    yield (left_state, right_state), output, left_weight * right_weight

        def final_weight(state):
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), composed_arcs, final_weight)


def compose(*transducers: Transducer) -> Transducer:
    return reduce(Transducer.then, transducers)


class Automaton(NamedTuple):
    """A transducer's input projection as transition matrices: ``steps[symbol, from, to]``.

    State 0 is the start state.
    """

    steps: np.ndarray
    finals: np.ndarray

    @classmethod
    def of(cls, transducer: Transducer, symbols: Sequence[int]) -> "Automaton":
        """Build an automaton by enumerating the states reachable with symbols 0, 1, ..."""
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        arcs = []
        for state in states:
            for symbol in symbols:
                for next_state, _, weight in transducer.arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    arcs.append(
                        (symbol, state_ids[state], state_ids[next_state], weight)
                    )
        transitions = np.zeros((len(symbols), len(states), len(states)))
        for symbol, source, target, weight in arcs:
            transitions[symbol, source, target] += weight
        return cls(
            transitions, np.array([transducer.final(state) for state in states], float)
        )

    def weights(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Sum the accepting path weights for each range of symbols using the forward algorithm."""
        forward = np.zeros((len(starts), len(self.finals)))
        forward[:, 0] = 1
        active_rows = np.flatnonzero(stops > starts)
        step = 0
        while len(active_rows):
            current_symbols = symbols[starts[active_rows] + step]
            for symbol in np.flatnonzero(np.bincount(current_symbols)):
                rows = active_rows[current_symbols == symbol]
                forward[rows] = forward[rows] @ self.steps[symbol]
            step += 1
            active_rows = active_rows[starts[active_rows] + step < stops[active_rows]]
        return forward @ self.finals
