"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed over all paths with the same input.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

State = Hashable
# (output symbol, weight, next state)
Arc = tuple[str, float, State]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer whose outgoing transitions are given by `arcs(state, symbol)`.

    `final(state)` returns the state's final weight, or 0 if it is not an accepting state.
    """

    start: State
    arcs: Callable[[State, str], Iterable[Arc]]
    final: Callable[[State], float] = lambda state: 1.0

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with `other`, which takes this transducer's output as its input."""

        def arcs(state: State, symbol: str) -> Iterator[Arc]:
            for intermediate, weight, next_state in self.arcs(state[0], symbol):
                for output, other_weight, other_next_state in other.arcs(
                    state[1], intermediate
                ):
                    yield output, weight * other_weight, (next_state, other_next_state)

        def final(state: State) -> float:
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), arcs, final)


@dataclass(frozen=True)
class Cascade:
    """Composed transducers compiled to a transition table of reachable states, numbered from 0."""

    arcs: Sequence[Mapping[str, Sequence[tuple[float, int]]]]
    final: Sequence[float]

    @classmethod
    def of(
        cls, transducers: Iterable[Transducer], alphabet: Sequence[str]
    ) -> "Cascade":
        composed = reduce(Transducer.then, transducers)
        states = [composed.start]
        state_ids = {composed.start: 0}
        transitions = []
        for state in states:
            transitions.append({symbol: [] for symbol in alphabet})
            for symbol in alphabet:
                for _, weight, next_state in composed.arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    transitions[-1][symbol].append((weight, state_ids[next_state]))
        return cls(transitions, [composed.final(state) for state in states])

    def weight(self, symbols: Iterable[str]) -> float:
        """Return the total weight of all paths that accept `symbols`."""
        state_weights = {0: 1.0}
        for symbol in symbols:
            prev_weights, state_weights = state_weights, defaultdict(float)
            for state, prev_weight in prev_weights.items():
                for weight, next_state in self.arcs[state][symbol]:
                    state_weights[next_state] += prev_weight * weight
        return sum(
            weight * self.final[state] for state, weight in state_weights.items()
        )
