"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths. If each path marks one match of a
pattern, the weight of an input is therefore the total weight of all its matches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

# (output symbol, weight, next state)
Arc = tuple[int, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A weighted FST defined by a start state, a transition function and a final weight function."""

    start: Hashable
    arcs: Callable[[Hashable, int], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` into `second`."""

    def arcs(state: tuple, symbol: int) -> Iterator[Arc]:
        for intermediate_symbol, first_weight, first_next_state in first.arcs(
            state[0], symbol
        ):
            for output_symbol, second_weight, second_next_state in second.arcs(
                state[1], intermediate_symbol
            ):
                yield output_symbol, first_weight * second_weight, (
                    first_next_state,
                    second_next_state,
                )

    def final_weight(state: tuple) -> float:
        return first.final(state[0]) * second.final(state[1])

    return Transducer((first.start, second.start), arcs, final_weight)


class Acceptor:
    """A transition table of a transducer's reachable states, for scoring input sequences.

    Input symbols are the integers in `range(symbols)`.
    """

    def __init__(self, transducer: Transducer, symbols: int) -> None:
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs: list[list[list[tuple[int, float]]]] = []
        for state in states:
            self._arcs.append([[] for _ in range(symbols)])
            for symbol in range(symbols):
                for _, weight, next_state in transducer.arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    self._arcs[-1][symbol].append((state_ids[next_state], weight))
        self._finals = [transducer.final(state) for state in states]

    def weigh(self, symbols: Sequence[int]) -> float:
        """Return the total weight of all paths that accept the input sequence."""
        state_weights = {0: 1.0}
        for symbol in symbols:
            next_weights: dict[int, float] = defaultdict(float)
            for state, weight in state_weights.items():
                for next_state, arc_weight in self._arcs[state][symbol]:
                    next_weights[next_state] += weight * arc_weight
            state_weights = next_weights
        return sum(
            weight * self._finals[state] for state, weight in state_weights.items()
        )
