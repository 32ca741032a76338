"""Deterministic weighted finite-state transducers, whose weights multiply along a path."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    target: Hashable
    output: str
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer with start state 0, where `arcs[s][symbol]` is the transition from state `s`.

    A path ending in `s` is multiplied by the final weight `finals[s]`, and rejected if that is 0.
    """

    arcs: list[dict[str, Arc]]
    finals: list[float]

    @classmethod
    def explore(
        cls,
        alphabet: Sequence[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Arc],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer by enumerating the states reachable from `start` via `transition`."""
        states, state_ids, arcs = [start], {start: 0}, []
        while len(arcs) < len(states):
            state, outgoing = states[len(arcs)], {}
            for symbol in alphabet:
                arc = transition(state, symbol)
                if arc.target not in state_ids:
                    state_ids[arc.target] = len(states)
                    states.append(arc.target)
                outgoing[symbol] = arc._replace(target=state_ids[arc.target])
            arcs.append(outgoing)
        return cls(arcs, [final_weight(state) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into `other`."""

        def transition(state: tuple[int, int], symbol: str) -> Arc:
            first = self.arcs[state[0]][symbol]
            second = other.arcs[state[1]][first.output]
            return Arc(
                (first.target, second.target),
                second.output,
                first.weight * second.weight,
            )

        def final_weight(state: tuple[int, int]) -> float:
            return self.finals[state[0]] * other.finals[state[1]]

        return Transducer.explore(list(self.arcs[0]), (0, 0), transition, final_weight)

    def weigh(self, symbols: Iterable[str]) -> float:
        state, path_weight = 0, 1.0
        for symbol in symbols:
            state, _, weight = self.arcs[state][symbol]
            path_weight *= weight
        return path_weight * self.finals[state]
