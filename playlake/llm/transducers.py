"""Deterministic weighted finite-state transducers and their composition. Weights are combined by multiplication."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    state: Hashable
    output: Hashable
    weight: float = 1.0


Step = Callable[[Hashable, Hashable], Arc]


@dataclass(frozen=True)
class Transducer:
    """Emits one output symbol per input symbol. `arcs[state][symbol]` is the transition; the start state is 0."""

    arcs: tuple[Mapping[Hashable, Arc], ...]

    @classmethod
    def build(
        cls, start_state: Hashable, alphabet: Iterable[Hashable], transition: Step
    ) -> "Transducer":
        """Build a transducer by tabulating `transition` for every state reachable from `start_state`."""
        alphabet, states, state_ids, arcs = (
            list(alphabet),
            [start_state],
            {start_state: 0},
            [],
        )
        while len(arcs) < len(states):
            outgoing = {
                symbol: transition(states[len(arcs)], symbol) for symbol in alphabet
            }
            for arc in outgoing.values():
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            arcs.append(
                {
                    symbol: arc._replace(state=state_ids[arc.state])
                    for symbol, arc in outgoing.items()
                }
            )
        return cls(tuple(arcs))

    def outputs(self) -> list[Hashable]:
        """Return the output alphabet: every symbol that this transducer can emit."""
        return list(
            dict.fromkeys(
                arc.output for outgoing in self.arcs for arc in outgoing.values()
            )
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a single transducer equivalent to applying `other` to the output of this one."""

        def transition(state: tuple[int, int], symbol: Hashable) -> Arc:
            inner = self.arcs[state[0]][symbol]
            outer = other.arcs[state[1]][inner.output]
            return Arc(
                (inner.state, outer.state), outer.output, inner.weight * outer.weight
            )

        return Transducer.build((0, 0), self.arcs[0], transition)

    def run(self, symbols: Iterable[Hashable]) -> Iterator[Arc]:
        """Yield the arc taken for each input symbol."""
        state = 0
        for symbol in symbols:
            arc = self.arcs[state][symbol]
            state = arc.state
            yield arc
