"""Weighted finite-state transducers over the symbols of a clause, and their composition.

A transducer reads a clause symbol by symbol.  Each step has a factor, which multiplies the weight of
the symbol read; at the clause's end it multiplies the whole clause.  Composed transducers read the
same symbols side by side and their factors multiply, so each can be written and tested alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

OTHER, END, INSULT, THREAT, INTENT, TARGET, NEGATION, REPORT = SYMBOLS = range(8)


@dataclass(frozen=True)
class Transducer:
    """``moves[state][symbol]`` is the next state and the factor of the step; state 0 is the start."""

    moves: list[list[tuple[int, float]]]

    def factors(self, symbols: list[int]) -> list[float]:
        """The factor of every step over these symbols."""
        state, out = 0, []
        for symbol in symbols:
            state, factor = self.moves[state][symbol]
            out.append(factor)
        return out


def within(trigger: int, reach: int, near: dict[int, float], far: dict[int, float] | None = None) -> Transducer:
    """Factors for symbols at most ``reach`` words after ``trigger``, and for those farther away."""

    def move(left: int, symbol: int) -> tuple[int, float]:
        following = reach if symbol == trigger else 0 if symbol == END else max(left - 1, 0)
        return following, (near if left else far or {}).get(symbol, 1.0)

    return Transducer([[move(left, symbol) for symbol in SYMBOLS] for left in range(reach + 1)])


def anywhere(trigger: int, factor: float) -> Transducer:
    """A factor for the whole clause if ``trigger`` stands in it."""

    def move(seen: int, symbol: int) -> tuple[int, float]:
        if symbol == END:
            return 0, factor if seen else 1.0
        return int(seen or symbol == trigger), 1.0

    return Transducer([[move(seen, symbol) for symbol in SYMBOLS] for seen in (0, 1)])


def compose(*parts: Transducer) -> Transducer:
    """One transducer that does what all ``parts`` do side by side; only reachable states are built."""
    numbers, waiting, moves = {(0,) * len(parts): 0}, [(0,) * len(parts)], []
    for states in waiting:
        row = []
        for symbol in SYMBOLS:
            steps = [part.moves[state][symbol] for part, state in zip(parts, states)]
            following, factor = tuple(s for s, _ in steps), 1.0
            for _, f in steps:
                factor *= f
            if following not in numbers:
                numbers[following] = len(numbers)
                waiting.append(following)
            row.append((numbers[following], factor))
        moves.append(row)
    return Transducer(moves)


#: Insults add up when they follow each other.
INSULTS = within(INSULT, 2, {INSULT: 1.1})
#: A threat counts in full after an intention ("will") and gains from a target that follows it.
THREATS = compose(within(INTENT, 3, {THREAT: 1.5}, {THREAT: 0.5}), within(THREAT, 2, {}, {TARGET: 0.0}))
#: An insult or threat near the person it is aimed at.
TARGETS = within(TARGET, 3, {INSULT: 1.2, THREAT: 1.2}, {THREAT: 0.5})
#: What is denied weighs less.
NEGATIONS = within(NEGATION, 2, {INSULT: 0.6, THREAT: 0.6, TARGET: 0.6})
#: Somebody else's words weigh less.
REPORTS = anywhere(REPORT, 0.7)

CLAUSE = compose(INSULTS, THREATS, TARGETS, NEGATIONS, REPORTS)


def clause_reader(transducer: Transducer, longest: int = 4) -> Callable[[list[tuple[int, int, float]]], list[float]]:
    """A function from a text's marks (place, symbol, weight), without OTHER, to its clauses' weights.

    ``longest`` is a number of other words after which every state has come to rest.
    """
    moves = transducer.moves
    idle = [list(range(len(moves)))]
    for _ in range(longest):
        idle.append([moves[state][OTHER][0] for state in idle[-1]])

    def read(marks: list[tuple[int, int, float]]) -> list[float]:
        state, before, total, weights = 0, -1, 0.0, []
        for place, symbol, weight in marks:
            state, factor = moves[idle[min(place - before - 1, longest)][state]][symbol]
            before = place
            if symbol != END:
                total += weight * factor
            elif total:
                weights.append(total * factor)
                total = 0.0
        return weights

    return read
