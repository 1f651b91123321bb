"""Probabilistic automata learned from examples.

The examples form a prefix tree whose states count how often they are passed.  States
whose continuations do not differ by more than chance are merged, so that the automaton
generalises: a fixed prefix stays a chain, a random tail becomes a loop.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

SYMBOLS = 66  # the characters credentials are made of, and the end


class Automaton:
    """States with visit counts, ends, and for each character a next state and its count."""

    def __init__(self, examples: Iterable[str], longest: int = 128):
        self.visits, self.ends, self.moves = [0], [0], [{}]
        for text in examples:
            state = 0
            self.visits[0] += 1
            for c in text[:longest]:
                if c not in self.moves[state]:
                    self.moves[state][c] = [len(self.visits), 0]
                    self.visits.append(0)
                    self.ends.append(0)
                    self.moves.append({})
                move = self.moves[state][c]
                move[1] += 1
                state = move[0]
                self.visits[state] += 1
            self.ends[state] += 1

    def _apart(self, a: int, b: int) -> float:
        """The largest difference in how often two states end or continue with a character."""
        na, nb = self.visits[a], self.visits[b]
        worst = abs(self.ends[a] / na - self.ends[b] / nb)
        for c in self.moves[a].keys() | self.moves[b].keys():
            fa, fb = (self.moves[s][c][1] if c in self.moves[s] else 0 for s in (a, b))
            worst = max(worst, abs(fa / na - fb / nb))
        return worst

    def _alike(self, a: int, b: int, chance: float) -> bool:
        """Whether two states and all that follows differ by no more than chance (Hoeffding)."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            bound = chance * (self.visits[a] ** -0.5 + self.visits[b] ** -0.5)
            if self._apart(a, b) > bound:
                return False
            pairs += [(self.moves[a][c][0], self.moves[b][c][0])
                      for c in self.moves[b] if c in self.moves[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the subtree of ``state`` to another state."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for c, (target, count) in self.moves[b].items():
                if c in self.moves[a]:
                    self.moves[a][c][1] += count
                    pairs.append((self.moves[a][c][0], target))
                else:
                    self.moves[a][c] = [target, count]

    def merge(self, confidence: float = 0.05) -> Automaton:
        """Merge compatible states, the most visited first, each into the nearest one."""
        if not self.visits[0]:
            return self
        chance = math.sqrt(0.5 * math.log(2 / confidence))
        settled = [0]
        while True:
            known = set(settled)
            open_moves = [(self.visits[move[0]], -move[0], move) for s in settled
                          for move in self.moves[s].values() if move[0] not in known]
            if not open_moves:
                return self._only(settled)
            move = max(open_moves, key=lambda m: m[:2])[2]
            state = move[0]
            fits = [s for s in settled if self._alike(s, state, chance)]
            if fits:
                move[0] = min(fits, key=lambda s: self._apart(s, state))
                self._fold(move[0], state)
            else:
                settled.append(state)

    def _only(self, states: list[int]) -> Automaton:
        """Drop the states that were merged into others."""
        number = {s: i for i, s in enumerate(states)}
        self.visits, self.ends = [self.visits[s] for s in states], [self.ends[s] for s in states]
        self.moves = [{c: [number[to], n] for c, (to, n) in self.moves[s].items()} for s in states]
        return self

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the chance to produce ``text``; never minus infinity."""
        total, state = 0.0, 0
        for c in text:
            target, count = self.moves[state].get(c, (0, 0))
            total += math.log((count + 1 / SYMBOLS) / (self.visits[state] + 1))
            state = target
        return total + math.log((self.ends[state] + 1 / SYMBOLS) / (self.visits[state] + 1))
