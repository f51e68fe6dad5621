"""Probabilistic automata of string formats, inferred by merging the states of a prefix tree.

The examples' prefix tree has one state for every beginning of an example. Two states are merged when
the symbols that follow them, and all that comes after, could have been drawn from the same
distributions (Hoeffding's bound on each observed share). What is left is a small automaton that also
covers strings which are not among the examples but have their format.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

SYMBOLS = 68  # characters a credential may hold, and the end of the string
UNSEEN = 0.02  # share of probability kept for symbols that a state has not been followed by


class PrefixTree:
    """States of a prefix tree: how often each was reached, ended at, and left by which symbol."""

    def __init__(self, examples: Iterable[str]):
        self.reached, self.ended, self.seen, self.next = [0], [0], [{}], [{}]
        for example in examples:
            state = 0
            self.reached[0] += 1
            for symbol in example:
                self.seen[state][symbol] = self.seen[state].get(symbol, 0) + 1
                following = self.next[state].get(symbol)
                if following is None:
                    following = self.next[state][symbol] = len(self.reached)
                    self.reached.append(0)
                    self.ended.append(0)
                    self.seen.append({})
                    self.next.append({})
                state = following
                self.reached[state] += 1
            self.ended[state] += 1

    def alike(self, a: int, b: int, confidence: float) -> bool:
        """Whether two states and all that follows them could share their distributions."""
        width = math.sqrt(0.5 * math.log(2 / confidence))
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self.reached[a], self.reached[b]
            if not n or not m:
                continue
            allowed = width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if allowed >= 1:
                continue  # too few examples to tell them apart
            if abs(self.ended[a] / n - self.ended[b] / m) > allowed:
                return False
            for symbol in self.seen[a].keys() | self.seen[b].keys():
                if abs(self.seen[a].get(symbol, 0) / n - self.seen[b].get(symbol, 0) / m) > allowed:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    waiting.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def fold(self, into: int, state: int) -> None:
        """Add a state, and the tree below it, to another state."""
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            self.reached[into] += self.reached[state]
            self.ended[into] += self.ended[state]
            for symbol, count in self.seen[state].items():
                self.seen[into][symbol] = self.seen[into].get(symbol, 0) + count
            for symbol, following in self.next[state].items():
                if symbol in self.next[into]:
                    waiting.append((self.next[into][symbol], following))
                else:
                    self.next[into][symbol] = following


def infer_transitions(examples: Iterable[str], confidence: float = 0.05) -> list[tuple[int, str, float, int]]:
    """Merge the states of the examples' prefix tree, the most frequent first.

    Returns the automaton's transitions (state, symbol, log-probability, next state); the start is state 0,
    and the empty symbol stands for ending in a state.
    """
    tree = PrefixTree(examples)
    kept = [0]
    while True:
        known = set(kept)
        open_edges = [(-tree.reached[to], k, symbol) for k in kept for symbol, to in tree.next[k].items() if to not in known]
        if not open_edges:
            break
        _, state, symbol = min(open_edges)
        following = tree.next[state][symbol]
        same = next((k for k in kept if tree.alike(k, following, confidence)), None)
        if same is None:
            kept.append(following)
        else:
            tree.next[state][symbol] = same
            tree.fold(same, following)
    number = {state: i for i, state in enumerate(kept)}
    transitions = []
    for state in kept:
        counts = {**tree.seen[state], "": tree.ended[state]}
        for symbol, count in sorted(counts.items()):
            share = (1 - UNSEEN) * count / max(tree.reached[state], 1) + UNSEEN / SYMBOLS
            transitions.append((number[state], symbol, math.log(share), number[tree.next[state][symbol]] if symbol else 0))
    return transitions


class FormatAutomaton:
    """Scores strings by a list of transitions; without any, all strings of a length are equally likely."""

    def __init__(self, transitions: Iterable[tuple[int, str, float, int]] = ()):
        self.steps: dict[int, dict[str, tuple[float, int]]] = {}
        for state, symbol, share, following in transitions:
            self.steps.setdefault(state, {})[symbol] = (share, following)

    def log_likelihood(self, text: str) -> float:
        """The log-probability of a string; after a symbol that a state does not know, it goes on from the start."""
        unseen = (math.log((UNSEEN if self.steps else 1) / SYMBOLS), 0)
        total, state = 0.0, 0
        for symbol in text:
            step, state = self.steps.get(state, {}).get(symbol, unseen)
            total += step
        return total + self.steps.get(state, {}).get("", unseen)[0]
