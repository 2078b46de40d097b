"""Finds words that equal a term of a lexicon or lie a few edits from one.

The Levenshtein automata of all terms are intersected with the trie of the lexicon: a
state is a set of trie nodes, each with the edits spent to reach it. States are made when a
word first needs them and remembered, so most words end after three or four look-ups.

An edit adds, drops or replaces a letter or swaps two neighbours. Halfway through a swap, a state holds
the negative of the node that the swap leads to.
"""

from __future__ import annotations

from collections.abc import Iterable

#: Remembered moves between states before a finder starts afresh.
REMEMBERED = 500_000


class Misspellings:
    """A lexicon that also answers to misspelled words."""

    def __init__(self, terms: Iterable[str], edits: int = 1, shortest: int = 4):
        """Terms below ``shortest`` characters must be spelled right."""
        self.edits, self.shortest = edits, shortest
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.letter_before = [""]
        for term in terms:
            node, before = 0, ""
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.letter_before.append(before)
                node, before = self.children[node][c], c
            self.term[node] = term
        self.forget()

    def forget(self) -> None:
        """Drop all states but the first."""
        self.number: dict[frozenset, int] = {}
        self.nodes: list[dict[int, int]] = []
        self.moves: dict[tuple[int, str], int] = {}
        self.start = self.state({0: 0})

    def state(self, nodes: dict[int, int]) -> int:
        """The number of the state with these nodes and edits, and those that skipping letters of terms reaches."""
        waiting = list(nodes.items())
        while waiting:
            node, spent = waiting.pop()
            if node >= 0 and spent < self.edits:
                for child in self.children[node].values():
                    if nodes.get(child, self.edits + 1) > spent + 1:
                        nodes[child] = spent + 1
                        waiting.append((child, spent + 1))
        key = frozenset(nodes.items())
        if key not in self.number:
            self.number[key] = len(self.nodes)
            self.nodes.append(nodes)
        return self.number[key]

    def move(self, state: int, letter: str) -> int:
        """The state after one more letter of the word."""
        after: dict[int, int] = {}
        for node, spent in self.nodes[state].items():
            if node < 0:
                if letter == self.letter_before[-node] and spent < after.get(-node, self.edits + 1):
                    after[-node] = spent
                continue
            reached = [(child, spent + (c != letter)) for c, child in self.children[node].items()]
            if spent < self.edits:
                swapped = (self.children[child].get(letter) for c, child in self.children[node].items() if c != letter)
                reached += [(-to, spent + 1) for to in swapped if to]
            for to, cost in [*reached, (node, spent + 1)]:
                if cost <= self.edits and cost < after.get(to, self.edits + 1):
                    after[to] = cost
        to = self.moves[state, letter] = self.state(after)
        return to

    def find(self, word: str) -> tuple[str, int] | None:
        """The term nearest to the word and its distance, if one is near enough; ties go by the alphabet."""
        if len(self.moves) > REMEMBERED:
            self.forget()
        state = self.start
        for letter in word:
            to = self.moves.get((state, letter))
            state = self.move(state, letter) if to is None else to
            if not self.nodes[state]:
                return None
        near = [
            (spent, term)
            for node, spent in self.nodes[state].items()
            if node >= 0 and (term := self.term[node]) and (spent == 0 or len(term) >= self.shortest)
        ]
        return min(near)[::-1] if near else None
