"""Find misspelled lexicon terms: Levenshtein automata intersected with a trie."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def edits_allowed(term: str) -> int:
    """Misspelled letters that a term may have: none up to 3 letters, two from 8 on."""
    return (len(term) > 3) + (len(term) > 7)


class LevenshteinAutomaton:
    """Accepts everything within ``edits`` insertions, deletions and substitutions of a word.

    A state has one number per count of edits; its bit i says that the first i
    letters of the word are used up.
    """

    def __init__(self, word: str, edits: int):
        self.edits, self.end = edits, 1 << len(word)
        self.places: dict[str, int] = {}
        for i, letter in enumerate(word):
            self.places[letter] = self.places.get(letter, 0) | 1 << i

    def start(self) -> tuple[int, ...]:
        return tuple((2 << e) - 1 for e in range(self.edits + 1))

    def step(self, state: tuple[int, ...], letter: str) -> tuple[int, ...]:
        here = self.places.get(letter, 0)
        after = [(state[0] & here) << 1]
        for e in range(1, self.edits + 1):
            after.append((state[e] & here) << 1 | state[e - 1] | state[e - 1] << 1 | after[e - 1] << 1)
        return tuple(after)

    def used(self, state: tuple[int, ...]) -> int | None:
        """The fewest edits with which the word ends in ``state``."""
        return next((e for e, places in enumerate(state) if places & self.end), None)


def _letter_sets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which of a-z and 0-5 (as bits) each word holds, and its length in characters."""
    if not len(words):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    words = words.cast(pa.large_string())
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(data or b"", np.uint8)[:at[-1]]
    bit = np.zeros(256, np.uint32)
    bit[97:123] = 1 << np.arange(26)
    bit[48:54] = 1 << np.arange(26, 32)
    begin = at[:-1]
    return np.bitwise_or.reduceat(bit[data], begin), np.add.reduceat((data & 0xC0) != 0x80, begin, dtype=np.int64)


class Lexicon:
    """Terms in a trie, each with the trust (0 to 1) placed in it.

    A term that ends in ``*`` is a stem: it matches every word that begins with it,
    spelled exactly.  ``innocent`` are words that look like a term and are none.
    """

    def __init__(self, trust: dict[str, float], innocent: Iterable[str] = ()):
        self.trust, self.innocent = trust, frozenset(innocent)
        self.words = sorted(t for t in trust if not t.endswith("*"))
        self.stems = sorted(t for t in trust if t.endswith("*"))
        self.moves: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.begins: dict[int, str] = {}
        for term in self.words + self.stems:
            at = 0
            for letter in term.rstrip("*"):
                if letter not in self.moves[at]:
                    self.moves[at][letter] = len(self.moves)
                    self.moves.append({})
                at = self.moves[at][letter]
            (self.begins if term.endswith("*") else self.ends)[at] = term

    def nearest(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` spells with the fewest allowed edits, and how many.

        Of several, the most trusted one.
        """
        automaton = LevenshteinAutomaton(word, 2)
        found: list[tuple[int, float, str]] = []
        open_states = [(0, automaton.start())]
        while open_states:
            node, state = open_states.pop()
            term = self.ends.get(node)
            edits = automaton.used(state) if term else None
            if edits is not None and edits <= edits_allowed(term) and not (edits and word in self.innocent):
                found.append((edits, -self.trust[term], term))
            if node in self.begins and state[0]:
                found.append((0, -self.trust[self.begins[node]], self.begins[node]))
            for letter, to in self.moves[node].items():
                after = automaton.step(state, letter)
                if after[-1]:
                    open_states.append((to, after))
        return (min(found)[2], min(found)[0]) if found else None

    def find(self, words: pa.Array) -> dict[int, tuple[str, int]]:
        """Positions in ``words`` (distinct, none empty) that spell a term, with term and edits.

        Only words that have nearly the letters of a term are tried in the trie.
        """
        if not self.trust or not len(words):
            return {}
        letters, length = _letter_sets(words)
        near = np.zeros(len(words), dtype=bool)
        for stem in self.stems:
            near |= pc.starts_with(words, stem[:-1]).to_numpy(zero_copy_only=False)
        for own, size, term in zip(*_letter_sets(pa.array(self.words, pa.string())), self.words):
            edits = edits_allowed(term)
            near |= ((np.abs(length - size) <= edits) & (np.bitwise_count(letters & ~own) <= edits)
                     & (np.bitwise_count(own & ~letters) <= edits))
        at = np.flatnonzero(near)
        found = ((int(i), self.nearest(word)) for i, word in zip(at, words.take(pa.array(at)).to_pylist()))
        return {i: hit for i, hit in found if hit}
