"""Vectorized fuzzy matching of words against a lexicon by edit distance."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.batches import lengths_to_offsets
from riskloom.llm.tokens import code_points, utf8_bytes

# Leetspeak substitutions used to evade filters. They do not count toward the edit distance.
LEET_SUBSTITUTIONS = dict(zip("013457!$@", "oieastisa", strict=True))
NO_TERM = -1
MAX_STATES = 100_000
_DEAD, _START, _UNEXPLORED = 0, 1, -1

_State = frozenset[tuple[int, int]]
"""A DFA state: the (trie node, edit distance) pairs reachable from the input consumed so far."""


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance allowed for a term.

    Short terms require an exact match, since they are one edit away from many harmless words.
    """
    return 0 if len(term) < 5 else 1 if len(term) < 8 else 2


class FuzzyLexicon:
    """Fuzzy matcher that intersects a Levenshtein automaton with a trie of the terms.

    The DFA is built lazily. Once its transitions are cached, matching costs one table lookup per
    character regardless of lexicon size, and most words are rejected after a few characters.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        normalized_terms = [
            term.translate(str.maketrans(LEET_SUBSTITUTIONS)) for term in terms
        ]
        symbols = {
            letter: i
            for i, letter in enumerate(sorted(set("".join(normalized_terms))), 1)
        }
        self._width = len(symbols) + 1
        symbols |= {
            char: symbols.get(letter, 0) for char, letter in LEET_SUBSTITUTIONS.items()
        }
        self._symbol_of = np.zeros(max(map(ord, symbols)) + 2, np.int64)
        self._symbol_of[list(map(ord, symbols))] = list(symbols.values())

        self._children: list[dict[int, int]] = [{}]
        self._most_edits = [max(map(allowed_edits, terms), default=0)]
        self._ends: dict[int, tuple[int, int]] = {}
        for index, term in enumerate(normalized_terms):
            node = 0
            for letter in term:
                node = self._children[node].setdefault(
                    symbols[letter], len(self._children)
                )
                if node == len(self._children):
                    self._children.append({})
                    self._most_edits.append(0)
                self._most_edits[node] = max(
                    self._most_edits[node], allowed_edits(term)
                )
            self._ends.setdefault(node, (index, allowed_edits(term)))
        self._forget_states()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the closest term and the edit distance for each word.

        The index is `NO_TERM` if no term is within its `allowed_edits` limit. Ties go to the term
        listed first.
        """
        if len(self._states) > MAX_STATES:
            self._forget_states()
        codepoints = code_points(utf8_bytes(words)[0].tobytes().decode())
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START)
        active = np.flatnonzero(np.diff(offsets))
        cursors = offsets[active]
        while len(active):
            symbols = self._symbol_of.take(codepoints[cursors], mode="clip")
            states[active] = next_states = self._follow(states[active], symbols)
            still_active = (next_states != _DEAD) & (cursors + 1 < offsets[active + 1])
            active = active[still_active]
            cursors = cursors[still_active] + 1
        edits, term_ids = self._verdicts[states].T
        return term_ids, edits

    def _follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        uncached = self._moves[states, symbols] == _UNEXPLORED
        for state, symbol in set(
            zip(states[uncached].tolist(), symbols[uncached].tolist())
        ):
            target = self._number(self._step(self._states[state], symbol))
            self._moves[state, symbol] = target
        return self._moves[states, symbols]

    def _step(self, state: _State, symbol: int) -> _State:
        insertions = [(node, edits + 1) for node, edits in state]
        matches_or_substitutions = [
            (child, edits + (letter != symbol))
            for node, edits in state
            for letter, child in self._children[node].items()
        ]
        return self._with_deletions([*insertions, *matches_or_substitutions])

    def _with_deletions(self, positions: Iterable[tuple[int, int]]) -> _State:
        min_edits, stack = {}, list(positions)
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._most_edits[node] + 1):
                min_edits[node] = edits
                stack += [(child, edits + 1) for child in self._children[node].values()]
        return frozenset(min_edits.items())

    def _number(self, state: _State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNEXPLORED)]
                )
                self._verdicts = np.vstack([self._verdicts, self._verdicts])
            terminals = [
                (edits, *self._ends[node])
                for node, edits in state
                if node in self._ends
            ]
            accepted = [
                (edits, term_id)
                for edits, term_id, limit in terminals
                if edits <= limit
            ]
            self._verdicts[state_id] = min(accepted, default=(0, NO_TERM))
        return state_id

    def _forget_states(self) -> None:
        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._moves = np.full((2, self._width), _UNEXPLORED, np.int32)
        self._verdicts = np.zeros((2, 2), np.int32)
        self._number(frozenset())
        self._number(self._with_deletions([(0, 0)]))
