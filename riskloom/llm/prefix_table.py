"""Linear-time, left-to-right byte-pair encoding (BPE).

A token sequence is the BPE encoding of its text if and only if every adjacent token pair is the
encoding of that pair's text (van Antwerpen and Neubeck, 2024). So of all tokens that end a given
prefix, exactly one is compatible with the last token of the preceding text. Once that token is
known for every prefix, the encoding is recovered by backtracking from the end.
"""

import math
from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise
from typing import Any, NamedTuple

import ahocorasick

MAX_CACHE_ENTRIES = 340_000
_MAX_CACHED_PAIR_TESTS = 1_000_000


class BoundedCache(dict):
    """Memoizes a single-argument function. The cache is cleared when full to bound memory use."""

    __slots__ = ("_function", "_longest_key")

    def __init__(
        self, function: Callable[[str], Any], max_key_length: int = 64
    ) -> None:
        self._function = function
        self._longest_key = max_key_length

    def __missing__(self, key: str) -> Any:
        value = self._function(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= self._longest_key:
            self[key] = value
        return value


class _MergeStage(NamedTuple):
    """A token's intermediate merge state: its first and last parts and the next merge's score."""

    first: str
    last: str
    next_merge: float


class PrefixTableEncoder:
    """BPE tokenizer equivalent to merging adjacent pairs by highest score, leftmost first on ties."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        # The garbage collector can't traverse the automaton, so its values must not reference self.
        self._tester = _PairTester(scores)
        self._may_follow = [
            BoundedCache(partial(self._tester.may_follow, piece)) for piece in scores
        ]
        self._automaton = ahocorasick.Automaton()
        for piece, may_follow in zip(scores, self._may_follow):
            self._automaton.add_word(piece, (piece, len(piece), may_follow))
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split `text` into pieces. Every character must itself be a piece in the vocabulary."""
        if self._tester.tests > _MAX_CACHED_PAIR_TESTS:
            self._tester.tests = 0
            for cache in self._may_follow:
                cache.clear()

        # Entry i is the last token of text[:i + 1]. The sentinel at -1 represents the empty prefix.
        last_tokens = [""] * (len(text) + 1)
        for end, match in self._automaton.iter(text):
            if not last_tokens[end]:
                piece, length, may_follow = match
                if may_follow[last_tokens[end - length]]:
                    last_tokens[end] = piece

        pieces, end = [], len(text) - 1
        while piece := last_tokens[end]:
            pieces.append(piece)
            end -= len(piece)
        return pieces[::-1]


class _PairTester:
    def __init__(self, scores: Mapping[str, float]) -> None:
        self.tests = 0
        self._scores = scores
        self._stages = BoundedCache(partial(_merge_stages, scores))

    def may_follow(self, right_token: str, left_token: str) -> bool:
        """Return whether two adjacent tokens fully merge before any merge crosses their boundary."""
        self.tests += 1
        right_stages = self._stages[right_token]
        if not left_token or not right_stages:
            return bool(right_stages)
        left_stages = self._stages[left_token]
        i = j = 0
        while True:
            boundary_score = self._scores.get(
                left_stages[i].last + right_stages[j].first, -math.inf
            )
            if (
                boundary_score > left_stages[i].next_merge
                and boundary_score >= right_stages[j].next_merge
            ):
                return False
            if left_stages[i].next_merge < right_stages[j].next_merge:
                j += 1
            elif i + 1 < len(left_stages):
                i += 1
            else:
                return True


def _merge_stages(scores: Mapping[str, float], piece: str) -> list[_MergeStage]:
    """Return the merge stages that build `piece` from its characters, or [] if it is unreachable."""
    parts, stages = list(piece), []
    while len(parts) > 1:
        merge_scores = [scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
        best_score = max(merge_scores)
        if best_score == -math.inf:
            return []
        stages.append(_MergeStage(parts[0], parts[-1], best_score))
        index = merge_scores.index(best_score)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [*stages, _MergeStage(piece, piece, -math.inf)]
