"""Token counts of texts under a byte-pair vocabulary, without the tokens.

A word starts as a linked list of characters.  A heap holds the adjacent pairs
that the vocabulary can merge; the pair of lowest rank (leftmost on a tie) is
merged again and again.  The count is the initial symbols less the merges:
identifiers are never looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from operator import add

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = "▁"
_WORDS = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_CACHED_WORDS = 1_000_000
_CACHED_LENGTH = 40


class Merges:
    """Mergeable pieces in rank order, and the characters that have a token of their own."""

    def __init__(self, pieces: list[str]):
        self.pieces = pieces
        self.rank = {piece: rank for rank, piece in enumerate(pieces)}
        self.characters = frozenset(piece for piece in pieces if len(piece) == 1)
        self.joints = frozenset(piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1))

    def parts(self, word: str) -> list[str]:
        """``word`` cut between characters that no piece holds side by side: no merge crosses there."""
        cuts = [i for i, joint in enumerate(map(add, word, word[1:]), 1) if joint not in self.joints]
        return [word[i:j] for i, j in zip([0, *cuts], [*cuts, len(word)])] if cuts else [word]

    def count(self, word: str) -> int:
        """Number of tokens that merging leaves of ``word``; a character without a token takes its bytes."""
        n, pieces, rank = len(word), self.pieces, self.rank.get
        # Heap entries hold rank and place in one number: rank * n + place.
        heap = [r * n + i for i, r in enumerate(map(rank, map(add, word, word[1:]))) if r is not None]
        heapify(heap)
        parts, after, before = list(word), list(range(1, n + 1)), list(range(-1, n - 1))
        merges = 0
        while heap:
            r, i = divmod(heappop(heap), n)
            j = after[i]
            left, pair = parts[i], pieces[r]
            if not left or j == n or left + parts[j] != pair:
                continue  # one side was merged meanwhile
            merges += 1
            parts[i], parts[j] = pair, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := rank(pair + parts[k])) is not None:
                    heappush(heap, r * n + i)
            h = before[i]
            if h >= 0 and (r := rank(parts[h] + pair)) is not None:
                heappush(heap, r * n + h)
        count = n - merges
        if not self.characters.issuperset(word):
            count += sum(len(c.encode("utf-8", "replace")) - 1 for c in word if c not in self.characters)
        return count


class _WordCounts(dict):
    """Token counts by word, computed on first use; it starts anew when full."""

    def __init__(self, merges: Merges):
        self.merges = merges

    def __missing__(self, word: str) -> int:
        parts = self.merges.parts(word)
        count = self.merges.count(word) if len(parts) == 1 else sum(map(self.__getitem__, parts))
        if len(word) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


def token_counter(model_file: str) -> Callable[[str | None], int]:
    """Counts the tokens of a text as the ``.model`` vocabulary's library does, without begin or end.

    Every piece of such a vocabulary holds spaces only before other characters,
    so texts are counted word by word.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
    normal = [i for i in range(len(pieces)) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    ranked = [pieces.id_to_piece(i) for i in sorted(normal, key=lambda i: -pieces.get_score(i))]
    if any(re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in ranked):
        raise ValueError(f"{model_file} has pieces that span words")
    counts = _WordCounts(Merges(ranked))
    normalize = pieces.normalize

    def count(text: str | None) -> int:
        if not text:
            return 0
        return sum(map(counts.__getitem__, _WORDS.findall(normalize(text))))

    return count


def token_count(text: Column | str, model_file: str) -> Column:
    """Tokens of each whole text; null and empty texts have none."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = token_counter(model_file)
        for texts in batches:
            yield pd.Series([count(text) for text in texts], dtype="int64")

    return counted(text)
