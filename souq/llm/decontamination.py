"""Benchmark passages in documents, found under edits.

Texts are compared as words.  A random walk (CGK embedding) turns edit distance
between word sequences into Hamming distance: it copies the word it stands on
and steps on or stays by a random bit of that word, so two walks fall into step
again after an edit.  Items are embedded from several places along their length,
so that edits or a cut at one of them leave the others to be found.  From every
window of a document that could hold such a part, a few positions of the
embedding are sampled and looked up among those of the items; repetitions with
new walks and samples bring recall to the target.
Every candidate is then verified by its exact word edit distance.  Items too
short for this are looked up word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scripts without spaces: Thai to Myanmar, Khmer, kana, Chinese characters with their extensions.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U000323af"
# There, every letter is a word.
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|(?=\w)[{_UNSPACED}]")
# Parts of items are embedded over as many steps as the largest of these that they have words.
_STEPS = (4, 8, 12, 24)
_SAMPLES = 3
_BLOCK_WORDS = 1 << 20
# Unknown words after each document: no embedding reads on into the next one.
_GAP = np.zeros(2 * _STEPS[-1], np.int64)

def part_starts(length: int) -> list[int]:
    """Places in an item of ``length`` words from which it is embedded: its start, two fifths in, and on through long items."""
    apart = max(1, min(2 * length // 5, length - _STEPS[0], _STEPS[-1]))
    return [at for at in range(0, length, apart) if at == 0 or length - at >= (_STEPS[0] if at == apart else _STEPS[-1])]


LEAKS = "doc_id long, item_id long, edits int, item_words int, first_word long, last_word long"


def edit_search(item: list[int], text: np.ndarray, most: int) -> tuple[int, int] | None:
    """Least edits between ``item`` and any stretch of ``text``, and where that ends; None above ``most``.

    Myers' bit-parallel dynamic program over whole words.
    """
    n = len(item)
    masks: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        masks[word] |= 1 << i
    full, last = (1 << n) - 1, 1 << (n - 1)
    up, down, score, best = full, 0, n, (most + 1, -1)
    for at, word in enumerate(text.tolist()):
        match = masks.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        score += bool(plus & last) - bool(minus & last)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        if score < best[0]:
            best = score, at + 1
    return best if best[0] <= most else None


@dataclass
class ItemIndex:
    """Sampled embeddings of a block of benchmark items."""

    repetitions: int
    similarity: float
    words: dict[str, int] = field(default_factory=dict)
    items: list[tuple[int, list[int]]] = field(default_factory=list)

    def build(self, texts: list[tuple[int, str]], least_words: int) -> "ItemIndex":
        # An embedding takes some words in any case.
        least = max(least_words, _STEPS[0])
        for item_id, text in texts:
            found = _WORD.findall((text or "").lower())
            if found:
                self.items.append((item_id, [self.words.setdefault(w, len(self.words) + 1) for w in found]))
        self.known = [frozenset(item) for _, item in self.items]
        rng = np.random.default_rng(17)
        size = len(self.words) + 1
        self.mixed = rng.integers(1, 2**63, size, dtype=np.uint64) | np.uint64(1)
        self.walks = rng.integers(0, 2, (self.repetitions, _STEPS[-1], size), dtype=np.int8)
        self.samples = {steps: [np.sort(rng.choice(steps, min(_SAMPLES, steps), replace=False)) for _ in range(self.repetitions)] for steps in _STEPS}
        self.tables: list[dict[int, dict[int, list[tuple[int, int]]]]] = [{} for _ in range(self.repetitions)]
        self.filters: dict[tuple[int, int], np.ndarray] = {}
        self.lengths = {len(item) for _, item in self.items if len(item) >= least}
        bits = max(16, sum(len(part_starts(len(item))) for _, item in self.items if len(item) >= least).bit_length() + 6)
        self.shift = np.uint64(64 - bits)
        by_steps = defaultdict(list)
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for number, (_, item) in enumerate(self.items):
            if len(item) < least:
                self.short[len(item)][int(self.joined(np.array([item]))[0])].append(number)
                continue
            for offset in part_starts(len(item)):
                by_steps[max(s for s in _STEPS if s <= len(item) - offset)].append((number, offset))
        for steps, parts in by_steps.items():
            joined = np.concatenate([np.pad(self.items[i][1][offset : offset + _STEPS[-1]], (0, 2 * _STEPS[-1]))[: 2 * _STEPS[-1]] for i, offset in parts])
            starts = np.arange(len(parts)) * 2 * _STEPS[-1]
            for r in range(self.repetitions):
                table = defaultdict(list)
                for part, key in zip(parts, self.keys(joined, starts, r, (steps,))[steps].tolist()):
                    table[key].append(part)
                self.tables[r][steps] = dict(table)
                self.filters[r, steps] = np.zeros(1 << bits, bool)
                self.filters[r, steps][np.array(list(table), np.uint64) >> self.shift] = True
        return self

    def most_edits(self, length: int) -> int:
        return int((1 - self.similarity) * length + 1e-9)

    def keys(self, text: np.ndarray, starts: np.ndarray, r: int, lengths: tuple[int, ...]) -> dict[int, np.ndarray]:
        """Sampled embedding of the window at every start, for each number of steps."""
        at = starts.copy()
        keys = {steps: np.zeros(len(starts), np.uint64) for steps in lengths}
        for step in range(max(lengths)):
            here = text[at]
            for steps in lengths:
                if step in self.samples[steps][r]:
                    keys[steps] = (keys[steps] ^ self.mixed[here]) * np.uint64(0x9E3779B97F4A7C15)
            at += self.walks[r, step][here]
        return {steps: key ^ (key >> np.uint64(31)) for steps, key in keys.items()}

    def starts(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places where some item's part can start: around them are enough known words of the document to hold the whole item within its edits."""
        known = np.concatenate([[0], np.cumsum(text > 0, dtype=np.int32)])
        at, sizes = np.arange(len(text)), np.diff(ends, prepend=0)
        begin, stop = np.repeat(ends - sizes, sizes), np.repeat(ends, sizes)
        possible = np.zeros(len(text), bool)
        parts = sorted((which, n, offset) for n in self.lengths for which, offset in enumerate(part_starts(n)))
        while parts:
            band = [(n, offset) for which, n, offset in parts if which == parts[0][0] and n <= parts[0][1] * 1.15]
            parts = parts[len(band) :]
            before, after = min(offset for _, offset in band), min(n - offset for n, offset in band)
            around = known[np.minimum(at + after, stop)] - known[np.maximum(at - before, begin)]
            possible |= around >= before + after - max(self.most_edits(n) for n, _ in band)
        return np.flatnonzero(possible)

    def joined(self, rows: np.ndarray) -> np.ndarray:
        """One key for the words of each row, in their order."""
        key = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            key = (key ^ self.mixed[column]) * np.uint64(0x9E3779B97F4A7C15)
        return key

    def exact(self, text: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Like ``search``, for items too short to be embedded: the first exact copy in each document."""
        for length, numbers in self.short.items():
            keys = self.joined(np.lib.stride_tricks.sliding_window_view(text, length))
            at = np.flatnonzero(np.isin(keys, np.array(list(numbers), np.uint64)))
            hits = pd.DataFrame({"document": np.searchsorted(ends, at, "right"), "key": keys[at], "start": at}).drop_duplicates(["document", "key"])
            for document, key, start in hits.itertuples(index=False):
                first = start - (int(ends[document - 1]) if document else 0)
                for number in numbers[key]:
                    yield document, number, 0, first, first + length

    def search(self, text: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """``(document, item, edits, first, last)`` for every item in the documents that end at ``ends``.

        Each document must end with ``_GAP``, so that none is read together with its neighbour.
        """
        yield from self.exact(text, ends)
        starts = self.starts(text, ends)
        documents = np.searchsorted(ends, starts, "right")
        firsts = np.concatenate([[0], ends])[documents]
        padded = np.pad(text, (0, _STEPS[-1] + 1))
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        tried: set[tuple[int, int, int]] = set()
        for r, tables in enumerate(self.tables if self.lengths else []):
            for steps, keys in self.keys(padded, starts, r, tuple(tables)).items():
                hits = np.flatnonzero(self.filters[r, steps][keys >> self.shift])
                for key, start, document, first in zip(*(column[hits].tolist() for column in (keys, starts, documents, firsts))):
                    for number, offset in tables[steps].get(key, ()):
                        item = self.items[number][1]
                        most = self.most_edits(len(item))
                        # One look covers all starts of the item within the edits allowed; it may start before the document.
                        place = (document, number, (start - offset - first) // (most + 1))
                        if found.get((document, number), (1,))[0] == 0 or place in tried:
                            continue
                        tried.add(place)
                        low = first + max(0, place[2] * (most + 1) - most)
                        high = min(int(ends[document]), first + (place[2] + 1) * (most + 1) + len(item) + 2 * most)
                        # Every item word that the stretch lacks is an edit, which most chance hits fail on.
                        if len(self.known[number].difference(text[low:high].tolist())) > most:
                            continue
                        got = edit_search(item, text[low:high], most)
                        if got and got[0] < found.get((document, number), (most + 1,))[0]:
                            found[document, number] = got[0], max(0, low - first + got[1] - len(item)), low - first + got[1]
        for (document, number), (edits, start, end) in found.items():
            yield document, number, edits, start, end


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, similarity: float = 0.8, repetitions: int = 12, least_words: int = 5, items_at_once: int = 50_000) -> DataFrame:
    """Benchmark items that occur in documents: see ``LEAKS``, one row for each document and item.

    ``docs`` has ``doc_id, text``; ``benchmark`` has ``item_id, text``.  An item
    is found where its word edit distance to a stretch of the text is at most
    ``1 - similarity`` of its words; the best stretch is reported, by word
    positions.  Items of fewer than ``least_words`` words are found as exact
    copies only, at their first place.  Null items and those without words are
    left out.  Case and punctuation don't count; in scripts without spaces every
    letter is a word.

    Items are sent to every task in blocks of ``items_at_once``; a larger
    benchmark takes several passes over the documents.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // items_at_once))
    found = None
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        leaks = _search(docs, sorted(map(tuple, part.collect()), key=str), repetitions, similarity, least_words)
        found = leaks if found is None else found.unionAll(leaks)
    return found


def _search(docs: DataFrame, items: list[tuple[int, str]], repetitions: int, similarity: float, least_words: int) -> DataFrame:
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = ItemIndex(repetitions, similarity).build(items, least_words)
        get = index.words.get
        ids, parts, size = [], [], 0

        def rows() -> pd.DataFrame:
            text = np.concatenate(parts)
            leaks = [(ids[d], index.items[i][0], edits, len(index.items[i][1]), first, last) for d, i, edits, first, last in index.search(text, np.cumsum([len(p) for p in parts]))]
            frame = pd.DataFrame(leaks, columns=[c.split()[0] for c in LEAKS.split(", ")])
            return frame.astype({"doc_id": "Int64", "item_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = _WORD.findall((text or "").lower())
                parts.append(np.concatenate([np.fromiter(map(get, words, repeat(0)), np.int64, len(words)), _GAP]))
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                size += len(words)
                if size >= _BLOCK_WORDS:
                    yield rows()
                    ids, parts, size = [], [], 0
        if ids:
            yield rows()

    return docs.select("doc_id", "text").mapInPandas(searched, LEAKS)
