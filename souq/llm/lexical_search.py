"""Ranked lexical search: the best documents for each item of a query set.

Documents are scanned once for the terms of the items; what is kept of each is
a short list of its query terms and their counts.  Every task then ranks its own
documents term at a time, rarest term first, with one accumulator for each
document that holds a term.  Once the terms that remain can't lift a new
document to the k-th best partial score, no more accumulators are made; those
that exist are updated to their exact score.  Only the best few documents of
each task are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage

# ASCII letters and digits and everything beyond ASCII make up terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
_STEP = 1 << 20
RANKED = "item_id long, doc_id long, score long"


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a whole UTF-8 text, in lists from about a megabyte each."""
    data, at = (text or b"").translate(_TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + _STEP)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


@dataclass
class Queries:
    """Items with their terms (number, repeats), rarest first, and the weight of every term."""

    ids: list[int | None]
    terms: list[list[tuple[int, int]]]
    weights: np.ndarray

    @classmethod
    def weigh(cls, items: list[tuple[int | None, Counter]], holding: dict[int, int], documents: int) -> Queries:
        """``holding`` has the number of documents with each term."""
        vocabulary = 1 + max((term for _, counts in items for term in counts), default=0)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(vocabulary)], np.int64)
        rarest = [sorted(counts.items(), key=lambda pair: (holding.get(pair[0], 0), pair[0])) for _, counts in items]
        return cls([item_id for item_id, _ in items], rarest, weights)


def accumulate(query: list[tuple[int, int]], postings: Callable[[int], tuple[np.ndarray, np.ndarray]], bounds: np.ndarray, size: int, top: int, least: int) -> np.ndarray:
    """Scores of ``size`` documents for one item, exact for all that can be among the ``top`` best.

    ``postings`` gives the places and gains of a term, ``bounds`` the largest
    gain of each term, and ``least`` a score that ``top`` other documents reach.
    """
    scores = np.zeros(size, np.int64)
    ahead = int(sum(repeats * bounds[term] for term, repeats in query))
    reached, creating = 0, True
    for term, repeats in query:
        if creating and ahead < max(reached, least):
            if size > top:
                least = max(least, int(np.partition(scores, -top)[-top]))
            creating = ahead >= least
        places, gains = postings(term)
        if not creating:
            kept = scores[places] > 0
            places, gains = places[kept], gains[kept]
        scores[places] += repeats * gains
        most = int(repeats * bounds[term])
        ahead -= most
        reached += most
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores above 0, equal scores by ascending id."""
    found = np.flatnonzero(scores)
    if len(found) > top:
        found = found[scores[found] >= np.partition(scores[found], -top)[-top]]
    return found[np.lexsort((ids[found], -scores[found]))][:top]


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: terms in all and the known ones with their counts, for documents with any term."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                counts, size = Counter(), 0
                for words in terms(text.as_py()):
                    size += len(words)
                    counts.update(map(vocabulary.get, words))
                counts.pop(None, None)
                sizes.append(size)
                found.append(counts)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(map(list, found), pa.list_(pa.int32())), pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scanned, "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0")


def _search(docs: DataFrame, items: list[tuple[int | None, list[str]]], top: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    counted = []
    for item_id, texts in items:
        words = Counter(word for text in texts for part in terms(text.encode("utf-8", "replace")) for word in part)
        counted.append((item_id, Counter({vocabulary.setdefault(word, len(vocabulary)): n for word, n in words.items()})))
    postings = cut_lineage(_postings(docs, vocabulary))
    documents, length = postings.agg(F.count("*"), F.sum("n")).first()
    # One row for each term of the items at most.
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    queries = Queries.weigh(counted, holding, documents)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        last = np.iinfo(np.int64).max
        for batch in batches:
            ids = batch.column("doc_id").fill_null(last).to_numpy()
            norms = np.array([25 + 75 * n * documents // length for n in batch.column("n").to_pylist()], np.int64)
            term, times = (batch.column(name).flatten().to_numpy() for name in ("terms", "counts"))
            place = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
            gain = queries.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norms[place]))
            bounds = np.zeros(len(queries.weights), np.int64)
            np.maximum.at(bounds, term, gain)
            order = np.argsort(term, kind="stable")
            place, gain = place[order], gain[order]
            ends = np.searchsorted(term[order], np.arange(len(queries.weights) + 1))
            own = lambda t: (place[ends[t] : ends[t + 1]], gain[ends[t] : ends[t + 1]])
            for number, query in enumerate(queries.terms):
                scores, kept = held[number]
                least = int(scores[-1]) if len(scores) == top else 0
                fresh = accumulate(query, own, bounds, len(ids), top, least)
                best = _best(fresh, ids, top)
                scores, kept = np.concatenate([scores, fresh[best]]), np.concatenate([kept, ids[best]])
                best = _best(scores, kept, top)
                held[number] = scores[best], kept[best]
        for item_id, (scores, kept) in zip(queries.ids, held):
            columns = [pa.array([item_id] * len(kept), pa.int64()), pa.array(kept, mask=kept == last), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return postings.mapInArrow(ranked, RANKED)


def search(docs: DataFrame, items: DataFrame, *, top: int = 10, bytes_at_once: int = 1 << 24) -> DataFrame:
    """The ``top`` best documents of each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text``; ``items`` has ``item_id, text``.  Scores are
    integers that grow with rare terms and fall with long documents; equal
    scores go by ascending id, missing ids last.  Rows with the same id are
    documents of their own.  Null texts and texts without terms are never found
    and find nothing; different texts of one item count together.

    Items are sent to every task in blocks of about ``bytes_at_once`` bytes of
    text; a larger query set takes several passes over the documents.
    """
    asked = items.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // bytes_at_once))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        texts: dict[int | None, list[str]] = {}
        for item_id, text in sorted(map(tuple, part.collect()), key=str):
            texts.setdefault(item_id, []).append(text)
        ranked = _search(docs, list(texts.items()), top)
        found = ranked if found is None else found.unionAll(ranked)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
