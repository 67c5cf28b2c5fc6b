"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's word shingles.  Fingerprints within a few bits of each other are found
through covering masks: every bit position gets a nonzero vector of
``radius + 1`` bits, and mask ``v`` keeps the positions whose vector has an odd
product with ``v``.  Any ``radius`` positions are left out together by some
mask, so every pair within the radius agrees in some table: nothing is missed.

Work is done on distinct fingerprints only.  A bucket of two is a pair; larger
ones are linked inside one task, and those with many members are first split by
further masks, so no bucket is ever compared as a whole.
"""

from __future__ import annotations

import random
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage
from souq.functions.components import components

_BITS = 64
_CHUNK = 1 << 15


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned 64-bit fingerprint of one whole text; 0 if it has no word (or is null)."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z, only ASCII white space
    if not words:
        return 0
    if len(words) <= shingle:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(_BITS, np.int64)
    for start in range(0, n, _CHUNK):
        part = hashes[start : start + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """The fingerprint of each whole text as a (signed) long."""

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return printed(text)


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """``2 ** (radius + 1) - 1`` signed masks; any ``radius`` bits are all left out by at least one."""
    count = 2 ** (radius + 1) - 1
    vectors = [1 + i % count for i in range(_BITS)]
    random.Random(seed).shuffle(vectors)
    masks = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, count + 1)]
    return [m - (1 << _BITS) if m >> (_BITS - 1) else m for m in masks]


def _spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within the radius do."""
    values = np.unique(prints)
    near = np.bitwise_count(values.view(np.uint64)[:, None] ^ values.view(np.uint64)[None, :]) <= radius
    open_, links = np.ones(len(values), bool), []
    for start in range(len(values)):
        if not open_[start]:
            continue
        front = np.array([start])
        open_[start] = False
        while len(front):
            front = np.flatnonzero(near[front].any(axis=0) & open_)
            open_[front] = False
            links.extend((int(values[start]), int(values[i])) for i in front)
    return links


def near_links(prints: DataFrame, radius: int, *, bucket_limit: int = 1024) -> DataFrame:
    """Links ``a, b`` that join all fingerprints (``fp``, distinct) within ``radius`` bits.

    Two fingerprints are connected by links exactly if a chain of pairs within
    the radius connects them.
    """

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def spanning(buckets: pd.Series) -> pd.Series:
        return buckets.map(lambda members: [{"a": a, "b": b} for a, b in _spanning_links(np.asarray(members, np.int64), radius)])

    links, level = None, 0
    members = prints.select(F.lit(0).cast("long").alias("parent"), "fp")
    while True:
        masks = F.array(*(F.lit(m).cast("long") for m in covering_masks(radius, level)))
        keyed = members.select("parent", "fp", F.posexplode(masks).alias("table", "mask")).select(
            F.xxhash64("parent", "table", F.col("fp").bitwiseAND(F.col("mask"))).alias("bucket"), "fp"
        )
        sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1")
        sizes = cut_lineage(sizes)
        pairs = sizes.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)).select("a", "b")
        small = keyed.join(sizes.where((F.col("n") > 2) & (F.col("n") <= bucket_limit)).select("bucket"), "bucket")
        inside = small.groupBy("bucket").agg(F.collect_list("fp").alias("members")).select(F.explode(spanning("members")).alias("link")).select("link.*")
        found = pairs.unionAll(inside)
        links = found if links is None else links.unionAll(found)
        large = sizes.where(F.col("n") > bucket_limit).select("bucket")
        if large.isEmpty():
            return links.distinct()
        members = cut_lineage(keyed.join(large, "bucket").select(F.col("bucket").alias("parent"), "fp").distinct())
        level += 1


def near_duplicates(docs: DataFrame, *, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``docs`` has ``doc_id, text``; other columns are ignored.  ``fingerprint``
    is 16 lower-case hex digits.  ``component_id`` is the smallest ``doc_id``
    reachable over fingerprints at most ``radius`` bits apart.  Texts without a
    word (null, empty, white space) have fingerprint zero and are linked like
    any other.  Repeated rows stay repeated; a null ``doc_id`` never becomes a
    component id unless its whole component has none.
    """
    printed = cut_lineage(docs.select("doc_id", fingerprint("text", shingle).alias("fp")))
    classes = printed.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(classes.select("fp"), radius))
    rooted = classes.join(roots, classes["fp"] == roots["node"], "left").select("fp", F.coalesce("root", "fp").alias("root"), "first")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.select("fp", "root").join(smallest, "root").select("fp", "component_id")
    return printed.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
