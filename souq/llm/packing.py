"""Packing token sequences with bounded-space online best fit.

Documents are cut into pieces of at most one sequence.  Each packing task takes
its pieces in runs dealt at random, the longest of a run first, and keeps a fixed number of open bins,
indexed by a bitset over their free space: the lowest set bit from a piece's
length on is the bin it fits best.  When all bins are open and none fits, the
fullest one closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage
from souq.llm.vocabularies import byte_level_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: Iterable[int], capacity: int, open_bins: int) -> list[tuple[int, int]]:
    """Bin number and offset of every piece, in order; bins are numbered from 0 as they open."""
    free_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    bitset, opened, n_open, places = 0, 0, 0, []
    for length in lengths:
        fitting = bitset >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = free_bins[free].pop()
            if not free_bins[free]:
                bitset ^= 1 << free
        else:
            if n_open == open_bins:
                fullest = (bitset & -bitset).bit_length() - 1
                free_bins[fullest].pop()
                if not free_bins[fullest]:
                    bitset ^= 1 << fullest
                n_open -= 1
            free, number = capacity, opened
            opened += 1
            n_open += 1
        places.append((number, capacity - free))
        left = free - length
        if left:
            free_bins[left].append(number)
            bitset |= 1 << left
        else:
            n_open -= 1
    return places


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Pieces of every document (``doc_id, text``): see ``PIECES``.

    A document is the token ids of its whole text followed by ``end_id``; a
    null text counts as empty.  Longer documents are cut into full pieces, the
    first of which may be shorter.  ``ids_crc32`` is over little-endian 32-bit ids.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_level_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def pack(pieces: DataFrame, capacity: int, *, open_bins: int = 4096, pieces_per_task: int = 250_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; no sequence is longer than ``capacity``.

    Full pieces are sequences of their own.  The others are dealt at random over tasks of about
    ``pieces_per_task`` pieces, whose last open bins are all that is left
    partly filled.  Sequence ids are unique but have gaps.
    """
    pieces = cut_lineage(pieces)
    tasks = max(1, round(pieces.count() / pieces_per_task))
    schema = f"{PIECES}, sequence_id long, offset long"
    order = [F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece"), F.col("ids_crc32")]

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame(columns=["length", "task"])], ignore_index=True)
        for task, own in rows.groupby("task", sort=False):
            run = np.arange(len(own)) // (2 * open_bins)
            own = own.iloc[np.lexsort((-own["length"].to_numpy(int), run))]
            places = np.array(best_fit(own["length"].tolist(), capacity, open_bins), np.int64).reshape(-1, 2)
            own = own.drop(columns="task")
            own["sequence_id"], own["offset"] = (int(task) << 40) + places[:, 0], places[:, 1]
            yield own

    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(tasks)))
    return dealt.repartition(tasks, "task").sortWithinPartitions("task", *order).mapInPandas(placed, schema)
