"""Keyed state of a feed stream, read at the same cost after many micro-batches as after a few.

Every micro-batch writes only the rows it adds.  Each ``every`` batches these are
merged with the last snapshot into a new one, so what a micro-batch reads is one
snapshot and fewer than ``every`` small folders, all found by name.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from souq.streaming.runner import batch_writer, committed


class BatchState:
    """State rows of ``ddl`` under ``path``.

    ``merge`` takes rows of several micro-batches and returns those still
    needed, a bounded number for each key.  Snapshots are never changed once
    written: all but the last two may be deleted to save space.
    """

    def __init__(self, path: str, ddl: str, merge: Callable[[DataFrame], DataFrame], every: int = 20):
        self.added, self.snapshots = os.path.join(path, "added"), os.path.join(path, "snapshots")
        self.ddl, self.merge, self.every = ddl, merge, every

    def folders(self, spark: SparkSession, batch_id: int, snapshot: int | None = None) -> list[str]:
        """Folders that hold the state as the batches before ``batch_id`` left it, from the given or last snapshot on."""
        snapshot = (batch_id - 1) // self.every * self.every if snapshot is None else snapshot
        names = [(self.snapshots, snapshot)] if snapshot > 0 else []
        names += [(self.added, batch) for batch in range(snapshot + 1 if names else 0, batch_id)]
        return [folder for path, batch in names for folder in committed(spark, path, str(batch))]

    def _merged(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return self.merge(spark.read.schema(self.ddl).parquet(*folders)) if folders else spark.createDataFrame([], self.ddl)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state as the batches before ``batch_id`` left it."""
        return self._merged(spark, self.folders(spark, batch_id))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch, once, and a snapshot when one is due."""
        batch_writer(self.added)(rows, batch_id)
        if batch_id > 0 and batch_id % self.every == 0:
            spark = rows.sparkSession
            batch_writer(self.snapshots)(self._merged(spark, self.folders(spark, batch_id + 1, batch_id - self.every)), batch_id)
