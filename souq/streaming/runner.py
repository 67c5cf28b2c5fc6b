"""Shared plumbing for the streaming jobs: sources, batch-versioned sinks, runs.

Sinks written from ``foreachBatch`` put each attempt at a micro-batch in a new
folder, ``batch_id=N/attempt=...``.  A batch replayed after a failure or restart
is skipped if an attempt was committed (``_SUCCESS`` present), and readers look
at committed attempts only, so output is neither duplicated nor deleted.

Repeated deliveries are dropped by ``seq`` among all earlier messages, however
late they come.  The numbers taken are the stream's own state; for a long feed
keep it on disk (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from souq import schemas
from souq.functions.checkpoints import job_folder
from souq.sources.tables import table_path


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed table of ``data_dir`` read as a stream of its Parquet files."""
    path = table_path(data_dir, name)
    # A one-character class turns the path into a glob, which the file
    # source accepts whether the table is one file or a folder of files.
    pattern = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schemas.schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def found_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders holding the files that match ``pattern``, in order of name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(status.getPath().getParent().toString() for status in found)


def committed(spark: SparkSession, path: str, batch: str = "*") -> list[str]:
    """Folders of finished writes (``_SUCCESS`` present) under ``path``, one for each micro-batch."""
    folders = found_folders(spark, f"{path}/batch_id={batch}/attempt=*/_SUCCESS")
    return list({os.path.dirname(folder): folder for folder in folders}.values())


def batch_writer(path: str):
    """``foreachBatch`` function writing each micro-batch once under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if not committed(batch.sparkSession, path, str(batch_id)):
            batch.write.parquet(os.path.join(path, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}"))

    return write


def read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All committed micro-batch outputs under ``path`` with their ``batch_id``."""
    folders = committed(spark, path)
    if not folders:
        return spark.createDataFrame([], f"{ddl}, batch_id bigint")
    return spark.read.schema(f"{ddl}, batch_id bigint").option("basePath", path).parquet(*folders).drop("attempt")


def run_folders(spark: SparkSession, name: str, run: str | None = None) -> tuple[str, str]:
    """``(checkpoint, output)`` folders of one run of a streaming job under the checkpoint root.

    Passing the same ``run`` again resumes that run from its checkpoint.
    """
    base = os.path.join(job_folder(spark, name), run or uuid.uuid4().hex)
    return os.path.join(base, "checkpoint"), os.path.join(base, "output")


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
