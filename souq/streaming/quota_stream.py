"""Continuous request-rate counts over the request log.

Event time is ``received_at``; rows may arrive up to ``lateness`` after
later-stamped ones.  The watermark bounds both the de-duplication state
(a record delivered twice counts once) and the window state: a window's
count is final once the watermark passes its end; it is written then, once, and
its state is dropped.  Windows that are still open are read from the stream's
state, so their counts so far are known at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souq.operators.quota import GENERAL_LIMIT, api_requests
from souq.streaming.runner import batch_writer, drain, found_folders, read_batches, read_stream, run_folders

OUTPUT_DDL = "client string, window_start timestamp_ntz, window_end timestamp_ntz, hits bigint, over_quota bigint"
LATENESS = "3 hours"


def quota_counts(log_stream: DataFrame, window: str, max_hits: int, lateness: str = LATENESS) -> DataFrame:
    """Streaming per-client window counts with a lateness bound."""
    timed = log_stream.withColumn("_t", F.col("received_at").cast("timestamp")).withWatermark("_t", lateness)
    unique = timed.dropDuplicatesWithinWatermark(["seq"]).where(api_requests())
    counted = unique.groupBy("client", F.window("_t", window).alias("w")).agg(F.count(F.lit(1)).alias("hits"))
    return _as_output(counted, max_hits)


def _as_output(counted: DataFrame, max_hits: int) -> DataFrame:
    """The columns of ``OUTPUT_DDL`` from ``client, w, hits``."""
    return counted.select(
        "client",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "hits",
        F.greatest(F.col("hits") - F.lit(max_hits), F.lit(0)).cast("bigint").alias("over_quota"),
    )


def start_quota_stream(
    log_stream: DataFrame,
    checkpoint: str,
    output: str,
    window: str = GENERAL_LIMIT[0],
    max_hits: int = GENERAL_LIMIT[1],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the counting query, which writes closed windows to ``output``; it resumes from ``checkpoint`` when that exists.

    ``trigger`` takes ``DataStreamWriter.trigger`` arguments; the default processes what is available and stops.
    """
    counts = quota_counts(log_stream, window, max_hits)
    return (
        counts.writeStream.outputMode("append")
        .foreachBatch(batch_writer(output))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def closed_counts(spark: SparkSession, output: str) -> DataFrame:
    """The final count of every closed window, with the ``batch_id`` that wrote it."""
    return read_batches(spark, output, OUTPUT_DDL)


def open_counts(spark: SparkSession, checkpoint: str, max_hits: int = GENERAL_LIMIT[1]) -> DataFrame:
    """Counts so far of the windows that late requests can still reach, as of the last finished micro-batch."""
    state = spark.read.format("statestore").option("operatorId", _counter(spark, checkpoint)["operatorId"]).load(checkpoint)
    return _as_output(state.select("key.client", F.col("key.window").alias("w"), F.col("value.count").alias("hits")), max_hits)


def _counter(spark: SparkSession, checkpoint: str) -> Row:
    """What the stream's checkpoint says of its window counts."""
    return spark.read.format("state-metadata").load(checkpoint).where(F.col("operatorName") == "stateStoreSave").first()


def current_counts(spark: SparkSession, checkpoint: str, output: str, max_hits: int = GENERAL_LIMIT[1]) -> DataFrame:
    """Closed and open windows together, each once."""
    closed = closed_counts(spark, output)
    if not found_folders(spark, f"{checkpoint}/commits/[0-9]*"):
        return closed.drop("batch_id")
    # A micro-batch that wrote its windows but didn't finish still has them in its state.
    finished = F.col("batch_id") <= _counter(spark, checkpoint)["maxBatchId"]
    return closed.where(finished).drop("batch_id").unionByName(open_counts(spark, checkpoint, max_hits))


def request_quota_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Run the stream over everything in the request log now, and return the counts of all windows."""
    checkpoint, output = run_folders(spark, "request_quota_stream", run)
    drain(start_quota_stream(read_stream(spark, data_dir, "request_log"), checkpoint, output))
    return current_counts(spark, checkpoint, output)
