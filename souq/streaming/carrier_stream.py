"""Continuous carrier status updates with one current status per order.

Each micro-batch goes through the same operators as the batch job.  An order's
status before an event is that of its previous event in the batch, or else the
last one that an earlier batch gave it, or else its status in the snapshot.  One
status for each changed order is kept, so a restart continues where the stream
stopped.  A message delivered again is skipped and none is dropped for lateness.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souq.operators.status import apply_carrier_events, carrier_history_rows
from souq.sources import feeds
from souq.sources.tables import Tables
from souq.streaming.runner import batch_writer, drain, read_batches, read_stream, run_folders
from souq.streaming.state import BatchState

OUTPUT_DDL = "seq bigint, order_id bigint, old_status string, new_status string, received_at timestamp_ntz, status string"


STATE_DDL = "order_id bigint, current_status string, batch_id bigint, seq bigint"


def last_statuses(statuses: DataFrame) -> DataFrame:
    """The newest of the given statuses for each order (columns of ``STATE_DDL``)."""
    newest = F.max(F.struct("batch_id", "seq", "current_status")).alias("s")
    return statuses.groupBy("order_id").agg(newest).select("order_id", "s.current_status", "s.batch_id", "s.seq")


def start_carrier_stream(
    feed_stream: DataFrame, orders: DataFrame, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the query; ``changes`` and ``history`` rows go to folders of these names under ``output``.

    ``trigger`` takes ``DataStreamWriter.trigger`` arguments; the default processes what is available and stops.
    """
    folders = {name: os.path.join(output, name) for name in ("changes", "history")}
    write = {name: batch_writer(folder) for name, folder in folders.items()}
    state = BatchState(os.path.join(output, "statuses"), STATE_DDL, last_statuses)

    def process(batch: DataFrame, batch_id: int) -> None:
        current = state.before(batch.sparkSession, batch_id).select("order_id", "current_status")
        applied = apply_carrier_events(feeds.carrier_events(batch, dedupe=False), orders, current).persist()
        write["history"](carrier_history_rows(applied, orders), batch_id)
        write["changes"](applied, batch_id)
        given = applied.select("order_id", F.col("new_status").alias("current_status"), F.lit(batch_id).cast("bigint").alias("batch_id"), "seq")
        state.add(last_statuses(given), batch_id)
        applied.unpersist()

    return (
        feed_stream.where(F.col("kind") == "carrier")
        .dropDuplicates(["seq"])
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def carrier_status_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Run the stream over everything in the feed now and return the applied changes."""
    checkpoint, output = run_folders(spark, "carrier_status_stream", run)
    orders = Tables(spark, data_dir).shop_orders
    drain(start_carrier_stream(read_stream(spark, data_dir, "inbound_messages"), orders, checkpoint, output))
    return read_batches(spark, os.path.join(output, "changes"), OUTPUT_DDL).select("seq", "order_id", "old_status", "new_status")
