"""Order history kept current from the feed: a row for every applied update or carrier event.

Each micro-batch settles its messages against the orders as all earlier
micro-batches left them.  Of what those applied, the last value given for each
column of an order is kept, so a restart continues where it stopped.  A message delivered again is skipped and
none is dropped for lateness.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souq.operators.settlement import APPLIED_DDL, history_rows, lasting_rows, settle, settled_orders
from souq.sources import feeds
from souq.sources.tables import Tables
from souq.streaming.runner import batch_writer, drain, read_batches, read_stream, run_folders
from souq.streaming.state import BatchState


def start_history_stream(
    feed_stream: DataFrame, orders: DataFrame, bookings: DataFrame, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the query; applied messages go to the folder ``applied`` under ``output``.

    ``trigger`` takes ``DataStreamWriter.trigger`` arguments; the default processes what is available and stops.
    """
    write = batch_writer(os.path.join(output, "applied"))
    state = BatchState(os.path.join(output, "lasting"), APPLIED_DDL, lasting_rows)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        now = settled_orders(orders, state.before(batch.sparkSession, batch_id))
        applied, _ = settle(feeds.status_updates(batch, dedupe=False), feeds.carrier_events(batch, dedupe=False), now, bookings)
        applied = applied.persist()
        write(applied, batch_id)
        state.add(lasting_rows(applied), batch_id)
        applied.unpersist()
        batch.unpersist()

    return (
        feed_stream.where(F.col("kind").isin("status", "carrier"))
        .dropDuplicates(["seq"])
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def order_history_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Run the stream over everything in the feed now and return the history: ``seq, order_id, status, changed_by, notes``."""
    checkpoint, output = run_folders(spark, "order_history_stream", run)
    t = Tables(spark, data_dir)
    drain(start_history_stream(read_stream(spark, data_dir, "inbound_messages"), t.shop_orders, t.carrier_bookings, checkpoint, output))
    applied = read_batches(spark, os.path.join(output, "applied"), APPLIED_DDL)
    return history_rows(applied).select((-F.col("id")).alias("seq"), "order_id", "status", "changed_by", "notes")
