"""Continuous ingestion of the inbound feed into typed tables.

Each micro-batch of distinct messages is split by kind into typed order,
status and carrier tables, and malformed bodies go to a quarantine table
with their raw text.  Repeated deliveries are dropped, however late they come;
every output writes each micro-batch once, so a stopped stream
resumes from its checkpoint without losing or repeating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souq.sources import feeds
from souq.streaming.runner import batch_writer, drain, read_batches, read_stream, run_folders

MESSAGES_DDL = (
    "seq bigint, received_at timestamp_ntz, kind string, user_id bigint, malformed boolean, order_id bigint, "
    "status string, shipment_id string, tracking_number string, item_count int"
)
OUTPUTS = ("messages", "orders", "status_updates", "carrier_events", "quarantine")


def typed_outputs(batch: DataFrame) -> dict[str, DataFrame]:
    """The typed tables of one batch of distinct messages."""
    orders = feeds.order_requests(batch, dedupe=False).where(~F.col("malformed")).drop("malformed")
    updates = feeds.status_updates(batch, dedupe=False).where(~F.col("malformed")).drop("malformed")
    return {
        "messages": feeds.ingest_inbound_messages(batch),
        "orders": orders,
        "status_updates": updates,
        "carrier_events": feeds.carrier_events(batch, dedupe=False),
        "quarantine": feeds.parse_messages(batch, dedupe=False)
        .where("malformed")
        .select("seq", "received_at", "kind", "user_id", "body"),
    }


def start_ingest_stream(
    feed_stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start ingestion; each output table gets one folder per micro-batch under ``output``."""
    writers = {name: batch_writer(os.path.join(output, name)) for name in OUTPUTS}

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, rows in typed_outputs(batch).items():
            writers[name](rows, batch_id)
        batch.unpersist()

    return (
        feed_stream.dropDuplicates(["seq"])
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def ingest_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Ingest everything in the feed now; returns the typed view of every message ingested."""
    checkpoint, output = run_folders(spark, "ingest_stream", run)
    drain(start_ingest_stream(read_stream(spark, data_dir, "inbound_messages"), checkpoint, output))
    return read_batches(spark, os.path.join(output, "messages"), MESSAGES_DDL).drop("batch_id")
