"""Continuous user notifications for new orders and applied status updates.

Repeated deliveries are dropped by ``seq``, however late they come; each
micro-batch is then a plain DataFrame, so it goes through the same batch
operators as the batch jobs (order placement against opening stock, status
update validation, notice builders).  Every notice is keyed ``user_<id>``
for delivery.  Each micro-batch is written once, also when it is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souq.functions.ids import message_id
from souq.operators import notices, placement, status
from souq.sources import feeds
from souq.sources.tables import Tables
from souq.streaming.runner import batch_writer, drain, read_batches, read_stream, run_folders

OUTPUT_DDL = "source_seq bigint, user_id bigint, source string, type string, channel string, message string"


def batch_notices(batch: DataFrame, products: DataFrame, regions: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Notices for one batch of distinct feed messages."""
    requests = feeds.order_requests(batch, dedupe=False)
    decided = placement.place_order_requests(requests, products, regions)
    placed = decided.where("accepted").select(
        "seq", message_id(F.col("seq")).alias("order_id"), "user_id", F.col("user_id").alias("_buyer")
    )
    # A buyer who is also an admin gets one notice per order, the buyer's.
    new_order = (
        notices.order_notifications(placed, users, keep=("seq", "_buyer"))
        .where((F.col("recipient") == "buyer") | ~F.col("user_id").eqNullSafe(F.col("_buyer")))
        .select(F.col("seq").alias("source_seq"), "user_id", F.lit("order").alias("source"), "type", "message")
    )
    valid = status.valid_status_updates(feeds.status_updates(batch, dedupe=False), orders)
    changed = notices.status_notifications(valid, orders).select(
        F.col("seq").alias("source_seq"), "user_id", F.lit("status").alias("source"), "type", "message"
    )
    both = new_order.unionByName(changed)
    return both.select("source_seq", "user_id", "source", "type", notices.channel(F.col("user_id")).alias("channel"), "message")


def start_notification_stream(
    feed_stream: DataFrame,
    tables: Tables,
    checkpoint: str,
    output: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the query; each micro-batch's notices go to their own folder.

    ``trigger`` takes ``DataStreamWriter.trigger`` arguments; the default processes what is available and stops.
    """
    write = batch_writer(output)
    products, regions = tables.shop_products, tables.shipping_regions
    orders, users = tables.shop_orders, tables.shop_users

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two branches (orders and status updates): keep it
        # so the de-duplicated micro-batch is computed once.
        batch = batch.persist()
        write(batch_notices(batch, products, regions, orders, users), batch_id)
        batch.unpersist()

    return (
        feed_stream.dropDuplicates(["seq"])
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def notification_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Run the stream over everything in the feed now and return all notices."""
    checkpoint, output = run_folders(spark, "notification_stream", run)
    tables = Tables(spark, data_dir)
    drain(start_notification_stream(read_stream(spark, data_dir, "inbound_messages"), tables, checkpoint, output))
    return read_batches(spark, output, OUTPUT_DDL).drop("batch_id")
