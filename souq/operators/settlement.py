"""The whole order feed at once: admin updates and carrier events interleaved as they arrived.

What a message does depends on the messages before it, yet nothing is replayed
one by one.  Whether an update is refused, and which shipment numbers an order
holds at a moment, follows from the admin updates alone; carrier events are then
matched to the numbers held when they arrived; and the status before a message
is that of the order's previous message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage
from souq.functions.ids import message_id
from souq.operators.shipping import latest_bookings
from souq.operators.status import CARRIER_NOTE_PREFIX, classify_carrier_events, last_given, valid_status_updates

# Ids that carrier events name, by the order in which they are looked up: what the event calls it, and where orders hold it.
_NUMBERS = (("shipment", 1, "carrier_shipment_id"), ("tracking", 2, "carrier_tracking_number"), ("tracking", 3, "tracking_number"))

APPLIED_DDL = (
    "seq bigint, received_at timestamp_ntz, order_id bigint, status string, changed_by bigint, notes string, carrier_text string, tracking_number string, "
    "carrier_shipment_id string, carrier_tracking_number string, estimated_delivery date, actual_delivery date"
)
_APPLIED = [column.split()[0] for column in APPLIED_DDL.split(", ")]


def judged_updates(updates: DataFrame, orders: DataFrame, bookings: DataFrame) -> DataFrame:
    """Valid status updates with ``refused`` and the numbers that each sets (NULL: none).

    An update to confirmed or processing books a shipment if its order has
    none.  It is refused if the order's latest booking attempt failed, and
    sets the carrier's numbers if that came through.
    """
    open_orders = orders.select(F.col("id").alias("order_id"), F.col("carrier_shipment_id").isNull().alias("_open"))
    tried = latest_bookings(bookings).select(
        "order_id", "booked", F.col("shipment_id").alias("_shipment"), F.col("tracking_number").alias("_tracking")
    )
    rows = valid_status_updates(updates, orders).join(open_orders, "order_id").join(tried, "order_id", "left")
    asks = F.col("status").isin("confirmed", "processing") & F.col("_open")
    first = F.min(F.when(asks, F.col("seq"))).over(Window.partitionBy("order_id"))
    rows = rows.withColumn("_books", asks & F.coalesce("booked", F.lit(False)) & ((F.col("seq") == first) | F.col("_shipment").isNull()))
    given = {
        "refused": asks & ~F.coalesce("booked", F.lit(True)),
        "carrier_text": F.lit(None).cast("string"),
        "carrier_shipment_id": F.when(F.col("_books"), F.col("_shipment")),
        "carrier_tracking_number": F.when(F.col("_books"), F.col("_tracking")),
        "tracking_number": F.coalesce("tracking_number", F.when(F.col("_books"), F.col("_tracking"))),
    }
    return rows.withColumns(given).select(*_APPLIED, "refused")


def _numbers(rows: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and a row for every shipment number of ``rows``: ``by, rank, number``."""
    listed = F.array(*(F.struct(F.lit(by).alias("by"), F.lit(rank).alias("rank"), F.col(c).alias("number")) for by, rank, c in _NUMBERS))
    return rows.select(*keep, F.explode(listed).alias("n")).select(*keep, "n.*").where("number IS NOT NULL")


def match_as_held(events: DataFrame, orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``seq, order_id`` of the classified carrier events that name an order by a number it held then.

    ``changes`` are updates that set numbers.  A shipment id counts before a
    tracking number, the carrier's before the shop's, then the lowest order id.
    """
    asked = events.select(
        "seq",
        F.explode(F.array(F.struct(F.lit("shipment").alias("by"), F.col("_sid").alias("number")), F.struct(F.lit("tracking").alias("by"), F.col("_tid").alias("number")))).alias("n"),
    ).select("seq", "n.*").where("number IS NOT NULL")
    named = asked.select("by", "number").distinct()
    later = _numbers(changes.withColumnRenamed("seq", "since"), "order_id", "since")
    until = F.lead("since").over(Window.partitionBy("order_id", "rank").orderBy("since"))
    ends = later.groupBy("order_id", "rank").agg(F.min("since").alias("until"))
    opening = _numbers(orders.withColumnRenamed("id", "order_id"), "order_id").join(named, ["by", "number"], "left_semi").join(ends, ["order_id", "rank"], "left")
    held = later.withColumn("until", until).unionByName(opening, allowMissingColumns=True)
    then = (F.col("since").isNull() | (F.col("since") < F.col("seq"))) & (F.col("until").isNull() | (F.col("seq") < F.col("until")))
    return asked.join(held, ["by", "number"]).where(then).groupBy("seq").agg(F.min(F.struct("rank", "order_id"))["order_id"].alias("order_id"))


def settle(updates: DataFrame, events: DataFrame, orders: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every message that changes an order, and the updates refused: ``(applied, refused)``.

    ``updates`` and ``events`` are the feed's status updates and carrier events
    after ``orders``.  ``applied`` has the columns of ``APPLIED_DDL``: the order's
    status after the message, and the other values it sets.  An admin's update
    applies even if the status stays; a carrier event only if it changes.
    """
    judged = cut_lineage(judged_updates(updates, orders, bookings))
    taken = judged.where("NOT refused").drop("refused")
    known = classify_carrier_events(events).where("NOT missing_id AND new_status IS NOT NULL")
    carried = known.join(match_as_held(known, orders, taken), "seq").select(
        "seq",
        "received_at",
        "order_id",
        F.col("new_status").alias("status"),
        F.col("status").alias("carrier_text"),
        F.when(F.col("new_status") == "delivered", F.to_date("received_at")).alias("actual_delivery"),
    )
    before = orders.select(F.col("id").alias("order_id"), F.col("status").alias("_start"), F.col("user_id").alias("_owner"))
    every = taken.unionByName(carried, allowMissingColumns=True).join(before, "order_id")
    previous = F.coalesce(F.lag("status").over(Window.partitionBy("order_id").orderBy("seq")), F.col("_start"))
    from_carrier = F.col("carrier_text").isNotNull()
    applied = every.withColumn("_changes", ~F.col("status").eqNullSafe(previous)).where(~from_carrier | F.col("_changes"))
    applied = applied.withColumn("changed_by", F.when(from_carrier, F.col("_owner")).otherwise(F.col("changed_by"))).select(*_APPLIED)
    return applied, judged.where("refused").select("seq", "received_at", "order_id", "status", F.lit("booking_failed").alias("reason"))


# Values of an order that stay until a message gives another.
_LASTING = ("tracking_number", "carrier_shipment_id", "carrier_tracking_number", "estimated_delivery", "actual_delivery", "notes")


def lasting_rows(applied: DataFrame) -> DataFrame:
    """The applied messages that still show in an order: its last one, and the last to give each value."""
    by_order = Window.partitionBy("order_id")
    last = [F.max("seq").over(by_order), *(F.max(F.when(F.col(c).isNotNull(), F.col("seq"))).over(by_order) for c in _LASTING)]
    return applied.withColumn("_last", F.array(*last)).where(F.array_contains("_last", F.col("seq"))).drop("_last")


def settled_orders(orders: DataFrame, applied: DataFrame) -> DataFrame:
    """The next orders table; ``applied`` may come from several parts of the feed."""
    changes = applied.groupBy(F.col("order_id").alias("id")).agg(
        F.max_by("status", "seq").alias("_status"),
        F.max_by("received_at", "seq").alias("_updated_at"),
        *(last_given(c).alias(f"_{c}") for c in _LASTING),
    )
    renewed = ("status", "updated_at", *_LASTING)
    return orders.join(changes, "id", "left").select(*(F.coalesce(f"_{c}", c).alias(c) if c in renewed else c for c in orders.columns))


def history_rows(applied: DataFrame) -> DataFrame:
    """One history row per applied message; a carrier event quotes the carrier's text."""
    quoted = F.concat(F.lit(CARRIER_NOTE_PREFIX), F.col("carrier_text"))
    return applied.select(
        message_id(F.col("seq")).alias("id"), "order_id", "status", "changed_by", F.coalesce(quoted, "notes").alias("notes"), F.col("received_at").alias("created_at")
    )
