"""Runnable order-processing, feed, shipping, quota and data-quality jobs.

Feeds (``inbound_messages``, ``carrier_bookings``, ``request_log``) are read
from the same data folder as the shop tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage
from souq.operators import notices, placement, quality, quota, settlement, shipping, status
from souq.sources import feeds
from souq.sources.tables import Tables


def ingest_inbound_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.ingest_inbound_messages(Tables(spark, data_dir).inbound_messages)


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_users(Tables(spark, data_dir).shop_users)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_products(Tables(spark, data_dir).shop_products)


def validate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_categories(Tables(spark, data_dir).shop_categories)


def validate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_regions(Tables(spark, data_dir).shipping_regions)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_orders(Tables(spark, data_dir).inbound_messages)


def validate_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_status_updates(Tables(spark, data_dir).inbound_messages)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    names = (
        "shop_users",
        "shop_categories",
        "shop_products",
        "shop_orders",
        "order_items",
        "order_status_history",
        "notifications",
        "shipping_regions",
    )
    return quality.constraint_audit({n: getattr(t, n) for n in names})


def place_order_requests(spark: SparkSession, data_dir: str, mode: str = "snapshot") -> DataFrame:
    t = Tables(spark, data_dir)
    requests = feeds.order_requests(t.inbound_messages)
    return placement.place_order_requests(requests, t.shop_products, t.shipping_regions, mode=mode)


def place_order_requests_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_order_requests(spark, data_dir, mode="serial")


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return placement.lost_sales(feeds.order_requests(t.inbound_messages), t.shop_products)


def apply_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return status.apply_status_updates(feeds.status_updates(t.inbound_messages), t.shop_orders)


def status_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    valid = status.valid_status_updates(feeds.status_updates(t.inbound_messages), t.shop_orders)
    return notices.status_notifications(valid, t.shop_orders)


def apply_carrier_webhooks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    applied = status.apply_carrier_events(feeds.carrier_events(t.inbound_messages), t.shop_orders)
    return applied.select("seq", "order_id", "old_status", "new_status")


def unmatched_carrier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return status.unmatched_carrier_events(feeds.carrier_events(t.inbound_messages), t.shop_orders)


def resolve_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return shipping.order_zones(t.shop_orders, t.delivery_zones)


def shipment_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return shipping.shipment_manifest(t.shop_orders, t.delivery_zones)


def book_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    valid = status.valid_status_updates(feeds.status_updates(t.inbound_messages), t.shop_orders)
    return shipping.book_shipments(valid, t.shop_orders, t.delivery_zones, t.carrier_bookings)


def request_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota.request_quota(Tables(spark, data_dir).request_log)


def auth_request_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota.auth_request_quota(Tables(spark, data_dir).request_log)


def strict_request_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota.strict_request_quota(Tables(spark, data_dir).request_log)


def _placement(spark: SparkSession, data_dir: str, mode: str = "snapshot"):
    t = Tables(spark, data_dir)
    requests = feeds.order_requests(t.inbound_messages)
    decisions = placement.place_order_requests(requests, t.shop_products, t.shipping_regions, mode=mode)
    return t, requests, decisions


def placed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted order requests as new pending orders (ids derived from the request's ``seq``)."""
    _, requests, decisions = _placement(spark, data_dir)
    return placement.placed_orders(decisions, requests)


def placed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the new orders, priced at current price and wholesale price."""
    t, requests, decisions = _placement(spark, data_dir)
    return placement.placed_lines(decisions, requests, t.shop_products)


def stock_after_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products table after the new orders took their stock (no floor at zero)."""
    t, requests, decisions = _placement(spark, data_dir)
    lines = placement.placed_lines(decisions, requests, t.shop_products)
    return placement.decrement_stock(t.shop_products, lines).select("id", "stock")


def status_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows appended by valid status updates, one per update."""
    t = Tables(spark, data_dir)
    return status.status_history_rows(status.valid_status_updates(feeds.status_updates(t.inbound_messages), t.shop_orders))


def rejected_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status updates left out, with the reason."""
    t = Tables(spark, data_dir)
    return status.rejected_status_updates(feeds.status_updates(t.inbound_messages), t.shop_orders)


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound messages whose body is not a JSON object, kept with their raw text."""
    return feeds.quarantine(Tables(spark, data_dir).inbound_messages)


def carrier_booking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON carrier booking request per order waiting to ship."""
    t = Tables(spark, data_dir)
    return shipping.manifest_documents(shipping.shipment_manifest(t.shop_orders, t.delivery_zones))


def carrier_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows for applied carrier events, made by the order's owner and quoting the carrier."""
    t = Tables(spark, data_dir)
    applied = status.apply_carrier_events(feeds.carrier_events(t.inbound_messages), t.shop_orders)
    return status.carrier_history_rows(applied, t.shop_orders)


def orders_after_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next orders table after the feed's valid status updates; changed rows get ``updated_at``."""
    t = Tables(spark, data_dir)
    return orders_after_updates(t.shop_orders, feeds.status_updates(t.inbound_messages))


def orders_after_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """``orders`` after the valid ones among ``updates``."""
    changes = status.apply_status_updates(updates, orders)
    last_at = status.valid_status_updates(updates, orders).groupBy("order_id").agg(F.max("received_at").alias("_at"))
    return status.updated_orders(orders, changes.drop("updates_applied").join(last_at, "order_id"), F.col("_at"))


def orders_after_carrier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next orders table after applied carrier events: status, and the delivery date on delivered."""
    t = Tables(spark, data_dir)
    applied = status.apply_carrier_events(feeds.carrier_events(t.inbound_messages), t.shop_orders)
    per_order = status.carrier_order_changes(applied)
    last_at = applied.groupBy("order_id").agg(F.max("received_at").alias("_at"))
    current = t.shop_orders.select(F.col("id").alias("order_id"), F.col("actual_delivery").alias("_was"))
    changes = per_order.join(last_at, "order_id").join(current, "order_id").select(
        "order_id", "status", F.coalesce("_delivered_on", "_was").alias("actual_delivery"), "_at"
    )
    return status.updated_orders(t.shop_orders, changes, F.col("_at"))


def serial_stock_after_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products table after requests were placed one at a time in arrival order."""
    t, requests, decisions = _placement(spark, data_dir, mode="serial")
    lines = placement.placed_lines(decisions, requests, t.shop_products)
    return placement.decrement_stock(t.shop_products, lines).select("id", "stock")


def settle_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order as the whole feed leaves it, with its numbers of applied and refused messages."""
    t = Tables(spark, data_dir)
    applied, refused = settlement.settle(feeds.status_updates(t.inbound_messages), feeds.carrier_events(t.inbound_messages), t.shop_orders, t.carrier_bookings)
    applied = cut_lineage(applied)
    orders = settlement.settled_orders(t.shop_orders, applied)
    per_order = lambda messages, name: messages.groupBy(F.col("order_id").alias("id")).agg(F.count("*").alias(name))
    counted = orders.join(per_order(applied, "applied"), "id", "left").join(per_order(refused, "refused"), "id", "left")
    return counted.select(
        F.col("id").alias("order_id"),
        "status",
        "tracking_number",
        "carrier_shipment_id",
        "carrier_tracking_number",
        "estimated_delivery",
        "actual_delivery",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("applied", "refused")),
    )
