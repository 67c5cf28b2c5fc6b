"""Jobs that apply a batch of changes and write the resulting tables.

Parquet tables are never changed in place: each job writes the next version
of every affected table, plus its side outputs (history, notices, rejects),
into a new output folder.  New orders and history rows take their id from the
source message's ``seq``; other new rows are numbered below the ids in use.  Orders
are partitioned by month of creation so report periods prune whole folders.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage, job_folder
from souq.functions.ids import with_new_ids
from souq.operators import accounts, maintenance, notices, placement, settlement, shipping, status
from souq.plans import processing
from souq.schemas import TOTAL
from souq.sources import feeds
from souq.sources.sinks import export_json, write_bucketed, write_table
from souq.sources.tables import Tables, table_path


def _write_all(out_dir: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    paths = {}
    for name, df in tables.items():
        path = table_path(out_dir, name)
        if name == "shop_orders":
            write_table(df.withColumn("created_month", F.date_format("created_at", "yyyy-MM")), path, ["created_month"])
        else:
            write_table(df, path)
        paths[name] = path
    return paths


def _placement(t: Tables, mode: str) -> dict[str, DataFrame]:
    """What placing the feed's order requests adds to each table, and the requests rejected."""
    requests = feeds.order_requests(t.inbound_messages)
    decisions = cut_lineage(placement.place_order_requests(requests, t.shop_products, t.shipping_regions, mode=mode))
    new_orders = cut_lineage(placement.placed_orders(decisions, requests))
    new_lines = placement.placed_lines(decisions, requests, t.shop_products).drop("line_no")
    order_notes = notices.order_notifications(
        new_orders.select(F.col("id").alias("order_id"), "user_id", "created_at"), t.shop_users, keep=("created_at",)
    )
    titled = order_notes.withColumn(
        "_title", F.when(F.col("recipient") == "buyer", F.lit(notices.BUYER_TITLE)).otherwise(F.lit(notices.ADMIN_TITLE))
    )
    return {
        "shop_orders": new_orders.drop("seq"),
        "order_items": with_new_ids(new_lines.join(new_orders.select(F.col("id").alias("order_id"), "created_at"), "order_id"), t.order_items),
        "order_status_history": placement.creation_history(new_orders),
        "notifications": notices.notification_rows(titled, F.col("_title"), F.col("created_at")),
        "rejected_order_requests": decisions.where(~F.col("accepted")).select("seq", "user_id", "reason"),
    }


def write_order_placement(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "snapshot") -> dict[str, str]:
    """Place the feed's order requests and write orders, lines, history, stock, notices and rejects."""
    t = Tables(spark, data_dir)
    new = _placement(t, mode)
    return _write_all(
        out_dir,
        {
            "shop_orders": t.shop_orders.unionByName(new["shop_orders"], allowMissingColumns=True),
            "order_items": t.order_items.unionByName(new["order_items"], allowMissingColumns=True),
            "order_status_history": t.order_status_history.unionByName(new["order_status_history"]),
            "shop_products": placement.decrement_stock(t.shop_products, new["order_items"]),
            "notifications": t.notifications.unionByName(with_new_ids(new["notifications"], t.notifications)),
            "rejected_order_requests": new["rejected_order_requests"],
        },
    )


def write_next_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Take the shop through its whole feed: all next tables, everything set aside, and totals to accept them by.

    Requests are placed one at a time; status updates and carrier events are
    settled as they came.  The result, also written as ``control_totals``, has a
    row for each changed table: ``table_name, rows_before, rows_added,
    rows_changed, control_total``.
    """
    t = Tables(spark, data_dir)
    new = _placement(t, "serial")
    updates = feeds.status_updates(t.inbound_messages)
    applied, refused = settlement.settle(updates, feeds.carrier_events(t.inbound_messages), t.shop_orders, t.carrier_bookings)
    applied = cut_lineage(applied)
    told = status.valid_status_updates(updates, t.shop_orders).join(refused.select("seq"), "seq", "left_anti")
    owner_notes = notices.status_notifications(told, t.shop_orders).join(told.select("seq", "received_at"), "seq")
    notes = new["notifications"].unionByName(notices.notification_rows(owner_notes, F.lit(notices.STATUS_TITLE), F.col("received_at")))
    history = new["order_status_history"].unionByName(settlement.history_rows(applied))
    added = {**new, "order_status_history": cut_lineage(history), "notifications": with_new_ids(notes, t.notifications)}
    kept = {"shop_orders": settlement.settled_orders(t.shop_orders, applied), "shop_products": placement.decrement_stock(t.shop_products, new["order_items"])}
    tables = ("shop_orders", "order_items", "order_status_history", "shop_products", "notifications")
    following = {name: kept.get(name, getattr(t, name)) for name in tables}
    for name in tables:
        if name in added:
            following[name] = following[name].unionByName(added[name], allowMissingColumns=True)
    _write_all(
        out_dir,
        {
            **following,
            "rejected_order_requests": new["rejected_order_requests"],
            "rejected_status_updates": status.rejected_status_updates(updates, t.shop_orders).unionByName(refused),
            "quarantined_messages": feeds.quarantine(t.inbound_messages),
        },
    )
    changed = {"shop_orders": applied.select("order_id"), "shop_products": new["order_items"].select("product_id")}
    sums = {"shop_orders": F.col("total_amount"), "order_items": F.col("quantity") * F.col("price_at_purchase"), "shop_products": F.col("stock")}
    written = Tables(spark, out_dir)
    totals = []
    for name in tables:
        after = getattr(written, name).agg(F.count("*").alias("_rows"), F.sum(sums.get(name, F.lit(None).cast("int"))).cast(TOTAL).alias("control_total"))
        before = getattr(t, name).agg(F.count("*").alias("rows_before"))
        renewed = changed[name].distinct().agg(F.count("*").alias("rows_changed")) if name in changed else spark.range(1).select(F.lit(0).cast("bigint").alias("rows_changed"))
        row = before.join(after).join(renewed)  # one row each
        totals.append(row.select(F.lit(name).alias("table_name"), "rows_before", (F.col("_rows") - F.col("rows_before")).alias("rows_added"), "rows_changed", "control_total"))
    write_table(reduce(DataFrame.unionAll, totals), table_path(out_dir, "control_totals"))
    return spark.read.parquet(table_path(out_dir, "control_totals"))


def next_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """``write_next_snapshot`` to a new job folder."""
    return write_next_snapshot(spark, data_dir, os.path.join(job_folder(spark, "next_snapshot"), uuid.uuid4().hex))


def write_status_updates(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Apply the feed's status updates: next orders, history rows, owner notices and rejects."""
    t = Tables(spark, data_dir)
    every = feeds.status_updates(t.inbound_messages)
    outcomes = shipping.book_shipments(status.valid_status_updates(every, t.shop_orders), t.shop_orders, t.delivery_zones, t.carrier_bookings)
    failed = shipping.failed_bookings(outcomes, t.carrier_bookings)
    # An update that asked for a booking which failed leaves its order as it was.
    refused = every.where(F.col("status").isin("confirmed", "processing")).join(failed, "order_id", "left_semi")
    refused = refused.select("seq", "received_at", "order_id", "status", F.lit("booking_failed").alias("reason"))
    updates = cut_lineage(every.join(refused.select("seq"), "seq", "left_anti"))
    valid = cut_lineage(status.valid_status_updates(updates, t.shop_orders))
    orders = processing.orders_after_updates(t.shop_orders, updates)
    owner_notes = notices.status_notifications(valid, t.shop_orders).join(valid.select("seq", "received_at"), "seq")
    rows = notices.notification_rows(owner_notes, F.lit(notices.STATUS_TITLE), F.col("received_at"))
    return _write_all(
        out_dir,
        {
            "shop_orders": orders,
            "order_status_history": t.order_status_history.unionByName(status.status_history_rows(valid)),
            "notifications": t.notifications.unionByName(with_new_ids(rows, t.notifications)),
            "rejected_status_updates": status.rejected_status_updates(updates, t.shop_orders).unionByName(refused),
        },
    )


def write_carrier_events(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Apply carrier webhooks: next orders (status, delivery date) and history rows; no notices."""
    t = Tables(spark, data_dir)
    applied = status.apply_carrier_events(feeds.carrier_events(t.inbound_messages), t.shop_orders)
    orders = processing.orders_after_carrier_events(spark, data_dir)
    return _write_all(
        out_dir,
        {
            "shop_orders": orders,
            "order_status_history": t.order_status_history.unionByName(status.carrier_history_rows(applied, t.shop_orders)),
            "unmatched_carrier_events": status.unmatched_carrier_events(feeds.carrier_events(t.inbound_messages), t.shop_orders),
        },
    )


def write_order_feed(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Settle the whole feed, updates and carrier events as they came: next orders, history rows and rejected updates."""
    t = Tables(spark, data_dir)
    updates = feeds.status_updates(t.inbound_messages)
    applied, refused = settlement.settle(updates, feeds.carrier_events(t.inbound_messages), t.shop_orders, t.carrier_bookings)
    applied = cut_lineage(applied)
    return _write_all(
        out_dir,
        {
            "shop_orders": settlement.settled_orders(t.shop_orders, applied),
            "order_status_history": t.order_status_history.unionByName(settlement.history_rows(applied)),
            "rejected_status_updates": status.rejected_status_updates(updates, t.shop_orders).unionByName(refused),
        },
    )


def write_account_merge(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Put the orders of duplicate accounts under the account to keep: next orders, and which accounts belong together."""
    t = Tables(spark, data_dir)
    merged = cut_lineage(accounts.merge_duplicate_accounts(t.shop_users, t.shop_orders))
    return _write_all(out_dir, {"shop_orders": accounts.merged_orders(t.shop_orders, merged), "merged_accounts": merged.where("accounts > 1")})


def write_shipment_bookings(spark: SparkSession, data_dir: str, out_dir: str, waybill_base: str) -> dict[str, str]:
    """Write carrier request documents and the orders with booking ids attached.

    Status updates whose booking was tried and failed are written as rejects;
    ``write_status_updates`` leaves them out.
    """
    t = Tables(spark, data_dir)
    valid = status.valid_status_updates(feeds.status_updates(t.inbound_messages), t.shop_orders)
    outcomes = shipping.book_shipments(valid, t.shop_orders, t.delivery_zones, t.carrier_bookings)
    manifest = shipping.manifest_fields(
        t.shop_orders.join(outcomes.select(F.col("order_id").alias("id")), "id", "left_semi"), t.delivery_zones
    )
    requests_path = os.path.join(out_dir, "carrier_requests")
    export_json(shipping.manifest_documents(manifest), requests_path)
    failed = shipping.failed_bookings(outcomes, t.carrier_bookings)
    rejected = (
        valid.where(F.col("status").isin("confirmed", "processing"))
        .join(failed, "order_id", "left_semi")
        .select("seq", "order_id", "status", F.lit("booking_failed").alias("reason"))
    )
    paths = _write_all(
        out_dir,
        {
            "shop_orders": shipping.attach_shipments(t.shop_orders, outcomes, waybill_base),
            "rejected_status_updates": rejected,
        },
    )
    paths["carrier_requests"] = requests_path
    return paths


def write_product_patches(spark: SparkSession, data_dir: str, out_dir: str, patches: DataFrame, now) -> dict[str, str]:
    """Apply partial product updates: next products, and the patches that name no product."""
    products = Tables(spark, data_dir).shop_products
    return _write_all(
        out_dir,
        {
            "shop_products": maintenance.patch_products(products, patches, now),
            "rejected_product_patches": maintenance.rejected_patches(products, patches),
        },
    )


def write_product_toggles(spark: SparkSession, data_dir: str, out_dir: str, requests: DataFrame, now) -> dict[str, str]:
    """Switch products on or off, once for each request."""
    products = Tables(spark, data_dir).shop_products
    return _write_all(out_dir, {"shop_products": maintenance.toggle_products(products, requests, now).drop("toggles")})


def write_category_changes(spark: SparkSession, data_dir: str, out_dir: str, changes: DataFrame) -> dict[str, str]:
    """Update and insert categories: next categories, and the changes whose name or slug was taken."""
    categories = Tables(spark, data_dir).shop_categories
    decided = cut_lineage(maintenance.upsert_categories(categories, changes))
    return _write_all(
        out_dir,
        {
            "shop_categories": maintenance.next_categories(categories, changes, decided),
            "rejected_category_changes": decided.where(F.col("outcome").startswith("rejected")),
        },
    )


def write_region_changes(spark: SparkSession, data_dir: str, out_dir: str, changes: DataFrame, now) -> dict[str, str]:
    """Update and insert shipping regions: next regions, and the changes whose name was taken."""
    regions = Tables(spark, data_dir).shipping_regions
    decided = cut_lineage(maintenance.upsert_regions(regions, changes))
    return _write_all(
        out_dir,
        {
            "shipping_regions": maintenance.next_regions(regions, changes, decided, now),
            "rejected_region_changes": decided.where("outcome = 'rejected'"),
        },
    )


def write_region_deletion(spark: SparkSession, data_dir: str, out_dir: str, ids: DataFrame) -> dict[str, str]:
    """Delete shipping regions: next regions, and the removed rows."""
    regions, removed = maintenance.delete_regions(Tables(spark, data_dir).shipping_regions, ids)
    return _write_all(out_dir, {"shipping_regions": regions, "removed_regions": removed})


def write_user_import(spark: SparkSession, data_dir: str, out_dir: str, registrations: DataFrame, now) -> dict[str, str]:
    """Register accounts in bulk: next users, and the registrations whose email or number was taken."""
    users = Tables(spark, data_dir).shop_users
    decided = cut_lineage(accounts.import_users(users, registrations))
    return _write_all(
        out_dir,
        {
            "shop_users": users.unionByName(accounts.created_users(users, decided, now)),
            "rejected_registrations": decided.where("outcome <> 'created'"),
        },
    )


def write_product_deletion(spark: SparkSession, data_dir: str, out_dir: str, ids: DataFrame, cdn_host: str) -> dict[str, str]:
    """Delete products: next products and order lines, and the image assets left behind."""
    t = Tables(spark, data_dir)
    products, lines = maintenance.delete_products(t.shop_products, t.order_items, ids)
    return _write_all(
        out_dir,
        {
            "shop_products": products,
            "order_items": lines,
            "orphaned_images": maintenance.orphaned_images(t.shop_products, products, cdn_host),
        },
    )


def write_user_deletion(
    spark: SparkSession, data_dir: str, out_dir: str, ids: DataFrame, actor_id, mode: str = "set_null"
) -> dict[str, str]:
    """Delete users along the foreign keys and write every table it touches."""
    t = Tables(spark, data_dir)
    tables = {
        "shop_users": t.shop_users,
        "shop_orders": t.shop_orders,
        "order_items": t.order_items,
        "order_status_history": t.order_status_history,
        "notifications": t.notifications,
    }
    nxt, rejects = accounts.delete_users(tables, ids, actor_id, mode)
    return _write_all(out_dir, {**nxt, "rejected_user_deletions": rejects})


def write_reset(spark: SparkSession, data_dir: str, out_dir: str, targets: list[str]) -> dict[str, str]:
    """Write the order, notification and product tables after a reset (stock untouched)."""
    t = Tables(spark, data_dir)
    names = ("shop_orders", "order_items", "order_status_history", "notifications", "shop_products")
    return _write_all(out_dir, maintenance.reset_records({n: getattr(t, n) for n in names}, targets))



def write_ingested_feed(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the inbound feed as typed order, status and carrier tables plus a quarantine of malformed bodies."""
    from souq.streaming.ingest_stream import typed_outputs

    distinct = feeds.distinct_deliveries(Tables(spark, data_dir).inbound_messages)
    return _write_all(out_dir, typed_outputs(distinct))


# The column that tells the order of each row.
_ORDER_KEYS = {"shop_orders": "id", "order_items": "order_id", "order_status_history": "order_id"}


def write_order_buckets(spark: SparkSession, data_dir: str, database: str, buckets: int = 1024) -> None:
    """Copy orders, their lines and history to catalog tables in which an order's rows share a bucket.

    Read them with ``CatalogTables``: joins and sums by order then shuffle none of
    them.  A bucket should hold about 100-200 MB of the largest table.
    """
    t = Tables(spark, data_dir)
    for name, by in _ORDER_KEYS.items():
        write_bucketed(getattr(t, name), f"{database}.{name}", by, buckets)
