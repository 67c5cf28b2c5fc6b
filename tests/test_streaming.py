"""Streams equal their batch forms, also when stopped and restarted between files."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from souq import schemas
from souq.operators import quota, settlement, status
from souq.sources import feeds
from souq.sources.tables import Tables
from souq.streaming import carrier_stream, history_stream, ingest_stream, notification_stream, quota_stream
from souq.streaming.notification_stream import batch_notices
from souq.streaming.runner import read_batches, run_folders
from souq.streaming.state import BatchState


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _carrier_batch(spark, folder):
    t = Tables(spark, folder)
    return status.apply_carrier_events(feeds.carrier_events(t.inbound_messages), t.shop_orders)


CARRIER_COLS = ["seq", "order_id", "old_status", "new_status"]
QUOTA_COLS = ["client", "window_start", "window_end", "hits", "over_quota"]
NOTICE_COLS = ["source_seq", "user_id", "source", "type", "channel"]


def test_carrier_stream_equals_batch(spark, sf_dir):
    got = carrier_stream.carrier_status_stream(spark, sf_dir)
    assert _rows(got, CARRIER_COLS) == _rows(_carrier_batch(spark, sf_dir), CARRIER_COLS)


def test_quota_stream_equals_batch(spark, sf_dir):
    got = quota_stream.request_quota_stream(spark, sf_dir)
    assert _rows(got, QUOTA_COLS) == _rows(quota.request_quota(Tables(spark, sf_dir).request_log), QUOTA_COLS)


def test_notification_stream_equals_batch(spark, sf_dir):
    t = Tables(spark, sf_dir)
    expect = batch_notices(
        feeds.distinct_deliveries(t.inbound_messages), t.shop_products, t.shipping_regions, t.shop_orders, t.shop_users
    )
    got = notification_stream.notification_stream(spark, sf_dir)
    assert _rows(got, NOTICE_COLS) == _rows(expect, NOTICE_COLS)
    assert got.groupBy("source_seq", "user_id").count().where("count > 1").count() == 0


def _split_feed(spark, src_dir, dst_dir, name, parts):
    """Write the feed as ``parts`` files in arrival order and return their paths (not yet visible)."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    bounds = df.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    staged = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        out = os.path.join(dst_dir, "staging", f"part{i}")
        part.coalesce(1).write.parquet(out)
        staged.append(out)
    return staged


def _publish(staged_dir, table_dir, i):
    for f in os.listdir(staged_dir):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(staged_dir, f), os.path.join(table_dir, f"part{i}-{f}"))


@pytest.mark.parametrize("parts", [3])
def test_streams_survive_restarts(spark, sf_dir, tmp_path, parts):
    data = str(tmp_path / "data")
    os.makedirs(data)
    for table in ("shop_orders", "carrier_bookings", "shop_products", "shipping_regions", "shop_users"):
        shutil.copy(os.path.join(sf_dir, f"{table}.parquet"), os.path.join(data, f"{table}.parquet"))
    for feed in ("inbound_messages", "request_log"):
        os.makedirs(os.path.join(data, f"{feed}.parquet"))
    staged = {f: _split_feed(spark, sf_dir, str(tmp_path / f), f, parts) for f in ("inbound_messages", "request_log")}
    for i in range(parts):
        for feed in staged:
            _publish(staged[feed][i], os.path.join(data, f"{feed}.parquet"), i)
        carrier = carrier_stream.carrier_status_stream(spark, data, run="restart")
        quotas = quota_stream.request_quota_stream(spark, data, run="restart")
        notes = notification_stream.notification_stream(spark, data, run="restart")
        settled = history_stream.order_history_stream(spark, data, run="restart")
    _, closed = run_folders(spark, "request_quota_stream", "restart")
    closed = quota_stream.closed_counts(spark, closed)
    assert quotas.count() > closed.count() == closed.select("client", "window_start").distinct().count() > 0
    assert _rows(carrier, CARRIER_COLS) == _rows(_carrier_batch(spark, sf_dir), CARRIER_COLS)
    assert _rows(quotas, QUOTA_COLS) == _rows(quota.request_quota(Tables(spark, sf_dir).request_log), QUOTA_COLS)
    t = Tables(spark, sf_dir)
    _, output = run_folders(spark, "carrier_status_stream", "restart")
    history = read_batches(spark, os.path.join(output, "history"), schemas.ddl("order_status_history"))
    assert _rows(history, ["id", "order_id", "status"]) == _rows(status.carrier_history_rows(_carrier_batch(spark, sf_dir), t.shop_orders), ["id", "order_id", "status"])
    expect = batch_notices(
        feeds.distinct_deliveries(t.inbound_messages), t.shop_products, t.shipping_regions, t.shop_orders, t.shop_users
    )
    assert _rows(notes, NOTICE_COLS) == _rows(expect, NOTICE_COLS)
    at_once = history_stream.order_history_stream(spark, sf_dir)
    assert sorted(map(repr, settled.collect())) == sorted(map(repr, at_once.collect()))


def test_admin_buyer_gets_one_order_notice(spark):
    import datetime as dt
    import json
    from decimal import Decimal

    # Made-up shop for the test: user 1 is an admin who also places an order.
    users = spark.createDataFrame([(1, "admin"), (2, "admin"), (3, "user")], "id bigint, role string")
    products = spark.createDataFrame(
        [(9, True, 5, Decimal("10"), None)],
        "id bigint, is_active boolean, stock int, price decimal(10,2), wholesale_price decimal(10,2)",
    )
    regions = spark.createDataFrame([(1, "X", Decimal("65"))], "id bigint, name string, shipping_cost decimal(10,2)")
    orders = spark.createDataFrame([], "id bigint, user_id bigint, status string")
    body = json.dumps(
        {"items": [{"product_id": 9, "quantity": 1}], "shipping_address": {"name": "n", "whatsapp": "w", "address": "a", "city": "X"}}
    )
    feed = spark.createDataFrame(
        [(100, dt.datetime(2026, 7, 1), "order", 1, body), (101, dt.datetime(2026, 7, 1), "order", 3, body)],
        "seq bigint, received_at timestamp_ntz, kind string, user_id bigint, body string",
    )
    got = sorted((r.source_seq, r.user_id) for r in batch_notices(feed, products, regions, orders, users).collect())
    assert got == [(100, 1), (100, 2), (101, 1), (101, 2), (101, 3)]


def test_ingest_stream_equals_batch_and_restarts(spark, sf_dir, tmp_path):
    from souq.streaming import ingest_stream

    data = str(tmp_path / "data")
    os.makedirs(os.path.join(data, "inbound_messages.parquet"))
    staged = _split_feed(spark, sf_dir, str(tmp_path / "feed"), "inbound_messages", 2)
    for i in range(2):
        _publish(staged[i], os.path.join(data, "inbound_messages.parquet"), i)
        got = ingest_stream.ingest_stream(spark, data, run="ingest")
    expect = feeds.ingest_inbound_messages(Tables(spark, sf_dir).inbound_messages)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expect.collect())


def test_late_messages_arrive_and_old_repeats_do_not(spark, tmp_path):
    """Messages are made up for the test: one comes twelve hours late, one is delivered again in a later file."""
    at = lambda day, hour: dt.datetime(2026, 7, day, hour)
    ddl = schemas.ddl("inbound_messages")
    body = '{"order_id": 1, "status": "shipped"}'
    files = [[(1, at(2, 0), "status", 9, body), (5, at(2, 12), "status", 9, body)], [(3, at(2, 0), "status", 9, body), (1, at(2, 0), "status", 9, body)]]
    got = None
    for rows in files:
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(str(tmp_path / "inbound_messages.parquet"))
        got = ingest_stream.ingest_stream(spark, str(tmp_path), run=tmp_path.name)
    assert sorted(r.seq for r in got.collect()) == [1, 3, 5]


def _changes(spark, rows):
    return spark.createDataFrame(rows, carrier_stream.STATE_DDL)


def test_state_reads_as_much_after_many_batches(spark, tmp_path):
    state = BatchState(str(tmp_path), carrier_stream.STATE_DDL, carrier_stream.last_statuses, every=4)
    expect, folders = {}, []
    for batch in range(14):
        assert {r.order_id: r.current_status for r in state.before(spark, batch).collect()} == expect
        folders.append(len(state.folders(spark, batch)))
        rows = [(order, f"s{batch}", batch, 1) for order in (batch % 3, 7)]
        # A micro-batch that is tried again writes nothing new.
        for _ in range(2):
            state.add(_changes(spark, rows), batch)
        expect |= {order: status for order, status, *_ in rows}
    assert max(folders) <= 5 and folders[13] == folders[9]


def test_lasting_rows_settle_orders_alike(spark, small_dir):
    t = Tables(spark, small_dir)
    feed = feeds.distinct_deliveries(t.inbound_messages)
    applied, _ = settlement.settle(feeds.status_updates(feed), feeds.carrier_events(feed), t.shop_orders, t.carrier_bookings)
    kept = settlement.lasting_rows(applied)
    assert kept.count() < applied.count()
    assert settlement.settled_orders(t.shop_orders, kept).exceptAll(settlement.settled_orders(t.shop_orders, applied)).isEmpty()


def test_quota_stream_without_requests(spark, tmp_path):
    spark.createDataFrame([], schemas.ddl("request_log")).write.parquet(str(tmp_path / "request_log.parquet"))
    assert quota_stream.request_quota_stream(spark, str(tmp_path)).count() == 0
