"""The settled feed against a model that takes one message at a time."""

import datetime as dt
import json
import re

import pytest

from shop_support import duck_for
from souq.plans import processing, writers
from souq.sources.tables import Tables
from souq.streaming import history_stream

STATUSES = {"pending", "confirmed", "processing", "shipped", "delivered", "cancelled", "returned"}
CARRIER = (("delivered", "delivered"), ("returned", "returned"), ("cancelled", "returned"), ("shipped", "shipped"), ("out for delivery", "shipped"))
SPACE = " \t\n\r\f\x0b\u00a0\u2003\ufeff"


def _day(text):
    """The date a text gives; None if absent, False if it is no date."""
    if text is None:
        return None
    try:
        return dt.date.fromisoformat(text[:10]) if re.fullmatch(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d.*)?", text) else False
    except ValueError:
        return False


def replay(folder):
    """Final orders and history rows, message by message."""
    con = duck_for(folder)
    columns = "id, user_id, status, tracking_number, carrier_shipment_id, carrier_tracking_number, estimated_delivery, actual_delivery"
    orders = {r[0]: dict(zip(columns.split(", "), r), applied=0, refused=0) for r in con.execute(f"SELECT {columns} FROM shop_orders").fetchall()}
    bookings = {}
    for order_id, _, *attempt in con.execute("SELECT order_id, attempted_at, shipment_id, tracking_number, error FROM carrier_bookings ORDER BY attempted_at").fetchall():
        bookings[order_id] = attempt
    held = {c: {} for c in ("carrier_shipment_id", "carrier_tracking_number", "tracking_number")}
    for o in orders.values():
        for c, numbers in held.items():
            numbers.setdefault(o[c], set()).add(o["id"])

    def put(order, column, value):
        held[column][order[column]].discard(order["id"])
        held[column].setdefault(value, set()).add(order["id"])
        order[column] = value

    history = set()
    feed = con.execute("SELECT DISTINCT ON (seq) seq, received_at, kind, user_id, body FROM inbound_messages WHERE kind <> 'order' ORDER BY seq").fetchall()
    for seq, at, kind, user_id, body in feed:
        try:
            body = json.loads(body)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        if kind == "status":
            order = orders.get(body.get("order_id"))
            eta, actual = _day(body.get("estimated_delivery")), _day(body.get("actual_delivery"))
            if body.get("status") not in STATUSES or order is None or eta is False or actual is False:
                continue
            tracking = (body.get("tracking_number") or "").strip(SPACE)
            if body["status"] in ("confirmed", "processing") and order["carrier_shipment_id"] is None and order["id"] in bookings:
                shipment, carrier_tracking, error = bookings[order["id"]]
                if error is not None:
                    order["refused"] += 1
                    continue
                if shipment is not None:
                    put(order, "carrier_shipment_id", shipment)
                if carrier_tracking is not None:
                    put(order, "carrier_tracking_number", carrier_tracking)
                    tracking = tracking or carrier_tracking
            if tracking:
                put(order, "tracking_number", tracking)
            order["status"] = body["status"]
            order["estimated_delivery"] = eta or order["estimated_delivery"]
            order["actual_delivery"] = actual or (at.date() if body["status"] == "delivered" else order["actual_delivery"])
            history.add((seq, order["id"], order["status"], user_id, (body.get("notes") or "").strip(SPACE) or None))
        else:
            text = body.get("status") or ""
            status = next((new for part, new in CARRIER if part in text.lower()), None)
            wanted = (("carrier_shipment_id", "shipment_id"), ("carrier_tracking_number", "tracking_number"), ("tracking_number", "tracking_number"))
            found = next((min(ids) for c, name in wanted if body.get(name) and (ids := held[c].get(body[name]))), None)
            if status is None or found is None or orders[found]["status"] == status:
                continue
            order = orders[found]
            order["status"] = status
            if status == "delivered":
                order["actual_delivery"] = at.date()
            history.add((seq, found, status, order["user_id"], "Carrier update: " + text))
        order["applied"] += 1
    return {tuple(v for c, v in o.items() if c != "user_id") for o in orders.values()}, history


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_settled_feed_equals_replay(spark, request, folder):
    folder = request.getfixturevalue(folder)
    orders, history = replay(folder)
    assert {tuple(r) for r in processing.settle_order_feed(spark, folder).collect()} == orders
    rows = history_stream.order_history_stream(spark, folder).collect()
    assert {tuple(r) for r in rows} == history and len(rows) == len(history)


def test_written_orders_are_the_next_jobs_input(spark, small_dir, tmp_path):
    writers.write_order_feed(spark, small_dir, str(tmp_path))
    orders, history = replay(small_dir)
    written = Tables(spark, str(tmp_path))
    assert {(r.id, r.status) for r in written.shop_orders.collect()} == {o[:2] for o in orders}
    assert written.order_status_history.count() == Tables(spark, small_dir).order_status_history.count() + len(history)
