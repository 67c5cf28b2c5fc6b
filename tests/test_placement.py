"""Order placement against a plain-Python model that processes requests one at a time."""

import datetime as dt
import json
import os
from decimal import Decimal

import duckdb
import pytest
from souq.sources.tables import Tables

_JS_SPACE = " \t\n\x0b\f\r\xa0                　﻿"


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _quantity(v):
    if _is_int(v):
        return v
    if isinstance(v, str) and v.isascii() and v.isdigit():
        return int(v)
    return None


def model(messages, products, regions, serial):
    """One request after another, exactly as a single shop server would."""
    taken = {}
    out = {}
    rates = {}
    for rid, name, cost in sorted(regions, key=lambda r: r[0]):
        rates.setdefault(name, cost)
    for seq, user_id, body in sorted(messages):
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        city = None
        if isinstance(doc, dict) and isinstance(doc.get("shipping_address"), dict):
            c = doc["shipping_address"].get("city")
            city = c if isinstance(c, str) else None
        shipping = rates.get(city.strip(_JS_SPACE) if city is not None else None, Decimal("65.00"))
        if not isinstance(doc, dict):
            out[seq] = (user_id, False, "malformed", shipping, None, None)
            continue
        items = doc.get("items")
        addr = doc.get("shipping_address")
        addr = addr if isinstance(addr, dict) else {}
        valid = isinstance(items, list) and len(items) > 0
        for it in items if isinstance(items, list) else []:
            it = it if isinstance(it, dict) else {}
            q = _quantity(it.get("quantity"))
            if not _is_int(it.get("product_id")) or q is None or q < 1:
                valid = False
        for k in ("name", "whatsapp", "address", "city"):
            if addr.get(k) is None or addr.get(k) == "":
                valid = False
        if not valid:
            out[seq] = (user_id, False, "invalid_request", shipping, None, None)
            continue
        reason = None
        total = Decimal(0)
        for it in items:
            pid, q = it["product_id"], _quantity(it["quantity"])
            p = products.get(pid)
            if p is None:
                reason = "product_not_found"
            elif p["is_active"] is not True:
                reason = "product_inactive"
            elif p["stock"] is None or q > p["stock"] - (taken.get(pid, 0) if serial else 0):
                reason = "insufficient_stock"
            if reason:
                break
            total += p["price"] * q
        if reason:
            out[seq] = (user_id, False, reason, shipping, None, None)
            continue
        for it in items:
            taken[it["product_id"]] = taken.get(it["product_id"], 0) + _quantity(it["quantity"])
        out[seq] = (user_id, True, None, shipping, total + shipping, len(items))
    return out


def _spark_result(df):
    return {
        r.seq: (r.user_id, r.accepted, r.reason, r.shipping_cost, r.total_amount, r.line_count) for r in df.collect()
    }


def _feed(spark, bodies):
    """Made-up order requests for the test: (seq, body) pairs from user 7."""
    rows = [(seq, dt.datetime(2026, 7, 1, 0, 0, seq), "order", 7, body) for seq, body in bodies]
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp_ntz, kind string, user_id bigint, body string")


def _address(city="North"):
    return {"name": "n", "whatsapp": "01012345678", "address": "a", "city": city}


@pytest.fixture()
def shop(spark):
    products = spark.createDataFrame(
        [
            (1, True, 5, Decimal("100"), Decimal("60")),
            (2, True, 20, Decimal("50"), None),
            (3, True, None, Decimal("10"), None),
            (4, False, 0, Decimal("30"), Decimal("10")),
        ],
        "id bigint, is_active boolean, stock int, price decimal(10,2), wholesale_price decimal(10,2)",
    )
    regions = spark.createDataFrame(
        [(1, "North", Decimal("65")), (2, "South", Decimal("100"))], "id bigint, name string, shipping_cost decimal(10,2)"
    )
    return products, regions


def test_side_outputs_agree(spark, sf_dir):
    from pyspark.sql import functions as F

    from souq.plans import processing

    decisions = processing.place_order_requests(spark, sf_dir)
    accepted = decisions.where("accepted")
    orders = processing.placed_orders(spark, sf_dir)
    lines = processing.placed_order_lines(spark, sf_dir)
    assert orders.count() == accepted.count()
    assert orders.select("id").distinct().count() == orders.count()
    assert lines.select("order_id", "line_no").distinct().count() == lines.count()
    assert lines.count() == accepted.agg(F.sum("line_count")).collect()[0][0]
    # Order totals are their lines at current price plus shipping.
    per_order = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price_at_purchase")).alias("items"))
    mismatched = orders.join(per_order, orders.id == per_order.order_id).where(
        F.col("total_amount") != (F.col("items") + F.col("shipping_cost")).cast("decimal(10,2)")
    )
    assert mismatched.count() == 0
    stock = {r.id: r.stock for r in processing.stock_after_placement(spark, sf_dir).collect()}
    t = Tables(spark, sf_dir)
    taken = {r.product_id: r.q for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("q")).collect()}
    for r in t.shop_products.select("id", "stock").collect():
        expect = None if r.stock is None else r.stock - taken.get(r.id, 0)
        assert stock[r.id] == expect


def test_serial_stock_never_oversells(spark, sf_dir):
    from souq.plans import processing

    after = {r.id: r.stock for r in processing.serial_stock_after_placement(spark, sf_dir).collect()}
    before = {r.id: r.stock for r in Tables(spark, sf_dir).shop_products.select("id", "stock").collect()}
    for pid, stock in before.items():
        if stock is not None and stock >= 0:
            assert after[pid] >= 0
        if stock is None:
            assert after[pid] is None


def test_every_refusal_for_stock_is_a_lost_sale(spark, small_dir):
    from souq.plans import processing

    refused = processing.place_order_requests(spark, small_dir, mode="serial").where("reason = 'insufficient_stock'").count()
    assert processing.lost_sales(spark, small_dir).agg({"refused_requests": "sum"}).first()[0] == refused > 0
