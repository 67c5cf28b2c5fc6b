import datetime as dt
from decimal import Decimal

from shop_support import assert_same
from pyspark.sql import functions as F

from souq.functions.claims import resolve_claims
from souq.operators import maintenance, notices
from souq.plans import maintenance as maintenance_jobs


def test_reset_records_counts(spark, sf_dir, duck):
    assert_same(maintenance_jobs.reset_records(spark, sf_dir), duck, maintenance.RESET_RECORDS_SQL)


def test_reset_needs_a_target(spark, sf_dir):
    import pytest

    with pytest.raises(ValueError):
        maintenance_jobs.reset_records(spark, sf_dir, targets=())


def test_claims_follow_earlier_accepted_changes(spark):
    # Change 2 loses its slug to change 1; change 3 may then take change 2's name.
    changes = spark.createDataFrame(
        [(1, "a", "s1"), (2, "b", "s1"), (3, "b", "s3"), (4, "b", "s4"), (5, None, None), (6, "x", "held")],
        "no int, name string, slug string",
    )
    out = resolve_claims(changes, "no", ["name", "slug"], F.col("slug") == "held")
    got = {r.no: (r.accepted, sorted(r.clash_keys)) for r in out.collect()}
    assert got == {
        1: (True, []),
        2: (False, ["slug"]),
        3: (True, []),
        4: (False, ["name"]),
        5: (True, []),
        6: (False, []),
    }


def test_patch_absent_keeps_null_clears(spark):
    products = spark.createDataFrame(
        [(1, Decimal("5"), 3, "featured", True, dt.datetime(2020, 1, 1)), (2, Decimal("6"), -1, "none", None, None)],
        "id bigint, price decimal(10,2), stock int, badge string, is_active boolean, updated_at timestamp_ntz",
    )
    patches = spark.createDataFrame(
        [(1, 1, ["badge"], None, None), (2, 1, ["stock"], 7, "x"), (3, 2, [], 9, "y")],
        "seq bigint, id bigint, set_fields array<string>, stock int, badge string",
    )
    out = {r.id: r for r in maintenance.patch_products(products, patches, "2026-07-01 00:00:00").collect()}
    assert (out[1].badge, out[1].stock, out[1].updated_at) == (None, 7, dt.datetime(2026, 7, 1))
    assert (out[2].badge, out[2].stock, out[2].updated_at) == ("none", -1, None)


def test_insert_defaults_and_toggle(spark):
    products = spark.createDataFrame(
        [(1, None, None, None, None, None)],
        "id bigint, wholesale_price decimal(10,2), sort_order int, is_active boolean, badge string, stock int",
    )
    rows = products.withColumn("id", F.lit(2).cast("bigint"))
    nxt = {r.id: r for r in maintenance.insert_products(products, rows).collect()}
    assert nxt[1].is_active is None and nxt[1].wholesale_price is None
    assert (nxt[2].wholesale_price, nxt[2].sort_order, nxt[2].is_active, nxt[2].badge, nxt[2].stock) == (
        Decimal("0.00"), 0, True, None, None
    )
    active = spark.createDataFrame([(1, True), (2, None), (3, False)], "id bigint, is_active boolean")
    reqs = spark.createDataFrame([(1,), (1,), (2,), (3,)], "id bigint")
    flipped = {r.id: (r.toggles, r.is_active) for r in maintenance.toggle_products(active, reqs, "2026-07-01 00:00:00").collect()}
    assert flipped == {1: (2, True), 2: (1, None), 3: (1, True)}


def test_conform_old_extracts_and_union(spark):
    old = spark.createDataFrame([(1, "a", "01", "c1")], "id bigint, name string, courier_shipment_id string, extra string")
    new = spark.createDataFrame([(2, "b", "02")], "id bigint, name string, carrier_shipment_id string")
    both = maintenance.conform_extracts([old, new], "shop_orders")
    rows = {r.id: r for r in both.collect()}
    assert rows[1].carrier_shipment_id == "01" and rows[2].carrier_shipment_id == "02"
    assert "extra" not in both.columns and rows[1].tracking_number is None


def test_status_notice_labels(spark):
    updates = spark.createDataFrame(
        [(1, 10, "shipped", "TRK1", dt.date(2026, 7, 9)), (2, 10, "weird", None, None)],
        "seq bigint, order_id bigint, status string, tracking_number string, estimated_delivery date",
    )
    orders = spark.createDataFrame([(10, 5)], "id bigint, user_id bigint")
    got = {r.seq: r for r in notices.status_notifications(updates, orders).collect()}
    assert "تم الشحن" in got[1].message and "TRK1" in got[1].message and "٩/٧/٢٠٢٦" in got[1].message
    assert got[1].has_tracking and got[1].has_eta and not got[2].has_eta
    assert "weird" in got[2].message
