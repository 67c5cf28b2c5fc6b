"""Writer jobs produce consistent next tables in a new folder."""

import pytest
from pyspark.sql import functions as F

from souq.plans import processing, writers
from souq.sources.tables import Tables


def test_order_placement_writes(spark, sf_dir, tmp_path):
    out = str(tmp_path / "placed")
    paths = writers.write_order_placement(spark, sf_dir, out)
    t = Tables(spark, sf_dir)
    accepted = processing.place_order_requests(spark, sf_dir).where("accepted").count()
    orders = spark.read.parquet(paths["shop_orders"])
    assert orders.count() == t.shop_orders.count() + accepted
    assert orders.where(F.col("created_at") >= "2026-07-01").where("status = 'pending'").count() >= accepted
    history = spark.read.parquet(paths["order_status_history"])
    assert history.count() == t.order_status_history.count() + accepted
    admins = t.shop_users.where("role = 'admin'").count()
    notes = spark.read.parquet(paths["notifications"])
    assert notes.count() == t.notifications.count() + accepted * (1 + admins)
    stock = {r.id: r.stock for r in spark.read.parquet(paths["shop_products"]).collect()}
    expect = {r.id: r.stock for r in processing.stock_after_placement(spark, sf_dir).collect()}
    assert stock == expect


def test_status_and_carrier_writes(spark, sf_dir, tmp_path):
    paths = writers.write_status_updates(spark, sf_dir, str(tmp_path / "status"))
    orders = spark.read.parquet(paths["shop_orders"]).drop("created_month")
    changes = processing.apply_status_updates(spark, sf_dir)
    joined = orders.join(changes.withColumnRenamed("order_id", "id"), "id")
    assert joined.count() == changes.count()
    assert joined.where(orders.status != changes.status).count() == 0
    carrier = writers.write_carrier_events(spark, sf_dir, str(tmp_path / "carrier"))
    applied = processing.apply_carrier_webhooks(spark, sf_dir)
    last = applied.groupBy("order_id").agg(F.max_by("new_status", "seq").alias("s"))
    after = spark.read.parquet(carrier["shop_orders"]).join(last.withColumnRenamed("order_id", "id"), "id")
    assert after.where("status <> s").count() == 0
    delivered = after.where("s = 'delivered'")
    assert delivered.where("actual_delivery IS NULL").count() == 0


def test_bookings_and_deletions(spark, sf_dir, tmp_path):
    paths = writers.write_shipment_bookings(spark, sf_dir, str(tmp_path / "book"), "https://carrier.example/awb/")
    booked = processing.book_shipments(spark, sf_dir).where("booked")
    orders = spark.read.parquet(paths["shop_orders"])
    got = orders.join(booked.select(F.col("order_id").alias("id"), F.col("shipment_id").alias("sid")), "id")
    assert got.where("carrier_shipment_id <> sid OR carrier_awb_url IS NULL").count() == 0
    assert spark.read.json(paths["carrier_requests"]).count() == processing.book_shipments(spark, sf_dir).count()
    t = Tables(spark, sf_dir)
    ids = t.shop_products.where("is_active = false").select("id")
    deleted = writers.write_product_deletion(spark, sf_dir, str(tmp_path / "del"), ids, "media.shopcdn.example")
    assert spark.read.parquet(deleted["shop_products"]).count() == t.shop_products.count() - ids.count()
    reset = writers.write_reset(spark, sf_dir, str(tmp_path / "reset"), ["orders"])
    assert spark.read.parquet(reset["order_items"]).count() == 0
    assert spark.read.parquet(reset["notifications"]).count() == t.notifications.count()


def test_period_reports_prune_month_partitions(spark, sf_dir, tmp_path):
    import shutil

    from souq.plans import analytics

    data = tmp_path / "data"
    data.mkdir()
    for table in ("order_items", "shop_products", "shop_categories", "shop_users"):
        shutil.copy(f"{sf_dir}/{table}.parquet", data / f"{table}.parquet")
    orders = Tables(spark, sf_dir).shop_orders
    orders.withColumn("created_month", F.date_format("created_at", "yyyy-MM")).write.partitionBy("created_month").parquet(
        str(data / "shop_orders.parquet")
    )
    partitioned = Tables(spark, str(data)).shop_orders
    assert "created_month" in partitioned.columns
    plan = analytics.category_performance(spark, str(data))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_month" in plan and "2026-06" in plan
    got = sorted(tuple(r) for r in analytics.category_performance(spark, str(data)).collect())
    assert got == sorted(tuple(r) for r in analytics.category_performance(spark, sf_dir).collect())


def test_ingested_feed_tables(spark, sf_dir, tmp_path):
    paths = writers.write_ingested_feed(spark, sf_dir, str(tmp_path / "ingest"))
    t = Tables(spark, sf_dir)
    distinct = t.inbound_messages.dropDuplicates(["seq"])
    total = sum(spark.read.parquet(paths[n]).count() for n in ("orders", "status_updates", "carrier_events", "quarantine"))
    assert total == distinct.count()
    assert spark.read.parquet(paths["messages"]).count() == distinct.count()


def test_user_deletion_modes(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    victims = t.shop_users.where("role = 'user'").orderBy("id").limit(20).select("id")
    owned = t.shop_orders.join(victims.withColumnRenamed("id", "user_id"), "user_id", "left_semi")
    actor = t.shop_users.where("role = 'admin'").agg(F.min("id")).collect()[0][0]
    kept = writers.write_user_deletion(spark, sf_dir, str(tmp_path / "nulls"), victims, actor, mode="set_null")
    orders = spark.read.parquet(kept["shop_orders"])
    assert orders.count() == t.shop_orders.count()
    assert orders.join(victims.withColumnRenamed("id", "user_id"), "user_id", "left_semi").count() == 0
    gone = writers.write_user_deletion(spark, sf_dir, str(tmp_path / "cascade"), victims, actor, mode="cascade")
    assert spark.read.parquet(gone["shop_orders"]).count() == t.shop_orders.count() - owned.count()
    lines = spark.read.parquet(gone["order_items"])
    assert lines.join(owned.select(F.col("id").alias("order_id")), "order_id", "left_semi").count() == 0
    notes = spark.read.parquet(gone["notifications"])
    assert notes.join(victims.withColumnRenamed("id", "user_id"), "user_id", "left_semi").count() == 0


def test_written_tables_are_the_next_input(spark, small_dir, tmp_path):
    first = writers.write_order_placement(spark, small_dir, str(tmp_path / "next"))
    nxt = Tables(spark, str(tmp_path / "next"))
    assert nxt.shop_orders.count() == spark.read.parquet(first["shop_orders"]).count()
    assert nxt.shop_products.count() == Tables(spark, small_dir).shop_products.count()
    lines = nxt.order_items
    assert lines.select("id").distinct().count() == lines.count()
    before = Tables(spark, small_dir).shop_products.select("id", F.col("stock").alias("opening"), F.col("updated_at").alias("was"))
    sold = nxt.shop_products.join(before, "id").where("stock < opening")
    assert sold.count() > 0 and sold.where("updated_at <= was OR updated_at IS NULL").count() == 0


NOW = "2026-07-02 00:00:00"


def test_product_changes_chain(spark, small_dir, tmp_path):
    known = Tables(spark, small_dir).shop_products.agg(F.min("id")).first()[0]
    patches = spark.createDataFrame(
        [(1, known, ["stock"], 7), (2, -5, ["stock"], 1), (3, None, ["stock"], 1)], "seq bigint, id bigint, set_fields array<string>, stock int"
    )
    paths = writers.write_product_patches(spark, small_dir, str(tmp_path / "patched"), patches, NOW)
    assert {r.seq for r in spark.read.parquet(paths["rejected_product_patches"]).collect()} == {2, 3}
    opening = Tables(spark, str(tmp_path / "patched")).shop_products.where(F.col("id") == known).first()
    assert opening.stock == 7 and str(opening.updated_at) == NOW
    once = spark.createDataFrame([(known,)], "id bigint")
    writers.write_product_toggles(spark, str(tmp_path / "patched"), str(tmp_path / "toggled"), once, "2026-07-03 00:00:00")
    after = Tables(spark, str(tmp_path / "toggled")).shop_products.where(F.col("id") == known).first()
    assert after.stock == 7 and after.is_active == (None if opening.is_active is None else not opening.is_active)
    assert str(after.updated_at) == "2026-07-03 00:00:00"


def test_category_and_region_changes_chain(spark, small_dir, tmp_path):
    """Each batch numbers its changes from 1, and still no id is given twice."""
    folder = small_dir
    for batch in ("a", "b"):
        changes = spark.createDataFrame(
            [(1, None, f"New {batch}", f"new-{batch}"), (2, None, f"New {batch}", "other")],
            "change_no int, category_id bigint, name string, slug string",
        )
        paths = writers.write_category_changes(spark, folder, str(tmp_path / batch), changes)
        assert [r.outcome for r in spark.read.parquet(paths["rejected_category_changes"]).collect()] == ["rejected_name"]
        folder = str(tmp_path / batch)
    categories = Tables(spark, folder).shop_categories
    assert categories.count() == categories.select("id").distinct().count() == Tables(spark, small_dir).shop_categories.count() + 2

    folder = small_dir
    for batch in ("c", "d"):
        changes = spark.createDataFrame(
            [(1, "insert", None, f"Port {batch}"), (2, "insert", None, f"PORT {batch}")], "change_no int, kind string, region_id bigint, name string"
        )
        writers.write_region_changes(spark, folder, str(tmp_path / batch), changes, NOW)
        folder = str(tmp_path / batch)
    regions = Tables(spark, folder).shipping_regions
    assert regions.count() == regions.select("id").distinct().count() == Tables(spark, small_dir).shipping_regions.count() + 2
    gone = regions.where("name = 'Port c'").select("id")
    paths = writers.write_region_deletion(spark, folder, str(tmp_path / "e"), gone)
    assert [r.name for r in spark.read.parquet(paths["removed_regions"]).collect()] == ["Port c"]
    assert Tables(spark, str(tmp_path / "e")).shipping_regions.count() == regions.count() - 1


def test_imported_users_are_written(spark, small_dir, tmp_path):
    # Made-up registrations: the second asks for the number of the first.
    rows = [(1, "First", None, " 01012340001 "), (2, "Second", None, "01012340001")]
    folder = small_dir
    for batch, expected in (("a", {2}), ("b", {1, 2})):
        paths = writers.write_user_import(
            spark, folder, str(tmp_path / batch), spark.createDataFrame(rows, "reg_no bigint, name string, email string, whatsapp string"), NOW
        )
        rejected = spark.read.parquet(paths["rejected_registrations"])
        assert {r.reg_no for r in rejected.collect()} == expected
        folder = str(tmp_path / batch)
    users = Tables(spark, folder).shop_users
    assert users.count() == Tables(spark, small_dir).shop_users.count() + 1
    assert users.where("whatsapp = '01012340001'").count() == 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_next_snapshot_accounts_for_every_message(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    totals = {r.table_name: r for r in writers.write_next_snapshot(spark, folder, str(tmp_path / "a")).collect()}
    before, after = Tables(spark, folder), Tables(spark, str(tmp_path / "a"))
    placed = processing.place_order_requests(spark, folder, mode="serial").where("accepted")
    admins = before.shop_users.where("role = 'admin'").count()
    applied = processing.settle_order_feed(spark, folder).agg(F.sum("applied"), F.count_if(F.col("applied") > 0)).first()
    accepted = placed.count()
    assert totals["shop_orders"].rows_added == accepted > 0
    assert totals["shop_orders"].rows_changed == applied[1]
    assert totals["order_items"].rows_added == placed.agg(F.sum("line_count")).first()[0]
    assert totals["order_status_history"].rows_added == accepted + applied[0]
    notes = after.notifications.join(before.notifications.select("id"), "id", "left_anti")
    assert notes.count() == totals["notifications"].rows_added >= accepted * admins
    assert notes.where(F.col("title") == writers.notices.ADMIN_TITLE).count() == accepted * admins
    old = before.shop_orders.agg(F.sum("total_amount")).first()[0]
    assert totals["shop_orders"].control_total == old + placed.agg(F.sum("total_amount")).first()[0]
    for name in ("shop_orders", "order_items", "notifications", "order_status_history"):
        table = getattr(after, name)
        assert table.count() - table.select("id").distinct().count() == getattr(before, name).count() - getattr(before, name).select("id").distinct().count()
    # The same input gives the same tables.
    writers.write_next_snapshot(spark, folder, str(tmp_path / "b"))
    again = Tables(spark, str(tmp_path / "b"))
    for name in totals:
        assert getattr(after, name).exceptAll(getattr(again, name)).isEmpty(), name
