import pytest
from shop_support import assert_same, duck_for

from souq.operators import quality, quota, shipping, status
from souq.plans import processing
from souq.sources import feeds

CASES = [
    (processing.ingest_inbound_messages, feeds.INGEST_INBOUND_MESSAGES_SQL),
    (processing.validate_regions, quality.VALIDATE_REGIONS_SQL),
    (processing.validate_products, quality.VALIDATE_PRODUCTS_SQL),
    (processing.constraint_audit, quality.CONSTRAINT_AUDIT_SQL),
    (processing.apply_status_updates, status.APPLY_STATUS_UPDATES_SQL),
    (processing.apply_carrier_webhooks, status.APPLY_CARRIER_WEBHOOKS_SQL),
    (processing.unmatched_carrier_events, status.UNMATCHED_CARRIER_EVENTS_SQL),
    (processing.resolve_zones, shipping.RESOLVE_ZONES_SQL),
    (processing.shipment_manifest, shipping.SHIPMENT_MANIFEST_SQL),
    (processing.request_quota, quota.REQUEST_QUOTA_SQL),
    (processing.auth_request_quota, quota.AUTH_REQUEST_QUOTA_SQL),
    (processing.strict_request_quota, quota.STRICT_REQUEST_QUOTA_SQL),
    (processing.validate_users, quality.VALIDATE_USERS_SQL),
    (processing.validate_categories, quality.VALIDATE_CATEGORIES_SQL),
    (processing.validate_orders, quality.VALIDATE_ORDERS_SQL),
    (processing.validate_status_updates, quality.VALIDATE_STATUS_UPDATES_SQL),
    (processing.book_shipments, shipping.BOOK_SHIPMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_load_zones_keeps_list_order(spark, tmp_path):
    import json

    from souq.sources.zones import load_zones

    # A made-up zone list for the test, with a hyphenated name and an en dash.
    zones = [
        {"gov": "Sorana - سورانا", "city": "Sorana - سورانا", "zone": 5, "zoneName": "Sorana"},
        {"gov": "Sorana - سورانا", "city": "Al-Raffa - الرفة", "zone": 7, "zoneName": "Al-Raffa"},
        {"gov": "Bahary – بحري", "city": "Bahary", "zone": 9, "zoneName": "Bahary"},
    ]
    path = tmp_path / "zones.json"
    path.write_text(json.dumps(zones, ensure_ascii=False), encoding="utf-8")
    got = load_zones(spark, str(path))
    assert [tuple(r) for r in got.orderBy("pos").collect()] == [
        (0, "Sorana - سورانا", "Sorana - سورانا", 5, "Sorana"),
        (1, "Sorana - سورانا", "Al-Raffa - الرفة", 7, "Al-Raffa"),
        (2, "Bahary – بحري", "Bahary", 9, "Bahary"),
    ]
    from pyspark.sql import functions as F

    from souq.operators.shipping import resolve_zones

    cities = spark.createDataFrame([("Al",), ("الرفه",), ("Bahary",), ("بحري",), ("sorana",), ("",)], "city string")
    zoned = {r.city: r.zone for r in resolve_zones(cities, got).collect()}
    assert zoned == {"Al": 7, "الرفه": 7, "Bahary": 9, "بحري": 284, "sorana": 284, "": 284}
    assert got.where(F.col("pos").isNull()).count() == 0


def test_constraint_audit_finds_planted_faults(spark):
    from souq.operators import quality

    def frame(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    # Rows made up for the test, each breaking one declared rule.
    users = frame([(1, "a", "x@e.com", None, "user"), (1, None, "x@e.com", None, "boss")], "id bigint, name string, email string, phone string, role string")
    cats = frame([(10, "c", "s")], "id bigint, name string, slug string")
    products = frame([(5, "p", "u", 1.0, 99, "gold")], "id bigint, name string, image_url string, price double, category_id bigint, badge string")
    orders = frame([(7, 3, 1.0, "{}", "lost")], "id bigint, user_id bigint, total_amount double, shipping_address string, status string")
    items = frame([(8, 7, 5, None, 1.0)], "id bigint, order_id bigint, product_id bigint, quantity int, price_at_purchase double")
    history = frame([(9, 70, "pending", None)], "id bigint, order_id bigint, status string, changed_by bigint")
    notes = frame([(11, 1, "spam", "t", "m")], "id bigint, user_id bigint, type string, title string, message string")
    regions = frame([(12, "r", 1.0), (13, "r", None)], "id bigint, name string, shipping_cost double")
    audit = quality.constraint_audit(
        {
            "shop_users": users,
            "shop_categories": cats,
            "shop_products": products,
            "shop_orders": orders,
            "order_items": items,
            "order_status_history": history,
            "notifications": notes,
            "shipping_regions": regions,
        }
    )
    got = sorted(tuple(r) for r in audit.collect())
    assert got == sorted(
        [
            ("shop_users", "unique", "id", None, "1"),
            ("shop_users", "unique", "email", None, "x@e.com"),
            ("shipping_regions", "unique", "name", None, "r"),
            ("shop_products", "foreign_key", "category_id", 5, "99"),
            ("shop_orders", "foreign_key", "user_id", 7, "3"),
            ("order_status_history", "foreign_key", "order_id", 9, "70"),
            ("shop_users", "not_null", "name", 1, None),
            ("order_items", "not_null", "quantity", 8, None),
            ("shipping_regions", "not_null", "shipping_cost", 13, None),
            ("shop_users", "enum", "role", 1, "boss"),
            ("shop_products", "enum", "badge", 5, "gold"),
            ("shop_orders", "enum", "status", 7, "lost"),
            ("notifications", "enum", "type", 11, "spam"),
        ]
    )


def test_limiter_presets():
    from souq.operators.quota import limiter

    assert limiter("general") == ("15 minutes", 200)
    assert limiter("auth", "development") == ("15 minutes", 100)
    assert limiter("strict", "development") == ("1 hour", 500)
