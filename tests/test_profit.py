import datetime as dt
from decimal import Decimal

import pytest

from souq.functions.columns import period_start
from souq.plans import analytics


def test_period_start_is_midnight_and_rejects_text():
    assert period_start("2024-03-31", 30) == dt.datetime(2024, 3, 1)
    assert period_start(dt.date(2024, 3, 31), "30") == dt.datetime(2024, 3, 1)
    with pytest.raises(ValueError):
        period_start("2024-03-31", "thirty")


@pytest.fixture()
def golden(spark):
    """A hand-computed shop: four products, four orders around a period start."""
    products = spark.createDataFrame(
        [
            (1, "p1", "u1", Decimal("100"), Decimal("60"), 10, 5, True),
            (2, "p2", "u2", Decimal("50"), Decimal("20"), 20, 20, True),
            (3, "p3", "u3", Decimal("10"), None, None, None, True),
            (4, "p4", "u4", Decimal("30"), Decimal("10"), 10, 0, False),
        ],
        "id bigint, name string, image_url string, price decimal(10,2), wholesale_price decimal(10,2), "
        "category_id bigint, stock int, is_active boolean",
    )
    categories = spark.createDataFrame([(10, "c1"), (20, "c2")], "id bigint, name string")
    orders = spark.createDataFrame(
        [
            (1, 1, "delivered", dt.datetime(2024, 3, 1), '{"city":"North"}', Decimal("65"), Decimal("315")),
            (2, 2, "confirmed", dt.datetime(2024, 3, 10, 12), '{"city":"South"}', Decimal("100"), Decimal("130")),
            (3, 1, "cancelled", dt.datetime(2024, 3, 15, 12), '{"city":"North"}', Decimal("65"), Decimal("265")),
            (4, 2, "shipped", dt.datetime(2024, 2, 29, 23, 59, 59), '{"city":"North"}', Decimal("65"), Decimal("165")),
        ],
        "id bigint, user_id bigint, status string, created_at timestamp_ntz, shipping_address string, "
        "shipping_cost decimal(10,2), total_amount decimal(10,2)",
    )
    items = spark.createDataFrame(
        [
            (1, 1, 1, 2, Decimal("100"), Decimal("60")),
            (2, 1, 2, 1, Decimal("50"), Decimal("20")),
            (3, 2, 3, 3, Decimal("10"), None),
            (4, 3, 2, 4, Decimal("50"), Decimal("20")),
            (5, 4, 1, 1, Decimal("100"), Decimal("60")),
        ],
        "id bigint, order_id bigint, product_id bigint, quantity int, price_at_purchase decimal(10,2), "
        "wholesale_price_at_purchase decimal(10,2)",
    )
    return products, categories, orders, items


def test_profit_report_document(spark, sf_dir):
    import json

    rows = analytics.profit_report(spark, sf_dir).collect()
    assert len(rows) == 1
    doc = json.loads(rows[0].document)
    assert set(doc) == {
        "orders_overview",
        "profit_metrics",
        "top_selling_products",
        "top_customers",
        "category_performance",
        "regional_performance",
    }
    for name, key in (("top_selling_products", "id"), ("top_customers", "id"), ("category_performance", "category_id"), ("regional_performance", "city")):
        assert [row[key] for row in doc[name]] == [row[key] for row in getattr(analytics, name)(spark, sf_dir).collect()], name
    expect = analytics.orders_overview(spark, sf_dir).collect()[0].asDict()
    assert doc["orders_overview"] == expect
