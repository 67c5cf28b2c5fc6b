import json

import pytest
from pyspark.sql import functions as F

from souq.operators import catalog, order_views
from souq.plans import listings


def test_admin_dashboard_is_one_json_document(spark, small_dir):
    rows = listings.admin_dashboard(spark, small_dir).collect()
    assert len(rows) == 1
    doc = json.loads(rows[0].document)
    assert set(doc) >= {"orders", "products", "users", "low_stock", "top_products", "recent_orders"}
    ids = lambda rows: [row["id"] for row in rows]
    for name, job in (("top_products", listings.top_products), ("low_stock", listings.low_stock), ("recent_users", listings.users_preview)):
        assert ids(doc[name]) == ids(job(spark, small_dir).collect()), name
    recent = {(r.created_at, r.order_id) for r in listings.recent_orders(spark, small_dir).collect()}
    assert [row["order_id"] for row in doc["recent_orders"]] == [order_id for _, order_id in sorted(recent, reverse=True)]


def test_position_survives_many_partitions(spark):
    from souq.functions.ordering import rank_in_groups, with_position

    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5000).alias("v")
    )
    pos = with_position(df.repartition(5), F.col("v").desc())
    got = sorted((r.position, r.v) for r in pos.collect())
    assert got == [(i + 1, 4999 - i) for i in range(5000)]
    ranks = rank_in_groups(df.repartition(3), ["g"], F.col("v").asc())
    expect = {}
    for g in range(3):
        vals = sorted(v * 7919 % 5000 for v in range(g, 5000, 3))
        expect.update({(g, v): i + 1 for i, v in enumerate(vals)})
    assert {(r.g, r.v): r.rank for r in ranks.collect()} == expect


def test_like_term_escapes():
    assert catalog.like_contains("KA") == "%KA%"
    assert catalog.like_contains(r"a\b") == "%ab%"
    assert catalog.like_contains(r"50\%") == r"%50\%%"


_SORT_SQL = {
    "catalog": "coalesce(p.sort_order, 0), p.created_at DESC NULLS FIRST, p.id",
    "best_selling": "coalesce(s.q, 0) DESC, p.created_at DESC NULLS FIRST, p.id",
    "newest": "p.created_at DESC NULLS FIRST, p.id",
    "price_asc": "p.price, p.created_at DESC NULLS FIRST, p.id",
    "price_desc": "p.price DESC, p.created_at DESC NULLS FIRST, p.id",
    "name_asc": "p.name, p.id",
    "stock_asc": "p.stock ASC NULLS LAST, p.created_at DESC NULLS FIRST, p.id",
    "stock_desc": "p.stock DESC NULLS FIRST, p.created_at DESC NULLS FIRST, p.id",
}


@pytest.mark.parametrize("sort", sorted(_SORT_SQL))
def test_catalog_sorts_and_pages(spark, sf_dir, duck, sort):
    from souq.sources.tables import Tables

    t = Tables(spark, sf_dir)
    got = catalog.product_catalog(
        t.shop_products, t.shop_categories, t.order_items, sort=sort, limit=7, offset=3, include_inactive=True
    )
    sql = f"""
    WITH s AS (SELECT product_id, sum(quantity) AS q FROM order_items WHERE product_id IS NOT NULL GROUP BY 1)
    SELECT row_number() OVER (ORDER BY {_SORT_SQL[sort]}) AS position, p.id
    FROM shop_products p LEFT JOIN s ON s.product_id = p.id
    ORDER BY position LIMIT 7 OFFSET 3
    """
    expect = [tuple(r) for r in duck.execute(sql).fetchall()]
    assert [(r.position, r.id) for r in got.orderBy("position").collect()] == expect


def test_catalog_filters_and_cost_mask(spark, sf_dir, duck):
    from souq.sources.tables import Tables

    t = Tables(spark, sf_dir)
    cat_id, slug = duck.execute("SELECT id, slug FROM shop_categories ORDER BY id LIMIT 1").fetchone()
    by_id = catalog.product_catalog(t.shop_products, t.shop_categories, t.order_items, category_id=cat_id, badge="featured")
    expect = duck.execute(
        f"SELECT count(*) FROM shop_products WHERE is_active AND category_id = {cat_id} AND badge = 'featured'"
    ).fetchone()[0]
    assert by_id.count() == expect
    by_slug = catalog.product_catalog(t.shop_products, t.shop_categories, t.order_items, category_slug=slug)
    assert by_slug.count() == duck.execute(
        f"SELECT count(*) FROM shop_products WHERE is_active AND category_id = {cat_id}"
    ).fetchone()[0]
    assert "wholesale_price" not in catalog.mask_costs(by_slug, "user").columns
    assert "wholesale_price" in catalog.mask_costs(by_slug, "admin").columns


def test_paged_lists(spark, sf_dir, duck):
    from souq.sources.tables import Tables

    t = Tables(spark, sf_dir)
    page = order_views.order_list(t.shop_orders, t.shop_users, status="pending", limit=5, offset=10)
    expect = duck.execute(
        "SELECT id FROM shop_orders WHERE status = 'pending' ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 5 OFFSET 10"
    ).fetchall()
    assert [r.id for r in page.orderBy("position").collect()] == [e[0] for e in expect]
    assert [r.position for r in page.orderBy("position").collect()] == list(range(11, 16))
    users = catalog.user_search(t.shop_users, limit=4)
    expect = duck.execute("SELECT id FROM shop_users ORDER BY created_at DESC NULLS FIRST, id LIMIT 4").fetchall()
    assert [r.id for r in users.orderBy("position").collect()] == [e[0] for e in expect]
