"""Pages by cursor and searches by index equal the whole listing and the full scan."""

import random

import pytest
from pyspark.sql import functions as F

from souq.operators import catalog, order_views, search_index
from souq.sources.tables import Tables


def _pages(read, size):
    rows, last = [], None
    while page := read(limit=size, after=last).orderBy("position").collect():
        rows += page
        last = page[-1].asDict()
    return rows


@pytest.mark.parametrize("sort", catalog.PRODUCT_SORTS)
def test_catalog_pages_make_up_the_listing(spark, odd_dir, sort):
    t = Tables(spark, odd_dir)
    # Few different values: most rows tie.
    products = t.shop_products.dropDuplicates(["id"]).withColumn("price", F.round("price", -3)).withColumn("name", F.substring("name", 1, 2)).withColumn("stock", F.col("stock") % 3).cache()
    read = lambda **page: catalog.product_catalog(products, t.shop_categories, t.order_items, sort=sort, include_inactive=True, **page)
    whole = read().orderBy("position").collect()
    assert _pages(read, 1 + len(whole) // 4) == whole
    assert [r.position for r in whole] == list(range(1, len(whole) + 1))


def test_order_and_user_pages(spark, small_dir):
    t = Tables(spark, small_dir)
    orders = t.shop_orders.withColumn("created_at", F.when(F.col("id") % 5 > 0, F.date_trunc("month", "created_at").cast("timestamp_ntz")))
    for read in (lambda **page: order_views.order_list(orders, t.shop_users, **page), lambda **page: catalog.user_search(t.shop_users, role="user", **page)):
        whole = read().orderBy("position").collect()
        assert _pages(read, 1 + len(whole) // 3) == whole


def test_indexed_search_equals_the_scan(spark, sf_dir, tmp_path):
    t, rng = Tables(spark, sf_dir), random.Random(8)
    names = [r.name for r in t.shop_products.select("name").collect()]
    cut = lambda text: text[(at := rng.randrange(len(text))) : at + rng.randint(1, 9)]
    terms = [*(cut(rng.choice(names)) for _ in range(6)), "", "ab", "zzqqxx", "a%e", "_%", "50\\%", "INO", "\\"]
    cases = ((t.shop_products, ["name", "description"], catalog.product_search), (t.shop_users, ["name", "email", "whatsapp"], lambda users, term: catalog.user_search(users, term, role="user").drop("position")))
    for number, (table, columns, search) in enumerate(cases):
        path = str(tmp_path / str(number))
        search_index.write_index(table, columns, path)
        for term in terms:
            got = search_index.indexed_search(table, path, term, search)
            assert sorted(r.id for r in got.collect()) == sorted(r.id for r in search(table, term).collect()), term
    assert search_index.candidates(spark, str(tmp_path / "0"), "ab") is None
    assert search_index.candidates(spark, str(tmp_path / "0"), names[0][:5]).count() < len(names)


def test_literal_parts_of_terms():
    assert search_index.literal_parts(r"ab%c_d\%e\\f\g") == ["ab", "c", r"d%e\fg"]
