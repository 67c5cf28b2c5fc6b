"""Pairs of products and suggestions against DuckDB, and bounds that must not change them."""

import random

import pytest

from shop_support import assert_same, duck_for, rows_of_spark, rows_shuffled
from souq.operators import suggestions
from souq.plans import analytics


@pytest.mark.parametrize("job,sql", [(analytics.bought_together, suggestions.BOUGHT_TOGETHER_SQL), (analytics.suggest_products, suggestions.SUGGEST_PRODUCTS_SQL)])
def test_matches_sql(spark, sf_dir, odd_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def _shop(spark, seed):
    """A small made-up shop: one product in most orders, one customer with a third of them."""
    rng = random.Random(seed)
    products = [(i, i % 11 != 0 or None, 0 if i % 7 == 3 else 5) for i in range(60)]
    orders = [(i, rng.choice([None, 0, 0, *range(1, 5), *range(1, 40)]) if i % 3 else 0, "delivered" if i % 9 else "cancelled") for i in range(400)]
    weights = [40] + [1 / i for i in range(1, 60)]
    lines = [(i, p) for i, _, _ in orders for p in rng.choices(range(60), weights, k=rng.randint(0, 5))]
    return (
        spark.createDataFrame(orders, "id long, user_id long, status string"),
        spark.createDataFrame(lines + [(1, 999), (2, None), (None, 4)], "order_id long, product_id long"),
        spark.createDataFrame(products, "id long, is_active boolean, stock int"),
        spark.createDataFrame([(i,) for i in range(35)], "id long"),
    )


def _one_by_one(orders, items, products, users, top):
    """Suggestions scored for one customer after the other."""
    known = {p.id: bool(p.is_active and (p.stock or 0) > 0) for p in products.collect()}
    baskets = {o.id: (o.user_id, set()) for o in orders.collect() if o.status == "delivered"}
    for line in items.collect():
        if line.order_id in baskets and line.product_id in known:
            baskets[line.order_id][1].add(line.product_id)
    for user in sorted(u.id for u in users.collect()):
        bought = set().union(*(basket for owner, basket in baskets.values() if owner == user))
        scores = {}
        for product in bought:
            holding = [basket for _, basket in baskets.values() if product in basket]
            for other in set(known) - bought:
                scores[other] = scores.get(other, 0) + sum(other in basket for basket in holding) / len(holding)
        best = sorted((-round(score, 6), other) for other, score in scores.items() if known[other] and round(score, 6) > 0)
        yield from ((user, i + 1, other, -score) for i, (score, other) in enumerate(best[:top]))


@pytest.mark.parametrize("top,probe,widest", [(3, 3, 1000), (3, 8, 4), (10, 20, 0)])
def test_bounds_lose_no_suggestion(spark, top, probe, widest):
    shop = _shop(spark, top + probe)
    want = sorted(_one_by_one(*shop, top))
    got = sorted(map(tuple, suggestions.suggest_products(*shop, top=top, probe=probe, widest=widest).collect()))
    assert [row[:3] for row in got] == [row[:3] for row in want]
    assert [row[3] for row in got] == pytest.approx([row[3] for row in want], abs=2e-6)


def test_nothing_to_suggest(spark):
    orders, items, products, users = _shop(spark, 1)
    assert rows_of_spark(suggestions.suggest_products(orders.limit(0), items, products, users)) == []
    assert rows_of_spark(suggestions.suggest_products(orders, items, products.where("stock = 0"), users)) == []


def test_popular_products_send_few_rows(spark):
    """A made-up shop: one product in every order, beside a different one in each."""
    ids = range(1, 501)
    got = suggestions.suggest_products(
        spark.createDataFrame([(i, i, "delivered") for i in ids], "id long, user_id long, status string"),
        spark.createDataFrame([(i, p) for i in ids for p in (0, i)], "order_id long, product_id long"),
        spark.createDataFrame([(i, True, 1) for i in (0, *ids)], "id long, is_active boolean, stock int"),
        spark.createDataFrame([(i,) for i in ids], "id long"),
    )
    assert {(r.user_id, r.product_id) for r in got.collect()} == {(i, p) for i in ids for p in [p for p in range(1, 12) if p != i][:10]}
    assert 0 < rows_shuffled(got) < 20 * len(ids)


def test_short_lists_and_repeated_rows(spark, monkeypatch):
    """Partners cut into many short lists on several shelves, and orders and lines that come twice, change nothing."""
    monkeypatch.setattr(suggestions, "_LISTED", 3)
    monkeypatch.setattr(suggestions, "_PARTNER_ROWS", 500)
    monkeypatch.setattr(suggestions, "_BOUGHT_ROWS", 100)
    orders, items, products, users = _shop(spark, 5)
    want = sorted(_one_by_one(orders, items, products, users, 4))
    got = sorted(map(tuple, suggestions.suggest_products(orders.union(orders), items.union(items), products, users, top=4, probe=5).collect()))
    assert [row[:3] for row in got] == [row[:3] for row in want]
    assert [row[3] for row in got] == pytest.approx([row[3] for row in want], abs=2e-6)


def test_partners_travel_in_lists(spark, monkeypatch):
    """A made-up shop: guests ordered every pair of 60 products, and three customers, each in a block of their own, one product each."""
    monkeypatch.setattr(suggestions, "_BOUGHT_ROWS", 1)
    pairs = [(a, b) for a in range(60) for b in range(a)]
    got = suggestions.suggest_products(
        spark.createDataFrame([(i, None, "delivered") for i in range(len(pairs))] + [(9000 + i, i, "delivered") for i in range(3)], "id long, user_id long, status string"),
        spark.createDataFrame([(i, p) for i, pair in enumerate(pairs) for p in pair] + [(9000 + i, i) for i in range(3)], "order_id long, product_id long"),
        spark.createDataFrame([(i, True, 1) for i in range(60)], "id long, is_active boolean, stock int"),
        spark.createDataFrame([(i,) for i in range(3)], "id long"),
    )
    assert sorted((r.user_id, r.position, r.product_id) for r in got.collect()) == [(i, n + 1, p) for i in range(3) for n, p in enumerate([p for p in range(11) if p != i][:10])]
    # The partners are dealt to lists once, and only the lists are copied.
    assert len(pairs) < rows_shuffled(got) < 2 * len(pairs) + 300
