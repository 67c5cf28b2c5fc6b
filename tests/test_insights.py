"""Customer, product, delivery and visit figures against DuckDB and plain Python."""

import datetime as dt
import json
import re
from collections import defaultdict
from math import ceil

import pytest
from pyspark.sql import functions as F

from shop_support import assert_same, duck_for
from souq import schemas
from souq.operators import accounts, insights, visits
from souq.plans import analytics

CASES = [
    (analytics.customer_cohorts, insights.CUSTOMER_COHORTS_SQL),
    (analytics.reconcile_order_totals, insights.RECONCILE_ORDER_TOTALS_SQL),
    (analytics.shopping_sessions, visits.SHOPPING_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_visits_join_across_hours_and_end_after_a_pause(spark):
    # Made up for the test: one client, with gaps of exactly and just over thirty minutes.
    at = [dt.datetime(2026, 7, 1, 9, 50), dt.datetime(2026, 7, 1, 10, 20), dt.datetime(2026, 7, 1, 10, 50, 1), dt.datetime(2026, 7, 1, 10, 59)]
    rows = [(i, t, "10.0.0.1", "GET", "/api/products/7?x=1" if i % 2 else "/api/products/", None) for i, t in enumerate(at)]
    log = spark.createDataFrame(rows + rows[:1], schemas.schema("request_log"))
    got = [tuple(r) for r in visits.shopping_sessions(log).orderBy("visit_no").collect()]
    assert got == [("10.0.0.1", 1, at[0], at[1], 2, 1, 0), ("10.0.0.1", 2, at[2], at[3], 2, 1, 0)]


def test_delivery_times(spark, sf_dir, duck):
    zone = {r.order_id: r.zone for r in _zones(spark, sf_dir)}
    rows = duck.execute(
        "SELECT o.id, epoch_us(h.at) - epoch_us(o.created_at), CAST(h.at AS DATE), o.estimated_delivery FROM shop_orders o JOIN "
        "(SELECT order_id, min(created_at) AS at FROM order_status_history WHERE status = 'delivered' GROUP BY 1) h ON h.order_id = o.id "
        "WHERE o.status = 'delivered' AND o.created_at IS NOT NULL AND h.at IS NOT NULL"
    ).fetchall()
    by_zone = defaultdict(list)
    for order_id, micros, day, promised in rows:
        by_zone[zone[order_id]].append((micros / 3.6e9, day, promised))
    expected = set()
    for z, found in by_zone.items():
        hours, n = sorted(h for h, _, _ in found), len(found)
        promised = [(day, eta) for _, day, eta in found if eta]
        expected.add((z, n, hours[ceil(n / 2) - 1], hours[ceil(n * 9 / 10) - 1], len(promised), sum(day > eta for day, eta in promised)))
    assert {tuple(r) for r in analytics.delivery_times(spark, sf_dir).collect()} == expected


def _zones(spark, folder):
    from souq.plans import processing

    return processing.resolve_zones(spark, folder).collect()


def _people(users):
    """Lowest id of every user's group, by repeated merging."""
    root = {u[0]: u[0] for u in users}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holder = {}
    for i, email, *numbers in users:
        keys = []
        email = (email or "").strip().lower()
        if re.fullmatch(r"[^@\s]+@[^@\s]*\.[^@\s]*", email):
            keys.append(email)
        for number in numbers:
            digits = re.sub("[^0-9]", "", number or "")
            digits = digits[1:] if len(digits) == 12 and digits[0] == "2" else digits
            if re.fullmatch("01[0125][0-9]{8}", digits):
                keys.append(digits)
        for key in keys:
            a, b = find(i), find(holder.setdefault(key, i))
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in root}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_duplicate_accounts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duck_for(folder)
    main = _people(con.execute("SELECT id, email, phone, whatsapp FROM shop_users").fetchall())
    placed = dict(con.execute("SELECT user_id, count(*) FROM shop_orders GROUP BY 1").fetchall())
    members = defaultdict(list)
    for i, m in main.items():
        members[m].append(i)
    expected = {(i, m, len(members[m]), sum(placed.get(j, 0) for j in members[m])) for i, m in main.items()}
    assert {tuple(r) for r in analytics.merge_duplicate_accounts(spark, folder).collect()} == expected


def test_accounts_linked_through_others(spark):
    # Made-up contact data.
    users = [(5, "a@x.example", None, "01012345678"), (3, " A@X.example ", None, None), (9, None, "+2 010 1234 5678", "0100"), (4, None, None, "0100")]
    users = spark.createDataFrame(users, "id long, email string, phone string, whatsapp string")
    orders = spark.createDataFrame([(1, 9), (2, 3), (3, 4), (4, None)], "id long, user_id long")
    merged = accounts.merge_duplicate_accounts(users, orders)
    assert {tuple(r) for r in merged.collect()} == {(5, 3, 3, 2), (3, 3, 3, 2), (9, 3, 3, 2), (4, 4, 1, 1)}
    assert {tuple(r) for r in accounts.merged_orders(orders, merged).collect()} == {(1, 3), (2, 3), (3, 4), (4, None)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_order_backlog(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(analytics.order_backlog(spark, folder), duck_for(folder), insights.ORDER_BACKLOG_SQL)


def test_shipping_rate_gaps(spark):
    """Cities and rates made up for the test: other spellings, a known city, an unknown one and an equal rate."""
    regions = spark.createDataFrame([(2, "الإسماعيلية", 50), (1, "الاسماعيليه", 40), (3, " Port ", 60)], "id bigint, name string, cost int")
    regions = regions.withColumn("shipping_cost", F.col("cost").cast("decimal(10,2)"))
    cities = ["الأسماعيلية ", "الإسماعيلية", "port", "PORT", "nowhere", " ", None, "Port"]
    costs = [65, 65, 60, 65, 65, 65, 65, None]
    orders = spark.createDataFrame([(i, json.dumps({"city": city}), cost) for i, (city, cost) in enumerate(zip(cities, costs))], "id bigint, shipping_address string, cost int")
    got = insights.shipping_rate_gaps(orders.withColumn("shipping_cost", F.col("cost").cast("decimal(10,2)")), regions).collect()
    assert sorted((r.order_id, r.city, r.region_id, int(r.difference)) for r in got) == [(0, cities[0], 1, 25), (3, "PORT", 3, 5)]
