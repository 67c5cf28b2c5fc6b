"""Customer, product and delivery figures over the shop's whole history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souq.functions.checkpoints import cut_lineage
from souq.functions.columns import count_where, js_trim, total
from souq.functions.ordering import rank_in_groups
from souq.operators.shipping import city_key, order_zones
from souq.schemas import REVENUE_STATUSES, TOTAL


def _sold(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("status").isin(list(REVENUE_STATUSES)))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Returning customers and their spend, by the month of their first order.

    One row per ``cohort_month`` and ``month_no`` (calendar months since) in
    which customers of the cohort ordered.  Orders that were not sold, or lack
    a user or a date, are left out.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    monthly = (
        _sold(orders)
        .where("user_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("user_id", month.alias("month"))
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    # A customer has at most one row a month here, so the window holds little.
    dated = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    month_no = F.months_between("month", "cohort_month").cast("int")
    figures = dated.groupBy("cohort_month", month_no.alias("month_no")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").cast(TOTAL).alias("revenue")
    )
    size = F.max(F.when(F.col("month_no") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return figures.select("cohort_month", "month_no", size.alias("cohort_size"), "customers", "orders", "revenue")


def delivery_times(orders: DataFrame, history: DataFrame, zones: DataFrame) -> DataFrame:
    """Hours from placing to delivery per carrier zone, and deliveries later than promised.

    An order is delivered when its history first says so.  Percentiles are
    values that occur, not interpolated.
    """
    arrived = history.where("status = 'delivered' AND created_at IS NOT NULL").groupBy("order_id").agg(F.min("created_at").alias("delivered_at"))
    done = orders.where("status = 'delivered' AND created_at IS NOT NULL")
    zoned = order_zones(done, zones).select("order_id", "zone")
    delivered = (
        done.select(F.col("id").alias("order_id"), "created_at", "estimated_delivery")
        .join(arrived, "order_id")
        .join(zoned, "order_id")
        .select("zone", "order_id", (F.timestamp_diff("MICROSECOND", "created_at", "delivered_at") / 3.6e9).alias("hours"),
                "estimated_delivery", (F.to_date("delivered_at") > F.col("estimated_delivery")).alias("late"))
    )
    totals = delivered.groupBy("zone").agg(
        F.count("*").alias("orders"), F.count("estimated_delivery").alias("with_estimate"), count_where(F.col("late")).alias("late")
    )
    ranked = rank_in_groups(delivered.select("zone", "hours", "order_id"), ["zone"], F.col("hours"), F.col("order_id"))

    def percentile(percent: int) -> Column:
        return F.max(F.when(F.col("rank") == F.ceil(F.col("orders") * percent / 100), F.col("hours")))

    marks = ranked.join(totals.select("zone", "orders"), "zone").groupBy("zone").agg(percentile(50).alias("median_hours"), percentile(90).alias("p90_hours"))
    return totals.join(marks, "zone").select("zone", "orders", "median_hours", "p90_hours", "with_estimate", "late")


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total differs from their lines plus shipping.

    An order without lines has an amount of 0 and a missing shipping cost
    counts as 0.  ``difference`` is negative where too little was charged.
    """
    lines = items.groupBy("order_id").agg(total(F.col("quantity") * F.col("price_at_purchase")).alias("lines_amount"))
    zero = F.lit(0).cast(TOTAL)
    summed = orders.select(F.col("id").alias("order_id"), "status", "total_amount", "shipping_cost").join(lines, "order_id", "left")
    summed = summed.withColumn("lines_amount", F.coalesce("lines_amount", zero))
    summed = summed.withColumn("expected_amount", (F.col("lines_amount") + F.coalesce("shipping_cost", zero)).cast(TOTAL))
    summed = summed.withColumn("difference", (F.col("total_amount") - F.col("expected_amount")).cast(TOTAL))
    return summed.where("difference <> 0").drop("shipping_cost")


CUSTOMER_COHORTS_SQL = """
WITH o AS (
  SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS m, total_amount FROM shop_orders
  WHERE status IN ('confirmed','processing','shipped','delivered') AND user_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT user_id, min(m) AS cohort_month FROM o GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, o.m) AS INT) AS month_no, s.cohort_size,
  count(DISTINCT o.user_id) AS customers, count(*) AS orders, sum(o.total_amount) AS revenue
FROM o JOIN f USING (user_id) JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""

RECONCILE_ORDER_TOTALS_SQL = """
WITH l AS (SELECT order_id, sum(quantity * price_at_purchase) AS amount FROM order_items GROUP BY 1),
e AS (
  SELECT o.id AS order_id, status, total_amount, coalesce(amount, 0) AS lines_amount,
    coalesce(amount, 0) + coalesce(shipping_cost, 0) AS expected_amount
  FROM shop_orders o LEFT JOIN l ON l.order_id = o.id)
SELECT *, total_amount - expected_amount AS difference FROM e WHERE total_amount <> expected_amount
"""


def order_backlog(history: DataFrame, orders: DataFrame) -> DataFrame:
    """How many orders stood in each status at the end of each day that has history: ``date, status, orders, amount``.

    Every change moves an order from one status to another, so each day's figures
    are running sums of the moves before it.
    """
    known = orders.select(F.col("id").alias("order_id"), "total_amount")
    steps = history.where("created_at IS NOT NULL").groupBy("order_id", F.to_date("created_at").alias("date")).agg(F.max(F.struct("created_at", "id", "status"))["status"].alias("status"))
    steps = steps.join(known, "order_id").withColumn("_until", F.lead("date").over(Window.partitionBy("order_id").orderBy("date")))
    moves = F.inline(F.array(F.struct("date", F.lit(1).alias("n")), F.struct(F.col("_until").alias("date"), F.lit(-1).alias("n"))))
    moved = steps.select("status", "total_amount", moves).where("date IS NOT NULL").groupBy("date", "status").agg(F.sum("n").alias("orders"), F.sum(F.col("n") * F.col("total_amount")).alias("amount"))
    moved = cut_lineage(moved)
    # A row for every day and status: the days that exist, and one list of statuses.
    grid = moved.select("date").distinct().join(F.broadcast(moved.agg(F.collect_set("status").alias("_all")))).select("date", F.explode("_all").alias("status"))
    so_far = Window.partitionBy("status").orderBy("date")
    standing = grid.join(moved, ["date", "status"], "left").select("date", "status", F.sum("orders").over(so_far).alias("orders"), F.sum("amount").over(so_far).cast(TOTAL).alias("amount"))
    return standing.where("orders > 0")


def shipping_rate_gaps(orders: DataFrame, regions: DataFrame) -> DataFrame:
    """Orders whose city names a region only after its spelling is cleaned, and that paid another rate than that region's.

    Returns ``order_id, city, region_id, charged, rate, difference``, negative
    where too little was charged.
    """
    addressed = orders.select(F.col("id").alias("order_id"), F.get_json_object("shipping_address", "$.city").alias("city"), F.col("shipping_cost").alias("charged"))
    missed = addressed.withColumn("_name", js_trim(F.col("city"))).where("_name != ''").join(regions.select(F.col("name").alias("_name")), "_name", "left_anti")
    named = regions.groupBy(F.lower(city_key(F.col("name"))).alias("_key")).agg(F.min(F.struct("id", "shipping_cost")).alias("r"))
    found = missed.withColumn("_key", F.lower(city_key(F.col("city")))).join(named, "_key").where(F.col("charged") != F.col("r.shipping_cost"))
    difference = (F.col("charged") - F.col("r.shipping_cost")).cast(TOTAL)
    return found.select("order_id", "city", F.col("r.id").alias("region_id"), "charged", F.col("r.shipping_cost").alias("rate"), difference.alias("difference"))


ORDER_BACKLOG_SQL = """
WITH h AS (
  SELECT h.*, h.created_at::DATE AS date FROM order_status_history h JOIN shop_orders o ON o.id = h.order_id WHERE h.created_at IS NOT NULL),
d AS (SELECT DISTINCT date FROM h),
s AS (SELECT d.date, h.order_id, arg_max(h.status, (h.created_at, h.id)) AS status FROM d JOIN h ON h.date <= d.date GROUP BY 1, 2)
SELECT date, s.status, count(*) AS orders, sum(total_amount)::DECIMAL(20,2) AS amount FROM s JOIN shop_orders o ON o.id = s.order_id GROUP BY 1, 2
"""
