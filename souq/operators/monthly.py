"""Figures per calendar month that add up to the all-time ones.

Orders and sales are summed for each month of the order's creation, so new or
changed orders renew only their own months; the dashboard's all-time counts and
best sellers are then sums over a few rows for each month.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions.columns import total
from souq.functions.ordering import top_k
from souq.operators.dashboard import TOP_PRODUCT, best_selling_first
from souq.operators.profit import line_cost, line_revenue
from souq.schemas import ORDER_STATUSES, REVENUE_STATUSES


def month_of(created_at: Column | str) -> Column:
    """First day of a time's calendar month."""
    return F.trunc(F.to_date(created_at), "month")


def of_months(orders: DataFrame, months: Collection | None) -> DataFrame:
    """``orders`` with their ``month``; only those of ``months``, if given (``None`` stands for undated orders)."""
    dated = orders.withColumn("month", month_of("created_at"))
    if months is None:
        return dated
    known = [month for month in months if month is not None]
    kept = dated.where(F.col("month").isin(known) | (F.col("month").isNull() if None in months else F.lit(False)))
    if "created_month" in orders.columns and None not in months:
        kept = kept.where(F.col("created_month").isin([f"{month:%Y-%m}" for month in known]))
    return kept


def monthly_orders(orders: DataFrame, months: Collection | None = None) -> DataFrame:
    """``month, status, orders, amount`` over all orders, undated ones under a null month."""
    return of_months(orders, months).groupBy("month", "status").agg(F.count("*").alias("orders"), total(F.col("total_amount")).alias("amount"))


def monthly_units(orders: DataFrame, items: DataFrame, months: Collection | None = None) -> DataFrame:
    """``month, product_id, units, lines`` over the lines of all orders."""
    dated = of_months(orders, months).select(F.col("id").alias("order_id"), "month")
    lines = items.where("product_id IS NOT NULL").join(dated, "order_id")
    return lines.groupBy("month", "product_id").agg(F.sum("quantity").cast("bigint").alias("units"), F.count("*").alias("lines"))


def monthly_profit(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame, months: Collection | None = None) -> DataFrame:
    """Sales, cost and profit per month: a total row, and a row for each current category.

    Lines of successful dated orders count.  Those without a known product or
    category share a row with null ``category_id``.
    """
    kept = of_months(orders.where(F.col("status").isin(list(REVENUE_STATUSES)) & F.col("created_at").isNotNull()), months)
    lines = items.join(kept.select(F.col("id").alias("order_id"), "month"), "order_id")
    # Summed per order and product first: a product on many lines meets its category already reduced.
    sums = lines.groupBy("month", "order_id", "product_id").agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"), F.sum(line_cost()).alias("cost"))
    known = products.select(F.col("id").alias("product_id"), "category_id").join(categories.select(F.col("id").alias("category_id")), "category_id")
    grouped = (
        sums.join(known, "product_id", "left")
        .groupingSets([["month"], ["month", "category_id"]], "month", "category_id")
        .agg(
            (F.grouping("category_id") == 1).alias("is_total"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("units").cast("bigint").alias("units"),
            total(F.col("revenue")).alias("revenue"),
            total(F.col("cost")).alias("cost"),
            total(F.col("revenue") - F.col("cost")).alias("profit"),
        )
    )
    return grouped.select("month", "is_total", "category_id", "orders", "units", "revenue", "cost", "profit")


def order_stats(monthly: DataFrame) -> DataFrame:
    """The dashboard's order counts and revenue from ``monthly_orders``."""
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("orders"))), F.lit(0))
    revenue = F.sum(F.when(F.col("status").isin(list(REVENUE_STATUSES)), F.col("amount")))
    return monthly.agg(
        count(F.lit(True)).alias("total_orders"),
        *(count(F.col("status") == status).alias(status) for status in ORDER_STATUSES),
        F.coalesce(revenue, F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
    )


def top_products(monthly: DataFrame, products: DataFrame, n: int | None = 6) -> DataFrame:
    """The dashboard's best sellers from ``monthly_units``."""
    sold = monthly.groupBy(F.col("product_id").alias("id")).agg(F.sum("units").alias("_units"))
    counted = products.join(sold, "id", "left").withColumn("total_sold", F.coalesce("_units", F.lit(0)).cast("bigint"))
    return top_k(counted, n, *best_selling_first()).select(*TOP_PRODUCT)


MONTHLY_PROFIT_SQL = """
WITH l AS (
  SELECT date_trunc('month', o.created_at)::DATE AS month, c.id AS category_id, o.id AS order_id, i.quantity AS n,
    i.quantity * i.price_at_purchase AS r, i.quantity * coalesce(i.wholesale_price_at_purchase, 0) AS w
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
  LEFT JOIN shop_products p ON p.id = i.product_id LEFT JOIN shop_categories c ON c.id = p.category_id
  WHERE o.status IN ('confirmed', 'processing', 'shipped', 'delivered') AND o.created_at IS NOT NULL),
s AS (SELECT month, true AS is_total, NULL::BIGINT AS category_id, order_id, n, r, w FROM l
  UNION ALL SELECT month, false, category_id, order_id, n, r, w FROM l)
SELECT month, is_total, category_id, count(DISTINCT order_id) AS orders, sum(n)::BIGINT AS units, sum(r)::DECIMAL(20,2) AS revenue,
  sum(w)::DECIMAL(20,2) AS cost, sum(r - w)::DECIMAL(20,2) AS profit
FROM s GROUP BY 1, 2, 3
"""
