"""Admin reports: daily sales, inventory and customers.

Facts are pre-aggregated to one row per product or per user before they meet
the dimension table, so a report joins two tables of dimension size instead
of joining every line and grouping afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.functions.columns import ratio, total
from souq.functions.ordering import top_k
from souq.operators.dashboard import with_units_sold
from souq.schemas import SALES_STATUSES


def sales_report(orders: DataFrame, n: int | None = 30, statuses=SALES_STATUSES) -> DataFrame:
    """Orders and revenue per calendar date for the latest ``n`` dates with sales.

    Dates without sales are not filled in.
    """
    per_day = (
        orders.where(F.col("status").isin(list(statuses)))
        .groupBy(F.to_date("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("orders"), total(F.col("total_amount")).alias("revenue"))
        .withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders")))
    )
    return top_k(per_day, n, F.col("date").desc())


def inventory_report(products: DataFrame, categories: DataFrame, items: DataFrame) -> DataFrame:
    """Every product with its category and order counts, lowest stock first (unknown stock last)."""
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    report = with_units_sold(products, items).join(names, "category_id", "left")
    return report.select(
        "id",
        "name",
        "price",
        "wholesale_price",
        "stock",
        "is_active",
        "category_name",
        "times_ordered",
        "total_sold",
    ).orderBy(F.col("stock").asc_nulls_last(), F.col("id"))


def customer_report(users: DataFrame, orders: DataFrame, role: str = "user") -> DataFrame:
    """Every user of ``role`` with order count, spend, average and last order, all statuses.

    Users without orders have count 0 and NULL figures, and sort first.
    """
    per_user = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            total(F.col("total_amount")).alias("total_spent"),
            F.max("created_at").alias("last_order_date"),
        )
    )
    people = users.where(F.col("role") == role).select("id", "name", "email")
    report = people.join(per_user.withColumnRenamed("user_id", "id"), "id", "left")
    return report.select(
        "id",
        "name",
        "email",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        "total_spent",
        ratio(F.col("total_spent"), F.col("total_orders")).alias("avg_order_value"),
        "last_order_date",
    ).orderBy(F.col("total_spent").desc_nulls_first(), F.col("id"))


SALES_REPORT_SQL = """
SELECT CAST(created_at AS DATE) AS date, count(*) AS orders,
  CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
  CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM shop_orders WHERE status IN ('processing','shipped','delivered')
GROUP BY 1 ORDER BY 1 DESC LIMIT 30
"""

INVENTORY_REPORT_SQL = """
WITH s AS (SELECT product_id, count(*) AS n, sum(quantity) AS q FROM order_items
           WHERE product_id IS NOT NULL GROUP BY 1)
SELECT p.id, p.name, p.price, p.wholesale_price, p.stock, p.is_active, c.name AS category_name,
  CAST(coalesce(s.n, 0) AS BIGINT) AS times_ordered, CAST(coalesce(s.q, 0) AS BIGINT) AS total_sold
FROM shop_products p LEFT JOIN shop_categories c ON c.id = p.category_id
LEFT JOIN s ON s.product_id = p.id
ORDER BY p.stock ASC NULLS LAST, p.id
"""

CUSTOMER_REPORT_SQL = """
WITH s AS (SELECT user_id, count(*) AS n, sum(total_amount) AS spent, max(created_at) AS last
           FROM shop_orders WHERE user_id IS NOT NULL GROUP BY 1)
SELECT u.id, u.name, u.email, CAST(coalesce(s.n, 0) AS BIGINT) AS total_orders,
  CAST(s.spent AS DECIMAL(20,2)) AS total_spent, CAST(s.spent AS DOUBLE) / s.n AS avg_order_value,
  s.last AS last_order_date
FROM shop_users u LEFT JOIN s ON s.user_id = u.id
WHERE u.role = 'user'
ORDER BY total_spent DESC NULLS FIRST, u.id
"""
