"""Runnable analytics jobs: each takes a session and a data folder.

A job scans the shop tables it needs from ``data_dir`` and applies one
operator with the shop's standard parameters.  The report period ends at
``as_of``; by default that is the moment the table snapshot was taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souq.operators import accounts, insights, profit, rate_limits, suggestions, visits
from souq.sources.tables import Tables

# The snapshot the shop tables were taken at: the end of every report period.
SNAPSHOT_DATE = "2026-07-01"


def orders_overview(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE, days: int = 30) -> DataFrame:
    t = Tables(spark, data_dir)
    return profit.orders_overview(t.shop_orders, as_of, days)


def profit_metrics(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE, days: int = 30) -> DataFrame:
    t = Tables(spark, data_dir)
    return profit.profit_metrics(t.order_items, t.shop_orders, as_of, days)


def top_selling_products(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE, days: int = 30) -> DataFrame:
    t = Tables(spark, data_dir)
    return profit.top_selling_products(t.shop_products, t.order_items, t.shop_orders, as_of, days)


def top_customers(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE, days: int = 30) -> DataFrame:
    t = Tables(spark, data_dir)
    return profit.top_customers(t.shop_users, t.shop_orders, as_of, days)


def category_performance(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE, days: int = 30) -> DataFrame:
    t = Tables(spark, data_dir)
    return profit.category_performance(
        t.shop_categories, t.shop_products, t.order_items, t.shop_orders, as_of, days
    )


def regional_performance(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE, days: int = 30) -> DataFrame:
    t = Tables(spark, data_dir)
    return profit.regional_performance(t.shop_orders, as_of, days)


def profit_report(spark: SparkSession, data_dir: str, as_of=SNAPSHOT_DATE, days: int = 30) -> DataFrame:
    t = Tables(spark, data_dir)
    return profit.profit_report(
        t.shop_categories, t.shop_products, t.order_items, t.shop_orders, t.shop_users, as_of, days
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.customer_cohorts(Tables(spark, data_dir).shop_orders)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return suggestions.bought_together(t.shop_orders, t.order_items, t.shop_products)


def suggest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return suggestions.suggest_products(t.shop_orders, t.order_items, t.shop_products, t.shop_users)


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.delivery_times(t.shop_orders, t.order_status_history, t.delivery_zones)


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.order_backlog(t.order_status_history, t.shop_orders)


def shipping_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.shipping_rate_gaps(t.shop_orders, t.shipping_regions)


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insights.reconcile_order_totals(t.shop_orders, t.order_items)


def shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.shopping_sessions(Tables(spark, data_dir).request_log)


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return accounts.merge_duplicate_accounts(t.shop_users, t.shop_orders)


def replay_rate_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_limits.replay_rate_limits(Tables(spark, data_dir).request_log)
