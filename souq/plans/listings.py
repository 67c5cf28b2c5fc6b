"""Runnable dashboard, report, listing and feed jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souq.operators import catalog, dashboard, notification_views, order_views, reports
from souq.sources.tables import Tables


def order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.order_stats(Tables(spark, data_dir).shop_orders)


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.product_stats(Tables(spark, data_dir).shop_products)


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.user_stats(Tables(spark, data_dir).shop_users)


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.low_stock(Tables(spark, data_dir).shop_products)


def users_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.users_preview(Tables(spark, data_dir).shop_users)


def unread_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.unread_total(Tables(spark, data_dir).notifications)


def category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.category_count(Tables(spark, data_dir).shop_categories)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return dashboard.top_products(t.shop_products, t.order_items)


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return order_views.recent_orders(t.shop_orders, t.shop_users, t.order_items, t.shop_products)


def admin_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    recent = order_views.recent_orders(t.shop_orders, t.shop_users, t.order_items, t.shop_products)
    return dashboard.admin_dashboard(
        t.shop_orders, t.shop_products, t.shop_users, t.order_items, t.notifications, t.shop_categories, recent
    )


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_report(Tables(spark, data_dir).shop_orders)


def inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.inventory_report(t.shop_products, t.shop_categories, t.order_items)


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.customer_report(t.shop_users, t.shop_orders)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.product_catalog(t.shop_products, t.shop_categories, t.order_items)


def product_best_selling(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.product_best_selling(t.shop_products, t.shop_categories, t.order_items)


def product_search(spark: SparkSession, data_dir: str, term: str = "KA") -> DataFrame:
    return catalog.product_search(Tables(spark, data_dir).shop_products, term)


def public_product_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.public_product_view(Tables(spark, data_dir).shop_products)


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.category_list(Tables(spark, data_dir).shop_categories)


def region_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.region_list(Tables(spark, data_dir).shipping_regions)


def user_search(spark: SparkSession, data_dir: str, term: str = "SA", role: str = "user") -> DataFrame:
    return catalog.user_search(Tables(spark, data_dir).shop_users, term=term, role=role)


def order_list(spark: SparkSession, data_dir: str, status: str = "shipped") -> DataFrame:
    t = Tables(spark, data_dir)
    return order_views.order_list(t.shop_orders, t.shop_users, status=status)


def orders_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_views.orders_by_user(Tables(spark, data_dir).shop_orders)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return order_views.order_lines(t.order_items, t.shop_products)


def orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return order_views.orders_with_items(t.shop_orders, t.shop_users, t.order_items, t.shop_products)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return order_views.order_history(t.order_status_history, t.shop_users)


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return order_views.order_detail(t.shop_orders, t.shop_users, t.order_items, t.order_status_history)


def notification_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return notification_views.notification_feed(Tables(spark, data_dir).notifications)


def unread_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return notification_views.unread_notifications(Tables(spark, data_dir).notifications)


def unread_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return notification_views.unread_counts(t.shop_users, t.notifications)
