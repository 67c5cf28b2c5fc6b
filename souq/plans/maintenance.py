"""Runnable maintenance and export jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souq.operators import maintenance, order_views
from souq.sources.sinks import export_json
from souq.sources.tables import Tables

# Tables a reset touches or must leave alone.
RESET_TABLES = ("shop_orders", "order_items", "order_status_history", "notifications", "shop_products")


def reset_records(spark: SparkSession, data_dir: str, targets=("orders", "notifications")) -> DataFrame:
    """Row counts of the order, notification and product tables after a reset of ``targets``."""
    t = Tables(spark, data_dir)
    nxt = maintenance.reset_records({n: getattr(t, n) for n in RESET_TABLES}, list(targets))
    return maintenance.row_counts(nxt)


def export_order_documents(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Full order documents (lines and history nested), one JSON text per order.

    With ``out_path`` the documents are also written there as JSON-lines files.
    """
    t = Tables(spark, data_dir)
    docs = order_views.order_documents(t.shop_orders, t.shop_users, t.order_items, t.shop_products, t.order_status_history)
    if out_path is not None:
        export_json(docs, out_path)
    return docs.select(F.col("id").alias("order_id"), F.to_json(F.struct(*docs.columns)).alias("document"))
