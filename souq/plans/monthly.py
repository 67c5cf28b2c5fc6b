"""Monthly figures kept as a table: a run renews only the months that new or changed orders touch.

Every run writes the months it renewed to a folder of its own and then lists
them; what a reader sees of a month is its latest listed run.  Nothing is changed
in place, and a run that failed half-way shows nowhere.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souq.functions.checkpoints import job_folder
from souq.operators import monthly
from souq.sources.sinks import write_table
from souq.sources.tables import Tables
from souq.streaming.runner import found_folders

# What can be kept per month, as functions of the shop's tables and the months to count.
FIGURES: dict[str, Callable[[Tables, Collection | None], DataFrame]] = {
    "profit": lambda t, months: monthly.monthly_profit(t.shop_orders, t.order_items, t.shop_products, t.shop_categories, months),
    "orders": lambda t, months: monthly.monthly_orders(t.shop_orders, months),
    "units": lambda t, months: monthly.monthly_units(t.shop_orders, t.order_items, months),
}
# Their columns beside the month.
DDL = {
    "profit": "is_total boolean, category_id bigint, orders bigint, units bigint, revenue decimal(20,2), cost decimal(20,2), profit decimal(20,2)",
    "orders": "status string, orders bigint, amount decimal(20,2)",
    "units": "product_id bigint, units bigint, lines bigint",
}


def touched_months(*orders: DataFrame) -> list:
    """Months of new and changed orders; pass both versions of orders whose ``created_at`` changed."""
    months = [rows.select(monthly.month_of("created_at").alias("month")).distinct() for rows in orders]
    return sorted({row.month for rows in months for row in rows.collect()}, key=str)


def renew_figures(spark: SparkSession, data_dir: str, name: str, path: str, months: Collection | None = None) -> None:
    """Count the figures ``name`` anew for ``months``, by default for all that have orders, and write them under ``path``."""
    t = Tables(spark, data_dir)
    months = touched_months(t.shop_orders) if months is None else list(months)
    run = f"{len(found_folders(spark, f'{path}/renewed/run=*/_SUCCESS')):08d}-{uuid.uuid4().hex[:8]}"
    write_table(FIGURES[name](t, months), os.path.join(path, "figures", f"run={run}"), ["month"])
    write_table(spark.createDataFrame([(month,) for month in months], "month date").coalesce(1), os.path.join(path, "renewed", f"run={run}"))


def read_figures(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The latest figures ``name`` of every month under ``path``; only their folders are read."""
    renewed = spark.read.schema("month date, run string").option("basePath", f"{path}/renewed").parquet(f"{path}/renewed")
    latest = renewed.groupBy("month").agg(F.max("run").alias("run"))
    runs = latest.groupBy("run").agg(F.collect_list("month").alias("months"), F.max(F.col("month").isNull()).alias("undated")).collect()
    figures = spark.read.schema(f"{DDL[name]}, month date, run string").option("basePath", f"{path}/figures").parquet(f"{path}/figures")
    shown = ((F.col("run") == r.run) & (F.col("month").isin(r.months) | (F.col("month").isNull() & F.lit(r.undated))) for r in runs)
    return figures.where(reduce(lambda a, b: a | b, shown, F.lit(False))).drop("run")


def monthly_profit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write all months' sales, cost and profit to ``path`` (default: a new job folder) and read them back."""
    path = path or os.path.join(job_folder(spark, "monthly_profit"), uuid.uuid4().hex)
    renew_figures(spark, data_dir, "profit", path)
    return read_figures(spark, "profit", path).select("month", "is_total", "category_id", "orders", "units", "revenue", "cost", "profit")
