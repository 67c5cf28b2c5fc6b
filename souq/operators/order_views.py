"""Order listings and documents: lists, lines, history and nested details.

Nested documents are built by aggregating each child table to one row per
order separately (lines, history) and then joining, so lines and history
never multiply each other.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.functions.joins import broadcast_if_small, spread_lookup
from souq.functions.ordering import SortKey, listing, rank_within, top_k

LINE_FIELDS = ("id", "product_id", "product_name", "quantity", "price_at_purchase")
HISTORY_FIELDS = ("status", "changed_by", "changed_by_name", "notes", "created_at")


def _buyers(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("user_id"), F.col("name").alias("user_name"), F.col("email").alias("user_email")
    )


def with_buyer(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders with buyer name and email; orders of deleted or unknown users stay."""
    return orders.join(_buyers(users), "user_id", "left")


def order_list(
    orders: DataFrame,
    users: DataFrame,
    status: str | None = None,
    user_id=None,
    limit: int | None = None,
    offset: int = 0,
    after: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Admin order list with buyer name and email, newest first; paged as ``listing`` does."""
    kept = orders
    if status is not None:
        kept = kept.where(F.col("status") == F.lit(status))
    if user_id is not None:
        kept = kept.where(F.col("user_id") == F.lit(user_id))
    rows = with_buyer(kept, users).select(
        "id", "user_id", "status", "total_amount", "created_at", "user_name", "user_email"
    )
    return listing(rows, [SortKey("created_at", descending=True), SortKey("id", descending=True)], limit, offset, after)


def orders_by_user(orders: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """Each user's newest orders, ranks ``offset + 1`` to ``offset + limit``.

    The rank filter lets Spark insert a partial per-key top-k before the
    shuffle, so a user with very many orders sends at most ``limit + offset``
    rows per task.
    """
    rank = rank_within(["user_id"], F.col("created_at").desc_nulls_first(), F.col("id").desc())
    ranked = orders.where(F.col("user_id").isNotNull()).withColumn("rank", rank)
    kept = ranked.where((F.col("rank") > offset) & (F.col("rank") <= offset + limit))
    return kept.select("user_id", F.col("rank").cast("int").alias("rank"), "id", "status", "total_amount", "created_at")


def order_lines(items: DataFrame, products: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """Order lines with product name and image; lines of deleted products stay."""
    lines = items if order_ids is None else items.join(order_ids.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    names = products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), F.col("image_url").alias("product_image")
    )
    return lines.join(names, "product_id", "left").select(
        "id",
        "order_id",
        "product_id",
        "quantity",
        "price_at_purchase",
        "wholesale_price_at_purchase",
        "product_name",
        "product_image",
    )


def nested_lines(lines: DataFrame) -> DataFrame:
    """One row per order with its lines as a list sorted by line id."""
    line = F.struct(*[F.col(c) for c in LINE_FIELDS])
    return lines.groupBy("order_id").agg(F.sort_array(F.collect_list(line)).alias("items"))


def _empty_if_null(col: str, element_ddl: str) -> F.Column:
    return F.coalesce(F.col(col), F.array().cast(f"array<{element_ddl}>"))


_LINE_DDL = "struct<id:bigint,product_id:bigint,product_name:string,quantity:int,price_at_purchase:decimal(10,2)>"
_HISTORY_DDL = (
    "struct<status:string,changed_by:bigint,changed_by_name:string,notes:string,created_at:timestamp_ntz>"
)


def orders_with_items(
    orders: DataFrame, users: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Every order with buyer and its lines nested (an empty list when none)."""
    per_order = nested_lines(order_lines(items, products)).withColumnRenamed("order_id", "id")
    docs = with_buyer(orders, users).join(per_order, "id", "left")
    return docs.select(
        "id",
        "status",
        "total_amount",
        "created_at",
        "user_name",
        "user_email",
        F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("item_count"),
        _empty_if_null("items", _LINE_DDL).alias("items"),
    )


def order_history(history: DataFrame, users: DataFrame) -> DataFrame:
    """Status changes with who made them, numbered per order oldest first."""
    names = users.select(F.col("id").alias("changed_by"), F.col("name").alias("changed_by_name"))
    step = rank_within(["order_id"], F.col("created_at").asc_nulls_last(), F.col("id").asc())
    return spread_lookup(history, names, "changed_by", by="id").select(
        "id",
        "order_id",
        step.cast("int").alias("step"),
        "status",
        "changed_by",
        "changed_by_name",
        "notes",
        "created_at",
    )


def _of_orders(order_ids: DataFrame | None, orders: DataFrame, *details: DataFrame) -> list[DataFrame]:
    """The given tables (details by ``order_id``) with only the rows of ``order_ids``, or whole without."""
    if order_ids is None:
        return [orders, *details]
    keep = order_ids.select("id").distinct()
    return [orders.join(keep, "id", "left_semi"), *(rows.join(keep.withColumnRenamed("id", "order_id"), "order_id", "left_semi") for rows in details)]


def _with_history(docs: DataFrame, history: DataFrame, users: DataFrame) -> DataFrame:
    """``docs`` (``id`` of an order, ...) with ``history_count`` and the status ``history``, oldest first."""
    names = users.select(F.col("id").alias("changed_by"), F.col("name").alias("changed_by_name"))
    steps = spread_lookup(history, names, "changed_by", by="id")
    entry = F.struct(F.col("created_at").alias("_at"), F.col("id").alias("_id"), *[F.col(c) for c in HISTORY_FIELDS])
    lists = steps.groupBy("order_id").agg(F.sort_array(F.collect_list(entry)).alias("_h")).select(
        F.col("order_id").alias("id"),
        F.transform("_h", lambda h: F.struct(*[h[c].alias(c) for c in HISTORY_FIELDS])).alias("history"),
    )
    return docs.join(lists, "id", "left").select(
        *docs.columns,
        F.coalesce(F.size("history"), F.lit(0)).cast("int").alias("history_count"),
        _empty_if_null("history", _HISTORY_DDL).alias("history"),
    )


def order_documents(
    orders: DataFrame,
    users: DataFrame,
    items: DataFrame,
    products: DataFrame,
    history: DataFrame,
    order_ids: DataFrame | None = None,
) -> DataFrame:
    """Full order documents: buyer, nested lines and nested status history."""
    orders, items, history = _of_orders(order_ids, orders, items, history)
    return _with_history(orders_with_items(orders, users, items, products).drop("created_at"), history, users)


def order_detail(orders: DataFrame, users: DataFrame, items: DataFrame, history: DataFrame, order_ids: DataFrame | None = None) -> DataFrame:
    """Orders with their buyer, line count and status history; lines are counted, never gathered."""
    orders, items, history = _of_orders(order_ids, orders, items, history)
    counts = items.groupBy(F.col("order_id").alias("id")).agg(F.count("*").cast("int").alias("item_count"))
    counted = with_buyer(orders, users).join(counts, "id", "left")
    docs = counted.select("id", "status", "total_amount", "user_name", "user_email", F.coalesce("item_count", F.lit(0)).alias("item_count"))
    return _with_history(docs, history, users)


def visible_orders(orders: DataFrame, viewers: DataFrame, max_admins: int = 10_000) -> DataFrame:
    """``(viewer_id, order_id)`` pairs a viewer may see.

    ``viewers`` has ``viewer_id`` and ``role``.  Non-admins see their own
    orders (an equi-join on the owner).  Admins see every order: the admin
    list is checked against ``max_admins`` and broadcast, so each task pairs
    its own orders with every admin; a larger admin list falls back to a
    shuffled product of the two sides, which gives the same pairs.
    """
    own = (
        viewers.where(F.coalesce(F.col("role") != "admin", F.lit(True)))
        .join(orders.select(F.col("user_id").alias("viewer_id"), F.col("id").alias("order_id")), "viewer_id")
        .select("viewer_id", "order_id")
    )
    admins = viewers.where(F.col("role") == "admin").select("viewer_id")
    admin_side = broadcast_if_small(admins, max_admins)
    every = orders.select(F.col("id").alias("order_id")).join(admin_side, how="cross").select("viewer_id", "order_id")
    return own.unionByName(every)


def recent_orders(
    orders: DataFrame, users: DataFrame, items: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` newest orders, one row per line (or one row if it has none)."""
    newest = top_k(orders, n, F.col("created_at").desc_nulls_last(), F.col("id").desc()).select(
        "id", "user_id", "created_at", "status", "total_amount"
    )
    # At most n orders: small by construction.
    newest = F.broadcast(newest)
    lines = order_lines(items.join(newest.select(F.col("id").alias("order_id")), "order_id", "left_semi"), products)
    docs = with_buyer(newest, users).join(
        lines.select(
            F.col("order_id").alias("id"),
            F.col("id").alias("item_id"),
            "product_id",
            "product_name",
            "quantity",
            "price_at_purchase",
        ),
        "id",
        "left",
    )
    return docs.select(
        F.col("id").alias("order_id"),
        "created_at",
        "status",
        "total_amount",
        "user_name",
        "user_email",
        "item_id",
        "product_id",
        "product_name",
        "quantity",
        "price_at_purchase",
    )


ORDER_LIST_SQL = """
SELECT row_number() OVER (ORDER BY o.created_at DESC NULLS FIRST, o.id DESC) AS position,
  o.id, o.user_id, o.status, o.total_amount, o.created_at, u.name AS user_name, u.email AS user_email
FROM shop_orders o LEFT JOIN shop_users u ON u.id = o.user_id
WHERE o.status = 'shipped'
"""

ORDERS_BY_USER_SQL = """
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, id DESC) AS INT) AS rank,
    id, status, total_amount, created_at
  FROM shop_orders WHERE user_id IS NOT NULL) WHERE rank <= 50
"""

ORDER_LINES_SQL = """
SELECT oi.id, oi.order_id, oi.product_id, oi.quantity, oi.price_at_purchase, oi.wholesale_price_at_purchase,
  p.name AS product_name, p.image_url AS product_image
FROM order_items oi LEFT JOIN shop_products p ON p.id = oi.product_id
"""

ORDER_HISTORY_SQL = """
SELECT h.id, h.order_id,
  CAST(row_number() OVER (PARTITION BY h.order_id ORDER BY h.created_at ASC NULLS LAST, h.id) AS INT) AS step,
  h.status, h.changed_by, u.name AS changed_by_name, h.notes, h.created_at
FROM order_status_history h LEFT JOIN shop_users u ON u.id = h.changed_by
"""

ORDERS_WITH_ITEMS_SQL = """
WITH l AS (
  SELECT oi.order_id, list({'id': oi.id, 'product_id': oi.product_id, 'product_name': p.name,
    'quantity': oi.quantity, 'price_at_purchase': oi.price_at_purchase} ORDER BY oi.id) AS items
  FROM order_items oi LEFT JOIN shop_products p ON p.id = oi.product_id GROUP BY 1)
SELECT o.id, o.status, o.total_amount, o.created_at, u.name AS user_name, u.email AS user_email,
  CAST(coalesce(len(l.items), 0) AS INT) AS item_count, coalesce(l.items, []) AS items
FROM shop_orders o LEFT JOIN shop_users u ON u.id = o.user_id LEFT JOIN l ON l.order_id = o.id
"""

ORDER_DETAIL_SQL = """
WITH l AS (SELECT order_id, count(*) AS n FROM order_items GROUP BY 1),
h AS (
  SELECT h.order_id, list({'status': h.status, 'changed_by': h.changed_by, 'changed_by_name': u.name,
    'notes': h.notes, 'created_at': h.created_at} ORDER BY h.created_at, h.id) AS history
  FROM order_status_history h LEFT JOIN shop_users u ON u.id = h.changed_by GROUP BY 1)
SELECT o.id, o.status, o.total_amount, u.name AS user_name, u.email AS user_email,
  CAST(coalesce(l.n, 0) AS INT) AS item_count, CAST(coalesce(len(h.history), 0) AS INT) AS history_count,
  coalesce(h.history, []) AS history
FROM shop_orders o LEFT JOIN shop_users u ON u.id = o.user_id LEFT JOIN l ON l.order_id = o.id
LEFT JOIN h ON h.order_id = o.id
"""

VISIBLE_ORDERS_SQL = """
SELECT u.id AS viewer_id, o.id AS order_id FROM shop_users u JOIN shop_orders o ON o.user_id = u.id
WHERE u.role IS DISTINCT FROM 'admin'
UNION ALL
SELECT u.id AS viewer_id, o.id AS order_id FROM shop_users u, shop_orders o WHERE u.role = 'admin'
"""

RECENT_ORDERS_SQL = """
WITH n AS (SELECT * FROM shop_orders ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 10)
SELECT n.id AS order_id, n.created_at, n.status, n.total_amount, u.name AS user_name, u.email AS user_email,
  oi.id AS item_id, oi.product_id, p.name AS product_name, oi.quantity, oi.price_at_purchase
FROM n LEFT JOIN shop_users u ON u.id = n.user_id LEFT JOIN order_items oi ON oi.order_id = n.id
LEFT JOIN shop_products p ON p.id = oi.product_id
"""
