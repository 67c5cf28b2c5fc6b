"""Storefront listings, searches and lookups over products, categories,
regions and users.

Lookups take a DataFrame of keys, so one job answers many requests with a
semi or inner join instead of one query per key.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.functions.ordering import SortKey, listing, with_position
from souq.operators.dashboard import with_units_sold

# Sort orders of the product listing.  Every order but name_asc ends with the
# newest product first; the id makes the order total.
PRODUCT_SORTS = {
    "catalog": [SortKey("sort_order", missing=0)],
    "best_selling": [SortKey("total_sold", descending=True)],
    "newest": [],
    "price_asc": [SortKey("price")],
    "price_desc": [SortKey("price", descending=True, nulls_first=False)],
    "name_asc": [SortKey("name")],
    "stock_asc": [SortKey("stock", nulls_first=False)],
    "stock_desc": [SortKey("stock", descending=True)],
}


def like_contains(term: str) -> str:
    """An ILIKE pattern matching text that contains ``term``.

    ``%`` and ``_`` in the term stay wildcards.  A backslash escapes the next
    character; before an ordinary character (or at the end) it is dropped,
    since Spark refuses such escapes.
    """
    cleaned = re.sub(r"\\(?![%_\\])", "", term)
    return f"%{cleaned}%"


def product_catalog(
    products: DataFrame,
    categories: DataFrame,
    items: DataFrame,
    *,
    category_id=None,
    category_slug: str | None = None,
    badge: str | None = None,
    search: str | None = None,
    include_inactive: bool = False,
    sort: str = "catalog",
    limit: int | None = None,
    offset: int = 0,
    after: Mapping[str, Any] | None = None,
) -> DataFrame:
    """The product listing with category name and slug and units ever sold.

    Filters are ANDed; only active products unless ``include_inactive``.
    ``position`` numbers the rows in the chosen sort (unknown sorts fall back
    to catalog order).  ``limit``, ``offset`` and ``after`` give a page of it
    (see ``souq.functions.ordering.listing``).
    """
    cats = categories.select(
        F.col("id").alias("category_id"),
        F.col("name").alias("category_name"),
        F.col("slug").alias("category_slug"),
    )
    listed = products
    if not include_inactive:
        listed = listed.where(F.col("is_active"))
    if category_id is not None:
        listed = listed.where(F.col("category_id") == F.lit(category_id))
    if badge is not None:
        listed = listed.where(F.col("badge") == F.lit(badge))
    if search is not None:
        pattern = like_contains(search)
        listed = listed.where(F.col("name").ilike(pattern) | F.col("description").ilike(pattern))
    rows = with_units_sold(listed, items).join(cats, "category_id", "left")
    if category_slug is not None:
        rows = rows.where(F.col("category_slug") == F.lit(category_slug))
    newest = [] if sort == "name_asc" else [SortKey("created_at", descending=True)]
    keys = [*PRODUCT_SORTS.get(sort, PRODUCT_SORTS["catalog"]), *newest, SortKey("id")]
    out = rows.select(
        "id",
        "name",
        "price",
        "wholesale_price",
        "badge",
        "stock",
        "sort_order",
        "category_id",
        "category_name",
        "category_slug",
        "total_sold",
        "created_at",
    )
    return listing(out, keys, limit, offset, after)


def product_best_selling(products: DataFrame, categories: DataFrame, items: DataFrame) -> DataFrame:
    """Active products ranked by units ever sold, newest first on ties."""
    listed = product_catalog(products, categories, items, sort="best_selling")
    return listed.select("position", "id", "name", "total_sold", "created_at")


def product_search(products: DataFrame, term: str) -> DataFrame:
    """Active products whose name or description contains ``term``, ignoring case."""
    pattern = like_contains(term)
    hit = F.col("name").ilike(pattern) | F.coalesce(F.col("description").ilike(pattern), F.lit(False))
    return products.where(F.col("is_active") & hit).select("id", "name", "description", "price")


def product_lookup(products: DataFrame, categories: DataFrame, ids: DataFrame) -> DataFrame:
    """Products for a frame of ``id`` keys, inactive ones included, with category name and slug."""
    cats = categories.select(
        F.col("id").alias("category_id"),
        F.col("name").alias("category_name"),
        F.col("slug").alias("category_slug"),
    )
    found = products.join(ids.select("id").distinct(), "id", "left_semi")
    return found.join(cats, "category_id", "left").select(
        "id", "name", "price", "is_active", "category_name", "category_slug"
    )


def mask_costs(df: DataFrame, role: str | None) -> DataFrame:
    """Drop purchase-cost columns unless the reader is an admin."""
    if role == "admin":
        return df
    return df.drop("wholesale_price", "wholesale_price_at_purchase")


def public_product_view(products: DataFrame) -> DataFrame:
    """Products as shoppers see them: every column but the cost."""
    return mask_costs(products, role="user")


def category_list(categories: DataFrame) -> DataFrame:
    """Categories in display order: sort order (unknown last), name, id."""
    order = [F.col("sort_order").asc_nulls_last(), F.col("name").asc(), F.col("id").asc()]
    return with_position(categories.select("id", "name", "slug", "description", "sort_order"), *order)


def category_lookup(categories: DataFrame, keys: DataFrame, by: str = "slug") -> DataFrame:
    """Categories whose ``by`` column equals a key exactly; one row per key and match."""
    if by not in ("id", "slug"):
        raise ValueError(f"categories are looked up by id or slug, not {by!r}")
    key_col = f"key_{by}"
    wanted = keys.select(F.col("key").alias(key_col)).distinct()
    found = wanted.join(categories, F.col(key_col) == F.col(by))
    return found.select(key_col, "id", "name", "slug")


def region_list(regions: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Shipping regions by name (binary order), optionally only the given ids."""
    listed = regions if ids is None else regions.join(ids.select("id").distinct(), "id", "left_semi")
    return with_position(
        listed.select("id", "name", "shipping_cost"), F.col("name").asc(), F.col("id").asc()
    )


def user_search(
    users: DataFrame,
    term: str | None = None,
    role: str | None = None,
    limit: int | None = None,
    offset: int = 0,
    after: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Users whose name, email or WhatsApp contains ``term`` (ignoring case), newest first."""
    found = users
    if role is not None:
        found = found.where(F.col("role") == F.lit(role))
    if term is not None:
        pattern = like_contains(term)
        found = found.where(
            F.coalesce(F.col("name").ilike(pattern), F.lit(False))
            | F.coalesce(F.col("email").ilike(pattern), F.lit(False))
            | F.coalesce(F.col("whatsapp").ilike(pattern), F.lit(False))
        )
    out = found.select("id", "name", "email", "whatsapp", "role", "created_at")
    return listing(out, [SortKey("created_at", descending=True), SortKey("id")], limit, offset, after)


def user_lookup(users: DataFrame, keys: DataFrame, by: str = "whatsapp") -> DataFrame:
    """Accounts whose ``by`` column equals a key exactly; public columns only."""
    if by not in ("id", "email", "whatsapp"):
        raise ValueError(f"users are looked up by id, email or whatsapp, not {by!r}")
    key_col = f"key_{by}"
    wanted = keys.select(F.col("key").alias(key_col)).distinct()
    found = wanted.join(users, F.col(key_col) == F.col(by))
    return found.select(key_col, "id", "name", "email", "role")


PRODUCT_CATALOG_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS q FROM order_items WHERE product_id IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY coalesce(p.sort_order, 0), p.created_at DESC NULLS FIRST, p.id) AS position,
  p.id, p.name, p.price, p.wholesale_price, p.badge, p.stock, p.sort_order, p.category_id,
  c.name AS category_name, c.slug AS category_slug, CAST(coalesce(s.q, 0) AS BIGINT) AS total_sold, p.created_at
FROM shop_products p LEFT JOIN shop_categories c ON c.id = p.category_id LEFT JOIN s ON s.product_id = p.id
WHERE p.is_active
"""

PRODUCT_BEST_SELLING_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS q FROM order_items WHERE product_id IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY coalesce(s.q, 0) DESC, p.created_at DESC NULLS FIRST, p.id) AS position,
  p.id, p.name, CAST(coalesce(s.q, 0) AS BIGINT) AS total_sold, p.created_at
FROM shop_products p LEFT JOIN s ON s.product_id = p.id
WHERE p.is_active
"""

PRODUCT_SEARCH_SQL = """
SELECT id, name, description, price FROM shop_products
WHERE is_active AND (name ILIKE '%KA%' ESCAPE '\\' OR coalesce(description ILIKE '%KA%' ESCAPE '\\', false))
"""

PUBLIC_PRODUCT_VIEW_SQL = """
SELECT id, name, image_url, price, description, category_id, badge, stock, sort_order, is_active,
  created_at, updated_at FROM shop_products
"""

CATEGORY_LIST_SQL = """
SELECT row_number() OVER (ORDER BY sort_order ASC NULLS LAST, name, id) AS position,
  id, name, slug, description, sort_order FROM shop_categories
"""

REGION_LIST_SQL = """
SELECT row_number() OVER (ORDER BY name, id) AS position, id, name, shipping_cost FROM shipping_regions
"""

USER_SEARCH_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position,
  id, name, email, whatsapp, role, created_at FROM shop_users
WHERE role = 'user' AND (coalesce(name ILIKE '%SA%', false) OR coalesce(email ILIKE '%SA%', false)
  OR coalesce(whatsapp ILIKE '%SA%', false))
"""
