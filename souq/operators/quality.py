"""Data-quality checks.

Validators return their input key with ``errors``: every failed rule, in rule
order, as ``(field, rule)``; an empty list when the row passes.  They are
pure column expressions (``array_compact`` over ``when`` clauses), so a
validator is a single narrow projection with no shuffle.

``constraint_audit`` lists every row that breaks the shop's declared keys,
uniqueness, references, required columns and allowed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions.columns import JS_SPACE_CLASS, is_blank, is_iso_date, js_trim, matches
from souq.schemas import BADGES, NOTIFICATION_TYPES, ORDER_STATUSES, ROLES
from souq.sources import feeds

ERROR_DDL = "array<struct<field:string,rule:string>>"

# Egyptian mobile number: 01, then 0, 1, 2 or 5, then eight digits, nothing else.
WHATSAPP_PATTERN = r"^01[0125][0-9]{8}\z"
_NO_WS_AT = rf"[^@{JS_SPACE_CLASS[1:-1]}]"
# One '@' between a non-empty local part and a domain that contains a dot; no white space.
EMAIL_PATTERN = rf"^{_NO_WS_AT}+@{_NO_WS_AT}*\.{_NO_WS_AT}*\z"


def error_list(*checks: tuple[Column, str, str]) -> Column:
    """``array<struct<field, rule>>`` of the checks whose condition is true, in order."""
    entries = [
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(fld).alias("field"), F.lit(rule).alias("rule")))
        for cond, fld, rule in checks
    ]
    return F.array_compact(F.array(*entries)).cast(ERROR_DDL)


def validate_users(users: DataFrame) -> DataFrame:
    """Registration rules: name, WhatsApp number, email format and role."""
    email = F.col("email")
    return users.select(
        "id",
        error_list(
            (is_blank(F.col("name")), "name", "required"),
            (~matches(F.col("whatsapp"), WHATSAPP_PATTERN), "whatsapp", "format"),
            ((email != "") & ~matches(email, EMAIL_PATTERN), "email", "format"),
            (F.col("role").isNotNull() & ~F.col("role").isin(list(ROLES)), "role", "enum"),
        ).alias("errors"),
    )


def validate_products(products: DataFrame) -> DataFrame:
    """Catalog rules; apart from name, image and price, a NULL value is not given and passes."""
    return products.select(
        "id",
        error_list(
            (is_blank(F.col("name")), "name", "required"),
            (F.coalesce(F.col("image_url") == "", F.lit(True)), "image_url", "required"),
            (F.coalesce(F.col("price") < 0, F.lit(True)), "price", "min"),
            (F.col("wholesale_price") < 0, "wholesale_price", "min"),
            (F.col("badge").isNotNull() & ~F.col("badge").isin(list(BADGES)), "badge", "enum"),
            (F.col("stock") < 0, "stock", "min"),
            (F.col("sort_order") < 0, "sort_order", "min"),
        ).alias("errors"),
    )


def validate_categories(categories: DataFrame) -> DataFrame:
    """Name and slug present, sort order not negative; the description comes back trimmed."""
    return categories.select(
        "id",
        js_trim(F.col("description")).alias("description"),
        error_list(
            (is_blank(F.col("name")), "name", "required"),
            (is_blank(F.col("slug")), "slug", "required"),
            (F.col("sort_order") < 0, "sort_order", "min"),
        ).alias("errors"),
    )


def validate_regions(regions: DataFrame) -> DataFrame:
    """A name and a non-negative (known) shipping cost."""
    return regions.select(
        "id",
        error_list(
            (is_blank(F.col("name")), "name", "required"),
            (F.coalesce(F.col("shipping_cost") < 0, F.lit(True)), "shipping_cost", "min"),
        ).alias("errors"),
    )


def order_request_checks(requests: DataFrame) -> Column:
    """Errors of an order request (see ``feeds.order_requests`` for the columns)."""
    items = F.col("items")
    has_items = F.coalesce(F.size(items) > 0, F.lit(False))
    bad_product = F.coalesce(F.exists(items, lambda x: ~x["valid_product"]), F.lit(False))
    bad_quantity = F.coalesce(F.exists(items, lambda x: ~x["valid_quantity"]), F.lit(False))
    ok = ~F.col("malformed")

    def missing(c: str) -> Column:
        return F.coalesce(F.col(c) == "", F.lit(True))

    return error_list(
        (F.col("malformed"), "body", "json"),
        (ok & ~has_items, "items", "required"),
        (ok & bad_product, "items.product_id", "format"),
        (ok & bad_quantity, "items.quantity", "min"),
        (ok & missing("ship_name"), "shipping_address.name", "required"),
        (ok & missing("ship_whatsapp"), "shipping_address.whatsapp", "required"),
        (ok & missing("ship_address"), "shipping_address.address", "required"),
        (ok & missing("ship_city"), "shipping_address.city", "required"),
    )


def validate_orders(feed: DataFrame) -> DataFrame:
    """Order requests: at least one well-formed item and a complete delivery address."""
    requests = feeds.order_requests(feed)
    return requests.select("seq", order_request_checks(requests).alias("errors"))


def status_update_checks() -> Column:
    """Errors of a status update (see ``feeds.status_updates`` for the columns)."""

    def bad_date(c: str) -> Column:
        return F.col(c).isNotNull() & ~is_iso_date(F.col(c))

    return error_list(
        (F.col("malformed"), "body", "json"),
        (~F.col("malformed") & ~F.coalesce(F.col("status").isin(list(ORDER_STATUSES)), F.lit(False)), "status", "enum"),
        (bad_date("estimated_delivery"), "estimated_delivery", "date"),
        (bad_date("actual_delivery"), "actual_delivery", "date"),
    )


def validate_status_updates(feed: DataFrame) -> DataFrame:
    """Status updates: known status, ISO dates; notes and tracking number trimmed."""
    updates = feeds.status_updates(feed)
    return updates.select(
        "seq",
        js_trim(F.col("notes")).alias("notes"),
        js_trim(F.col("tracking_number")).alias("tracking_number"),
        status_update_checks().alias("errors"),
    )


# --------------------------------------------------------------------------- audit

# Columns each table must fill.
REQUIRED = {
    "shop_users": ("name",),
    "shop_categories": ("name", "slug"),
    "shop_products": ("name", "image_url", "price"),
    "shop_orders": ("total_amount", "shipping_address"),
    "order_items": ("quantity", "price_at_purchase"),
    "order_status_history": ("status",),
    "notifications": ("type", "title", "message"),
    "shipping_regions": ("name", "shipping_cost"),
}
# (table, column, referenced table)
REFERENCES = (
    ("shop_products", "category_id", "shop_categories"),
    ("shop_orders", "user_id", "shop_users"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "shop_products"),
    ("order_status_history", "order_id", "shop_orders"),
    ("order_status_history", "changed_by", "shop_users"),
    ("notifications", "user_id", "shop_users"),
)
# (table, column, allowed values)
ENUMS = (
    ("shop_orders", "status", ORDER_STATUSES),
    ("order_status_history", "status", ORDER_STATUSES),
    ("shop_products", "badge", BADGES),
    ("shop_users", "role", ROLES),
    ("notifications", "type", NOTIFICATION_TYPES),
)
# (table, column) whose values must be unique, besides every id.
UNIQUE = (
    ("shop_users", "email"),
    ("shop_categories", "name"),
    ("shop_categories", "slug"),
    ("shipping_regions", "name"),
)


def _violation(df: DataFrame, table: str, rule: str, column: str | Column, row_id: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        (F.lit(column) if isinstance(column, str) else column).alias("column_name"),
        row_id.cast("bigint").alias("row_id"),
        value.cast("string").alias("value"),
    )


def _row_rules(df: DataFrame, table: str) -> DataFrame:
    """NOT NULL and enum violations of one table, found in a single pass over it."""
    found = []
    for column in REQUIRED.get(table, ()):
        found.append((F.col(column).isNull(), "not_null", column, F.lit(None).cast("string")))
    for name, column, allowed in ENUMS:
        if name == table:
            bad = F.col(column).isNotNull() & ~F.col(column).isin(list(allowed))
            found.append((bad, "enum", column, F.col(column).cast("string")))
    entries = [
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), value.alias("value")))
        for cond, rule, col, value in found
    ]
    hits = df.select(F.col("id"), F.explode(F.array_compact(F.array(*entries))).alias("v"))
    return hits.select(
        F.lit(table).alias("table_name"),
        F.col("v.rule").alias("rule"),
        F.col("v.column_name").alias("column_name"),
        F.col("id").cast("bigint").alias("row_id"),
        F.col("v.value").alias("value"),
    )


def _duplicates(df: DataFrame, table: str) -> DataFrame:
    """One row per non-null value that several rows hold, for all unique columns in a single pass."""
    columns = ["id", *(column for name, column in UNIQUE if name == table)]
    if table == "shop_users":
        # Phone numbers are unique among regular users.
        df = df.withColumn("phone", F.when(F.col("role") == "user", F.col("phone")))
        columns.append("phone")
    counts = df.select(columns).groupingSets([[column] for column in columns], *columns).agg(F.count("*").alias("_n"))
    held = F.coalesce(*(F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))) for c in columns))
    dup = counts.where("_n > 1").select(held.alias("held")).where("held IS NOT NULL")
    return _violation(dup, table, "unique", F.col("held.column"), F.lit(None), F.col("held.value"))


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of the shop's keys, uniqueness, references, NOT NULL and enum rules."""
    parts: list[DataFrame] = []
    for name, df in tables.items():
        parts.append(_duplicates(df, name))
    for name, column, target in REFERENCES:
        keys = tables[target].select(F.col("id").alias("_ref")).where(F.col("_ref").isNotNull())
        # Keys are checked once each, however many rows hold them.
        used = tables[name].where(F.col(column).isNotNull()).select(column).distinct()
        unknown = used.join(keys, F.col(column) == F.col("_ref"), "left_anti")
        dangling = tables[name].join(unknown, column, "left_semi")
        parts.append(_violation(dangling, name, "foreign_key", column, F.col("id"), F.col(column)))
    for name, df in tables.items():
        parts.append(_row_rules(df, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VALIDATE_REGIONS_SQL = r"""
SELECT id, list_filter([
  CASE WHEN coalesce(regexp_replace(name, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') = '', true)
       THEN {'field': 'name', 'rule': 'required'} END,
  CASE WHEN coalesce(shipping_cost < 0, true) THEN {'field': 'shipping_cost', 'rule': 'min'} END
], lambda x: x IS NOT NULL) AS errors
FROM shipping_regions
"""

VALIDATE_PRODUCTS_SQL = r"""
SELECT id, list_filter([
  CASE WHEN coalesce(regexp_replace(name, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') = '', true)
       THEN {'field': 'name', 'rule': 'required'} END,
  CASE WHEN coalesce(image_url = '', true) THEN {'field': 'image_url', 'rule': 'required'} END,
  CASE WHEN coalesce(price < 0, true) THEN {'field': 'price', 'rule': 'min'} END,
  CASE WHEN wholesale_price < 0 THEN {'field': 'wholesale_price', 'rule': 'min'} END,
  CASE WHEN badge NOT IN ('best_seller','featured','most_requested','new_arrival','none') THEN {'field': 'badge', 'rule': 'enum'} END,
  CASE WHEN stock < 0 THEN {'field': 'stock', 'rule': 'min'} END,
  CASE WHEN sort_order < 0 THEN {'field': 'sort_order', 'rule': 'min'} END
], lambda x: x IS NOT NULL) AS errors
FROM shop_products
"""

CONSTRAINT_AUDIT_SQL = """
SELECT 'shop_users' AS table_name, 'unique' AS rule, 'email' AS column_name, CAST(NULL AS BIGINT) AS row_id, email AS value
FROM shop_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'shop_categories', 'unique', 'name', NULL, name FROM shop_categories GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'shop_categories', 'unique', 'slug', NULL, slug FROM shop_categories GROUP BY slug HAVING count(*) > 1
UNION ALL SELECT 'shipping_regions', 'unique', 'name', NULL, name FROM shipping_regions GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'shop_users', 'unique', 'phone', NULL, phone FROM shop_users WHERE role = 'user' AND phone IS NOT NULL
  GROUP BY phone HAVING count(*) > 1
UNION ALL SELECT 'shop_products', 'foreign_key', 'category_id', id, CAST(category_id AS VARCHAR) FROM shop_products
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM shop_categories)
UNION ALL SELECT 'shop_orders', 'foreign_key', 'user_id', id, CAST(user_id AS VARCHAR) FROM shop_orders
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM shop_users)
UNION ALL SELECT 'order_items', 'foreign_key', 'order_id', id, CAST(order_id AS VARCHAR) FROM order_items
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL SELECT 'order_items', 'foreign_key', 'product_id', id, CAST(product_id AS VARCHAR) FROM order_items
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_products)
UNION ALL SELECT 'order_status_history', 'foreign_key', 'order_id', id, CAST(order_id AS VARCHAR) FROM order_status_history
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL SELECT 'order_status_history', 'foreign_key', 'changed_by', id, CAST(changed_by AS VARCHAR) FROM order_status_history
  WHERE changed_by IS NOT NULL AND changed_by NOT IN (SELECT id FROM shop_users)
UNION ALL SELECT 'notifications', 'foreign_key', 'user_id', id, CAST(user_id AS VARCHAR) FROM notifications
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM shop_users)
UNION ALL SELECT 'shop_orders', 'enum', 'status', id, status FROM shop_orders
  WHERE status NOT IN ('pending','confirmed','processing','shipped','delivered','cancelled','returned')
UNION ALL SELECT 'order_status_history', 'enum', 'status', id, status FROM order_status_history
  WHERE status NOT IN ('pending','confirmed','processing','shipped','delivered','cancelled','returned')
UNION ALL SELECT 'shop_products', 'enum', 'badge', id, badge FROM shop_products
  WHERE badge NOT IN ('best_seller','featured','most_requested','new_arrival','none')
UNION ALL SELECT 'shop_users', 'enum', 'role', id, role FROM shop_users WHERE role NOT IN ('user','admin')
UNION ALL SELECT 'notifications', 'enum', 'type', id, type FROM notifications
  WHERE type NOT IN ('order_update','promotion','system')
"""

# DuckDB reference SQL.  WS is JavaScript's white-space class; TRIM strips it from both ends.
_WS = r"[ \t\n\x{0B}\f\r\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_NOT_WS_AT = r"[^@ \t\n\x{0B}\f\r\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def _trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


VALIDATE_USERS_SQL = f"""
SELECT id, list_filter([
  CASE WHEN coalesce({_trim_sql('name')} = '', true) THEN {{'field': 'name', 'rule': 'required'}} END,
  CASE WHEN NOT coalesce(regexp_full_match(whatsapp, '01[0125][0-9]{{8}}'), false)
       THEN {{'field': 'whatsapp', 'rule': 'format'}} END,
  CASE WHEN email <> '' AND NOT regexp_full_match(email, '{_NOT_WS_AT}+@{_NOT_WS_AT}*\\.{_NOT_WS_AT}*')
       THEN {{'field': 'email', 'rule': 'format'}} END,
  CASE WHEN role NOT IN ('user', 'admin') THEN {{'field': 'role', 'rule': 'enum'}} END
], lambda x: x IS NOT NULL) AS errors
FROM shop_users
"""

VALIDATE_CATEGORIES_SQL = f"""
SELECT id, {_trim_sql('description')} AS description, list_filter([
  CASE WHEN coalesce({_trim_sql('name')} = '', true) THEN {{'field': 'name', 'rule': 'required'}} END,
  CASE WHEN coalesce({_trim_sql('slug')} = '', true) THEN {{'field': 'slug', 'rule': 'required'}} END,
  CASE WHEN sort_order < 0 THEN {{'field': 'sort_order', 'rule': 'min'}} END
], lambda x: x IS NOT NULL) AS errors
FROM shop_categories
"""

_ISO = "[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?"

VALIDATE_STATUS_UPDATES_SQL = f"""
WITH m AS (
  SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS body FROM inbound_messages
  WHERE kind = 'status'),
f AS (
  SELECT seq, coalesce(json_type(body) = 'OBJECT', false) AS ok,
    json_extract_string(body, '$.status') AS status, json_extract_string(body, '$.notes') AS notes,
    json_extract_string(body, '$.tracking_number') AS tracking_number,
    json_extract_string(body, '$.estimated_delivery') AS eta, json_extract_string(body, '$.actual_delivery') AS act
  FROM m)
SELECT seq, CASE WHEN ok THEN {_trim_sql('notes')} END AS notes,
  CASE WHEN ok THEN {_trim_sql('tracking_number')} END AS tracking_number, list_filter([
  CASE WHEN NOT ok THEN {{'field': 'body', 'rule': 'json'}} END,
  CASE WHEN ok AND (status IS NULL
         OR status NOT IN ('pending','confirmed','processing','shipped','delivered','cancelled','returned'))
       THEN {{'field': 'status', 'rule': 'enum'}} END,
  CASE WHEN ok AND eta IS NOT NULL AND NOT (regexp_full_match(eta, '{_ISO}')
         AND try_strptime(substr(eta, 1, 10), '%Y-%m-%d') IS NOT NULL)
       THEN {{'field': 'estimated_delivery', 'rule': 'date'}} END,
  CASE WHEN ok AND act IS NOT NULL AND NOT (regexp_full_match(act, '{_ISO}')
         AND try_strptime(substr(act, 1, 10), '%Y-%m-%d') IS NOT NULL)
       THEN {{'field': 'actual_delivery', 'rule': 'date'}} END
], lambda x: x IS NOT NULL) AS errors
FROM f
"""

VALIDATE_ORDERS_SQL = """
WITH m AS (
  SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS body FROM inbound_messages
  WHERE kind = 'order'),
f AS (
  SELECT seq, coalesce(json_type(body) = 'OBJECT', false) AS ok,
    CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]') END AS items,
    json_extract_string(body, '$.shipping_address.name') AS n,
    json_extract_string(body, '$.shipping_address.whatsapp') AS w,
    json_extract_string(body, '$.shipping_address.address') AS a,
    json_extract_string(body, '$.shipping_address.city') AS c
  FROM m),
g AS (
  SELECT *,
    coalesce(list_bool_or(list_transform(items, lambda x:
      NOT coalesce(json_type(x, '$.product_id') IN ('UBIGINT', 'BIGINT'), false))), false) AS bad_product,
    coalesce(list_bool_or(list_transform(items, lambda x: NOT coalesce(
      (json_type(x, '$.quantity') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(x, '$.quantity') AS DOUBLE) >= 1)
      OR (json_type(x, '$.quantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(x, '$.quantity'), '[0-9]+')
          AND TRY_CAST(json_extract_string(x, '$.quantity') AS DOUBLE) >= 1), false))), false) AS bad_quantity
  FROM f)
SELECT seq, list_filter([
  CASE WHEN NOT ok THEN {'field': 'body', 'rule': 'json'} END,
  CASE WHEN ok AND coalesce(len(items), 0) = 0 THEN {'field': 'items', 'rule': 'required'} END,
  CASE WHEN ok AND bad_product THEN {'field': 'items.product_id', 'rule': 'format'} END,
  CASE WHEN ok AND bad_quantity THEN {'field': 'items.quantity', 'rule': 'min'} END,
  CASE WHEN ok AND coalesce(n, '') = '' THEN {'field': 'shipping_address.name', 'rule': 'required'} END,
  CASE WHEN ok AND coalesce(w, '') = '' THEN {'field': 'shipping_address.whatsapp', 'rule': 'required'} END,
  CASE WHEN ok AND coalesce(a, '') = '' THEN {'field': 'shipping_address.address', 'rule': 'required'} END,
  CASE WHEN ok AND coalesce(c, '') = '' THEN {'field': 'shipping_address.city', 'rule': 'required'} END
], lambda x: x IS NOT NULL) AS errors
FROM g
"""
