"""Bulk table maintenance for products, categories, regions and order data.

Each operator takes a table and a DataFrame of changes and returns the next
table (Parquet tables are immutable, so the caller writes it to a new
location).  Changes to many rows are joins, never per-row lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions.claims import resolve_claims
from souq.functions.columns import ts_literal
from souq.functions.ids import with_new_ids
from souq.schemas import MONEY, schema

# Product columns a patch may change.
PRODUCT_PATCH_COLUMNS = (
    "name",
    "image_url",
    "price",
    "wholesale_price",
    "description",
    "category_id",
    "badge",
    "stock",
    "sort_order",
    "is_active",
)
# Category columns an update may change.
CATEGORY_COLUMNS = ("name", "slug", "description", "sort_order")


# ------------------------------------------------------------------ products


def insert_products(products: DataFrame, rows: DataFrame) -> DataFrame:
    """Append new products, filling the defaults the shop applies on insert.

    A missing wholesale price becomes 0, sort order 0 and ``is_active`` true;
    an omitted badge or stock stays NULL (the insert binds it explicitly).
    """
    filled = {
        "wholesale_price": F.coalesce(F.col("wholesale_price"), F.lit(0).cast(MONEY)),
        "sort_order": F.coalesce(F.col("sort_order"), F.lit(0)),
        "is_active": F.coalesce(F.col("is_active"), F.lit(True)),
    }
    new = rows.select(
        *[
            (filled[c] if c in filled else (F.col(c) if c in rows.columns else F.lit(None)))
            .cast(products.schema[c].dataType)
            .alias(c)
            for c in products.columns
        ]
    )
    return products.unionByName(new)


def patch_products(products: DataFrame, patches: DataFrame, now) -> DataFrame:
    """Apply partial updates in ``seq`` order; per column the last patch listing it wins.

    ``patches`` has ``seq``, ``id``, ``set_fields`` (the listed columns) and
    a column per writable field.  A listed field takes the patch value (NULL
    clears it); unlisted fields keep theirs.  Rows touched by a patch that
    lists at least one field get ``updated_at = now``.
    """
    listed = F.col("set_fields")
    per_product = patches.groupBy("id").agg(
        *[
            F.max_by(F.struct(F.col(c).alias("v")), F.when(F.array_contains(listed, c), F.col("seq"))).alias(f"_p_{c}")
            for c in PRODUCT_PATCH_COLUMNS
            if c in patches.columns
        ],
        F.max(F.coalesce(F.size(listed) > 0, F.lit(False))).alias("_touched"),
    )
    joined = products.join(per_product, "id", "left")
    cols = []
    for c in products.columns:
        if f"_p_{c}" in per_product.columns:
            cols.append(
                F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v").cast(products.schema[c].dataType))
                .otherwise(F.col(c))
                .alias(c)
            )
        elif c == "updated_at":
            cols.append(F.when(F.coalesce(F.col("_touched"), F.lit(False)), ts_literal(now)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def rejected_patches(products: DataFrame, patches: DataFrame) -> DataFrame:
    """Patches naming no product."""
    return patches.join(products.select("id"), "id", "left_anti").withColumn("reason", F.lit("unknown_product"))


def toggle_products(products: DataFrame, requests: DataFrame, now) -> DataFrame:
    """Flip ``is_active`` once per request (``id``): odd counts flip, NULL stays NULL.

    Requested products get ``updated_at = now``.  Adds ``toggles``, the number of requests per product.  Requests are
    counted with a partial aggregate, so a product named by very many
    requests is pre-counted in every task.
    """
    counts = requests.groupBy("id").agg(F.count(F.lit(1)).alias("toggles"))
    joined = products.join(counts, "id", "left").withColumn("toggles", F.coalesce(F.col("toggles"), F.lit(0)))
    replaced = {
        "is_active": F.when(F.col("toggles") % 2 == 1, ~F.col("is_active")).otherwise(F.col("is_active")),
        "updated_at": F.when(F.col("toggles") > 0, ts_literal(now)).otherwise(F.col("updated_at")),
    }
    return joined.select(
        *[replaced.get(c, F.col(c)).alias(c) for c in products.columns],
        F.col("toggles").cast("bigint").alias("toggles"),
    )


def delete_products(products: DataFrame, items: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove products; their order lines stay with ``product_id`` cleared.

    Returns ``(next products, next order lines)``.
    """
    gone = ids.select("id").distinct()
    remaining = products.join(gone, "id", "left_anti")
    marked = items.join(gone.select(F.col("id").alias("product_id"), F.lit(True).alias("_gone")), "product_id", "left")
    lines = marked.select(
        *[F.when(F.col("_gone"), F.lit(None)).otherwise(F.col(c)).alias(c) if c == "product_id" else F.col(c) for c in items.columns]
    )
    return remaining, lines


def image_asset_id(url: Column, host: str) -> Column:
    """CDN asset id of an image URL, or NULL when it is not a decodable CDN upload.

    The piece after the first ``/upload/`` (up to any second one), without a
    leading ``v<digits>`` version segment, cut at the last dot, then
    percent-decoded with ``+`` kept as is.
    """
    on_cdn = url.contains(host) & url.contains("/upload/")
    piece = F.split(url, "/upload/").getItem(1)
    path = F.regexp_replace(piece, r"\Av[0-9]+(/|\z)", "")
    stem = F.regexp_replace(path, r"\.[^.]*\z", "")
    decoded = F.try_url_decode(F.replace(stem, F.lit("+"), F.lit("%2B")))
    bad_utf8 = decoded.contains("�") & ~stem.contains("�")
    return F.when(on_cdn & ~bad_utf8, decoded)


def orphaned_images(before: DataFrame, after: DataFrame, host: str) -> DataFrame:
    """Asset ids of images that no product of ``after`` uses any more (replaced or deleted)."""
    dropped = before.select("id", "image_url").join(after.select("id", "image_url"), ["id", "image_url"], "left_anti")
    return dropped.select(
        F.col("id").alias("product_id"), "image_url", image_asset_id(F.col("image_url"), host).alias("asset_id")
    ).where(F.col("asset_id").isNotNull())


def load_products_by_slug(
    products: DataFrame, categories: DataFrame, rows: DataFrame, skip_existing: bool = True
) -> DataFrame:
    """Catalog rows naming their category by ``category_slug``, resolved to ``category_id``.

    Rows with an unknown slug are dropped; with ``skip_existing``, rows whose
    name an existing product already has are skipped.
    """
    slugs = categories.select(F.col("slug").alias("category_slug"), F.col("id").alias("category_id"))
    resolved = rows.join(slugs, "category_slug")
    if skip_existing:
        resolved = resolved.join(products.select("name").distinct(), "name", "left_anti")
    return resolved.drop("category_slug")


# ---------------------------------------------------------------- categories


def _other(own: Column, their: Column) -> Column:
    """True when an opening row is not the row the change itself updates."""
    return own.isNull() | (own != their)


def upsert_categories(categories: DataFrame, changes: DataFrame) -> DataFrame:
    """Decide each change: ``updated``, ``inserted``, ``rejected_name`` or ``rejected_slug``.

    ``changes`` has ``change_no``, ``category_id`` (NULL for inserts),
    ``name`` and ``slug``.  A change is refused when its name (tested first)
    or slug equals that of another category in the opening table, or of an
    earlier accepted change.
    """
    names = categories.select(F.col("name").alias("_n"), F.col("id").alias("_nid"))
    slugs = categories.select(F.col("slug").alias("_s"), F.col("id").alias("_sid"))
    name_hit = (
        changes.join(names, F.col("name") == F.col("_n"))
        .where(_other(F.col("category_id"), F.col("_nid")))
        .select("change_no")
        .distinct()
        .withColumn("_name_taken", F.lit(True))
    )
    slug_hit = (
        changes.join(slugs, F.col("slug") == F.col("_s"))
        .where(_other(F.col("category_id"), F.col("_sid")))
        .select("change_no")
        .distinct()
        .withColumn("_slug_taken", F.lit(True))
    )
    flagged = changes.join(name_hit, "change_no", "left").join(slug_hit, "change_no", "left")
    flagged = flagged.withColumn("_name_taken", F.coalesce("_name_taken", F.lit(False))).withColumn(
        "_slug_taken", F.coalesce("_slug_taken", F.lit(False))
    )
    decided = resolve_claims(flagged, "change_no", ["name", "slug"], F.col("_name_taken") | F.col("_slug_taken"))
    out = flagged.join(decided, "change_no")
    outcome = (
        F.when(F.col("accepted") & F.col("category_id").isNotNull(), F.lit("updated"))
        .when(F.col("accepted"), F.lit("inserted"))
        .when(F.col("_name_taken") | F.array_contains("clash_keys", "name"), F.lit("rejected_name"))
        .otherwise(F.lit("rejected_slug"))
    )
    return out.select("change_no", "category_id", "name", "slug", outcome.alias("outcome"))


def delete_categories(categories: DataFrame, products: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove categories; their products stay, uncategorised.  Returns ``(categories, products)``."""
    gone = ids.select("id").distinct()
    remaining = categories.join(gone, "id", "left_anti")
    marked = products.join(gone.select(F.col("id").alias("category_id"), F.lit(True).alias("_gone")), "category_id", "left")
    next_products = marked.select(
        *[F.when(F.col("_gone"), F.lit(None)).otherwise(F.col(c)).alias(c) if c == "category_id" else F.col(c) for c in products.columns]
    )
    return remaining, next_products


def update_from(target: DataFrame, source: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Join-update: rows of ``target`` matching a ``source`` key take its ``cols``.

    If the source repeats a key, the largest value per column is used.
    """
    src = source.groupBy(key).agg(*[F.max(c).alias(f"_src_{c}") for c in cols], F.lit(True).alias("_matched"))
    joined = target.join(src, key, "left")
    return joined.select(
        *[
            F.when(F.col("_matched"), F.col(f"_src_{c}").cast(target.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in cols
            else F.col(c)
            for c in target.columns
        ]
    )


# ------------------------------------------------------------------- regions


def upsert_regions(regions: DataFrame, changes: DataFrame) -> DataFrame:
    """Decide each region change: ``applied`` or ``rejected``.

    ``changes`` has ``change_no``, ``kind``, ``region_id`` (NULL for inserts)
    and ``name``.  Names are compared ignoring case: a change is refused
    when another region of the opening table, or an earlier accepted change,
    has the same lower-cased name.
    """
    lowered = regions.select(F.lower(F.col("name")).alias("_key"), F.col("id").alias("_rid"))
    clash = (
        changes.join(lowered, F.lower(F.col("name")) == F.col("_key"))
        .where(F.col("region_id").isNull() | (F.col("region_id") != F.col("_rid")))
        .select("change_no")
        .distinct()
        .withColumn("_taken", F.lit(True))
    )
    flagged = changes.join(clash, "change_no", "left").withColumn("_lname", F.lower(F.col("name")))
    decided = resolve_claims(flagged, "change_no", ["_lname"], F.coalesce(F.col("_taken"), F.lit(False)))
    out = flagged.join(decided, "change_no")
    return out.select(
        "change_no",
        "kind",
        "region_id",
        "name",
        F.when(F.col("accepted"), F.lit("applied")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def delete_regions(regions: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove regions.  Returns ``(next regions, removed rows)``."""
    gone = ids.select("id").distinct()
    return regions.join(gone, "id", "left_anti"), regions.join(gone, "id", "left_semi")


def insert_missing(target: DataFrame, rows: DataFrame, key: str, order: str) -> DataFrame:
    """Idempotent load: add the first row (by ``order``) of each ``key`` the target lacks.

    The result carries ``is_new``; running the load again on its own output
    adds nothing.
    """
    cols = [c for c in rows.columns if c != order]
    first = rows.groupBy(key).agg(F.min_by(F.struct(*[c for c in cols if c != key]), F.col(order)).alias("_row"))
    first = first.select(key, "_row.*")
    new = first.join(target.select(key), key, "left_anti")
    return target.select(*cols).withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))


# ------------------------------------------------------------------ records

RESET_TARGETS = {
    "orders": ("shop_orders", "order_items", "order_status_history"),
    "profits": ("shop_orders", "order_items", "order_status_history"),
    "notifications": ("notifications",),
}


def reset_records(tables: dict[str, DataFrame], targets: list[str]) -> dict[str, DataFrame]:
    """Empty the tables behind each target; unknown targets are ignored, stock is not restored."""
    if not targets:
        raise ValueError("reset needs at least one target")
    cleared = {name for t in targets for name in RESET_TARGETS.get(t, ())}
    return {name: (df.limit(0) if name in cleared else df) for name, df in tables.items()}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows_after`` for each table (one small aggregate per table)."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_after")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ schemas

# Column renames applied to older extracts of the orders table.
LEGACY_RENAMES = {
    "courier_tracking_number": "carrier_tracking_number",
    "courier_shipment_id": "carrier_shipment_id",
    "courier_awb_url": "carrier_awb_url",
}
# Defaults for columns older extracts lack; other missing columns become NULL.
LEGACY_DEFAULTS = {
    "shop_products": {"wholesale_price": "0.00", "sort_order": "0"},
    "shop_users": {},
    "shop_orders": {},
    "order_items": {"wholesale_price_at_purchase": "0.00"},
}


def conform_schema(df: DataFrame, table: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Upgrade an extract of any earlier version to the current schema of ``table``.

    Old column names are renamed, missing columns get their default (or
    NULL), and columns are cast and ordered as declared, so extracts of
    several versions can be combined with ``unionByName``.
    """
    renames = LEGACY_RENAMES if renames is None else renames
    for old, new in renames.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    target = schema(table)
    defaults = LEGACY_DEFAULTS.get(table, {})
    cols = []
    for f in target.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(F.lit(defaults[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_extracts(extracts: list[DataFrame], table: str) -> DataFrame:
    """Conform extracts of several versions and combine them by column name."""
    conformed = [conform_schema(e, table) for e in extracts]
    out = conformed[0]
    for c in conformed[1:]:
        out = out.unionByName(c)
    return out



RESET_RECORDS_SQL = """
SELECT 'shop_orders' AS table_name, CAST(0 AS BIGINT) AS rows_after
UNION ALL SELECT 'order_items', 0
UNION ALL SELECT 'order_status_history', 0
UNION ALL SELECT 'notifications', 0
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
"""


def next_categories(categories: DataFrame, changes: DataFrame, decisions: DataFrame) -> DataFrame:
    """The categories table after the accepted changes of ``upsert_categories``.

    Updates replace name and slug (and ``description``/``sort_order`` when the
    change carries them); inserts get ``sort_order`` 0 unless given and a new
    id.  Only these four columns can change.
    """
    accepted = changes.join(decisions.where(F.col("outcome").isin("updated", "inserted")).select("change_no"), "change_no")
    writable = [c for c in CATEGORY_COLUMNS if c in accepted.columns]
    updates = accepted.where(F.col("category_id").isNotNull()).select(
        F.col("category_id").alias("id"), *[F.col(c).alias(f"_new_{c}") for c in writable], F.lit(True).alias("_upd")
    )
    kept = categories.join(updates, "id", "left").select(
        *[F.when(F.col("_upd"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in writable else F.col(c) for c in categories.columns]
    )
    inserts = accepted.where(F.col("category_id").isNull()).select(
        *[F.col(c) for c in writable if c != "sort_order"],
        (F.coalesce(F.col("sort_order"), F.lit(0)) if "sort_order" in writable else F.lit(0)).alias("sort_order"),
    )
    return kept.unionByName(with_new_ids(inserts, categories), allowMissingColumns=True)


def next_regions(regions: DataFrame, changes: DataFrame, decisions: DataFrame, now, default_cost: str = "65.00") -> DataFrame:
    """The regions table after the applied changes of ``upsert_regions``; changed rows get ``updated_at``."""
    applied = changes.join(decisions.where(F.col("outcome") == "applied").select("change_no"), "change_no")
    updates = applied.where(F.col("kind") == "update").select(
        F.col("region_id").alias("id"), F.col("name").alias("_new_name"), F.lit(True).alias("_upd")
    )
    kept = regions.join(updates, "id", "left").select(
        *[
            F.when(F.col("_upd"), F.col("_new_name")).otherwise(F.col("name")).alias("name")
            if c == "name"
            else F.when(F.col("_upd"), ts_literal(now)).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else F.col(c)
            for c in regions.columns
        ]
    )
    cost = F.col("shipping_cost") if "shipping_cost" in applied.columns else F.lit(default_cost)
    inserts = applied.where(F.col("kind") == "insert").select(
        "name",
        F.coalesce(cost, F.lit(default_cost)).cast(MONEY).alias("shipping_cost"),
        ts_literal(now).alias("created_at"),
        ts_literal(now).alias("updated_at"),
    )
    return kept.unionByName(with_new_ids(inserts, regions), allowMissingColumns=True)
