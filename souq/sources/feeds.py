"""Inbound message feed: read, de-duplicate, parse and type.

The feed carries three kinds of JSON messages: ``order`` (a buyer's order
request), ``status`` (an admin's status update) and ``carrier`` (a carrier
webhook).  Bodies are parsed once into Spark's ``variant`` type, which keeps
JSON types (integer, string, array, ...) so rules such as "an integer
product id" are checked exactly and JVM-side.  A body that is not a JSON
object is marked malformed and set aside rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souq import schemas


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the inbound feed with its declared schema."""
    return spark.read.schema(schemas.schema("inbound_messages")).parquet(path)


def distinct_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``seq``: a message delivered twice is the same message."""
    return feed.dropDuplicates(["seq"])


def json_type(v: Column) -> Column:
    """Spark SQL type name of a variant value: BIGINT, STRING, OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(v)


def field(v: Column, path: str) -> Column:
    """Variant value at a JSON path (NULL when absent)."""
    return F.try_variant_get(v, path, "variant")


def text_field(v: Column, path: str) -> Column:
    """JSON value at ``path`` as text, as sent; NULL when absent or JSON null."""
    return F.try_variant_get(v, path, "string")


def is_integer(v: Column) -> Column:
    """True when a variant holds a JSON integer (not a quoted number or a fraction)."""
    return F.coalesce(json_type(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def parse_messages(feed: DataFrame, dedupe: bool = True, kind: str | None = None) -> DataFrame:
    """Messages with the body parsed: adds ``doc`` (variant) and ``malformed``.

    ``kind`` keeps the messages of one kind; deliveries of a message are
    identical, so only those are shuffled to drop repeats.  ``dedupe`` keeps one
    row per ``seq``; a stream has dropped repeats before.  Where an object
    repeats a key, the last value counts; the session is set to parse so.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if kind is not None:
        feed = feed.where(F.col("kind") == kind)
    doc = F.try_parse_json("body")
    parsed = (distinct_deliveries(feed) if dedupe else feed).withColumn("_doc", doc)
    # JSON that starts with a brace is an object.
    is_object = F.col("_doc").isNotNull() & F.ltrim(F.col("body"), F.lit(" \t\n\r")).startswith("{")
    return parsed.select(
        "seq",
        "received_at",
        "kind",
        "user_id",
        "body",
        F.when(is_object, F.col("_doc")).alias("doc"),
        (~is_object).alias("malformed"),
    )


def ingest_inbound_messages(feed: DataFrame) -> DataFrame:
    """Typed view of every distinct message; parsed columns are NULL for malformed bodies."""
    m = parse_messages(feed)
    doc = F.col("doc")
    kind = F.col("kind")
    items = F.try_variant_get(doc, "$.items", "array<variant>")
    return m.select(
        "seq",
        "received_at",
        "kind",
        "user_id",
        "malformed",
        F.when((kind == "status") & is_integer(field(doc, "$.order_id")), F.try_variant_get(doc, "$.order_id", "bigint")).alias(
            "order_id"
        ),
        F.when(kind.isin("status", "carrier"), text_field(doc, "$.status")).alias("status"),
        F.when(kind == "carrier", text_field(doc, "$.shipment_id")).alias("shipment_id"),
        F.when(kind == "carrier", text_field(doc, "$.tracking_number")).alias("tracking_number"),
        F.when(kind == "order", F.size(items)).cast("int").alias("item_count"),
    )


def quarantine(feed: DataFrame) -> DataFrame:
    """Malformed messages with their sequence number and raw text, for inspection."""
    return parse_messages(feed).where("malformed").select("seq", "received_at", "kind", "user_id", "body")


# Quantities may arrive as JSON integers or as strings of digits.
_DIGITS = r"^[0-9]+$"
# Stock is a 32-bit integer: larger quantities exceed any stock and count as this one.
BEYOND_STOCK = 2**31


def _quantity(x: Column) -> Column:
    """The item's quantity, at most ``BEYOND_STOCK``; NULL unless an integer of any length or a digit string."""
    value = F.try_variant_get(x, "$.quantity", "variant")
    text = F.try_variant_get(x, "$.quantity", "string")
    kind = F.coalesce(json_type(value), F.lit(""))
    # JSON integers past 38 digits parse as doubles.
    long_integer = (kind == "DOUBLE") & (F.abs(F.try_variant_get(x, "$.quantity", "double")) >= 1e38)
    integer = is_integer(value) | kind.rlike(r"^DECIMAL\(\d+,0\)$") | ((kind == "STRING") & F.coalesce(text.rlike(_DIGITS), F.lit(False)))
    number = F.coalesce(text.try_cast("decimal(38,0)"), F.lit(BEYOND_STOCK).cast("decimal(38,0)"))
    bounded = lambda n: F.greatest(F.lit(-BEYOND_STOCK), F.least(F.lit(BEYOND_STOCK), n)).cast("bigint")
    return F.when(integer, bounded(number)).when(long_integer, bounded(F.signum(F.try_variant_get(x, "$.quantity", "double")) * BEYOND_STOCK))


def order_requests(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Order requests: one row per distinct ``seq`` of kind ``order``.

    ``items`` keeps the list order, with ``product_id`` (NULL unless a JSON
    integer) and ``quantity`` (NULL unless an integer or a digit string,
    which may exceed any stock).  ``valid_product``/``valid_quantity`` say
    whether each item passed those rules.
    """
    m = parse_messages(feed, dedupe, "order")
    doc = F.col("doc")
    raw_items = F.try_variant_get(doc, "$.items", "array<variant>")

    def item(x: Column) -> Column:
        pid = F.try_variant_get(x, "$.product_id", "variant")
        quantity = _quantity(x)
        return F.struct(
            F.when(is_integer(pid), F.try_variant_get(x, "$.product_id", "bigint")).alias("product_id"),
            quantity.alias("quantity"),
            is_integer(pid).alias("valid_product"),
            F.coalesce(quantity >= 1, F.lit(False)).alias("valid_quantity"),
        )

    address = F.try_variant_get(doc, "$.shipping_address", "variant")
    return m.select(
        "seq",
        "received_at",
        "user_id",
        "malformed",
        F.transform(raw_items, item).alias("items"),
        F.try_variant_get(address, "$.name", "string").alias("ship_name"),
        F.try_variant_get(address, "$.whatsapp", "string").alias("ship_whatsapp"),
        F.try_variant_get(address, "$.address", "string").alias("ship_address"),
        F.try_variant_get(address, "$.city", "string").alias("ship_city"),
        F.when(address.isNotNull(), F.to_json(address)).alias("shipping_address"),
        text_field(doc, "$.notes").alias("notes"),
    )


def status_updates(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Status updates: one row per distinct ``seq`` of kind ``status``, fields as sent."""
    m = parse_messages(feed, dedupe, "status")
    doc = F.col("doc")
    return m.select(
        "seq",
        "received_at",
        F.col("user_id").alias("changed_by"),
        "malformed",
        F.when(is_integer(field(doc, "$.order_id")), F.try_variant_get(doc, "$.order_id", "bigint")).alias("order_id"),
        text_field(doc, "$.status").alias("status"),
        text_field(doc, "$.notes").alias("notes"),
        text_field(doc, "$.tracking_number").alias("tracking_number"),
        text_field(doc, "$.estimated_delivery").alias("estimated_delivery"),
        text_field(doc, "$.actual_delivery").alias("actual_delivery"),
    )


def carrier_events(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Carrier webhook messages with well-formed bodies, fields as sent."""
    m = parse_messages(feed, dedupe, "carrier").where(~F.col("malformed"))
    doc = F.col("doc")
    return m.select(
        "seq",
        "received_at",
        text_field(doc, "$.shipment_id").alias("shipment_id"),
        text_field(doc, "$.tracking_number").alias("tracking_number"),
        text_field(doc, "$.status").alias("status"),
    )


INGEST_INBOUND_MESSAGES_SQL = """
WITH m AS (
  SELECT DISTINCT ON (seq) seq, received_at, kind, user_id,
    CASE WHEN json_valid(body) THEN body END AS body,
    coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS ok
  FROM inbound_messages)
SELECT seq, received_at, kind, user_id, NOT ok AS malformed,
  CASE WHEN ok AND kind = 'status' AND json_type(body, '$.order_id') IN ('UBIGINT', 'BIGINT')
       THEN CAST(json_extract(body, '$.order_id') AS BIGINT) END AS order_id,
  CASE WHEN ok AND kind IN ('status', 'carrier') THEN json_extract_string(body, '$.status') END AS status,
  CASE WHEN ok AND kind = 'carrier' THEN json_extract_string(body, '$.shipment_id') END AS shipment_id,
  CASE WHEN ok AND kind = 'carrier' THEN json_extract_string(body, '$.tracking_number') END AS tracking_number,
  CASE WHEN ok AND kind = 'order' AND json_type(body, '$.items') = 'ARRAY'
       THEN CAST(json_array_length(body, '$.items') AS INT) END AS item_count
FROM m
"""
