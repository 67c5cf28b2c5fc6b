"""Carrier shipping: delivery-zone resolution, booking requests and booking results.

The carrier's zone list is ordered, and the first row whose governorate or
city part equals the order's city wins.  The list is turned once into an
alias table ``(alias, zone)`` keeping each alias's first row; resolving a
city is then an equi-join against that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions.columns import blank_to_null, fold_arabic, js_trim

DEFAULT_ZONE = 284
# Values the carrier request uses when the address leaves a field empty:
# recipient name ("customer"), phone, address line ("address not given"),
# city, and order notes ("no notes").
DEFAULT_RECIPIENT = "عميل"
DEFAULT_PHONE = "01000000000"
DEFAULT_ADDRESS_LINE = "العنوان غير محدد"
DEFAULT_CITY = "Cairo"
DEFAULT_NOTES = "لا يوجد ملاحظات"


def zone_aliases(zones: DataFrame) -> DataFrame:
    """``(alias, zone)``: every folded, trimmed part of a zone's gov and city, first row winning.

    Names are split on the ASCII hyphen only, so an en dash keeps a name
    whole and a hyphenated Latin name yields each of its pieces.
    """
    parts = zones.select(
        "pos",
        "zone",
        F.explode(
            F.concat(
                F.coalesce(F.split(fold_arabic(F.col("gov")), "-"), F.array()),
                F.coalesce(F.split(fold_arabic(F.col("city")), "-"), F.array()),
            )
        ).alias("part"),
    )
    aliases = parts.select("pos", "zone", js_trim(F.col("part")).alias("alias"))
    return aliases.groupBy("alias").agg(F.min_by("zone", "pos").alias("zone"))


def city_key(city: Column) -> Column:
    """Lookup key of a city: trimmed, then folded."""
    return fold_arabic(js_trim(city))


def resolve_zones(addresses: DataFrame, zones: DataFrame, default: int = DEFAULT_ZONE) -> DataFrame:
    """Adds ``zone`` to rows with a ``city`` column (``default`` when nothing matches)."""
    keyed = addresses.withColumn("_key", city_key(F.coalesce(F.col("city"), F.lit(""))))
    joined = keyed.join(zone_aliases(zones), F.col("_key") == F.col("alias"), "left")
    return joined.withColumn("zone", F.coalesce(F.col("zone"), F.lit(default)).cast("int")).drop("_key", "alias")


def _addr(field: str) -> Column:
    return F.get_json_object(F.col("shipping_address"), f"$.{field}")


def order_zones(orders: DataFrame, zones: DataFrame, default: int = DEFAULT_ZONE) -> DataFrame:
    """``order_id, city, zone`` for every order; ``city`` is '' when the address has none."""
    cities = orders.select(F.col("id").alias("order_id"), F.coalesce(_addr("city"), F.lit("")).alias("city"))
    return resolve_zones(cities, zones, default).select("order_id", "city", "zone")


def contact_phone(default: str = DEFAULT_PHONE) -> Column:
    """WhatsApp number, else phone, else ``default``; empty text counts as absent."""
    return F.coalesce(blank_to_null(_addr("whatsapp")), blank_to_null(_addr("phone")), F.lit(default))


def waiting_for_shipment(orders: DataFrame) -> DataFrame:
    """Orders confirmed or processing that have no carrier shipment yet."""
    return orders.where(F.col("status").isin("confirmed", "processing") & F.col("carrier_shipment_id").isNull())


def shipment_manifest(orders: DataFrame, zones: DataFrame) -> DataFrame:
    """Carrier booking request fields for each order waiting to ship."""
    return manifest_fields(waiting_for_shipment(orders), zones)


def manifest_fields(orders: DataFrame, zones: DataFrame) -> DataFrame:
    """Carrier booking request fields for the given orders; empty address fields take defaults."""
    with_zone = resolve_zones(orders.withColumn("city", F.coalesce(_addr("city"), F.lit(""))), zones)
    return with_zone.select(
        F.col("id").alias("order_id"),
        F.coalesce(blank_to_null(_addr("name")), F.lit(DEFAULT_RECIPIENT)).alias("full_name"),
        contact_phone().alias("phone"),
        F.coalesce(blank_to_null(_addr("address")), F.lit(DEFAULT_ADDRESS_LINE)).alias("line_1"),
        F.coalesce(blank_to_null(_addr("city")), F.lit(DEFAULT_CITY)).alias("line_2"),
        "zone",
        F.lit(1).alias("package_count"),
        F.lit(1).alias("package_size"),
        F.col("total_amount").alias("cash_amount"),
        F.coalesce(blank_to_null(F.col("notes")), F.lit(DEFAULT_NOTES)).alias("order_notes"),
        F.col("id").cast("string").alias("reference"),
    )


def manifest_documents(manifest: DataFrame) -> DataFrame:
    """One JSON carrier request per order, nested the way the carrier expects."""
    doc = F.struct(
        F.struct(
            F.col("full_name"),
            F.col("phone"),
            F.struct(F.col("line_1"), F.col("line_2"), F.col("zone")).alias("address"),
        ).alias("customer"),
        F.array(F.struct(F.col("package_size").alias("package_size"))).alias("packages"),
        F.col("cash_amount").cast("double").alias("cash_amount"),
        F.col("order_notes"),
        F.col("reference"),
    )
    return manifest.select("order_id", F.to_json(doc).alias("request"))


def latest_bookings(bookings: DataFrame) -> DataFrame:
    """Each order's latest booking attempt (repeated deliveries of an attempt count once)."""
    attempt = F.struct("shipment_id", "tracking_number", "error")
    return (
        bookings.dropDuplicates(["order_id", "attempted_at"])
        .groupBy("order_id")
        .agg(F.max_by(attempt, "attempted_at").alias("_last"))
        .select(
            "order_id",
            F.col("_last.error").isNull().alias("booked"),
            F.col("_last.shipment_id").alias("shipment_id"),
            F.col("_last.tracking_number").alias("tracking_number"),
            F.col("_last.error").alias("error"),
        )
    )


def book_shipments(
    valid_updates: DataFrame, orders: DataFrame, zones: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Orders newly confirmed or processing without a shipment, with their booking outcome.

    ``valid_updates`` are the valid status updates (``order_id``, ``status``).
    """
    named = valid_updates.where(F.col("status").isin("confirmed", "processing")).select("order_id").distinct()
    candidates = orders.where(F.col("carrier_shipment_id").isNull()).join(
        named.withColumnRenamed("order_id", "id"), "id", "left_semi"
    )
    with_zone = resolve_zones(candidates.withColumn("city", F.coalesce(_addr("city"), F.lit(""))), zones)
    outcome = latest_bookings(bookings)
    joined = with_zone.select(
        F.col("id").alias("order_id"), "zone", contact_phone().alias("phone"), F.col("total_amount").alias("cash_amount")
    ).join(outcome, "order_id", "left")
    booked = F.coalesce(F.col("booked"), F.lit(False))
    return joined.select(
        "order_id",
        "zone",
        "phone",
        "cash_amount",
        booked.alias("booked"),
        F.when(booked, F.col("shipment_id")).alias("shipment_id"),
        F.when(booked, F.col("tracking_number")).alias("tracking_number"),
    )


def failed_bookings(outcomes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Orders (``order_id``) whose booking was tried with an error and never came through."""
    tried = bookings.where(F.col("error").isNotNull()).select("order_id")
    return outcomes.where(~F.col("booked")).select("order_id").join(tried, "order_id", "left_semi")


def attach_shipments(orders: DataFrame, outcomes: DataFrame, waybill_base: str) -> DataFrame:
    """Orders with carrier ids and waybill link set where a booking succeeded.

    A manual tracking number already on the order is kept.
    """
    ok = outcomes.where("booked").select(
        F.col("order_id").alias("id"), F.col("shipment_id").alias("_sid"), F.col("tracking_number").alias("_tid")
    )
    joined = orders.join(ok, "id", "left")
    cols = []
    for c in orders.columns:
        if c == "carrier_shipment_id":
            cols.append(F.coalesce(F.col("_sid"), F.col(c)).alias(c))
        elif c == "carrier_tracking_number":
            cols.append(F.coalesce(F.col("_tid"), F.col(c)).alias(c))
        elif c == "carrier_awb_url":
            cols.append(F.coalesce(F.when(F.col("_sid").isNotNull(), F.concat(F.lit(waybill_base), F.col("_sid"))), F.col(c)).alias(c))
        elif c == "tracking_number":
            cols.append(F.coalesce(blank_to_null(F.col(c)), F.col("_tid")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


RESOLVE_ZONES_SQL = r"""
WITH parts AS (
  SELECT pos, zone, unnest(string_split(translate(gov, 'أإآةي', 'اااهى'), '-')
    || string_split(translate(city, 'أإآةي', 'اااهى'), '-')) AS part FROM delivery_zones),
aliases AS (
  SELECT trim(part, E' \t\n\r\f\x0B ') AS alias, arg_min(zone, pos) AS zone FROM parts GROUP BY 1),
o AS (
  SELECT id, coalesce(json_extract_string(shipping_address, '$.city'), '') AS city FROM shop_orders)
SELECT o.id AS order_id, o.city, CAST(coalesce(a.zone, 284) AS INT) AS zone
FROM o LEFT JOIN aliases a ON a.alias = translate(trim(o.city, E' \t\n\r\f\x0B '), 'أإآةي', 'اااهى')
"""

SHIPMENT_MANIFEST_SQL = r"""
WITH parts AS (
  SELECT pos, zone, unnest(string_split(translate(gov, 'أإآةي', 'اااهى'), '-')
    || string_split(translate(city, 'أإآةي', 'اااهى'), '-')) AS part FROM delivery_zones),
aliases AS (
  SELECT trim(part, E' \t\n\r\f\x0B ') AS alias, arg_min(zone, pos) AS zone FROM parts GROUP BY 1)
SELECT o.id AS order_id,
  coalesce(nullif(json_extract_string(shipping_address, '$.name'), ''), 'عميل') AS full_name,
  coalesce(nullif(json_extract_string(shipping_address, '$.whatsapp'), ''),
    nullif(json_extract_string(shipping_address, '$.phone'), ''), '01000000000') AS phone,
  coalesce(nullif(json_extract_string(shipping_address, '$.address'), ''), 'العنوان غير محدد') AS line_1,
  coalesce(nullif(json_extract_string(shipping_address, '$.city'), ''), 'Cairo') AS line_2,
  CAST(coalesce(a.zone, 284) AS INT) AS zone, 1 AS package_count, 1 AS package_size,
  o.total_amount AS cash_amount, coalesce(nullif(o.notes, ''), 'لا يوجد ملاحظات') AS order_notes,
  CAST(o.id AS VARCHAR) AS reference
FROM shop_orders o LEFT JOIN aliases a ON a.alias = translate(
  trim(coalesce(json_extract_string(shipping_address, '$.city'), ''), E' \t\n\r\f\x0B '), 'أإآةي', 'اااهى')
WHERE o.status IN ('confirmed', 'processing') AND o.carrier_shipment_id IS NULL
"""

BOOK_SHIPMENTS_SQL = r"""
WITH u AS (
  SELECT DISTINCT ON (seq) seq, body FROM inbound_messages
  WHERE kind = 'status' AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
f AS (
  SELECT CASE WHEN json_type(body, '$.order_id') IN ('UBIGINT','BIGINT') THEN CAST(json_extract(body, '$.order_id') AS BIGINT) END
    AS order_id, json_extract_string(body, '$.status') AS status,
    json_extract_string(body, '$.estimated_delivery') AS eta, json_extract_string(body, '$.actual_delivery') AS act
  FROM u),
named AS (
  SELECT DISTINCT order_id FROM f
  WHERE status IN ('confirmed', 'processing')
    AND (eta IS NULL OR (regexp_full_match(eta, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
         AND try_strptime(substr(eta, 1, 10), '%Y-%m-%d') IS NOT NULL))
    AND (act IS NULL OR (regexp_full_match(act, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
         AND try_strptime(substr(act, 1, 10), '%Y-%m-%d') IS NOT NULL))),
parts AS (
  SELECT pos, zone, unnest(string_split(translate(gov, 'أإآةي', 'اااهى'), '-')
    || string_split(translate(city, 'أإآةي', 'اااهى'), '-')) AS part FROM delivery_zones),
aliases AS (
  SELECT trim(part, E' \t\n\r\f\x0B ') AS alias, arg_min(zone, pos) AS zone FROM parts GROUP BY 1),
b AS (
  SELECT order_id, last.error AS error, last.sid AS sid, last.tid AS tid FROM (
    SELECT order_id, arg_max({'error': error, 'sid': shipment_id, 'tid': tracking_number}, attempted_at) AS last
    FROM (SELECT DISTINCT * FROM carrier_bookings) GROUP BY order_id))
SELECT o.id AS order_id, CAST(coalesce(a.zone, 284) AS INT) AS zone,
  coalesce(nullif(json_extract_string(o.shipping_address, '$.whatsapp'), ''),
    nullif(json_extract_string(o.shipping_address, '$.phone'), ''), '01000000000') AS phone,
  o.total_amount AS cash_amount, coalesce(b.order_id IS NOT NULL AND b.error IS NULL, false) AS booked,
  CASE WHEN b.error IS NULL THEN b.sid END AS shipment_id, CASE WHEN b.error IS NULL THEN b.tid END AS tracking_number
FROM shop_orders o JOIN named n ON n.order_id = o.id
LEFT JOIN aliases a ON a.alias = translate(
  trim(coalesce(json_extract_string(o.shipping_address, '$.city'), ''), E' \t\n\r\f\x0B '), 'أإآةي', 'اااهى')
LEFT JOIN b ON b.order_id = o.id
WHERE o.carrier_shipment_id IS NULL
"""
