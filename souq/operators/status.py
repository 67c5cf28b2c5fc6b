"""Order status changes: admin status updates and carrier webhooks.

Updates for one order apply in arrival (``seq``) order.  Instead of replaying
them one by one, each resulting column is an aggregate over the order's
updates: the status of the last update, the last non-empty tracking number,
and so on (``max_by`` with ``seq``).  Carrier events keep only those that
change the status, which is a ``lag`` over the order's events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souq.functions.columns import blank_to_null, is_iso_date, js_trim
from souq.functions.ids import message_id
from souq.schemas import ORDER_STATUSES

# Arabic labels the shop shows for each order status.
STATUS_LABELS = {
    "pending": "قيد الانتظار",
    "confirmed": "مؤكد",
    "processing": "قيد المعالجة",
    "shipped": "تم الشحن",
    "delivered": "تم التسليم",
    "cancelled": "ملغي",
    "returned": "مسترجع",
}

# Carrier status text -> order status.  Tested in order on the lower-cased
# text; the first rule with a matching substring wins.
CARRIER_RULES = (
    (("delivered",), "delivered"),
    (("returned", "cancelled"), "returned"),
    (("shipped", "out for delivery"), "shipped"),
)


def _date_or_null(col: Column) -> Column:
    return F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")


def checked_status_updates(updates: DataFrame, orders: DataFrame) -> DataFrame:
    """Status updates with ``reason``: NULL when valid, else why the update is left out.

    Valid: a well-formed body, a status from the list (exact text), ISO
    dates when given (a time after the date is dropped), and an ``order_id`` that names an order.
    """
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_known"))
    checked = updates.join(known, "order_id", "left")

    def bad_date(c: str) -> Column:
        return F.col(c).isNotNull() & ~is_iso_date(F.col(c))

    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(~F.coalesce(F.col("status").isin(list(ORDER_STATUSES)), F.lit(False)), F.lit("invalid_status"))
        .when(bad_date("estimated_delivery") | bad_date("actual_delivery"), F.lit("invalid_date"))
        .when(F.col("_known").isNull(), F.lit("unknown_order"))
    )
    return checked.withColumn("reason", reason).drop("_known")


def valid_status_updates(updates: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid updates with normalised fields: trimmed text, parsed dates, the delivery date set."""
    valid = checked_status_updates(updates, orders).where(F.col("reason").isNull())
    actual = F.coalesce(
        _date_or_null(F.col("actual_delivery")),
        F.when(F.col("status") == "delivered", F.to_date("received_at")),
    )
    return valid.select(
        "seq",
        "received_at",
        "order_id",
        "changed_by",
        "status",
        blank_to_null(js_trim(F.col("tracking_number"))).alias("tracking_number"),
        _date_or_null(F.col("estimated_delivery")).alias("estimated_delivery"),
        actual.alias("actual_delivery"),
        blank_to_null(js_trim(F.col("notes"))).alias("notes"),
    )


def last_given(col: str) -> Column:
    """Value of ``col`` from the order's latest update that gives one."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("seq")))


def apply_status_updates(updates: DataFrame, orders: DataFrame) -> DataFrame:
    """Resulting order fields per order with at least one valid update.

    Status is the last update's; tracking number, ETA, notes and delivery
    date take the last value given, else keep the order's.  Carrier columns
    are untouched.
    """
    valid = valid_status_updates(updates, orders)
    per_order = valid.groupBy("order_id").agg(
        F.max_by("status", "seq").alias("_status"),
        last_given("tracking_number").alias("_tracking"),
        last_given("estimated_delivery").alias("_eta"),
        last_given("actual_delivery").alias("_actual"),
        last_given("notes").alias("_notes"),
        F.count(F.lit(1)).alias("updates_applied"),
        F.max("received_at").alias("_last_at"),
    )
    current = orders.select(
        F.col("id").alias("order_id"), "tracking_number", "estimated_delivery", "actual_delivery", "notes"
    )
    return per_order.join(current, "order_id").select(
        "order_id",
        F.col("_status").alias("status"),
        F.coalesce("_tracking", "tracking_number").alias("tracking_number"),
        F.coalesce("_eta", "estimated_delivery").alias("estimated_delivery"),
        F.coalesce("_actual", "actual_delivery").alias("actual_delivery"),
        F.coalesce("_notes", "notes").alias("notes"),
        "updates_applied",
    )


def updated_orders(orders: DataFrame, changes: DataFrame, updated_at: Column) -> DataFrame:
    """The next orders table: changed columns replaced where an order has ``changes``."""
    changed_cols = [c for c in changes.columns if c in orders.columns and c != "id"]
    renamed = changes.select(
        F.col("order_id").alias("id"),
        F.lit(True).alias("_changed"),
        *[F.col(c).alias(f"_new_{c}") for c in changed_cols],
        updated_at.alias("_new_updated_at"),
    )
    joined = orders.join(renamed, "id", "left")
    cols = []
    for c in orders.columns:
        if c in changed_cols or c == "updated_at":
            cols.append(F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def status_history_rows(valid_updates: DataFrame) -> DataFrame:
    """One history row per valid update, even when the status does not change."""
    return valid_updates.select(
        message_id(F.col("seq")).alias("id"),
        "order_id",
        "status",
        "changed_by",
        "notes",
        F.col("received_at").alias("created_at"),
    )


def rejected_status_updates(updates: DataFrame, orders: DataFrame) -> DataFrame:
    """Updates left out, with the reason."""
    return checked_status_updates(updates, orders).where(F.col("reason").isNotNull()).select(
        "seq", "received_at", "order_id", "status", "reason"
    )


# ------------------------------------------------------------------- carrier


def carrier_status(text: Column, rules=CARRIER_RULES) -> Column:
    """Order status named by a carrier's status text, or NULL when no rule matches."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    out = None
    for needles, status in rules:
        hit = None
        for n in needles:
            cond = lowered.contains(n)
            hit = cond if hit is None else (hit | cond)
        out = F.when(hit, F.lit(status)) if out is None else out.when(hit, F.lit(status))
    return out


def classify_carrier_events(events: DataFrame) -> DataFrame:
    """Carrier events with ``missing_id`` and ``new_status`` (NULL when ignored)."""
    sid = blank_to_null(F.col("shipment_id"))
    tid = blank_to_null(F.col("tracking_number"))
    return events.select(
        "*",
        (sid.isNull() & tid.isNull()).alias("missing_id"),
        sid.alias("_sid"),
        tid.alias("_tid"),
        carrier_status(F.col("status")).alias("new_status"),
    )


def match_carrier_events(classified: DataFrame, orders: DataFrame) -> DataFrame:
    """Adds ``order_id``: shipment id first, then carrier tracking, then manual tracking.

    The orders are read once and reduced to the numbers that the feed names;
    of several orders with one number, the lowest id counts.
    """
    named = classified.select(
        F.explode(F.array(F.struct(F.lit("shipment").alias("by"), F.col("_sid").alias("number")), F.struct(F.lit("tracking").alias("by"), F.col("_tid").alias("number")))).alias("n")
    ).select("n.*").where("number IS NOT NULL").distinct()
    numbers = [("shipment", 1, "carrier_shipment_id"), ("tracking", 2, "carrier_tracking_number"), ("tracking", 3, "tracking_number")]
    held = orders.select(
        "id", F.explode(F.array(*(F.struct(F.lit(by).alias("by"), F.lit(rank).alias("rank"), F.col(c).alias("number")) for by, rank, c in numbers))).alias("n")
    ).select("id", "n.*")
    found = held.join(named, ["by", "number"]).groupBy("by", "number").agg(F.min(F.struct("rank", "id"))["id"].alias("_oid"))
    one = lambda by, key, oid: found.where(F.col("by") == by).select(F.col("number").alias(key), F.col("_oid").alias(oid))
    matched = classified.join(one("shipment", "_k1", "_o1"), F.col("_sid") == F.col("_k1"), "left").join(one("tracking", "_k2", "_o2"), F.col("_tid") == F.col("_k2"), "left")
    return matched.withColumn("order_id", F.coalesce("_o1", "_o2")).drop("_k1", "_k2", "_o1", "_o2")


def recognised_carrier_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Events with an id and a recognised status, matched to orders (``order_id`` may be NULL)."""
    classified = classify_carrier_events(events).where(~F.col("missing_id") & F.col("new_status").isNotNull())
    return match_carrier_events(classified, orders)


def apply_carrier_events(events: DataFrame, orders: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Events that change their order's status: ``seq, order_id, old_status, new_status``.

    Per order and in ``seq`` order, starting from the order's current status,
    an event applies only if it differs from the status before it; since an
    event leaves the order at its own status either way, the status before it
    is the previous event's (or the starting one).  ``current`` (``order_id,
    current_status``) names orders whose status has changed since ``orders``.
    """
    matched = recognised_carrier_events(events, orders).where(F.col("order_id").isNotNull())
    start = orders.select(F.col("id").alias("order_id"), F.col("status").alias("_start"))
    started = matched.join(start, "order_id")
    if current is not None:
        started = started.join(current, "order_id", "left").withColumn("_start", F.coalesce("current_status", "_start"))
    seq_order = Window.partitionBy("order_id").orderBy("seq")
    with_prev = started.withColumn(
        "old_status", F.coalesce(F.lag("new_status").over(seq_order), F.col("_start"))
    )
    applied = with_prev.where(~F.col("new_status").eqNullSafe(F.col("old_status")))
    return applied.select("seq", "order_id", "old_status", "new_status", "received_at", "status")


def unmatched_carrier_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Events without any id, or with a recognised status that names no order."""
    classified = classify_carrier_events(events)
    missing = classified.where("missing_id").select(
        "seq", F.lit("missing_id").alias("reason"), "shipment_id", "tracking_number", "status"
    )
    recognised = classified.where(~F.col("missing_id") & F.col("new_status").isNotNull())
    no_order = (
        match_carrier_events(recognised, orders)
        .where(F.col("order_id").isNull())
        .select("seq", F.lit("no_order").alias("reason"), "shipment_id", "tracking_number", "status")
    )
    return missing.unionByName(no_order)


# Prefix of the history note written for carrier-driven changes; the carrier's text follows.
CARRIER_NOTE_PREFIX = "Carrier update: "


def carrier_history_rows(applied: DataFrame, orders: DataFrame) -> DataFrame:
    """History rows for applied carrier events, made by the order's owner, quoting the carrier."""
    owners = orders.select(F.col("id").alias("order_id"), F.col("user_id").alias("changed_by"))
    return applied.join(owners, "order_id").select(
        message_id(F.col("seq")).alias("id"),
        "order_id",
        F.col("new_status").alias("status"),
        "changed_by",
        F.concat(F.lit(CARRIER_NOTE_PREFIX), F.coalesce(F.col("status"), F.lit(""))).alias("notes"),
        F.col("received_at").alias("created_at"),
    )


def carrier_order_changes(applied: DataFrame) -> DataFrame:
    """Per order: final status and the delivery date of its last applied ``delivered`` event."""
    return applied.groupBy("order_id").agg(
        F.max_by("new_status", "seq").alias("status"),
        F.max_by(F.to_date("received_at"), F.when(F.col("new_status") == "delivered", F.col("seq"))).alias(
            "_delivered_on"
        ),
    )


APPLY_CARRIER_WEBHOOKS_SQL = """
WITH e AS (
  SELECT DISTINCT ON (seq) seq, body FROM inbound_messages
  WHERE kind = 'carrier' AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
c AS (
  SELECT seq, nullif(json_extract_string(body, '$.shipment_id'), '') AS sid,
    nullif(json_extract_string(body, '$.tracking_number'), '') AS tid,
    CASE WHEN lower(coalesce(json_extract_string(body, '$.status'), '')) LIKE '%delivered%' THEN 'delivered'
         WHEN lower(coalesce(json_extract_string(body, '$.status'), '')) LIKE '%returned%'
           OR lower(coalesce(json_extract_string(body, '$.status'), '')) LIKE '%cancelled%' THEN 'returned'
         WHEN lower(coalesce(json_extract_string(body, '$.status'), '')) LIKE '%shipped%'
           OR lower(coalesce(json_extract_string(body, '$.status'), '')) LIKE '%out for delivery%' THEN 'shipped'
    END AS new_status
  FROM e),
m AS (
  SELECT c.seq, c.new_status, coalesce(
    (SELECT min(id) FROM shop_orders o WHERE o.carrier_shipment_id = c.sid),
    (SELECT min(id) FROM shop_orders o WHERE o.carrier_tracking_number = c.tid),
    (SELECT min(id) FROM shop_orders o WHERE o.tracking_number = c.tid)) AS order_id
  FROM c WHERE (c.sid IS NOT NULL OR c.tid IS NOT NULL) AND c.new_status IS NOT NULL),
p AS (
  SELECT m.seq, m.order_id, coalesce(lag(m.new_status) OVER (PARTITION BY m.order_id ORDER BY m.seq), o.status) AS old_status,
    m.new_status
  FROM m JOIN shop_orders o ON o.id = m.order_id)
SELECT seq, order_id, old_status, new_status FROM p WHERE old_status IS DISTINCT FROM new_status
"""

UNMATCHED_CARRIER_EVENTS_SQL = """
WITH e AS (
  SELECT DISTINCT ON (seq) seq, body FROM inbound_messages
  WHERE kind = 'carrier' AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
c AS (
  SELECT seq, json_extract_string(body, '$.shipment_id') AS shipment_id,
    json_extract_string(body, '$.tracking_number') AS tracking_number,
    json_extract_string(body, '$.status') AS status,
    nullif(json_extract_string(body, '$.shipment_id'), '') AS sid,
    nullif(json_extract_string(body, '$.tracking_number'), '') AS tid,
    regexp_matches(lower(coalesce(json_extract_string(body, '$.status'), '')),
      'delivered|returned|cancelled|shipped|out for delivery') AS recognised
  FROM e)
SELECT seq, 'missing_id' AS reason, shipment_id, tracking_number, status FROM c WHERE sid IS NULL AND tid IS NULL
UNION ALL
SELECT seq, 'no_order', shipment_id, tracking_number, status FROM c
WHERE (sid IS NOT NULL OR tid IS NOT NULL) AND recognised
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.carrier_shipment_id = c.sid
    OR o.carrier_tracking_number = c.tid OR o.tracking_number = c.tid)
"""

APPLY_STATUS_UPDATES_SQL = r"""
WITH u AS (
  SELECT DISTINCT ON (seq) seq, received_at, body FROM inbound_messages
  WHERE kind = 'status' AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
f AS (
  SELECT seq, received_at, CASE WHEN json_type(body, '$.order_id') IN ('UBIGINT','BIGINT')
      THEN CAST(json_extract(body, '$.order_id') AS BIGINT) END AS order_id,
    json_extract_string(body, '$.status') AS status,
    nullif(trim(json_extract_string(body, '$.tracking_number'), E' \t\n\r\f\x0B'), '') AS tracking_number,
    json_extract_string(body, '$.estimated_delivery') AS eta_text,
    json_extract_string(body, '$.actual_delivery') AS act_text,
    nullif(trim(json_extract_string(body, '$.notes'), E' \t\n\r\f\x0B'), '') AS notes
  FROM u),
v AS (
  SELECT f.seq, f.order_id, f.status, f.tracking_number, f.notes, CAST(substr(eta_text, 1, 10) AS DATE) AS eta,
    coalesce(CAST(substr(act_text, 1, 10) AS DATE), CASE WHEN f.status = 'delivered' THEN CAST(f.received_at AS DATE) END) AS act
  FROM f JOIN shop_orders o ON o.id = f.order_id
  WHERE f.status IN ('pending','confirmed','processing','shipped','delivered','cancelled','returned')
    AND (eta_text IS NULL OR regexp_full_match(eta_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?'))
    AND (act_text IS NULL OR regexp_full_match(act_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?'))),
a AS (
  SELECT order_id, arg_max(status, seq) AS status,
    arg_max(tracking_number, seq) FILTER (WHERE tracking_number IS NOT NULL) AS tracking_number,
    arg_max(eta, seq) FILTER (WHERE eta IS NOT NULL) AS eta,
    arg_max(act, seq) FILTER (WHERE act IS NOT NULL) AS act,
    arg_max(notes, seq) FILTER (WHERE notes IS NOT NULL) AS notes,
    count(*) AS n
  FROM v GROUP BY order_id)
SELECT a.order_id, a.status, coalesce(a.tracking_number, o.tracking_number) AS tracking_number,
  coalesce(a.eta, o.estimated_delivery) AS estimated_delivery, coalesce(a.act, o.actual_delivery) AS actual_delivery,
  coalesce(a.notes, o.notes) AS notes, a.n AS updates_applied
FROM a JOIN shop_orders o ON o.id = a.order_id
"""
