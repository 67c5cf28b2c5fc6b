"""Bulk user-account and notification maintenance.

Contact data is normalised before uniqueness checks: emails are trimmed and
lower-cased, WhatsApp numbers trimmed, and empty values count as absent.
Uniqueness within a batch follows ``resolve_claims``: a value held by
another account in the opening table, or claimed by an earlier accepted
change, is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions.claims import resolve_claims
from souq.functions.columns import blank_to_null, js_trim, matches, ts_literal
from souq.functions.components import components
from souq.functions.ids import with_new_ids
from souq.operators.quality import EMAIL_PATTERN, WHATSAPP_PATTERN


def normal_email(col: Column) -> Column:
    return blank_to_null(F.lower(js_trim(col)))


def normal_whatsapp(col: Column) -> Column:
    return blank_to_null(js_trim(col))


def _held_by_other(changes: DataFrame, users: DataFrame, column: str, own: str | None) -> DataFrame:
    """``change key -> True`` for changes whose ``column`` value another account holds."""
    held = users.where(F.col(column).isNotNull()).select(F.col(column).alias("_held"), F.col("id").alias("_holder"))
    hits = changes.join(held, F.col(column) == F.col("_held"))
    if own is not None:
        hits = hits.where(F.col(own) != F.col("_holder"))
    return hits.select("_change").distinct().withColumn(f"_{column}_taken", F.lit(True))


def _decide(changes: DataFrame, users: DataFrame, own: str | None) -> DataFrame:
    """Changes (with ``_change`` order, ``email``, ``whatsapp``) with ``accepted`` and ``reason``."""
    flagged = changes
    for column in ("email", "whatsapp"):
        flagged = flagged.join(_held_by_other(changes, users, column, own), "_change", "left")
        flagged = flagged.withColumn(f"_{column}_taken", F.coalesce(F.col(f"_{column}_taken"), F.lit(False)))
    decided = resolve_claims(
        flagged, "_change", ["email", "whatsapp"], F.col("_email_taken") | F.col("_whatsapp_taken")
    )
    out = flagged.join(decided, "_change")
    reason = (
        F.when(F.col("accepted"), F.lit(None))
        .when(F.col("_email_taken") | F.array_contains("clash_keys", "email"), F.lit("email_taken"))
        .otherwise(F.lit("whatsapp_taken"))
    )
    return out.withColumn("reason", reason).drop("_email_taken", "_whatsapp_taken", "clash_keys")


def import_users(users: DataFrame, registrations: DataFrame) -> DataFrame:
    """Decide bulk registrations in ``reg_no`` order: ``created``, ``email_taken`` or ``whatsapp_taken``.

    ``registrations`` has ``reg_no``, ``name``, ``email``, ``whatsapp`` and
    optionally ``role`` (default ``user``).  Contact data is normalised
    first; NULL values are never taken.
    """
    role = F.coalesce(F.col("role"), F.lit("user")) if "role" in registrations.columns else F.lit("user")
    changes = registrations.select(
        "*",
        F.col("reg_no").alias("_change"),
        role.alias("_role"),
    ).withColumn("email", normal_email(F.col("email"))).withColumn("whatsapp", normal_whatsapp(F.col("whatsapp")))
    changes = changes.drop("role").withColumnRenamed("_role", "role")
    decided = _decide(changes, users, own=None)
    return decided.withColumn("outcome", F.coalesce(F.col("reason"), F.lit("created"))).drop("_change", "reason")


def created_users(users: DataFrame, decided: DataFrame, now) -> DataFrame:
    """Rows to append to ``users`` for created registrations."""
    new = decided.where(F.col("outcome") == "created").select(
        "name",
        "email",
        F.lit(None).cast("string").alias("phone"),
        "whatsapp",
        "role",
        ts_literal(now).alias("created_at"),
        ts_literal(now).alias("updated_at"),
    )
    return with_new_ids(new, users)


def update_profiles(users: DataFrame, updates: DataFrame, now) -> DataFrame:
    """Apply profile updates in ``id`` order; returns the next users table with ``outcome``.

    Name, email and WhatsApp are replaced; an omitted (NULL or empty) email
    or number clears the field.  An update whose email (tested first) or
    number another account holds, or an earlier accepted update claimed, is
    rejected and changes nothing.  Users without an update get outcome NULL.
    """
    changes = updates.select(
        F.col("id").alias("_change"),
        F.col("id").alias("_self"),
        F.col("name").alias("_new_name"),
        normal_email(F.col("email")).alias("email"),
        normal_whatsapp(F.col("whatsapp")).alias("whatsapp"),
    )
    decided = _decide(changes, users, own="_self").select(
        F.col("_change").alias("id"),
        "accepted",
        "reason",
        "_new_name",
        F.col("email").alias("_new_email"),
        F.col("whatsapp").alias("_new_whatsapp"),
    )
    joined = users.join(decided, "id", "left")
    ok = F.coalesce(F.col("accepted"), F.lit(False))
    replaced = {
        "name": F.when(ok, F.col("_new_name")).otherwise(F.col("name")),
        "email": F.when(ok, F.col("_new_email")).otherwise(F.col("email")),
        "whatsapp": F.when(ok, F.col("_new_whatsapp")).otherwise(F.col("whatsapp")),
        "updated_at": F.when(ok, ts_literal(now)).otherwise(F.col("updated_at")),
    }
    outcome = F.when(ok, F.lit("updated")).otherwise(F.col("reason"))
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in users.columns], outcome.alias("outcome"))


def admin_update_users(users: DataFrame, edits: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Apply admin edits (``edit_no, actor_id, id, name, email, role``).

    Non-empty names, lower-cased emails and roles are set.  An edit by an
    admin on their own account that sets a role other than ``admin`` is
    refused (``self_demotion``).  Returns ``(next users, edits with outcome)``.
    """
    self_demotion = (F.col("actor_id") == F.col("id")) & F.coalesce(F.col("role") != "admin", F.lit(False))
    judged = edits.withColumn("outcome", F.when(self_demotion, F.lit("self_demotion")).otherwise(F.lit("updated")))
    ok = judged.where(F.col("outcome") == "updated")
    latest = ok.groupBy("id").agg(
        F.max_by(blank_to_null(js_trim(F.col("name"))), F.when(blank_to_null(js_trim(F.col("name"))).isNotNull(), F.col("edit_no"))).alias("_name"),
        F.max_by(normal_email(F.col("email")), F.when(normal_email(F.col("email")).isNotNull(), F.col("edit_no"))).alias("_email"),
        F.max_by(F.col("role"), F.when(F.col("role").isNotNull(), F.col("edit_no"))).alias("_role"),
        F.lit(True).alias("_edited"),
    )
    joined = users.join(latest, "id", "left")
    edited = F.coalesce(F.col("_edited"), F.lit(False))
    replaced = {
        "name": F.coalesce(F.col("_name"), F.col("name")),
        "email": F.coalesce(F.col("_email"), F.col("email")),
        "role": F.coalesce(F.col("_role"), F.col("role")),
        "updated_at": F.when(edited, ts_literal(now)).otherwise(F.col("updated_at")),
    }
    next_users = joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in users.columns])
    return next_users, judged


def delete_users(
    tables: dict[str, DataFrame], ids: DataFrame, actor_id, mode: str = "set_null"
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete accounts along the shop's foreign-key rules.

    The acting admin cannot delete themselves (that id is returned as a
    reject).  Their notifications go, ``changed_by`` in history is cleared,
    and their orders are unlinked (``set_null``) or removed with their lines
    and history (``cascade``).  Returns ``(next tables, rejects)``.
    """
    if mode not in ("set_null", "cascade"):
        raise ValueError(f"unknown delete mode {mode!r}")
    wanted = ids.select("id").distinct()
    rejects = wanted.where(F.col("id") == F.lit(actor_id)).withColumn("reason", F.lit("self_deletion"))
    gone = wanted.where(F.col("id") != F.lit(actor_id))

    def gone_as(name: str) -> DataFrame:
        return gone.select(F.col("id").alias(name), F.lit(True).alias("_gone"))

    out = dict(tables)
    out["shop_users"] = tables["shop_users"].join(gone, "id", "left_anti")
    out["notifications"] = tables["notifications"].join(gone.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
    hist = tables["order_status_history"].join(gone_as("changed_by"), "changed_by", "left")
    out["order_status_history"] = hist.select(
        *[F.when(F.col("_gone"), F.lit(None)).otherwise(F.col(c)).alias(c) if c == "changed_by" else F.col(c)
          for c in tables["order_status_history"].columns]
    )
    orders = tables["shop_orders"]
    if mode == "set_null":
        marked = orders.join(gone_as("user_id"), "user_id", "left")
        out["shop_orders"] = marked.select(
            *[F.when(F.col("_gone"), F.lit(None)).otherwise(F.col(c)).alias(c) if c == "user_id" else F.col(c) for c in orders.columns]
        )
    else:
        dropped = orders.join(gone.withColumnRenamed("id", "user_id"), "user_id", "left_semi").select(F.col("id").alias("order_id"))
        out["shop_orders"] = orders.join(gone.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
        out["order_items"] = tables["order_items"].join(dropped, "order_id", "left_anti")
        out["order_status_history"] = out["order_status_history"].join(dropped, "order_id", "left_anti")
    return out, rejects


def mark_read(notifications: DataFrame, marks: DataFrame) -> DataFrame:
    """Set ``is_read`` where a mark applies: ``(id, user_id)`` for one, ``(NULL, user_id)`` for all of a user's."""
    whole = marks.where(F.col("id").isNull()).select("user_id").distinct().withColumn("_all", F.lit(True))
    single = (
        marks.where(F.col("id").isNotNull()).select("id", "user_id").distinct().withColumn("_one", F.lit(True))
    )
    joined = notifications.join(whole, "user_id", "left").join(
        single, ["id", "user_id"], "left"
    )
    hit = F.coalesce(F.col("_all"), F.lit(False)) | F.coalesce(F.col("_one"), F.lit(False))
    return joined.select(
        *[F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "is_read" else F.col(c) for c in notifications.columns]
    )


def delete_notifications(notifications: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove notifications whose id and owner both match a request."""
    return notifications.join(keys.select("id", "user_id").distinct(), ["id", "user_id"], "left_anti")


# ------------------------------------------------------------- duplicate accounts


def _mobile(number: Column) -> Column:
    """The ASCII digits of a number without the country's leading 2; NULL unless a mobile number."""
    digits = F.regexp_replace(number, "[^0-9]", "")
    local = F.when(F.length(digits) == 12, F.regexp_replace(digits, "^2", "")).otherwise(digits)
    return F.when(matches(local, WHATSAPP_PATTERN), local)


def merge_duplicate_accounts(users: DataFrame, orders: DataFrame) -> DataFrame:
    """The account to keep for every user: ``id, main_id, accounts, orders``.

    Accounts are one person's if they share a cleaned email or number, directly
    or by way of others.  ``main_id`` is the lowest id of the person's accounts,
    ``accounts`` their number and ``orders`` what all of them ordered.
    """
    email = normal_email(F.col("email"))
    contacts = F.array(
        F.concat(F.lit("mail "), F.when(matches(email, EMAIL_PATTERN), email)),
        F.concat(F.lit("call "), _mobile(F.col("phone"))),
        F.concat(F.lit("call "), _mobile(F.col("whatsapp"))),
    )
    held = users.select("id", F.explode(F.array_distinct(F.array_compact(contacts))).alias("contact"))
    # Linking each holder to the lowest one joins them all, however many share a contact.
    lowest = held.groupBy("contact").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    links = held.join(lowest, "contact").select("a", F.col("id").alias("b"))
    found = components(links).select(F.col("node").alias("id"), "root")
    placed = orders.groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias("n"))
    rooted = users.select("id").join(found, "id", "left").join(placed, "id", "left").select("id", F.coalesce("root", "id").alias("root"), "n")
    people = rooted.groupBy("root").agg(F.min("id").alias("main_id"), F.count("*").alias("accounts"), F.coalesce(F.sum("n"), F.lit(0)).alias("orders"))
    return rooted.select("id", "root").join(people, "root").select("id", "main_id", "accounts", "orders")


def merged_orders(orders: DataFrame, merged: DataFrame) -> DataFrame:
    """The next orders table, with every order under its buyer's main account."""
    main = merged.where("id <> main_id").select(F.col("id").alias("user_id"), F.col("main_id").alias("_main"))
    moved = orders.join(main, "user_id", "left")
    return moved.select(*(F.coalesce("_main", "user_id").alias(c) if c == "user_id" else c for c in orders.columns))
