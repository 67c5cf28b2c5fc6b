"""Notification feeds and unread counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.functions.columns import count_where
from souq.functions.ordering import rank_in_groups, rank_within



def _newest():
    return (F.col("created_at").desc_nulls_last(), F.col("id").desc())


def _unread(notifications: DataFrame) -> DataFrame:
    """Unread count per user, partially aggregated so admins' large inboxes do not skew."""
    return notifications.groupBy("user_id").agg(count_where(F.col("is_read") == F.lit(False)).alias("unread_count"))


def notification_feed(notifications: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """Each user's newest notifications (ranks ``offset+1..offset+limit``) with their unread count."""
    ranked = notifications.withColumn("rank", rank_within(["user_id"], *_newest()))
    kept = ranked.where((F.col("rank") > offset) & (F.col("rank") <= offset + limit))
    counts = _unread(notifications).withColumnRenamed("user_id", "_uid")
    joined = kept.join(counts, kept["user_id"].eqNullSafe(counts["_uid"]), "left")
    return joined.select(
        "user_id",
        F.col("rank").cast("int").alias("rank"),
        "id",
        "type",
        "title",
        "message",
        "is_read",
        "created_at",
        F.coalesce(F.col("unread_count"), F.lit(0)).cast("bigint").alias("unread_count"),
    )


def unread_notifications(notifications: DataFrame) -> DataFrame:
    """All unread notifications ranked newest first per user, with no limit.

    Admins receive a copy of every order notice, so one user can hold a large
    share of the rows; the rank is computed without gathering a user's rows
    in one task.
    """
    unread = notifications.where(F.col("is_read") == F.lit(False)).select(
        "user_id", "id", "type", "title", "created_at"
    )
    ranked = rank_in_groups(unread, ["user_id"], *_newest())
    return ranked.select("user_id", "rank", "id", "type", "title", "created_at")


def unread_counts(users: DataFrame, notifications: DataFrame) -> DataFrame:
    """Unread count for every user (0 when none); unknown users' rows are ignored."""
    counts = _unread(notifications.where(F.col("user_id").isNotNull()))
    return (
        users.select(F.col("id").alias("user_id"))
        .join(counts, "user_id", "left")
        .select("user_id", F.coalesce(F.col("unread_count"), F.lit(0)).cast("bigint").alias("unread"))
    )


NOTIFICATION_FEED_SQL = """
WITH r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id DESC) AS INT) AS rank,
    count(*) FILTER (WHERE is_read = false) OVER (PARTITION BY user_id) AS unread_count
  FROM notifications)
SELECT user_id, rank, id, type, title, message, is_read, created_at, unread_count FROM r WHERE rank <= 20
"""

UNREAD_NOTIFICATIONS_SQL = """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id DESC) AS INT) AS rank,
  id, type, title, created_at
FROM notifications WHERE is_read = false
"""

UNREAD_COUNTS_SQL = """
SELECT u.id AS user_id, count(n.id) AS unread
FROM shop_users u LEFT JOIN notifications n ON n.user_id = u.id AND n.is_read = false
GROUP BY u.id
"""
