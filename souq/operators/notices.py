"""User notifications for new orders and status changes.

Every notice is keyed for delivery to one user's channel (``user_<id>``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions.joins import broadcast_if_small
from souq.operators.status import STATUS_LABELS

ORDER_UPDATE = "order_update"
# Largest admin list paired with every order in one broadcast.
MAX_ADMINS = 10_000

# Notice texts (Arabic): order received (buyer), new order (admins), status update.
BUYER_TITLE = "وصلنا طلبك بنجاح"
ADMIN_TITLE = "طلب بانتظار المراجعة"
STATUS_TITLE = "مستجدات طلبك"


def channel(user_id: Column) -> Column:
    """Delivery channel of a user."""
    return F.concat(F.lit("user_"), user_id.cast("string"))


def _arabic_digits(text: Column) -> Column:
    return F.translate(text, "0123456789", "٠١٢٣٤٥٦٧٨٩")


def order_notifications(
    new_orders: DataFrame, users: DataFrame, max_admins: int = MAX_ADMINS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One notice to the buyer and one to every admin per new order.

    ``new_orders`` has ``order_id`` and ``user_id`` (plus any ``keep`` columns
    carried onto every notice).  The admin list is
    checked against ``max_admins`` and broadcast so each task pairs its own
    orders with every admin; a larger list is paired by a shuffled product.
    """
    order_text = F.col("order_id").cast("string")
    buyers = new_orders.where(F.col("user_id").isNotNull()).select(
        *keep,
        "order_id",
        "user_id",
        F.lit("buyer").alias("recipient"),
        F.lit(ORDER_UPDATE).alias("type"),
        F.concat(F.lit("استلمنا طلبك رقم "), order_text, F.lit(" وسنبدأ تجهيزه قريبًا.")).alias("message"),
    )
    admins = broadcast_if_small(users.where(F.col("role") == "admin").select(F.col("id").alias("user_id")), max_admins)
    to_admins = new_orders.select(*keep, "order_id").join(admins, how="cross").select(
        *keep,
        "order_id",
        "user_id",
        F.lit("admin").alias("recipient"),
        F.lit(ORDER_UPDATE).alias("type"),
        F.concat(F.lit("وصل طلب جديد رقم "), order_text, F.lit(".")).alias("message"),
    )
    return buyers.unionByName(to_admins)


def status_label(status: Column) -> Column:
    """The shop's Arabic label of a status; unknown values are shown as they are."""
    labels = F.create_map(*[x for k, v in STATUS_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(labels, status), status)


def eta_text(eta: Column) -> Column:
    """An expected delivery date as day/month/year in Arabic-Indic digits."""
    return _arabic_digits(F.date_format(eta, "d/M/yyyy"))


def status_notifications(valid_updates: DataFrame, orders: DataFrame) -> DataFrame:
    """The owner's notice for each valid status update of an order that has an owner."""
    owners = orders.where(F.col("user_id").isNotNull()).select(F.col("id").alias("order_id"), "user_id")
    joined = valid_updates.join(owners, "order_id")
    has_tracking = F.coalesce(F.col("tracking_number") != "", F.lit(False))
    has_eta = F.col("estimated_delivery").isNotNull()
    message = F.concat(
        F.lit("طلبك رقم "),
        F.col("order_id").cast("string"),
        F.lit(" أصبح: "),
        status_label(F.col("status")),
        F.lit("."),
        F.when(has_tracking, F.concat(F.lit(" رقم التتبع: "), F.col("tracking_number"), F.lit("."))).otherwise(F.lit("")),
        F.when(has_eta, F.concat(F.lit(" التسليم المتوقع: "), eta_text(F.col("estimated_delivery")), F.lit("."))).otherwise(
            F.lit("")
        ),
    )
    return joined.select(
        "seq",
        "user_id",
        F.lit(ORDER_UPDATE).alias("type"),
        has_tracking.alias("has_tracking"),
        has_eta.alias("has_eta"),
        message.alias("message"),
    )


def notification_rows(notices: DataFrame, title: Column, created_at: Column) -> DataFrame:
    """Notices shaped as rows of the notifications table (unread), still without ids."""
    return notices.select(
        "user_id",
        "type",
        title.alias("title"),
        "message",
        F.lit(False).alias("is_read"),
        created_at.alias("created_at"),
    )
