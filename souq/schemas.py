"""Declared schemas of the shop tables and feeds.

Tables are always read with these schemas, never inferred, so a job fails
early on a mismatched extract instead of silently changing types.  Money is
``decimal(10,2)``; timestamps are ``timestamp_ntz`` (shop local time).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "decimal(10,2)"
TOTAL = "decimal(20,2)"

# Order status values, in the order the shop lists them.
ORDER_STATUSES = (
    "pending",
    "confirmed",
    "processing",
    "shipped",
    "delivered",
    "cancelled",
    "returned",
)
# Statuses whose orders count as revenue in profit figures and dashboard totals.
REVENUE_STATUSES = ("confirmed", "processing", "shipped", "delivered")
# Statuses whose orders count as sold in the daily sales report.
SALES_STATUSES = ("processing", "shipped", "delivered")
# Product badges.
BADGES = ("best_seller", "featured", "most_requested", "new_arrival", "none")
# User roles.
ROLES = ("user", "admin")
# Notification types.
NOTIFICATION_TYPES = ("order_update", "promotion", "system")

_DDL = {
    "shop_users": (
        "id bigint, name string, email string, phone string, whatsapp string, "
        "role string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "shop_categories": (
        "id bigint, name string, slug string, description string, "
        "sort_order int, created_at timestamp_ntz"
    ),
    "shop_products": (
        f"id bigint, name string, image_url string, price {MONEY}, "
        f"wholesale_price {MONEY}, description string, category_id bigint, "
        "badge string, stock int, sort_order int, is_active boolean, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "shop_orders": (
        f"id bigint, user_id bigint, total_amount {MONEY}, shipping_cost {MONEY}, "
        "status string, shipping_address string, tracking_number string, "
        "carrier_tracking_number string, carrier_shipment_id string, "
        "carrier_awb_url string, estimated_delivery date, actual_delivery date, "
        "notes string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "order_items": (
        f"id bigint, order_id bigint, product_id bigint, quantity int, "
        f"price_at_purchase {MONEY}, wholesale_price_at_purchase {MONEY}, "
        "created_at timestamp_ntz"
    ),
    "order_status_history": (
        "id bigint, order_id bigint, status string, changed_by bigint, "
        "notes string, created_at timestamp_ntz"
    ),
    "notifications": (
        "id bigint, user_id bigint, type string, title string, message string, "
        "is_read boolean, created_at timestamp_ntz"
    ),
    "shipping_regions": (
        f"id bigint, name string, shipping_cost {MONEY}, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "delivery_zones": "pos int, gov string, city string, zone int, zone_name string",
    "inbound_messages": (
        "seq bigint, received_at timestamp_ntz, kind string, user_id bigint, body string"
    ),
    "carrier_bookings": (
        "order_id bigint, attempted_at timestamp_ntz, shipment_id string, "
        "tracking_number string, error string"
    ),
    "request_log": (
        "seq bigint, received_at timestamp_ntz, client string, method string, "
        "path string, user_id bigint"
    ),
}

TABLE_NAMES = tuple(_DDL)


def ddl(name: str) -> str:
    """DDL string of a table's columns."""
    return _DDL[name]


def schema(name: str) -> StructType:
    """Declared ``StructType`` of a table."""
    return StructType.fromDDL(_DDL[name])
