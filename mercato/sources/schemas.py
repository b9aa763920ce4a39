"""Declared schemas, keys and relationships of the nine raw marketplace tables.

Types are declared, never inferred: identifiers and postal prefixes are text
(so leading zeros survive), money is DECIMAL(12,2) so that sums do not depend
on how rows are partitioned, and timestamps carry no zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


TEXT = T.StringType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STAMP = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The nine raw tables, in the order in which the model build reads them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_records": _schema(
        ("order_id", TEXT), ("customer_id", TEXT), ("order_status", TEXT),
        ("order_purchase_timestamp", STAMP), ("order_approved_at", STAMP),
        ("order_delivered_carrier_date", STAMP), ("order_delivered_customer_date", STAMP),
        ("order_estimated_delivery_date", STAMP),
    ),
    "order_customers": _schema(
        ("customer_id", TEXT), ("customer_unique_id", TEXT), ("customer_zip_code_prefix", TEXT),
        ("customer_city", TEXT), ("customer_state", TEXT),
    ),
    "order_items": _schema(
        ("order_id", TEXT), ("order_item_id", INT), ("product_id", TEXT), ("seller_id", TEXT),
        ("shipping_limit_date", STAMP), ("price", MONEY), ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", TEXT), ("payment_sequential", INT), ("payment_type", TEXT),
        ("payment_installments", INT), ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", TEXT), ("order_id", TEXT), ("review_score", INT), ("review_comment_title", TEXT),
        ("review_comment_message", TEXT), ("review_creation_date", STAMP), ("review_answer_timestamp", STAMP),
    ),
    "products": _schema(
        ("product_id", TEXT), ("product_category_name", TEXT), ("product_name_lenght", INT),
        ("product_description_lenght", INT), ("product_photos_qty", INT), ("product_weight_g", INT),
        ("product_length_cm", INT), ("product_height_cm", INT), ("product_width_cm", INT),
    ),
    "sellers": _schema(
        ("seller_id", TEXT), ("seller_zip_code_prefix", TEXT), ("seller_city", TEXT), ("seller_state", TEXT),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", TEXT), ("geolocation_lat", DOUBLE), ("geolocation_lng", DOUBLE),
        ("geolocation_city", TEXT), ("geolocation_state", TEXT),
    ),
    "category_translation": _schema(
        ("product_category_name", TEXT), ("product_category_name_english", TEXT),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Timestamp columns per raw table, in column order (profiled by the audit).
TIMESTAMP_COLUMNS: dict[str, tuple[str, ...]] = {
    name: tuple(f.name for f in schema.fields if isinstance(f.dataType, T.TimestampNTZType))
    for name, schema in RAW_SCHEMAS.items()
}
# Only the order, item and review timestamps are profiled; the others have none.
PROFILED_TIMESTAMPS: dict[str, tuple[str, ...]] = {
    "order_records": TIMESTAMP_COLUMNS["order_records"],
    "order_items": TIMESTAMP_COLUMNS["order_items"],
    "order_reviews": TIMESTAMP_COLUMNS["order_reviews"],
}

# Natural keys: the grain each table is supposed to have.
KEYS: dict[str, tuple[str, ...]] = {
    "order_records": ("order_id",),
    "order_customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
}

# Many-to-one references (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("order_records", "customer_id", "order_customers", "customer_id"),
    ("order_items", "order_id", "order_records", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_records", "order_id"),
    ("order_reviews", "order_id", "order_records", "order_id"),
)

ORDER_STATUSES = (
    "delivered", "shipped", "canceled", "unavailable",
    "invoiced", "processing", "created", "approved",
)
DELIVERED = "delivered"
