"""The model's one-way relationships, and how they carry attributes to the facts.

A relationship leads from a table with one row per key to a table with many. An attribute reaches
every table that such relationships lead to from its own, and no other: a customer's state
reaches payments through orders, while a seller's state stops at item lines.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.functions import measures as M
from mercato.plans.model import Model, calendar_column

# Where each table's rows look up one row of another table, and by which key.
LOOKUPS: dict[str, dict[str, str]] = {
    M.ORDERS: {"dim_customers": "customer_id"},
    M.ITEMS: {M.ORDERS: "order_id", "dim_products": "product_id", "dim_sellers": "seller_id"},
    M.ORDER_CATEGORY: {M.ORDERS: "order_id"},
    M.PAYMENTS: {M.ORDERS: "order_id"},
    M.REVIEWS_BY_ORDER: {M.ORDERS: "order_id"},
}

# Every purchase date lies in the calendar, so its attributes are worked out from the order's date.
DATE_ATTRIBUTES = (
    "year", "quarter", "year_quarter", "month_number", "month_name", "year_month", "year_month_sort", "date",
)
ATTRIBUTES: dict[str, tuple[str, ...]] = {
    M.ORDERS: ("order_status", *DATE_ATTRIBUTES),
    "dim_customers": ("customer_state", "customer_city", "customer_zip_code_prefix", "customer_unique_id"),
    "dim_products": ("product_category_name",),
    "dim_sellers": ("seller_id", "seller_state", "seller_city", "seller_zip_code_prefix"),
    M.ITEMS: ("category_english", "product_id"),
    M.ORDER_CATEGORY: ("category_english",),
}
KNOWN_ATTRIBUTES = tuple(dict.fromkeys(a for names in ATTRIBUTES.values() for a in names))


def route(table: str, attribute: str) -> list[str] | None:
    """The tables to look up, one after the other, to find an attribute for the rows of ``table``."""
    paths = [[table]]
    while paths:
        path = paths.pop(0)
        if attribute in ATTRIBUTES.get(path[-1], ()):
            return path[1:]
        paths += [[*path, parent] for parent in LOOKUPS.get(path[-1], ())]
    return None


def reaching(table: str, attributes: Iterable[str]) -> list[str]:
    return [a for a in attributes if route(table, a) is not None]


def alias(attribute: str) -> str:
    """An attribute's column beside the fact's own columns."""
    return f"__by_{attribute}"


def _rows(m: Model, table: str, attributes: Collection[str], buyers: bool) -> DataFrame:
    """The table with no more lookups of its own than its reader needs."""
    if table == M.ORDERS:
        return m.fact_orders.withColumn("delivery_micros", C.delivery_micros()) if buyers else m.order_facts
    if table == M.ITEMS and "category_english" not in attributes:
        return m.items_raw
    return m[table]


def with_attributes(m: Model, table: str, attributes: Collection[str], buyers: bool = False) -> DataFrame:
    """The rows of ``table`` with the given attributes, each in its ``alias`` column.

    Each related table is looked up once, with all that is wanted from it. Rows without a match, and
    orders without a purchase date where a calendar attribute is wanted, have no place in the
    grouping and are left out. ``buyers`` asks for the buyer of each order too.
    """
    rows = _rows(m, table, attributes, buyers)
    through: dict[str, list[str]] = {}
    for attribute in attributes:
        path = route(table, attribute)
        if path is None:
            raise ValueError(f"{attribute} doesn't reach {table}")
        if path:
            through.setdefault(path[0], []).append(attribute)
        elif attribute in DATE_ATTRIBUTES:
            rows = rows.where("purchase_date is not null").withColumn(alias(attribute), calendar_column(F.col("purchase_date"), attribute))
        else:
            rows = rows.withColumn(alias(attribute), F.col(attribute))
    for parent, wanted in through.items():
        key = LOOKUPS[table][parent]
        found = with_attributes(m, parent, wanted).select(key, *map(alias, wanted))
        rows = rows.join(found, key)
    return rows
