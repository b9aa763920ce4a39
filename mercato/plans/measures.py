"""Measures evaluated over the model: ungrouped, by month, status, category, seller and geography.

Each fact is aggregated on its own, by the group keys that reach it along the
model's one-way relationships, and the small per-fact results are joined on
those keys. A fact that a key does not reach repeats its total on every row
(orders under a category grouping); delivered-order measures replace a status
grouping instead of narrowing it. Ratios are computed last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.functions import measures as M
from mercato.plans.model import (
    DIM_CATEGORY_SQL,
    FACT_ORDER_CATEGORY_SQL,
    FACT_ORDER_ITEMS_SQL,
    FACT_ORDERS_SQL,
    FACT_REVIEWS_BY_ORDER_SQL,
    Model,
)
from mercato.plans.relationships import KNOWN_ATTRIBUTES, alias, reaching, with_attributes


def _agg(df: DataFrame, measures: Sequence[M.Measure], by: Sequence[str] = ()) -> DataFrame:
    exprs = [m.expr.alias(m.name) for m in measures]
    return df.groupBy(*by).agg(*exprs) if by else df.agg(*exprs)


def _orders_fact(m: Model) -> DataFrame:
    """fact_orders with the exact delivery microseconds, for partition-independent means."""
    return m.fact_orders.withColumn("delivery_micros", C.delivery_micros())


ORDER_MEASURES = (
    M.ORDER_COUNT, M.DELIVERED_ORDERS, M.CUSTOMERS, M.DELIVERY_MICROS, M.DATED_ORDERS_ANY_STATUS,
    M.LATE_DELIVERED_ORDERS, M.DATED_DELIVERED_ORDERS,
)


def measure_summary(m: Model) -> DataFrame:
    """All sixteen measures over the whole model, one row."""
    items = _agg(m.items_raw, [M.PRODUCT_REVENUE, M.FREIGHT_VALUE, M.ORDERS_WITH_SELECTED_ITEMS])
    orders = _agg(_orders_fact(m), ORDER_MEASURES)
    reviews = _agg(m.fact_reviews_by_order, [M.AVERAGE_ORDER_REVIEW])
    oc = _agg(m.fact_order_category, [M.CATEGORY_DELIVERY_DAYS, M.CATEGORY_REVIEW_SCORE])
    payments = _agg(m.fact_payments, [M.PAYMENT_VALUE])
    row = items.crossJoin(orders).crossJoin(reviews).crossJoin(oc).crossJoin(payments)
    return row.select(
        "product_revenue", "freight_value", "orders", "delivered_orders", "orders_with_selected_items", "customers",
        M.average_order_value().alias("average_order_value"),
        M.selected_category_aov().alias("selected_category_aov"),
        M.average_delivery_days().alias("average_delivery_days"),
        "late_delivered_orders", "dated_delivered_orders",
        M.late_delivery_rate().alias("late_delivery_rate"),
        "average_order_review", "category_delivery_days", "category_review_score", "payment_value",
    )


def monthly_measures(m: Model) -> DataFrame:
    """Order, revenue, delivery, review and payment measures per purchase month.

    Lines, payments and per-order reviews reach a month only through their order.
    """
    orders = _orders_fact(m).withColumn("year_month", C.year_month("purchase_date")).where(
        F.col("year_month").isNotNull()
    )
    month_of = m.order_facts.where("purchase_month is not null").select("order_id", F.col("purchase_month").alias("year_month"))
    per_order = _agg(orders, ORDER_MEASURES, ["year_month"])
    items = _agg(
        m.items_raw.select("order_id", "price", "freight_value").join(month_of, "order_id", "inner"),
        [M.PRODUCT_REVENUE, M.FREIGHT_VALUE],
        ["year_month"],
    )
    reviews = _agg(m.fact_reviews_by_order.join(month_of, "order_id", "inner"), [M.AVERAGE_ORDER_REVIEW], ["year_month"])
    payments = _agg(
        m.payments_raw.select("order_id", "payment_value").join(month_of, "order_id", "inner"),
        [M.PAYMENT_VALUE],
        ["year_month"],
    )
    joined = per_order.join(items, "year_month", "left").join(reviews, "year_month", "left").join(
        payments, "year_month", "left"
    )
    return joined.select(
        "year_month", "product_revenue", "freight_value", "orders", "delivered_orders", "customers",
        M.average_order_value().alias("average_order_value"),
        M.average_delivery_days().alias("average_delivery_days"),
        M.late_delivery_rate().alias("late_delivery_rate"),
        "average_order_review", "payment_value",
    ).orderBy("year_month")


def status_measures(m: Model) -> DataFrame:
    """Measures per order status; delivered-order measures show the all-delivered totals on every row.

    Lines and payments are each reduced to order grain first, then meet the
    order (one row per order), so neither multiplies the other.
    """
    orders = m.order_facts
    lines = m.items_raw.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    paid = m.payments_raw.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    per_order = orders.select("order_id", "order_status").join(lines, "order_id", "left").join(paid, "order_id", "left")
    per_status = per_order.groupBy("order_status").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("product_revenue"),
        F.sum("paid").cast("decimal(22,2)").alias("payment_value"),
    )
    delivered = _agg(orders, [M.DELIVERED_ORDERS, M.LATE_DELIVERED_ORDERS, M.DATED_DELIVERED_ORDERS])
    return per_status.crossJoin(delivered).select(
        "order_status", "orders", "product_revenue", "payment_value", "delivered_orders",
        "late_delivered_orders", "dated_delivered_orders", M.late_delivery_rate().alias("late_delivery_rate"),
    ).orderBy("order_status")


def category_measures(m: Model) -> DataFrame:
    """Measures per display category; the category reaches item lines and order-category rows only."""
    cats = m.dim_category
    items = _agg(
        m.fact_order_items, [M.PRODUCT_REVENUE, M.FREIGHT_VALUE, M.ORDERS_WITH_SELECTED_ITEMS], ["category_english"]
    )
    oc = _agg(m.fact_order_category, [M.CATEGORY_DELIVERY_DAYS, M.CATEGORY_REVIEW_SCORE], ["category_english"])
    total_orders = _agg(m.orders_raw, [M.ORDER_COUNT])
    joined = cats.join(items, "category_english", "left").join(oc, "category_english", "left").crossJoin(total_orders)
    return joined.select(
        "category_english", "product_revenue", "freight_value", "orders_with_selected_items",
        M.selected_category_aov().alias("selected_category_aov"),
        "category_delivery_days", "category_review_score", "orders",
        M.average_order_value().alias("average_order_value"),
    ).orderBy("category_english")


def seller_measures(m: Model) -> DataFrame:
    """Revenue, freight, orders reached and revenue per order for each known seller with lines."""
    lines = m.items_raw.join(m.dim_sellers.select("seller_id"), "seller_id", "left_semi")
    per_seller = _agg(lines, [M.PRODUCT_REVENUE, M.FREIGHT_VALUE, M.ORDERS_WITH_SELECTED_ITEMS], ["seller_id"])
    return per_seller.select(
        "seller_id", "product_revenue", "freight_value", "orders_with_selected_items",
        M.selected_category_aov().alias("selected_category_aov"),
    ).orderBy("seller_id")


def _orders_with_revenue(m: Model, customer_cols: Sequence[str]) -> DataFrame:
    """One row per order that has a customer row, with its line revenue (NULL without lines)."""
    per_order = m.items_raw.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    orders = m.orders_raw.select("order_id", "customer_id").join(
        m.customers_raw.select("customer_id", "customer_unique_id", *customer_cols), "customer_id", "inner"
    )
    return orders.join(per_order, "order_id", "left")


def customer_geography_state(m: Model) -> DataFrame:
    """Buyers, orders and product revenue per customer state, all statuses."""
    return (
        _orders_with_revenue(m, ["customer_state"])
        .groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.count_distinct("customer_unique_id").alias("customers"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue").cast("decimal(22,2)").alias("product_revenue"),
        )
        .orderBy("state")
    )


def customer_geography_prefix(m: Model) -> DataFrame:
    """Buyers, orders and product revenue per customer postal prefix, with its median coordinates."""
    per_prefix = (
        _orders_with_revenue(m, ["customer_zip_code_prefix"])
        .groupBy("customer_zip_code_prefix")
        .agg(
            F.count_distinct("customer_unique_id").alias("customers"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue").cast("decimal(22,2)").alias("product_revenue"),
        )
    )
    coords = m.dim_geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"), "latitude", "longitude"
    )
    return per_prefix.join(coords, "customer_zip_code_prefix", "left").select(
        "customer_zip_code_prefix", "latitude", "longitude", "customers", "orders", "product_revenue"
    ).orderBy("customer_zip_code_prefix")


def customer_city_geography(m: Model) -> DataFrame:
    """Buyers, orders and product revenue per customer state and city, city text exactly as written.

    City text varies in case, accents and padding for one place; listing the
    variants side by side shows how much a city-level report would split.
    """
    return (
        _orders_with_revenue(m, ["customer_state", "customer_city"])
        .groupBy(F.col("customer_state").alias("state"), F.col("customer_city").alias("city"))
        .agg(
            F.count_distinct("customer_unique_id").alias("customers"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue").cast("decimal(22,2)").alias("product_revenue"),
        )
        .orderBy("state", "city")
    )


def payment_type_by_month(m: Model) -> DataFrame:
    """Recorded payment value and records per purchase month and payment type.

    Payments reach a month only through their order's purchase date (payments of
    unknown orders or undated orders belong to no month); the payment type slices
    payments alone.
    """
    month_of = m.order_facts.where(F.col("purchase_month").isNotNull()).select(
        "order_id", F.col("purchase_month").alias("year_month")
    )
    return (
        m.payments_raw.join(month_of, "order_id", "inner")
        .groupBy("year_month", "payment_type")
        .agg(
            F.sum("payment_value").cast("decimal(22,2)").alias("payment_value"),
            F.count(F.lit(1)).alias("payment_records"),
        )
        .orderBy("year_month", F.asc_nulls_first("payment_type"))
    )


def sliced_measures(m: Model, payment_types: Sequence[str] = (), scores: Sequence[int] = ()) -> DataFrame:
    """Payment-type and review-score slicers that change only their own fact's measures."""
    payments = m.payments_raw
    if payment_types:
        payments = payments.where(F.col("payment_type").isin(list(payment_types)))
    reviews = m.reviews_raw
    if scores:
        reviews = reviews.where(F.col("review_score").isin(list(scores)))
    items = _agg(m.items_raw, [M.PRODUCT_REVENUE])
    orders = _agg(m.orders_raw, [M.ORDER_COUNT])
    pay = payments.agg(F.sum("payment_value").alias("payment_value"), F.count(F.lit(1)).alias("payment_records"))
    rev = reviews.agg(F.count(F.lit(1)).alias("review_records"), F.avg("review_score").alias("average_review_score"))
    return items.crossJoin(orders).crossJoin(pay).crossJoin(rev).select(
        "product_revenue", "orders", "payment_value", "payment_records", "review_records", "average_review_score"
    )


# ---------------------------------------------------------------- the same in plain SQL

MEASURE_SUMMARY_SQL = f"""
WITH o AS ({FACT_ORDERS_SQL}), i AS ({FACT_ORDER_ITEMS_SQL}), r AS ({FACT_REVIEWS_BY_ORDER_SQL}),
     oc AS ({FACT_ORDER_CATEGORY_SQL}),
     ia AS (SELECT sum(price) AS product_revenue, sum(freight_value) AS freight_value,
                   count(DISTINCT order_id) AS orders_with_selected_items FROM i),
     oa AS (SELECT count(DISTINCT order_id) AS orders,
                   count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
                   count(DISTINCT customer_unique_id) + max(CASE WHEN customer_unique_id IS NULL THEN 1 ELSE 0 END)
                     AS customers,
                   avg(delivery_days) AS average_delivery_days,
                   count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered' AND delivery_late)
                     AS late_delivered_orders,
                   count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered' AND delivery_late IS NOT NULL)
                     AS dated_delivered_orders
            FROM o)
SELECT ia.product_revenue, ia.freight_value, oa.orders, oa.delivered_orders, ia.orders_with_selected_items,
       oa.customers, ia.product_revenue::DOUBLE / nullif(oa.orders, 0) AS average_order_value,
       ia.product_revenue::DOUBLE / nullif(ia.orders_with_selected_items, 0) AS selected_category_aov,
       oa.average_delivery_days, oa.late_delivered_orders, oa.dated_delivered_orders,
       oa.late_delivered_orders::DOUBLE / nullif(oa.dated_delivered_orders, 0) AS late_delivery_rate,
       (SELECT avg(avg_review_score) FROM r) AS average_order_review,
       (SELECT avg(delivery_days) FILTER (WHERE order_status = 'delivered') FROM oc) AS category_delivery_days,
       (SELECT avg(avg_review_score) FROM oc) AS category_review_score,
       (SELECT sum(payment_value) FROM order_payments) AS payment_value
FROM ia, oa
"""

def _period_measures_sql(period_sql: str, period_name: str) -> str:
    """Order, revenue, delivery, review and payment measures per calendar period of the purchase date."""
    return f"""
WITH o AS ({FACT_ORDERS_SQL}), r AS ({FACT_REVIEWS_BY_ORDER_SQL}),
     om AS (SELECT *, {period_sql} AS period FROM o WHERE purchase_date IS NOT NULL),
     oa AS (SELECT period, count(DISTINCT order_id) AS orders,
                   count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
                   count(DISTINCT customer_unique_id) + max(CASE WHEN customer_unique_id IS NULL THEN 1 ELSE 0 END)
                     AS customers,
                   avg(delivery_days) AS average_delivery_days,
                   count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered' AND delivery_late) AS late,
                   count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered' AND delivery_late IS NOT NULL)
                     AS dated
            FROM om GROUP BY period),
     ia AS (SELECT om.period, sum(i.price) AS product_revenue, sum(i.freight_value) AS freight_value
            FROM order_items i JOIN om ON i.order_id = om.order_id GROUP BY om.period),
     ra AS (SELECT om.period, avg(r.avg_review_score) AS average_order_review
            FROM r JOIN om ON r.order_id = om.order_id GROUP BY om.period),
     pa AS (SELECT om.period, sum(p.payment_value) AS payment_value
            FROM order_payments p JOIN om ON p.order_id = om.order_id GROUP BY om.period)
SELECT oa.period AS {period_name}, ia.product_revenue, ia.freight_value, oa.orders, oa.delivered_orders,
       oa.customers, ia.product_revenue::DOUBLE / nullif(oa.orders, 0) AS average_order_value,
       oa.average_delivery_days, oa.late::DOUBLE / nullif(oa.dated, 0) AS late_delivery_rate,
       ra.average_order_review, pa.payment_value
FROM oa LEFT JOIN ia USING (period) LEFT JOIN ra USING (period) LEFT JOIN pa USING (period)
"""


MONTHLY_MEASURES_SQL = _period_measures_sql("strftime(purchase_date, '%Y-%m')", "year_month")

QUARTERLY_MEASURES_SQL = _period_measures_sql("year(purchase_date) || '-Q' || quarter(purchase_date)", "year_quarter")

SELLER_STATE_MEASURES_SQL = """
SELECT s.seller_state, sum(i.price) AS product_revenue, sum(i.freight_value) AS freight_value,
       count(DISTINCT i.order_id) AS orders_with_selected_items,
       sum(i.price)::DOUBLE / nullif(count(DISTINCT i.order_id), 0) AS selected_category_aov
FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY s.seller_state
"""

STATUS_MEASURES_SQL = f"""
WITH o AS ({FACT_ORDERS_SQL}),
     d AS (SELECT count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
                  count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered' AND delivery_late) AS late,
                  count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered' AND delivery_late IS NOT NULL)
                    AS dated
           FROM o)
SELECT s.order_status, s.orders,
       (SELECT sum(i.price) FROM order_items i JOIN order_records x ON i.order_id = x.order_id
        WHERE x.order_status IS NOT DISTINCT FROM s.order_status) AS product_revenue,
       (SELECT sum(p.payment_value) FROM order_payments p JOIN order_records x ON p.order_id = x.order_id
        WHERE x.order_status IS NOT DISTINCT FROM s.order_status) AS payment_value,
       d.delivered_orders, d.late AS late_delivered_orders, d.dated AS dated_delivered_orders,
       d.late::DOUBLE / nullif(d.dated, 0) AS late_delivery_rate
FROM (SELECT order_status, count(DISTINCT order_id) AS orders FROM order_records GROUP BY order_status) s, d
"""

CATEGORY_MEASURES_SQL = f"""
WITH i AS ({FACT_ORDER_ITEMS_SQL}), oc AS ({FACT_ORDER_CATEGORY_SQL})
SELECT c.category_english, ia.product_revenue, ia.freight_value, ia.orders_with_selected_items,
       ia.product_revenue::DOUBLE / nullif(ia.orders_with_selected_items, 0) AS selected_category_aov,
       oa.category_delivery_days, oa.category_review_score,
       (SELECT count(DISTINCT order_id) FROM order_records) AS orders,
       ia.product_revenue::DOUBLE / nullif((SELECT count(DISTINCT order_id) FROM order_records), 0)
         AS average_order_value
FROM ({DIM_CATEGORY_SQL}) c
LEFT JOIN (SELECT category_english, sum(price) AS product_revenue, sum(freight_value) AS freight_value,
                  count(DISTINCT order_id) AS orders_with_selected_items FROM i GROUP BY category_english) ia
  ON ia.category_english = c.category_english
LEFT JOIN (SELECT category_english, avg(delivery_days) FILTER (WHERE order_status = 'delivered')
                    AS category_delivery_days,
                  avg(avg_review_score) AS category_review_score FROM oc GROUP BY category_english) oa
  ON oa.category_english = c.category_english
"""

SELLER_MEASURES_SQL = """
SELECT i.seller_id, sum(i.price) AS product_revenue, sum(i.freight_value) AS freight_value,
       count(DISTINCT i.order_id) AS orders_with_selected_items,
       sum(i.price)::DOUBLE / nullif(count(DISTINCT i.order_id), 0) AS selected_category_aov
FROM order_items i WHERE i.seller_id IN (SELECT seller_id FROM sellers)
GROUP BY i.seller_id
"""

CUSTOMER_GEOGRAPHY_STATE_SQL = """
SELECT c.customer_state AS state, count(DISTINCT c.customer_unique_id) AS customers,
       count(DISTINCT o.order_id) AS orders,
       (SELECT sum(i.price) FROM order_items i JOIN order_records o2 ON i.order_id = o2.order_id
        JOIN order_customers c2 ON o2.customer_id = c2.customer_id
        WHERE c2.customer_state IS NOT DISTINCT FROM c.customer_state) AS product_revenue
FROM order_records o JOIN order_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_state
"""

CUSTOMER_GEOGRAPHY_PREFIX_SQL = f"""
WITH g AS (SELECT geolocation_zip_code_prefix, median(geolocation_lat) AS latitude,
                  median(geolocation_lng) AS longitude
           FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1),
     per AS (
       SELECT c.customer_zip_code_prefix, count(DISTINCT c.customer_unique_id) AS customers,
              count(DISTINCT o.order_id) AS orders,
              (SELECT sum(i.price) FROM order_items i JOIN order_records o2 ON i.order_id = o2.order_id
               JOIN order_customers c2 ON o2.customer_id = c2.customer_id
               WHERE c2.customer_zip_code_prefix IS NOT DISTINCT FROM c.customer_zip_code_prefix) AS product_revenue
       FROM order_records o JOIN order_customers c ON o.customer_id = c.customer_id
       GROUP BY c.customer_zip_code_prefix)
SELECT per.customer_zip_code_prefix, g.latitude, g.longitude, per.customers, per.orders, per.product_revenue
FROM per LEFT JOIN g ON g.geolocation_zip_code_prefix = per.customer_zip_code_prefix
"""

CUSTOMER_CITY_GEOGRAPHY_SQL = """
WITH per_order AS (SELECT order_id, sum(price) AS revenue FROM order_items GROUP BY order_id)
SELECT c.customer_state AS state, c.customer_city AS city, count(DISTINCT c.customer_unique_id) AS customers,
       count(DISTINCT o.order_id) AS orders, CAST(sum(p.revenue) AS DECIMAL(22, 2)) AS product_revenue
FROM order_records o JOIN order_customers c ON o.customer_id = c.customer_id
LEFT JOIN per_order p ON p.order_id = o.order_id
GROUP BY c.customer_state, c.customer_city
"""

PAYMENT_TYPE_BY_MONTH_SQL = """
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month, p.payment_type,
       CAST(sum(p.payment_value) AS DECIMAL(22, 2)) AS payment_value, count(*) AS payment_records
FROM order_payments p JOIN order_records o ON p.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
"""

SLICED_MEASURES_SQL = """
SELECT (SELECT sum(price) FROM order_items) AS product_revenue,
       (SELECT count(DISTINCT order_id) FROM order_records) AS orders,
       (SELECT sum(payment_value) FROM order_payments) AS payment_value,
       (SELECT count(*) FROM order_payments) AS payment_records,
       (SELECT count(*) FROM order_reviews) AS review_records,
       (SELECT avg(review_score) FROM order_reviews) AS average_review_score
"""


# ---------------------------------------------------------------- measures by any model attribute

MEASURE_NAMES = (
    "product_revenue", "freight_value", "orders", "delivered_orders", "orders_with_selected_items", "customers",
    "average_order_value", "selected_category_aov", "average_delivery_days", "late_delivered_orders",
    "dated_delivered_orders", "late_delivery_rate", "average_order_review", "category_delivery_days",
    "category_review_score", "payment_value",
)

# Base aggregates each measure needs; ratios are formed from them after aggregation.
_NEEDS = {
    "product_revenue": [M.PRODUCT_REVENUE],
    "freight_value": [M.FREIGHT_VALUE],
    "orders": [M.ORDER_COUNT],
    "delivered_orders": [M.DELIVERED_ORDERS],
    "orders_with_selected_items": [M.ORDERS_WITH_SELECTED_ITEMS],
    "customers": [M.CUSTOMERS],
    "average_order_value": [M.PRODUCT_REVENUE, M.ORDER_COUNT],
    "selected_category_aov": [M.PRODUCT_REVENUE, M.ORDERS_WITH_SELECTED_ITEMS],
    "average_delivery_days": [M.DELIVERY_MICROS, M.DATED_ORDERS_ANY_STATUS],
    "late_delivered_orders": [M.LATE_DELIVERED_ORDERS],
    "dated_delivered_orders": [M.DATED_DELIVERED_ORDERS],
    "late_delivery_rate": [M.LATE_DELIVERED_ORDERS, M.DATED_DELIVERED_ORDERS],
    "average_order_review": [M.AVERAGE_ORDER_REVIEW],
    "category_delivery_days": [M.CATEGORY_DELIVERY_DAYS],
    "category_review_score": [M.CATEGORY_REVIEW_SCORE],
    "payment_value": [M.PAYMENT_VALUE],
}
_RATIOS = {
    "average_order_value": M.average_order_value,
    "selected_category_aov": M.selected_category_aov,
    "average_delivery_days": M.average_delivery_days,
    "late_delivery_rate": M.late_delivery_rate,
}
# Measures whose own status condition replaces a grouping or filter on order status.
_STATUS_OVERRIDING = {"delivered_orders", "late_delivered_orders", "dated_delivered_orders"}


def _match(left: DataFrame, right: DataFrame, by: Sequence[str], how: str) -> DataFrame:
    """Join two results on the group columns; a missing value is a group like any other."""
    renamed = right.withColumnsRenamed({c: f"{c}__other" for c in by})
    on = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"{c}__other")) for c in by], F.lit(True))
    keys = [F.coalesce(c, f"{c}__other").alias(c) if c in by else F.col(c) for c in left.columns]
    return left.join(renamed, on, how).select(*keys, *[c for c in right.columns if c not in by])


def evaluate_measures(
    m: Model,
    by: str | Sequence[str],
    names: Sequence[str] = MEASURE_NAMES,
    filters: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """The named measures grouped by one or more model attributes and filtered, along the one-way relationships.

    Each fact is aggregated on its own, by those of the attributes that reach it. Its result
    repeats over the others: orders by month and seller state show the month's orders on every
    row of the month. Filters (attribute -> allowed values) narrow only the facts they reach.
    Delivered-order measures replace a grouping or a filter on order status instead of narrowing it.
    Rows are the combinations that at least one fact which all attributes reach carries; if none of
    the measures has such a fact, those of the item lines. Ratios are formed last.
    """
    by = [by] if isinstance(by, str) else list(by)
    filters = dict(filters or {})
    bad = [a for a in (*by, *filters) if a not in KNOWN_ATTRIBUTES]
    if bad:
        raise ValueError(f"unknown attribute {bad[0]!r}; choose one of {', '.join(KNOWN_ATTRIBUTES)}")
    unknown = [n for n in names if n not in _NEEDS]
    if unknown:
        raise ValueError(f"unknown measures: {', '.join(unknown)}")
    if not by:
        raise ValueError("name at least one attribute to group by")

    # Aggregations to run, by fact and by whether their own status condition replaces the status.
    plans: dict[tuple[str, bool], list[M.Measure]] = {}
    for name in names:
        for base in _NEEDS[name]:
            own_status = base.name in _STATUS_OVERRIDING and "order_status" in (*by, *filters)
            bucket = plans.setdefault((base.fact, own_status), [])
            if base.name not in [b.name for b in bucket]:
                bucket.append(base)

    results: list[tuple[list[str], DataFrame]] = []
    for (fact, own_status), measures in plans.items():
        keys = [a for a in reaching(fact, by) if not (own_status and a == "order_status")]
        kept = {a: v for a, v in filters.items() if a in reaching(fact, filters) and not (own_status and a == "order_status")}
        table = with_attributes(m, fact, list(dict.fromkeys([*keys, *kept])), buyers=M.CUSTOMERS in measures)
        for attribute, values in kept.items():
            table = table.where(F.col(alias(attribute)).isin(list(values)))
        results.append((keys, _agg(table, measures, list(map(alias, keys)))))
    whole = [result for keys, result in results if len(keys) == len(by)]
    groups = list(map(alias, by))
    rows = reduce(lambda a, b: _match(a, b, groups, "full_outer"), whole) if whole else _combinations(m, by)
    for keys, result in results:
        if not keys:
            rows = rows.crossJoin(F.broadcast(result))  # one row
        elif len(keys) < len(by):
            rows = _match(rows, result, list(map(alias, keys)), "left")
    out = [F.col(alias(a)).alias(a) for a in by]
    for name in names:
        out.append(_RATIOS[name]().alias(name) if name in _RATIOS else F.col(name))
    return rows.select(*out).orderBy(*map(F.asc_nulls_first, by))


def _combinations(m: Model, by: Sequence[str]) -> DataFrame:
    """Values to list when no measure is grouped by all attributes: one's own from its dimension, else those of lines."""
    owner = next((m[t] for t in ("dim_products", "dim_sellers") if by[0] in m[t].columns), None)
    if len(by) == 1 and owner is not None:
        return owner.select(F.col(by[0]).alias(alias(by[0]))).distinct()
    if set(by) <= set(reaching(M.ORDERS, by)):
        return with_attributes(m, M.ORDERS, by).select(*map(alias, by)).distinct()
    return with_attributes(m, M.ITEMS, by).select(*map(alias, by)).distinct()


def seller_state_measures(m: Model) -> DataFrame:
    """Line measures per seller state: revenue, freight, orders reached and revenue per such order."""
    return evaluate_measures(
        m, "seller_state", ["product_revenue", "freight_value", "orders_with_selected_items", "selected_category_aov"]
    )


def quarterly_measures(m: Model) -> DataFrame:
    """Order, revenue, delivery, review and payment measures per purchase quarter of each year ('2023-Q2')."""
    names = [
        "product_revenue", "freight_value", "orders", "delivered_orders", "customers", "average_order_value",
        "average_delivery_days", "late_delivery_rate", "average_order_review", "payment_value",
    ]
    return evaluate_measures(m, "year_quarter", names)
