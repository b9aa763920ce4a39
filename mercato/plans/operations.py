"""Reports for the people who run the marketplace: buyer retention, baskets, payments and shipping.

Item lines, payments and reviews are reduced to order grain before they meet orders, so an order
counts once whatever it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators.joins import checked_join, join_rollup, restrict_to
from mercato.plans.model import (
    DIM_GEOLOCATION_SQL,
    FACT_ORDER_CATEGORY_SQL,
    FACT_ORDERS_SQL,
    FACT_REVIEWS_BY_ORDER_SQL,
    Model,
)

EARTH_RADIUS_KM = 6371.0


def _money(total: Column) -> Column:
    return total.cast("decimal(22,2)")


def buyer_cohorts(m: Model) -> DataFrame:
    """How many buyers of each first-purchase month order again in each later month, and what they spend.

    Orders of any status count, if they have a purchase time and a buyer. ``months_since`` counts
    calendar months. A buyer's orders are reduced to one row per month before the first month is
    looked up, so a buyer with very many orders stays small.
    """
    orders = m.fact_orders.where("order_purchase_timestamp is not null and customer_unique_id is not null")
    month = F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1
    spent = join_rollup(
        orders.select("order_id", "customer_unique_id", month.alias("month")),
        m.items_raw, "order_id", [F.sum("price").alias("revenue")],
    )
    monthly = spent.groupBy("customer_unique_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    cohorts = monthly.withColumn("first", first).groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("first"))
    return cohorts.withColumn("cohort_buyers", everyone).select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        "months_since", "buyers", "cohort_buyers",
        C.safe_ratio(F.col("buyers"), F.col("cohort_buyers")).alias("retention_rate"),
        "orders", _money(F.col("revenue")).alias("product_revenue"),
    )


def category_pairs(m: Model) -> DataFrame:
    """Which display categories are bought together in one order, and how much more often than chance.

    Orders with the same set of categories are counted together first. Pairs are formed from those
    sets, of which there are few, and not from orders.
    """
    lines = m.fact_order_items.where("category_english is not null and order_id is not null")
    baskets = (
        lines.groupBy("order_id").agg(F.array_sort(F.collect_set("category_english")).alias("basket"))
        .groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    )
    single = baskets.select(F.explode("basket").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n"))
    pairs = (
        baskets.select(F.posexplode("basket").alias("i", "category_a"), "basket", "n")
        .select("category_a", F.explode(F.expr("slice(basket, i + 2, size(basket))")).alias("category_b"), "n")
        .groupBy("category_a", "category_b").agg(F.sum("n").alias("orders"))
    )
    counted = (
        pairs.join(single.select(F.col("category").alias("category_a"), F.col("n").alias("orders_a")), "category_a")
        .join(single.select(F.col("category").alias("category_b"), F.col("n").alias("orders_b")), "category_b")
        .crossJoin(F.broadcast(baskets.agg(F.sum("n").alias("total"))))  # one row
    )
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select(
        "category_a", "category_b", "orders", "orders_a", "orders_b",
        (F.col("orders").cast("double") * F.col("total") / expected).alias("lift"),
    )


def overview_measures(m: Model) -> DataFrame:
    """The overview page's measures per purchase month, customer state and order status.

    ``delivered_orders`` replaces the row's status: it is the same on all rows of a month and state.
    Orders without a purchase time or a customer record are in no row.
    """
    orders = m.order_facts.where("purchase_month is not null")
    orders = checked_join(
        orders, m.customers_raw, "customer_id", "inner", ["customer_unique_id", "customer_state"], "order_customers"
    )
    orders = join_rollup(orders, m.items_raw, "order_id", [F.sum("price").alias("revenue")])
    orders = orders.join(m.fact_reviews_by_order.select("order_id", "avg_review_score"), "order_id", "left")
    keys = [F.col("purchase_month").alias("year_month"), "customer_state", "order_status"]
    rows = orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        _money(F.sum("revenue")).alias("product_revenue"),
        C.mean_days_from_micros(F.sum("delivery_micros"), F.count("delivery_micros")).alias("average_delivery_days"),
        F.avg("avg_review_score").alias("average_order_review"),
    )
    delivered = F.sum(F.when(C.is_delivered(), F.col("orders"))).over(Window.partitionBy("year_month", "customer_state"))
    return rows.select(
        "year_month", "customer_state", "order_status", "orders",
        F.coalesce(delivered, F.lit(0)).alias("delivered_orders"), "customers", "product_revenue",
        C.safe_ratio(F.col("product_revenue"), F.col("orders")).alias("average_order_value"),
        "average_delivery_days", "average_order_review",
    )


def payment_reconciliation(m: Model) -> DataFrame:
    """Every order whose recorded payments differ from its item prices plus freight.

    Orders unknown to the order table take part, with a NULL status. Payment records that are exact
    copies count in the total; how many there are is shown, as they may be the cause.
    """
    items = m.items_raw.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_lines"), F.sum(F.col("price") + F.col("freight_value")).alias("item_total")
    )
    payments = m.fact_payments
    distinct = payments.repartition("order_id").groupBy(*payments.columns).agg(F.count(F.lit(1)).alias("copies"))
    paid = distinct.groupBy("order_id").agg(
        F.sum("copies").alias("payment_records"),
        F.sum(F.col("copies") - 1).alias("repeated_payment_records"),
        F.sum(F.col("payment_value") * F.col("copies").cast("decimal(18,0)")).alias("payment_total"),
    )
    totals = items.join(paid, "order_id", "full_outer").select(
        "order_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("item_lines", "payment_records", "repeated_payment_records")],
        *[_money(F.coalesce(c, F.lit(0))).alias(c) for c in ("item_total", "payment_total")],
    )
    unequal = totals.where("item_total <> payment_total")
    return checked_join(unequal, m.orders_raw, "order_id", "left", ["order_status"], "order_records").select(
        "order_id", "order_status", "item_lines", "item_total", "payment_records", "repeated_payment_records",
        "payment_total", _money(F.col("payment_total") - F.col("item_total")).alias("difference"),
    )


def seller_handover(m: Model) -> DataFrame:
    """How punctually each seller hands goods to the carrier, and how many late deliveries began there.

    Only lines of known sellers and of orders with a carrier time count. A handover at the limit is
    punctual.
    """
    handed = m.order_facts.where("order_delivered_carrier_date is not null")
    lines = checked_join(
        m.items_raw, handed, "order_id", "inner", ["order_delivered_carrier_date", "delivery_late"], "order_records"
    )
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_order = lines.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late"), F.bool_or("delivery_late").alias("delivery_late")
    )
    sellers = per_order.groupBy("seller_id").agg(
        F.sum("lines").alias("dated_lines"),
        F.sum("late").alias("late_lines"),
        F.count_if("delivery_late").alias("late_orders"),
        F.count_if(F.col("delivery_late") & (F.col("late") > 0)).alias("late_orders_late_handover"),
    )
    return restrict_to(sellers, m.dim_sellers, "seller_id").select(
        "seller_id", "dated_lines", "late_lines",
        C.safe_ratio(F.col("late_lines"), F.col("dated_lines")).alias("late_line_rate"),
        "late_orders", "late_orders_late_handover",
    )


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Distance between two points given in degrees (haversine formula); NULL if one is missing."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half_lat, half_lng = (b - a) / 2, (F.radians(lng_b) - F.radians(lng_a)) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(half_lng), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def shipping_lanes(m: Model) -> DataFrame:
    """Freight, distance, delivery time and lateness per route from seller state to customer state.

    Lines count whose order, customer record and seller exist. Distances are means over lines,
    delivery figures over the route's delivered orders. An order from sellers in two states counts
    once on each route.
    """
    place = m.dim_geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
        F.col("latitude").alias("seller_latitude"), F.col("longitude").alias("seller_longitude"),
    )
    sellers = m.dim_sellers.join(place, "seller_zip_code_prefix", "left")
    orders = checked_join(
        m.order_facts.select("order_id", "customer_id", "order_status", "delivery_micros", "delivery_late"),
        m.dim_customers, "customer_id", "inner", ["customer_state", "latitude", "longitude"], "order_customers",
    )
    parcels = m.items_raw.repartition("order_id").groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("freight_value").alias("freight")
    )
    routed = checked_join(
        checked_join(parcels, orders, "order_id", "inner", name="order_records"),
        sellers, "seller_id", "inner", ["seller_state", "seller_latitude", "seller_longitude"], "sellers",
    ).withColumn("km", great_circle_km("seller_latitude", "seller_longitude", "latitude", "longitude"))
    days = F.when(C.is_delivered(), F.col("delivery_micros"))
    per_order = routed.groupBy("seller_state", "customer_state", "order_id").agg(
        F.sum("lines").alias("lines"), F.sum("freight").alias("freight"),
        F.sum(F.col("km") * F.col("lines")).alias("km"),
        F.sum(F.when(F.col("km").isNotNull(), F.col("lines"))).alias("measured"),
        F.max(days).alias("micros"), F.bool_or("delivery_late").alias("late"),
    )
    timed = F.col("micros").isNotNull()
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("item_lines"),
        F.count(F.lit(1)).alias("orders"),
        _money(F.sum("freight")).alias("freight_value"),
        C.safe_ratio(F.sum("km"), F.sum("measured")).alias("avg_distance_km"),
        C.mean_days_from_micros(F.sum("micros"), F.count("micros")).alias("avg_delivery_days"),
        C.safe_ratio(F.count_if(timed & F.col("late")), F.count("micros")).alias("late_rate"),
    )


# ---------------------------------------------------------------- the same in plain SQL
# Each report in plain DuckDB SQL over the raw tables; the tests compare the two.

BUYER_COHORTS_SQL = f"""
WITH placed AS (
  SELECT * FROM ({FACT_ORDERS_SQL})
  WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
), buyer AS (
  SELECT customer_unique_id, min(order_purchase_timestamp) AS since FROM placed GROUP BY ALL
), size AS (
  SELECT strftime(since, '%Y-%m') AS cohort_month, count(*) AS cohort_buyers FROM buyer GROUP BY ALL
), spent AS (
  SELECT order_id, sum(price) AS revenue FROM order_items GROUP BY ALL
)
SELECT strftime(since, '%Y-%m') AS cohort_month,
       date_diff('month', since, order_purchase_timestamp) AS months_since,
       count(DISTINCT customer_unique_id) AS buyers,
       any_value(cohort_buyers) AS cohort_buyers,
       count(DISTINCT customer_unique_id)::DOUBLE / any_value(cohort_buyers) AS retention_rate,
       count(*) AS orders, sum(revenue) AS product_revenue
FROM placed JOIN buyer USING (customer_unique_id)
JOIN size ON size.cohort_month = strftime(since, '%Y-%m')
LEFT JOIN spent USING (order_id)
GROUP BY 1, 2
"""

CATEGORY_PAIRS_SQL = f"""
WITH held AS (SELECT order_id, category_english AS name FROM ({FACT_ORDER_CATEGORY_SQL})),
     each AS (SELECT name, count(*) AS n FROM held GROUP BY ALL)
SELECT a.name AS category_a, b.name AS category_b, count(*) AS orders,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.name < b.name
JOIN each x ON x.name = a.name JOIN each y ON y.name = b.name
GROUP BY 1, 2
"""

OVERVIEW_MEASURES_SQL = f"""
WITH spent AS (SELECT order_id, sum(price) AS revenue FROM order_items GROUP BY ALL),
placed AS (
  SELECT purchase_month AS year_month, c.customer_state, o.*, revenue, avg_review_score
  FROM ({FACT_ORDERS_SQL}) o JOIN order_customers c USING (customer_id)
  LEFT JOIN spent USING (order_id) LEFT JOIN ({FACT_REVIEWS_BY_ORDER_SQL}) USING (order_id)
  WHERE purchase_month IS NOT NULL
), done AS (
  SELECT year_month, customer_state, count(*) AS n FROM placed WHERE order_status = 'delivered' GROUP BY ALL
)
SELECT year_month, customer_state, order_status, count(*) AS orders,
       coalesce(any_value(n), 0) AS delivered_orders, count(DISTINCT customer_unique_id) AS customers,
       sum(revenue) AS product_revenue, sum(revenue)::DOUBLE / count(*) AS average_order_value,
       avg(delivery_days) AS average_delivery_days, avg(avg_review_score) AS average_order_review
FROM placed LEFT JOIN done USING (year_month, customer_state)
GROUP BY ALL
"""

PAYMENT_RECONCILIATION_SQL = """
WITH due AS (
  SELECT order_id, count(*) AS lines, sum(price + freight_value) AS total FROM order_items GROUP BY ALL
), paid AS (
  SELECT order_id, count(*) AS records, sum(payment_value) AS total,
         count(*) - count(DISTINCT (payment_sequential, payment_type, payment_installments, payment_value)) AS copies
  FROM order_payments GROUP BY ALL
), both_sides AS (
  SELECT order_id, coalesce(lines, 0) AS item_lines, coalesce(due.total, 0) AS item_total,
         coalesce(records, 0) AS payment_records, coalesce(copies, 0) AS repeated_payment_records,
         coalesce(paid.total, 0) AS payment_total
  FROM due FULL JOIN paid USING (order_id)
)
SELECT order_id, order_status, item_lines, item_total, payment_records, repeated_payment_records,
       payment_total, payment_total - item_total AS difference
FROM both_sides LEFT JOIN order_records USING (order_id)
WHERE payment_total <> item_total
"""

SELLER_HANDOVER_SQL = f"""
WITH dated AS (
  SELECT seller_id, order_id, delivery_late, order_delivered_carrier_date > shipping_limit_date AS late
  FROM order_items JOIN ({FACT_ORDERS_SQL}) USING (order_id) JOIN sellers USING (seller_id)
  WHERE order_delivered_carrier_date IS NOT NULL
)
SELECT seller_id, count(*) AS dated_lines, count(*) FILTER (late) AS late_lines,
       count(*) FILTER (late)::DOUBLE / count(*) AS late_line_rate,
       count(DISTINCT order_id) FILTER (delivery_late) AS late_orders,
       count(DISTINCT order_id) FILTER (delivery_late AND late) AS late_orders_late_handover
FROM dated GROUP BY seller_id
"""

SHIPPING_LANES_SQL = f"""
WITH place AS ({DIM_GEOLOCATION_SQL}),
lines AS (
  SELECT seller_state, customer_state, order_id, freight_value, order_status, delivery_days, delivery_late,
         2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS km
  FROM order_items JOIN ({FACT_ORDERS_SQL}) USING (order_id)
  JOIN order_customers USING (customer_id) JOIN sellers USING (seller_id)
  LEFT JOIN place a ON a.geolocation_zip_code_prefix = seller_zip_code_prefix
  LEFT JOIN place b ON b.geolocation_zip_code_prefix = customer_zip_code_prefix
), timed AS (
  SELECT DISTINCT seller_state, customer_state, order_id, delivery_days, delivery_late
  FROM lines WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
), delivery AS (
  SELECT seller_state, customer_state, avg(delivery_days) AS days,
         count(*) FILTER (delivery_late)::DOUBLE / count(*) AS late
  FROM timed GROUP BY ALL
)
SELECT seller_state, customer_state, count(*) AS item_lines, count(DISTINCT order_id) AS orders,
       sum(freight_value) AS freight_value, avg(km) AS avg_distance_km,
       any_value(days) AS avg_delivery_days, any_value(late) AS late_rate
FROM lines LEFT JOIN delivery USING (seller_state, customer_state)
GROUP BY seller_state, customer_state
"""
