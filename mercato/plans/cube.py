"""The measures for every choice of slicers, worked out ahead.

A distinct count can't be added up from its parts. Here it mostly needn't be: lines are reduced to
one row per order and choice of line slicers first, so orders are rows, and rows do add up. Only
buyers, who return in other months, are counted as distinct values, from one row per buyer, month
and state.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions import measures as M
from mercato.plans.model import FACT_ORDER_CATEGORY_SQL, FACT_ORDER_ITEMS_SQL, FACT_ORDERS_SQL, Model

SLICERS = ("year_month", "customer_state", "category_english", "seller_state")


def every_choice(table: DataFrame, slicers: Sequence[str]) -> DataFrame:
    """Each row once per choice of slicers; those not chosen are NULL.

    A row that lacks a value takes no part in the choices that slice by it.
    """
    choices = []
    for chosen in product((True, False), repeat=len(slicers)):
        values = [F.when(F.lit(c), F.col(s)).alias(s) for s, c in zip(slicers, chosen)]
        known = reduce(Column.__and__, [F.col(s).isNotNull() for s, c in zip(slicers, chosen) if c], F.lit(True))
        choices.append(F.when(known, F.struct(*values)))
    others = [c for c in table.columns if c not in slicers]
    return table.select(*others, F.inline(F.array_compact(F.array(*choices))))


def _found(rows: DataFrame, lookup: DataFrame, slicers: Sequence[str]) -> DataFrame:
    """``rows`` with the values of the lookup's row for the same choice."""
    lookup = lookup.withColumnsRenamed({s: f"__{s}" for s in slicers})
    on = reduce(Column.__and__, [F.col(s).eqNullSafe(F.col(f"__{s}")) for s in slicers])
    return rows.join(lookup, on, "left").drop(*[f"__{s}" for s in slicers])


def measure_cube(m: Model) -> DataFrame:
    """Line, order and review measures for all 16 choices of month, customer state, category and seller state.

    A NULL slicer isn't filtered. One row per combination that at least one item line fits. Category
    and seller state narrow lines, and the category reviews too, but never orders or buyers.
    """
    order_side, line_side = SLICERS[:2], SLICERS[2:]
    orders = m.fact_orders.join(m.customers_raw.select("customer_id", "customer_state"), "customer_id", "left")
    orders = orders.select("order_id", "customer_unique_id", F.col("purchase_month").alias("year_month"), "customer_state")
    places = orders.select("order_id", *order_side)

    lines = m.fact_order_items.select("order_id", "seller_id", "category_english", "price", "freight_value")
    lines = lines.join(m.dim_sellers.select("seller_id", "seller_state"), "seller_id", "left")
    totals = [F.sum(c).alias(c) for c in ("price", "freight_value")]
    # One row per order and choice of line slicers; an order has few lines.
    per_order = every_choice(lines.groupBy("order_id", *line_side).agg(*totals), line_side).groupBy("order_id", *line_side).agg(*totals)
    counted = per_order.join(places, "order_id", "left").groupBy(*SLICERS).agg(*totals, F.count(F.lit(1)).alias("n"))
    rows = every_choice(counted, order_side).groupBy(*SLICERS).agg(*totals, F.sum("n").alias("orders_with_selected_items"))
    rows = rows.withColumnsRenamed({"price": "product_revenue"})

    buyers = every_choice(orders.groupBy("customer_unique_id", *order_side).agg(F.count(F.lit(1)).alias("n")), order_side)
    buyers = buyers.groupBy(*order_side).agg(F.sum("n").alias("orders"), M.CUSTOMERS.expr.alias("customers"))

    rated = m.fact_order_category.where("avg_review_score is not null").select("order_id", "category_english", "avg_review_score")
    rated = rated.join(places, "order_id", "left").groupBy(*SLICERS[:3])
    rated = rated.agg(F.sum("avg_review_score").alias("score"), F.count(F.lit(1)).alias("n"))
    scores = every_choice(rated, SLICERS[:3]).groupBy(*SLICERS[:3]).agg((F.sum("score") / F.sum("n")).alias("category_review_score"))

    rows = _found(_found(rows, buyers, order_side), scores, SLICERS[:3])
    return rows.select(
        *SLICERS,
        F.col("product_revenue").cast("decimal(22,2)").alias("product_revenue"),
        F.col("freight_value").cast("decimal(22,2)").alias("freight_value"),
        "orders_with_selected_items",
        M.selected_category_aov().alias("selected_category_aov"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("customers", F.lit(0)).alias("customers"),
        "category_review_score",
    )


MEASURE_CUBE_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}), i AS ({FACT_ORDER_ITEMS_SQL}), oc AS ({FACT_ORDER_CATEGORY_SQL}),
o AS (
  SELECT f.order_id, f.customer_unique_id, f.purchase_month AS m, c.customer_state AS s
  FROM f LEFT JOIN order_customers c ON f.customer_id = c.customer_id
),
lines AS (
  SELECT o.m, o.s, i.category_english AS c, sellers.seller_state AS t, sum(price) AS revenue,
         sum(freight_value) AS freight, count(DISTINCT i.order_id) AS n
  FROM i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN sellers ON i.seller_id = sellers.seller_id
  GROUP BY CUBE (o.m, o.s, i.category_english, sellers.seller_state)
  HAVING (o.m IS NOT NULL OR grouping(o.m) = 1) AND (o.s IS NOT NULL OR grouping(o.s) = 1)
     AND (i.category_english IS NOT NULL OR grouping(i.category_english) = 1)
     AND (sellers.seller_state IS NOT NULL OR grouping(sellers.seller_state) = 1)
),
buyers AS (
  SELECT m, s, count(*) AS orders,
         count(DISTINCT customer_unique_id) + max(CAST(customer_unique_id IS NULL AS INT)) AS customers
  FROM o GROUP BY CUBE (m, s)
  HAVING (m IS NOT NULL OR grouping(m) = 1) AND (s IS NOT NULL OR grouping(s) = 1)
),
scores AS (
  SELECT o.m, o.s, oc.category_english AS c, avg(avg_review_score) AS score
  FROM oc LEFT JOIN o ON oc.order_id = o.order_id GROUP BY CUBE (o.m, o.s, oc.category_english)
  HAVING (o.m IS NOT NULL OR grouping(o.m) = 1) AND (o.s IS NOT NULL OR grouping(o.s) = 1)
)
SELECT l.m AS year_month, l.s AS customer_state, l.c AS category_english, l.t AS seller_state,
       revenue AS product_revenue, freight AS freight_value, n AS orders_with_selected_items,
       CAST(revenue AS DOUBLE) / n AS selected_category_aov, coalesce(orders, 0) AS orders,
       coalesce(customers, 0) AS customers, score AS category_review_score
FROM lines l
LEFT JOIN buyers b ON l.m IS NOT DISTINCT FROM b.m AND l.s IS NOT DISTINCT FROM b.s
LEFT JOIN scores r ON l.m IS NOT DISTINCT FROM r.m AND l.s IS NOT DISTINCT FROM r.s AND l.c IS NOT DISTINCT FROM r.c
"""
