"""How orders move along: the backlog of each day, and the stages in which deliveries spend their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.plans.model import DIM_DATE_SQL, FACT_ORDERS_SQL, Model

# From one timestamp to another; "total" spans the three before it.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    "total": ("order_purchase_timestamp", "order_delivered_customer_date"),
}


def open_orders_by_day(m: Model) -> DataFrame:
    """Orders placed and delivered on each day of the calendar, and those open or overdue at its end.

    Canceled and unavailable orders don't count, nor do delivered ones without a delivery time. Each
    order adds one on the day it becomes open or overdue and takes one off on its delivery day. Only
    these changes are summed up over the days, so an order costs the same however long it is open.
    """
    orders = m.orders_raw.where(
        F.col("order_purchase_timestamp").isNotNull()
        & ~F.col("order_status").isin("canceled", "unavailable")
        & ~(C.is_delivered() & F.col("order_delivered_customer_date").isNull())
    ).select(
        F.to_date("order_purchase_timestamp").alias("bought"),
        F.to_date("order_delivered_customer_date").alias("delivered"),
        F.to_date("order_estimated_delivery_date").alias("promised"),
    )
    overdue = F.when(F.col("promised").isNotNull(), F.greatest("bought", "promised"))
    changes = orders.select(
        F.explode(
            F.array(
                _change("bought", placed=1),
                _change("delivered", delivered=1),
                *_while_undelivered(F.col("bought"), "open"),
                *_while_undelivered(overdue, "overdue"),
            )
        ).alias("change")
    ).select("change.*")
    per_day = changes.where("date is not null").groupBy("date").agg(*[F.sum(c).alias(c) for c in CHANGES])
    so_far = Window.orderBy("date")  # one row per day
    days = m.dim_date.select("date").join(per_day, "date", "left").na.fill(0)
    return days.select(
        "date", F.col("placed").alias("orders_placed"), F.col("delivered").alias("orders_delivered"),
        F.sum("open").over(so_far).alias("open_orders"), F.sum("overdue").over(so_far).alias("overdue_orders"),
    )


CHANGES = ("placed", "delivered", "open", "overdue")


def _change(date: str | Column, **counts: int) -> Column:
    return F.struct(C.col(date).alias("date"), *[F.lit(counts.get(c, 0)).alias(c) for c in CHANGES])


def _while_undelivered(start: Column, what: str) -> list[Column]:
    """One more from ``start`` on and one less from the delivery on; nothing if that comes first."""
    lasts = F.col("delivered").isNull() | (F.col("delivered") > start)
    return [_change(F.when(lasts, start), **{what: 1}), _change(F.when(lasts, F.col("delivered")), **{what: -1})]


def delivery_stages(m: Model) -> DataFrame:
    """Days that delivered orders spend in approval, handling and transit, per purchase month and lateness.

    Percentiles are exact. Equal durations are counted together before they are put in order, so what
    one group brings to a task is bounded by the different durations and not by its orders.
    """
    needed = {c for pair in STAGES.values() for c in pair}
    orders = m.order_facts.where(C.is_delivered())
    for c in sorted(needed):
        orders = orders.where(F.col(c).isNotNull())
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), C.delivery_micros(a, b).alias("micros")) for s, (a, b) in STAGES.items()])
    spent = orders.select("purchase_month", "delivery_late", F.explode(stages).alias("spent")).select("purchase_month", "delivery_late", "spent.*")
    group = ["purchase_month", "delivery_late", "stage"]
    counted = spent.groupBy(*group, "micros").agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy(*group).orderBy("micros")
    ranked = counted.withColumn("end", F.sum("n").over(ordered)).withColumn("orders", F.sum("n").over(Window.partitionBy(*group)))
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("orders"),
        C.mean_days_from_micros(F.sum(F.col("micros") * F.col("n")), F.sum("n")).alias("mean_days"),
        _percentile(5).alias("median_days"),
        _percentile(9).alias("p90_days"),
    )


def _percentile(tenths: int) -> Column:
    """The value at ``tenths`` of the way from the first to the last of a group, between neighbours if need be."""
    place = F.lit(tenths) * (F.col("orders") - 1)  # in tenths of a row

    def at(row: Column) -> Column:
        return F.max(F.when((row >= F.col("end") - F.col("n")) & (row < F.col("end")), F.col("micros")))

    low, high = at(F.floor(place / 10)), at(F.ceil(place / 10))
    return (low + (high - low) * F.max(place % 10) / 10) / F.lit(C.MICROS_PER_DAY)


OPEN_ORDERS_BY_DAY_SQL = f"""
WITH counted AS (
  SELECT order_purchase_timestamp AS bought, order_delivered_customer_date AS delivered,
         order_estimated_delivery_date AS promised
  FROM order_records
  WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
    AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
)
SELECT date,
       count(*) FILTER (bought::DATE = date) AS orders_placed,
       count(*) FILTER (delivered::DATE = date) AS orders_delivered,
       count(*) FILTER (bought < date + 1 AND (delivered IS NULL OR delivered >= date + 1)) AS open_orders,
       count(*) FILTER (bought < date + 1 AND (delivered IS NULL OR delivered >= date + 1) AND promised < date + 1) AS overdue_orders
FROM ({DIM_DATE_SQL}) LEFT JOIN counted ON true
GROUP BY date
"""

DELIVERY_STAGES_SQL = f"""
WITH dated AS (
  SELECT * FROM ({FACT_ORDERS_SQL})
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
), spent AS (
  SELECT purchase_month, delivery_late, 'approval' AS stage, order_approved_at - order_purchase_timestamp AS t FROM dated
  UNION ALL SELECT purchase_month, delivery_late, 'handling', order_delivered_carrier_date - order_approved_at FROM dated
  UNION ALL SELECT purchase_month, delivery_late, 'transit', order_delivered_customer_date - order_delivered_carrier_date FROM dated
  UNION ALL SELECT purchase_month, delivery_late, 'total', order_delivered_customer_date - order_purchase_timestamp FROM dated
), days AS (SELECT purchase_month, delivery_late, stage, epoch(t) / 86400 AS d FROM spent)
SELECT purchase_month, delivery_late, stage, count(*) AS orders, avg(d) AS mean_days,
       quantile_cont(d, 0.5) AS median_days, quantile_cont(d, 0.9) AS p90_days
FROM days GROUP BY ALL
"""
