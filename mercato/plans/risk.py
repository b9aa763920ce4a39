"""How likely a new order is to arrive late, judged at the moment of purchase."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.plans.model import Model

# Numbers count by their size; each different text has a weight of its own. Missing ones count nothing.
NUMBERS = ["promised_days", "promised_log", "items", "sellers", "handling_days"]
TEXTS = ["promise", "weekday", "buyer_state", "seller_state", "same_state"]
USUAL_ORDERS = 10  # a seller's own handling time counts as much as everyone's after this many orders


def late_delivery_risk(m: Model, since: str = "2024-01-01") -> DataFrame:
    """The chance of a late arrival for every order bought from ``since`` on, and what came of it.

    A logistic regression learns from the orders bought and delivered before ``since``. It sees the time
    promised, the weekday, the numbers of items and sellers, the states of buyer and seller, and how long
    the slowest seller usually takes to hand goods over. Nothing that happens after a purchase is used.
    Orders that are alike in all of this are counted together before the fit, so its cost is bounded
    by their variety. Without both late and punctual orders to learn from, every order gets their share.
    """
    start = F.lit(since).cast("timestamp_ntz")
    orders = m.order_facts
    past = orders.where(
        F.col("delivery_late").isNotNull() & (F.col("order_purchase_timestamp") < start) & (F.col("order_delivered_customer_date") < start)
    )
    lines = _sellers_of_orders(m, past)
    seen = _known_at_purchase(m, past, lines).groupBy(*NUMBERS, *TEXTS, "delivery_late").agg(F.count(F.lit(1)).cast("double").alias("alike"))
    seen = seen.withColumn("late", F.col("delivery_late").cast("double")).persist()
    try:
        total, late = seen.agg(F.sum("alike"), F.sum(F.col("late") * F.col("alike"))).first()
        scored = _known_at_purchase(m, orders.where(F.col("order_purchase_timestamp") >= start), lines)
        if not late or late == total:
            chance = F.lit(((late or 0) + 1) / ((total or 0) + 2))
        else:
            scored, chance = _fitted(seen, scored)
    finally:
        seen.unpersist()
    return scored.select("order_id", chance.alias("late_probability"), "delivery_late")


def _fitted(seen: DataFrame, scored: DataFrame) -> tuple[DataFrame, Column]:
    hasher = FeatureHasher(inputCols=NUMBERS + TEXTS, outputCol="features", numFeatures=1 << 12)
    regression = LogisticRegression(labelCol="late", weightCol="alike", regParam=0.003, maxIter=50)
    fit = regression.fit(hasher.transform(seen))
    # Only the weights go to the tasks. The fitted model also holds its summary and with it the session,
    # which can't be sent to tasks once any query has observed its rows.
    weights, intercept = fit.coefficients.toArray(), fit.intercept
    chance = F.udf(lambda features: (1 + math.tanh(float(features.dot(weights) + intercept) / 2)) / 2, "double")
    # Rounded, as the order in which tasks end moves the last digits of the fit.
    return hasher.transform(scored), F.round(chance("features"), 6)


def _sellers_of_orders(m: Model, past: DataFrame) -> DataFrame:
    """Per order: its items and sellers, a seller's state, and the slowest seller's usual days until handover."""
    lines = m.items_raw.groupBy("order_id", "seller_id").agg(F.count_distinct("order_item_id").alias("items"))
    took = past.select("order_id", C.delivery_micros(delivered="order_delivered_carrier_date").alias("micros")).where("micros >= 0")
    own = lines.join(took, "order_id").groupBy("seller_id").agg(F.sum("micros").alias("micros"), F.count(F.lit(1)).alias("orders"))
    usual = took.agg(C.mean_days_from_micros(F.sum("micros"), F.count("micros")).alias("usual"))
    days = F.col("micros") / F.lit(C.MICROS_PER_DAY)
    pace = (F.coalesce(days, F.lit(0.0)) + F.col("usual") * USUAL_ORDERS) / (F.coalesce("orders", F.lit(0)) + USUAL_ORDERS)
    states = m.dim_sellers.select("seller_id", "seller_state")
    placed = lines.join(states, "seller_id", "left").join(own, "seller_id", "left").crossJoin(F.broadcast(usual))  # one row
    return placed.groupBy("order_id").agg(
        F.least(F.sum("items"), F.lit(10)).cast("double").alias("items"),
        F.least(F.count(F.lit(1)), F.lit(5)).cast("double").alias("sellers"),
        F.min("seller_state").alias("seller_state"),
        F.round(F.max(pace) * 2).alias("handling_days"),
    ).withColumn("handling_days", F.col("handling_days") / 2)


def _known_at_purchase(m: Model, orders: DataFrame, lines: DataFrame) -> DataFrame:
    buyers = m.customers_raw.select("customer_id", F.col("customer_state").alias("buyer_state"))
    promised = F.round(C.delivery_days(delivered="order_estimated_delivery_date"))
    known = orders.select(
        "order_id", "customer_id", "delivery_late",
        promised.alias("promised_days"),
        F.log1p(F.greatest(promised, F.lit(0.0))).alias("promised_log"),
        F.when(promised.isNull(), "none").otherwise("given").alias("promise"),
        F.weekday("order_purchase_timestamp").cast("string").alias("weekday"),
    )
    known = known.join(buyers, "customer_id", "left").join(lines, "order_id", "left")
    return known.withColumn("same_state", (F.col("buyer_state") == F.col("seller_state")).cast("string"))
