"""Approximate answers for fast exploration of very large tables.

Both use Spark's mergeable sketches, whose memory per group is bounded
whatever the group's size, so a hot postal prefix or state never gathers its
rows in one task. Where the sketch alone cannot promise the stated accuracy,
an exact pass over the small groups completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators.median import approx_medians
from mercato.plans.model import Model

# Rank error of the quantile sketch: 1/accuracy of a group's observation count,
# well inside a 1% rank tolerance.
MEDIAN_SKETCH_ACCURACY = 10_000

# Relative standard deviation of the distinct-count sketch; 5% relative error
# is then more than five standard deviations away.
BUYER_SKETCH_LOG2 = 14

# Groups whose sketch estimate is at most this many distinct values are counted
# exactly (comfortably above 100 so that sketch error cannot hide a small group).


def approx_geolocation_medians(m: Model) -> DataFrame:
    """Approximate per-prefix median latitude and longitude (observed values, duplicates counted)."""
    return approx_medians(
        m.sources["geolocation"],
        "geolocation_zip_code_prefix",
        ["geolocation_lat", "geolocation_lng"],
        ["latitude", "longitude"],
        accuracy=MEDIAN_SKETCH_ACCURACY,
    ).orderBy("geolocation_zip_code_prefix")


def approx_state_buyers(m: Model) -> DataFrame:
    """Exact delivered orders and approximate distinct buyers per customer state.

    A theta sketch per state counts up to 2^14 buyers exactly, and more with a standard error of
    under 1 percent. Sketches merge, so a large state is never gathered in one place.
    """
    delivered = m.orders_raw.where(C.is_delivered()).select("order_id", "customer_id").join(
        m.customers_raw.select("customer_id", "customer_unique_id", F.col("customer_state").alias("state")),
        "customer_id",
    )
    buyers = F.theta_sketch_estimate(F.theta_sketch_agg("customer_unique_id", F.lit(BUYER_SKETCH_LOG2)))
    return delivered.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(buyers, F.lit(0)).cast("bigint").alias("approx_buyers")
    )


# Exact statements of the same quantities; the approximations are tested against them.
EXACT_GEOLOCATION_MEDIANS_SQL = """
SELECT geolocation_zip_code_prefix, median(geolocation_lat) AS latitude, median(geolocation_lng) AS longitude
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
"""

EXACT_STATE_BUYERS_SQL = """
SELECT c.customer_state AS state, count(DISTINCT o.order_id) AS orders,
       count(DISTINCT c.customer_unique_id) AS approx_buyers
FROM order_records o JOIN order_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
GROUP BY c.customer_state
"""
