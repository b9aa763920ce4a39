"""Maintain delivered monthly product revenue and orders while orders and item lines stream in.

A line may arrive before or after its order. Each micro-batch ``N`` counts
every (line, order) pair exactly once, in the batch where its later half
arrives: new lines against all delivered orders seen so far, plus earlier
lines against the batch's new orders. An order is counted in the batch of its
first pair. The batch's per-month change is added to the previous snapshot of
the monthly table, and the new snapshot is written for batch ``N``; only the
months the batch touches change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import columns as C
from mercato.sources.schemas import RAW_SCHEMAS
from mercato.streaming.common import (
    BATCH,
    read_log,
    read_table_stream,
    require_input,
    run_available,
    seed_logs,
    stream_locations,
    tagged_union,
    write_batch,
)

ORDER_LOG = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("month", T.StringType())])
LINE_LOG = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("price", T.DecimalType(12, 2))])
SNAPSHOT = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("revenue", T.DecimalType(22, 2)),
        T.StructField("orders", T.LongType()),
    ]
)


def process_batch(spark: SparkSession, base: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of tagged orders and lines (idempotent per batch id)."""
    batch = batch.persist()
    new_orders = batch.where((F.col("kind") == "order") & C.is_delivered()).select(
        "order_id", C.year_month("order_purchase_timestamp").alias("month")
    )
    new_lines = batch.where(F.col("kind") == "line").select("order_id", "price")

    write_batch(new_orders, base, "orders", batch_id)
    orders_so_far = read_log(spark, base, "orders", ORDER_LOG, before=batch_id + 1)
    earlier_lines = read_log(spark, base, "lines", LINE_LOG, before=batch_id).drop(BATCH)

    pairs = new_lines.join(orders_so_far.drop(BATCH), "order_id", "inner").unionByName(
        earlier_lines.join(new_orders, "order_id", "inner")
    )
    per_order = pairs.groupBy("order_id", "month").agg(F.sum("price").alias("revenue"))
    # An order is new to the result unless it already had a pair: it was logged
    # before this batch and one of its lines was too.
    # Only this batch's orders matter, so both logs are narrowed to them first.
    touched = per_order.select("order_id")
    counted_before = (
        orders_so_far.where(F.col(BATCH) < batch_id)
        .select("order_id")
        .join(touched, "order_id", "left_semi")
        .join(earlier_lines.select("order_id").join(touched, "order_id", "left_semi"), "order_id", "left_semi")
    )
    delta = (
        per_order.join(counted_before.withColumn("__seen", F.lit(True)), "order_id", "left")
        .groupBy("month")
        .agg(
            F.sum("revenue").alias("d_revenue"),
            F.count_if(F.col("__seen").isNull()).alias("d_orders"),
        )
    )
    previous = read_log(spark, base, "monthly", SNAPSHOT, before=batch_id)
    last = previous.agg(F.max(BATCH).alias("__last"))
    previous = previous.join(last, previous[BATCH] == last["__last"], "left_semi").drop(BATCH)
    snapshot = previous.join(delta, previous["month"].eqNullSafe(delta["month"]), "full_outer").select(
        F.coalesce(previous["month"], delta["month"]).alias("month"),
        (F.coalesce(previous["revenue"], F.lit(0)) + F.coalesce(delta["d_revenue"], F.lit(0)))
        .cast("decimal(22,2)")
        .alias("revenue"),
        (F.coalesce(previous["orders"], F.lit(0)) + F.coalesce(delta["d_orders"], F.lit(0))).cast("long").alias("orders"),
    )
    write_batch(snapshot, base, "monthly", batch_id)
    write_batch(new_lines, base, "lines", batch_id)
    batch.unpersist()


def current_monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    """The latest snapshot, shaped like the batch monthly sales report."""
    snapshots = read_log(spark, base, "monthly", SNAPSHOT)
    last = snapshots.agg(F.max(BATCH).alias("__last"))
    latest = snapshots.join(last, snapshots[BATCH] == last["__last"], "left_semi")
    return latest.where(F.col("orders") > 0).select(
        "month", F.round("revenue", 2).cast("decimal(22,2)").alias("product_revenue"), "orders"
    ).orderBy("month")


def stream_monthly_sales(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all orders and item lines available under ``root``; return the current monthly sales."""
    require_input(spark, root, ["order_records", "order_items"])
    base, checkpoint = stream_locations(spark, "monthly_sales", root)
    seed_logs(spark, base, {"orders": ORDER_LOG, "lines": LINE_LOG, "monthly": SNAPSHOT})
    orders = read_table_stream(spark, root, "order_records", max_files_per_trigger)
    lines = read_table_stream(spark, root, "order_items", max_files_per_trigger)
    columns = [
        ("order_id", T.StringType()),
        ("order_status", T.StringType()),
        ("order_purchase_timestamp", T.TimestampNTZType()),
        ("price", RAW_SCHEMAS["order_items"]["price"].dataType),
    ]
    tagged = tagged_union(
        {
            "order": (orders, ["order_id", "order_status", "order_purchase_timestamp"]),
            "line": (lines, ["order_id", "price"]),
        },
        columns,
    )
    writer = tagged.writeStream.foreachBatch(lambda df, bid: process_batch(spark, base, df, bid))
    run_available(writer, checkpoint, f"monthly_sales_{base.rsplit('/', 1)[-1]}")
    return current_monthly_sales(spark, base)
