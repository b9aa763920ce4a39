"""Keep ``fact_orders`` current while order and customer records arrive as streams.

Orders and customer records arrive in any order. Each micro-batch:

1. logs its customer records (customer_id -> buyer);
2. emits its orders with the buyer if that customer has arrived (in this or an
   earlier batch), else with a NULL buyer;
3. re-emits earlier orders whose customer record arrives now, with the buyer
   filled in (an upsert);
4. logs its orders.

Emitted rows form the table's change log; the current table keeps, per
order, the row with a buyer if any, else the latest. Every join is an equi
join on ``customer_id`` against logs, so no state grows inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.plans.model import ORDER_COLUMNS, order_facts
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

FACT_COLUMNS = [
    *ORDER_COLUMNS, "customer_unique_id", "purchase_date", "purchase_month", "delivery_days", "delivery_late",
]
CUSTOMER_LOG = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("customer_unique_id", T.StringType())]
)
ORDER_LOG = RAW_SCHEMAS["order_records"]
CHANGE_LOG = T.StructType(
    [
        *RAW_SCHEMAS["order_records"].fields,
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("purchase_month", T.StringType()),
        T.StructField("delivery_days", T.DoubleType()),
        T.StructField("delivery_late", T.BooleanType()),
    ]
)


def _facts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    with_buyer = order_facts(orders).join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    return with_buyer.select(*FACT_COLUMNS)


def process_batch(spark: SparkSession, base: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of tagged order and customer records (idempotent per batch id)."""
    batch = batch.persist()
    new_customers = batch.where(F.col("kind") == "customer").select("customer_id", "customer_unique_id")
    new_orders = batch.where(F.col("kind") == "order").select(*ORDER_COLUMNS)

    write_batch(new_customers, base, "customers", batch_id)
    # Only the customers this batch's orders name; the batch's keys are the small side.
    known = (
        read_log(spark, base, "customers", CUSTOMER_LOG, before=batch_id + 1)
        .drop(BATCH)
        .join(new_orders.select("customer_id"), "customer_id", "left_semi")
    )
    fresh = _facts(new_orders, known)

    earlier_orders = read_log(spark, base, "orders", ORDER_LOG, before=batch_id).drop(BATCH)
    updated = _facts(earlier_orders.join(new_customers.select("customer_id"), "customer_id", "left_semi"), new_customers)

    write_batch(fresh.unionByName(updated), base, "changes", batch_id)
    write_batch(new_orders, base, "orders", batch_id)
    batch.unpersist()


def current_fact_orders(spark: SparkSession, base: str) -> DataFrame:
    """The table as of the last processed batch: per order, its row with a buyer if any, else the latest."""
    changes = read_log(spark, base, "changes", CHANGE_LOG)
    rank = F.struct(F.col("customer_unique_id").isNotNull().alias("filled"), F.col(BATCH).alias("batch"))
    latest = changes.groupBy("order_id").agg(F.max_by(F.struct(*FACT_COLUMNS), rank).alias("row"))
    return latest.select("row.*")


def stream_fact_orders(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all order and customer records available under ``root``; return the current table."""
    require_input(spark, root, ["order_records", "order_customers"])
    base, checkpoint = stream_locations(spark, "fact_orders", root)
    seed_logs(spark, base, {"customers": CUSTOMER_LOG, "orders": ORDER_LOG, "changes": CHANGE_LOG})
    orders = read_table_stream(spark, root, "order_records", max_files_per_trigger)
    customers = read_table_stream(spark, root, "order_customers", max_files_per_trigger)
    columns = [(f.name, f.dataType) for f in ORDER_LOG.fields] + [("customer_unique_id", T.StringType())]
    tagged = tagged_union(
        {"order": (orders, ORDER_COLUMNS), "customer": (customers, ["customer_id", "customer_unique_id"])}, columns
    )
    writer = tagged.writeStream.foreachBatch(lambda df, bid: process_batch(spark, base, df, bid))
    run_available(writer, checkpoint, f"fact_orders_{base.rsplit('/', 1)[-1]}")
    return current_fact_orders(spark, base)
