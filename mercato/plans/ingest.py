"""Loading CSV feeds into typed tables that every job can read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import output_dir
from mercato.sources import sinks
from mercato.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from mercato.sources.tables import feed_text, load_sources, table_path


def _totals(field: T.StructField) -> Column:
    value = F.col(field.name)
    text = isinstance(field.dataType, T.StringType)
    number = isinstance(field.dataType, T.NumericType)
    time = isinstance(field.dataType, T.TimestampNTZType)
    nothing = F.lit(None)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count_if(value.isNull()).alias("missing_values"),
        (F.sum(F.length(value)) if text else nothing).cast("bigint").alias("text_characters"),
        (F.sum(value) if number else nothing).cast("double").alias("number_total"),
        (F.min(value) if time else nothing).cast("timestamp_ntz").alias("earliest"),
        (F.max(value) if time else nothing).cast("timestamp_ntz").alias("latest"),
    )


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """One row per column, from one pass: rows, missing values, and a total or range by the column's type."""
    totals = table.agg(F.count(F.lit(1)).alias("row_count"), F.array(*map(_totals, table.schema.fields)).alias("columns"))
    columns = totals.select("row_count", F.inline("columns"))
    return columns.select(
        F.lit(name).alias("table_name"), "column_name", "row_count", *[c for c in columns.columns if c not in ("row_count", "column_name")]
    )


def ingest_csv_feeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the nine headed CSV feeds under ``root`` and write them as typed tables; return control totals.

    The written folder (``<output>/sources``) can be given to every other job. A missing feed fails by
    name before anything is written. An empty field is missing, a quoted empty one is empty text, and
    text stays as it is. A time or number that can't be read becomes NULL and shows in the totals.
    """
    out = (out or f"{output_dir(spark)}/sources").rstrip("/")
    for name, feed in load_sources(spark, root, fmt="feed").items():
        sinks.write_parquet(feed, table_path(out, name))
    return reduce(DataFrame.unionByName, [control_totals(t, n) for n, t in load_sources(spark, out, RAW_TABLES).items()])


ORDER_FEEDS = ("order_records", "order_items", "order_reviews")
# What tells the records of an order apart.
RECORD_IDS = {"order_items": "order_item_id", "order_payments": "payment_sequential", "order_reviews": "review_id"}
UNREADABLE = "unreadable_values"


def _typed(text: DataFrame, name: str) -> DataFrame:
    """The feed with its declared types, and an array of the values that their types can't hold."""
    fields = RAW_SCHEMAS[name].fields
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields]
    unreadable = [
        F.when(F.col(f.name).try_cast(f.dataType).isNull() & (F.col(f.name) != ""), F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("raw_value")))
        for f in fields
        if not isinstance(f.dataType, T.StringType)
    ]
    return text.select(*typed, F.array_compact(F.array(*unreadable)).alias(UNREADABLE))


def quarantine_feed_values(spark: SparkSession, root: str, out: str | None = None, names: tuple[str, ...] = ORDER_FEEDS) -> DataFrame:
    """Load feeds of order records as typed tables, and list every value that its column's type can't hold.

    Such a value is NULL in the typed table, whose record stays. It is kept in the table
    ``unreadable_values`` beside it: the table, column, order and record it belongs to, and its text.
    Each feed is parsed once: the typed tables under ``<output>/sources`` carry the values in a column
    that readers of the declared columns never read.
    """
    out = (out or f"{output_dir(spark)}/sources").rstrip("/")
    texts = {name: feed_text(spark, root, name) for name in names}  # a missing feed fails before anything is written
    parts = []
    for name, text in texts.items():
        sinks.write_parquet(_typed(text, name), table_path(out, name))
        record = F.col(RECORD_IDS[name]).cast("string") if name in RECORD_IDS else F.lit(None).cast("string")
        table = spark.read.parquet(table_path(out, name)).where(F.size(UNREADABLE) > 0)
        values = table.select(F.lit(name).alias("table_name"), "order_id", record.alias("record_id"), F.inline(UNREADABLE))
        parts.append(values.select("table_name", "column_name", "order_id", "record_id", "raw_value"))
    sinks.write_parquet(reduce(DataFrame.unionByName, parts), f"{out}/{UNREADABLE}")
    return spark.read.parquet(f"{out}/{UNREADABLE}")
