"""The dimensional model: six dimensions and six facts, each at its own grain.

Every table is a lazy DataFrame built from the raw tables. Lookups that must be
many-to-one (customer by ``customer_id``, product by ``product_id``, translation
by category, order by ``order_id``) check the uniqueness of the "one" side inside
the plan, so a repeated key fails the query instead of multiplying fact rows.

Relationships (filters flow along the arrows only)::

    dim_geolocation -> dim_customers -> fact_orders <- dim_date
    fact_orders -> fact_order_items, fact_order_category, fact_payments,
                   fact_reviews, fact_reviews_by_order
    dim_products -> fact_order_items <- dim_sellers
    dim_category -> fact_order_items, fact_order_category
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators.joins import checked_join, unique_lookup
from mercato.operators.median import exact_medians
from mercato.sources.schemas import RAW_SCHEMAS
from mercato.sources.tables import Sources

MODEL_TABLES: tuple[str, ...] = (
    "dim_geolocation",
    "dim_customers",
    "dim_products",
    "dim_category",
    "dim_sellers",
    "dim_date",
    "fact_orders",
    "fact_order_items",
    "fact_payments",
    "fact_reviews",
    "fact_reviews_by_order",
    "fact_order_category",
)

ORDER_COLUMNS = [f.name for f in RAW_SCHEMAS["order_records"].fields]
ITEM_COLUMNS = [f.name for f in RAW_SCHEMAS["order_items"].fields]
PRODUCT_COLUMNS = [f.name for f in RAW_SCHEMAS["products"].fields]


# ---------------------------------------------------------------- dimensions


def dim_geolocation(geolocation: DataFrame, **median_options) -> DataFrame:
    """Median latitude and longitude per postal prefix, duplicates counted, each independently."""
    return exact_medians(
        geolocation,
        "geolocation_zip_code_prefix",
        ["geolocation_lat", "geolocation_lng"],
        ["latitude", "longitude"],
        **median_options,
    )


def dim_customers(customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Customer records with their prefix's median coordinates; unmatched prefixes keep NULLs."""
    coords = geo.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"), "latitude", "longitude"
    )
    return customers.join(coords, "customer_zip_code_prefix", "left").select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state", "latitude", "longitude",
    )


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with their English category and display category.

    The translation table has a fixed, small size (one row per source category),
    so it is broadcast to the product scan.
    """
    lookup = F.broadcast(
        unique_lookup(translation, "product_category_name", ["product_category_name_english"], "category_translation")
    )
    joined = products.join(lookup, "product_category_name", "left")
    return joined.select(
        *PRODUCT_COLUMNS,
        "product_category_name_english",
        C.display_category("product_category_name_english", "product_category_name").alias("category_english"),
    )


def dim_category(products_dim: DataFrame) -> DataFrame:
    """Sorted distinct display categories.

    Item lines take their category from the product dimension (NULL for an
    unknown product), so they cannot add a value the products do not carry.
    """
    return (
        products_dim.select("category_english")
        .where(F.col("category_english").isNotNull())
        .distinct()
        .orderBy("category_english")
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_date(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last purchase date, inclusive.

    The span is one global min/max; the calendar has one row per day of it,
    bounded by the length of the span rather than by the data volume.
    """
    span = orders.agg(
        F.min(F.to_date("order_purchase_timestamp")).alias("first"),
        F.max(F.to_date("order_purchase_timestamp")).alias("last"),
    ).where(F.col("first").isNotNull())
    days = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        "date", *[calendar_column(F.col("date"), name).alias(name) for name in CALENDAR_COLUMNS if name != "date"]
    )


CALENDAR_COLUMNS = ("date", "year", "quarter", "month_number", "month_name", "year_month", "year_month_sort")


def calendar_column(day, name: str):
    """One calendar attribute of a date: the columns of ``dim_date``, plus ``year_quarter`` ('2023-Q2')."""
    if name == "date":
        return day
    if name == "year":
        return F.year(day)
    if name == "quarter":
        return F.concat(F.lit("Q"), F.quarter(day).cast("string"))
    if name == "year_quarter":
        return F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))
    if name == "month_number":
        return F.month(day)
    if name == "month_name":
        return F.date_format(day, "MMMM")
    if name == "year_month":
        return F.date_format(day, "yyyy-MM")
    if name == "year_month_sort":
        return F.year(day) * 100 + F.month(day)
    raise ValueError(f"unknown calendar attribute {name!r}")


# ---------------------------------------------------------------- facts


def order_facts(orders: DataFrame) -> DataFrame:
    """Order rows with the derived purchase date, month, delivery days and late flag.

    This is ``fact_orders`` without the buyer lookup, for reports that need no buyer.
    """
    return orders.select(
        *ORDER_COLUMNS,
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        C.year_month("order_purchase_timestamp").alias("purchase_month"),
        C.delivery_days().alias("delivery_days"),
        C.delivery_late().alias("delivery_late"),
        C.delivery_micros().alias("delivery_micros"),
    )


def fact_orders(orders: DataFrame, customers: DataFrame, keep_micros: bool = False) -> DataFrame:
    """Orders with buyer, purchase date and month, fractional delivery days and late flag."""
    with_buyer = checked_join(
        order_facts(orders), customers, "customer_id", "left", ["customer_unique_id"], "order_customers"
    )
    cols = [
        *ORDER_COLUMNS, "customer_unique_id", "purchase_date", "purchase_month", "delivery_days", "delivery_late",
    ]
    return with_buyer.select(*cols, *(["delivery_micros"] if keep_micros else []))


def fact_order_items(items: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Item lines with display category (NULL for an unknown product), revenue and price plus freight."""
    joined = checked_join(items, products_dim, "product_id", "left", ["category_english"], "products")
    return joined.select(
        *ITEM_COLUMNS,
        "category_english",
        F.col("price").alias("item_revenue"),
        (F.col("price") + F.col("freight_value")).alias("item_total_with_freight"),
    )


def fact_payments(payments: DataFrame) -> DataFrame:
    return payments.select(*[f.name for f in RAW_SCHEMAS["order_payments"].fields])


def fact_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(*[f.name for f in RAW_SCHEMAS["order_reviews"].fields])


def fact_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Mean score and number of records per reviewed order (NULL scores are records too)."""
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.avg("review_score").alias("avg_review_score"),
            F.count(F.lit(1)).alias("review_records"),
        )
    )


def fact_order_category(items_fact: DataFrame, orders: DataFrame, reviews_by_order: DataFrame) -> DataFrame:
    """Revenue, freight and lines per (order, category), with the order's status, delivery and rating.

    ``orders`` is the order table with derived columns (``order_facts`` or
    ``fact_orders``); it is looked up by ``order_id`` with a uniqueness check.
    """
    # One shuffle by order_id serves both the (order, category) aggregate and the
    # joins on order_id; an order has few lines, so a map-side combine would save little.
    per_pair = (
        items_fact.where(F.col("category_english").isNotNull() & F.col("order_id").isNotNull())
        .repartition("order_id")
        .groupBy("order_id", "category_english")
        .agg(
            F.sum("price").alias("category_product_revenue"),
            F.sum("freight_value").alias("category_freight"),
            F.count(F.lit(1)).alias("item_lines"),
        )
    )
    with_order = checked_join(
        per_pair, orders, "order_id", "left", ["order_status", "delivery_days", "delivery_late"], "order_records"
    )
    with_rating = with_order.join(reviews_by_order.select("order_id", "avg_review_score"), "order_id", "left")
    return with_rating.select(
        "order_id", "category_english", "category_product_revenue", "category_freight", "item_lines",
        "order_status", "delivery_days", "delivery_late", "avg_review_score",
    )


# ---------------------------------------------------------------- the model


class Model:
    """The twelve model tables over one set of raw tables, built lazily and shared.

    ``tables`` optionally replaces computed tables with already written ones
    (for example the model read back from storage).
    """

    def __init__(self, sources: Sources, tables: dict[str, DataFrame] | None = None, **median_options):
        self.sources = sources
        self.spark: SparkSession = sources.spark
        self._given = dict(tables or {})
        self._median_options = median_options

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "Model":
        return cls(Sources(spark, root, fmt))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MODEL_TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def use(self, name: str, table: DataFrame) -> None:
        """Use an already written table for ``name`` from now on, also in tables built later."""
        self._given[name] = table
        self.__dict__[name] = table
        if name == "fact_orders":
            self.__dict__.pop("order_facts", None)

    def _pick(self, name: str, build):
        return self._given[name] if name in self._given else build()

    # Raw tables. A written model table holds all columns of the raw table it was built from, and
    # takes its place, so a saved model needs no raw folder.
    def _raw(self, raw: str, table: str) -> DataFrame:
        if table in self._given:
            return self._given[table].select(*RAW_SCHEMAS[raw].names)
        return self.sources[raw]

    @property
    def orders_raw(self) -> DataFrame:
        return self._raw("order_records", "fact_orders")

    @property
    def customers_raw(self) -> DataFrame:
        return self._raw("order_customers", "dim_customers")

    @property
    def items_raw(self) -> DataFrame:
        return self._raw("order_items", "fact_order_items")

    @property
    def payments_raw(self) -> DataFrame:
        return self._raw("order_payments", "fact_payments")

    @property
    def reviews_raw(self) -> DataFrame:
        return self._raw("order_reviews", "fact_reviews")

    # dimensions
    @cached_property
    def dim_geolocation(self) -> DataFrame:
        return self._pick("dim_geolocation", lambda: dim_geolocation(self.sources["geolocation"], **self._median_options))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._pick("dim_customers", lambda: dim_customers(self.customers_raw, self.dim_geolocation))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._pick(
            "dim_products", lambda: dim_products(self.sources["products"], self.sources["category_translation"])
        )

    @cached_property
    def dim_category(self) -> DataFrame:
        return self._pick("dim_category", lambda: dim_category(self.dim_products))

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return self._pick("dim_sellers", lambda: dim_sellers(self.sources["sellers"]))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._pick("dim_date", lambda: dim_date(self.orders_raw))

    # facts
    @cached_property
    def order_facts(self) -> DataFrame:
        """Orders with derived columns, no buyer lookup; carries exact ``delivery_micros``."""
        if "fact_orders" in self._given:
            return self._given["fact_orders"].withColumn("delivery_micros", C.delivery_micros())
        return order_facts(self.orders_raw)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._pick("fact_orders", lambda: fact_orders(self.orders_raw, self.customers_raw))

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._pick("fact_order_items", lambda: fact_order_items(self.items_raw, self.dim_products))

    @cached_property
    def fact_payments(self) -> DataFrame:
        return self._pick("fact_payments", lambda: fact_payments(self.payments_raw))

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return self._pick("fact_reviews", lambda: fact_reviews(self.reviews_raw))

    @cached_property
    def fact_reviews_by_order(self) -> DataFrame:
        return self._pick("fact_reviews_by_order", lambda: fact_reviews_by_order(self.reviews_raw))

    @cached_property
    def fact_order_category(self) -> DataFrame:
        return self._pick(
            "fact_order_category",
            lambda: fact_order_category(self.fact_order_items, self.order_facts, self.fact_reviews_by_order),
        )

    @contextmanager
    def persisted(self, *names: str) -> Iterator["Model"]:
        """Keep the named tables in executor storage while a job computes several results from them.

        Blocks lost with an executor are recomputed from lineage; the tables are
        released when the block ends.
        """
        kept = []
        for name in names:
            table = getattr(self, name).persist()
            self.__dict__[name] = table
            kept.append(table)
        try:
            yield self
        finally:
            for table in kept:
                table.unpersist()

    def tables(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in MODEL_TABLES}


# ---------------------------------------------------------------- the same in plain SQL
# Each model table stated in plain DuckDB SQL over the raw tables (registered as
# views under their own names); the tests compare the Spark tables with these.

DISPLAY_CATEGORY_SQL = r"""array_to_string(list_transform(
    regexp_extract_all(regexp_replace(replace(coalesce({english}, {source}, 'Unknown'), '_', ' '),
                                      '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'),
                       '(\pL+|\PL+)'),
    lambda r: upper(r[1]) || lower(r[2:])), '')"""

DIM_GEOLOCATION_SQL = """
SELECT geolocation_zip_code_prefix,
       median(geolocation_lat) AS latitude,
       median(geolocation_lng) AS longitude
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
"""

DIM_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
       c.customer_state, g.latitude, g.longitude
FROM order_customers c
LEFT JOIN ({DIM_GEOLOCATION_SQL}) g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
"""

DIM_PRODUCTS_SQL = f"""
SELECT p.*, t.product_category_name_english,
       {DISPLAY_CATEGORY_SQL.format(english='t.product_category_name_english', source='p.product_category_name')}
         AS category_english
FROM products p
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

DIM_CATEGORY_SQL = f"""
SELECT DISTINCT category_english FROM (
  SELECT category_english FROM ({DIM_PRODUCTS_SQL})
  UNION ALL
  SELECT d.category_english FROM order_items i JOIN ({DIM_PRODUCTS_SQL}) d ON i.product_id = d.product_id
) WHERE category_english IS NOT NULL
ORDER BY category_english
"""

DIM_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
"""

DIM_DATE_SQL = """
WITH span AS (
  SELECT min(CAST(order_purchase_timestamp AS DATE)) AS lo, max(CAST(order_purchase_timestamp AS DATE)) AS hi
  FROM order_records
), days AS (
  SELECT CAST(d AS DATE) AS date FROM span, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
  WHERE span.lo IS NOT NULL
)
SELECT date, CAST(year(date) AS INTEGER) AS year, 'Q' || quarter(date) AS quarter,
       CAST(month(date) AS INTEGER) AS month_number, strftime(date, '%B') AS month_name,
       strftime(date, '%Y-%m') AS year_month, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month_sort
FROM days
"""

FACT_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       c.customer_unique_id,
       CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
       date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date)::DOUBLE
         / 86400000000.0 AS delivery_days,
       CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
            THEN coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false)
       END AS delivery_late
FROM order_records o
LEFT JOIN order_customers c ON o.customer_id = c.customer_id
"""

FACT_ORDER_ITEMS_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
       i.freight_value, d.category_english, i.price AS item_revenue,
       i.price + i.freight_value AS item_total_with_freight
FROM order_items i
LEFT JOIN ({DIM_PRODUCTS_SQL}) d ON i.product_id = d.product_id
"""

FACT_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments
"""

FACT_REVIEWS_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM order_reviews
"""

FACT_REVIEWS_BY_ORDER_SQL = """
SELECT order_id, avg(review_score) AS avg_review_score, count(*) AS review_records
FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id
"""

FACT_ORDER_CATEGORY_SQL = f"""
WITH items AS ({FACT_ORDER_ITEMS_SQL}),
     orders AS ({FACT_ORDERS_SQL}),
     rated AS ({FACT_REVIEWS_BY_ORDER_SQL})
SELECT p.order_id, p.category_english, p.category_product_revenue, p.category_freight, p.item_lines,
       o.order_status, o.delivery_days, o.delivery_late, r.avg_review_score
FROM (
  SELECT order_id, category_english, sum(price) AS category_product_revenue,
         sum(freight_value) AS category_freight, count(*) AS item_lines
  FROM items WHERE category_english IS NOT NULL AND order_id IS NOT NULL
  GROUP BY order_id, category_english
) p
LEFT JOIN orders o ON p.order_id = o.order_id
LEFT JOIN rated r ON p.order_id = r.order_id
"""

MODEL_SQL: dict[str, str] = {
    "dim_geolocation": DIM_GEOLOCATION_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_category": DIM_CATEGORY_SQL,
    "dim_sellers": DIM_SELLERS_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "fact_order_items": FACT_ORDER_ITEMS_SQL,
    "fact_payments": FACT_PAYMENTS_SQL,
    "fact_reviews": FACT_REVIEWS_SQL,
    "fact_reviews_by_order": FACT_REVIEWS_BY_ORDER_SQL,
    "fact_order_category": FACT_ORDER_CATEGORY_SQL,
}
