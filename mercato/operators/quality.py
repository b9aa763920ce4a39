"""Data-quality profiling and referential-integrity counts over the raw tables.

Nothing here fails on dirty data: the audit and the checks report counts.
Counts are of rows. Duplicates are rows minus distinct rows with NULLs equal to
each other (a grouped count, which collapses copies map-side, so even one huge
group of copies stays cheap). Keys compare as exact text and a NULL key matches
no parent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators.joins import orphans
from mercato.sources.schemas import PROFILED_TIMESTAMPS, RAW_TABLES


def surplus_rows(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row, ``surplus``: rows minus distinct values of ``keys`` (all columns by default), NULLs equal.

    Rows and keys are told apart by 128-bit digests, so their texts are not moved.
    """
    values = df.select(C.digest(*keys or df.columns).alias("__row")).select("__row.*")
    return (
        values.groupBy(*values.columns)
        .agg(F.count(F.lit(1)).alias("__n"))
        .agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("surplus"))
    )


def profile_table(name: str, df: DataFrame, timestamps: Sequence[str] = ()) -> DataFrame:
    """One audit row for one table: rows, columns, duplicate rows, missing cells and their spread.

    Every figure but the duplicates is a sum or a min/max, of which each task passes on one row.
    """
    cols = df.columns
    stamp_aggs = []
    for i, c in enumerate(timestamps):
        stamp_aggs += [F.min(c).alias(f"__min_{i}"), F.max(c).alias(f"__max_{i}")]
    stats = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)],
        *stamp_aggs,
    ).crossJoin(surplus_rows(df))
    nulls = [F.col(f"__null_{i}") for i in range(len(cols))]
    missing_by_column = F.concat_ws(
        "; ",
        *[F.when(v > 0, F.concat(F.lit(f"{c}="), v.cast("string"))) for c, v in zip(cols, nulls)],
    )
    date_ranges = F.concat_ws(
        "; ",
        *[
            F.concat(
                F.lit(f"{c}: "), C.timestamp_text(F.col(f"__min_{i}")), F.lit(" to "), C.timestamp_text(F.col(f"__max_{i}"))
            )
            for i, c in enumerate(timestamps)
        ],
    )
    missing_cells = reduce(lambda a, b: a + b, nulls) if nulls else F.lit(0)
    return stats.select(
        F.lit(name).alias("table_name"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.col("surplus").cast("bigint").alias("duplicate_full_rows"),
        missing_cells.cast("bigint").alias("missing_cells"),
        missing_by_column.alias("missing_by_column"),
        date_ranges.alias("date_ranges"),
    )


def audit_tables(tables: Mapping[str, DataFrame], names: Sequence[str] = RAW_TABLES) -> DataFrame:
    """The audit of every named raw table, one row each."""
    rows = [profile_table(n, tables[n], PROFILED_TIMESTAMPS.get(n, ())) for n in names]
    return reduce(DataFrame.unionByName, rows)


def _present_keys(parent: DataFrame, column: str, alias: str) -> DataFrame:
    return parent.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct().withColumn(f"{alias}__seen", F.lit(True))


def item_reference_flags(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Item lines with ``missing_order``, ``missing_product`` and ``missing_seller`` flags.

    Each parent contributes its distinct non-null keys, so the left joins never
    multiply lines; an unmatched (or NULL) reference gets true.
    """
    flagged = (
        items.join(_present_keys(orders, "order_id", "__o"), F.col("order_id") == F.col("__o"), "left")
        .join(_present_keys(products, "product_id", "__p"), F.col("product_id") == F.col("__p"), "left")
        .join(_present_keys(sellers, "seller_id", "__s"), F.col("seller_id") == F.col("__s"), "left")
    )
    return flagged.select(
        *items.columns,
        F.col("__o__seen").isNull().alias("missing_order"),
        F.col("__p__seen").isNull().alias("missing_product"),
        F.col("__s__seen").isNull().alias("missing_seller"),
    )


def orphan_item_lines(items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item lines with at least one unknown reference, with the reason flags."""
    flagged = item_reference_flags(items, orders, products, sellers)
    return flagged.where(F.col("missing_order") | F.col("missing_product") | F.col("missing_seller"))


def _count_anti(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows of ``child`` whose ``column`` matches no ``parent_column`` value (NULL included), counted.

    Rows collapse to one per key before they are joined, so a hot key costs no more than another.
    Digests take the place of keys, which are longer.
    """
    keys, parent_keys = (t.select(F.when(F.col(c).isNotNull(), C.digest(c)).alias("__key")) for t, c in ((child, column), (parent, parent_column)))
    unmatched = orphans(keys.groupBy("__key").agg(F.count(F.lit(1)).alias("__n")), parent_keys, "__key")
    return unmatched.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("count"))


def _check(name: str, counted: DataFrame, column: str = "count") -> DataFrame:
    return counted.select(F.lit(name).alias("check"), F.col(column).cast("bigint").alias("count"))


def relationship_checks(t: Mapping[str, DataFrame]) -> DataFrame:
    """The seventeen integrity counts as (check, count); reports and never fails."""
    orders, customers, items = t["order_records"], t["order_customers"], t["order_items"]
    payments, reviews, products = t["order_payments"], t["order_reviews"], t["products"]
    sellers, geo, translation = t["sellers"], t["geolocation"], t["category_translation"]

    checks = [
        _check("orders_without_customer", _count_anti(orders, "customer_id", customers, "customer_id")),
        _check("items_without_order", _count_anti(items, "order_id", orders, "order_id")),
        _check("items_without_product", _count_anti(items, "product_id", products, "product_id")),
        _check("items_without_seller", _count_anti(items, "seller_id", sellers, "seller_id")),
        _check("payments_without_order", _count_anti(payments, "order_id", orders, "order_id")),
        _check("reviews_without_order", _count_anti(reviews, "order_id", orders, "order_id")),
        _check("duplicate_order_primary_keys", surplus_rows(orders, ["order_id"]), "surplus"),
        _check("duplicate_customer_primary_keys", surplus_rows(customers, ["customer_id"]), "surplus"),
        _check("duplicate_item_composite_keys", surplus_rows(items, ["order_id", "order_item_id"]), "surplus"),
        _check(
            "duplicate_payment_composite_keys", surplus_rows(payments, ["order_id", "payment_sequential"]), "surplus"
        ),
        _check("duplicate_product_primary_keys", surplus_rows(products, ["product_id"]), "surplus"),
        _check("duplicate_seller_primary_keys", surplus_rows(sellers, ["seller_id"]), "surplus"),
        _check("repeated_review_id_rows", surplus_rows(reviews, ["review_id"]), "surplus"),
        _check("geolocation_exact_duplicate_rows", surplus_rows(geo), "surplus"),
        _check(
            "seller_zip_without_geo",
            _count_anti(sellers, "seller_zip_code_prefix", geo, "geolocation_zip_code_prefix"),
        ),
        _check(
            "customer_zip_without_geo",
            _count_anti(customers, "customer_zip_code_prefix", geo, "geolocation_zip_code_prefix"),
        ),
        _check(
            "product_categories_without_translation",
            _count_anti(
                products.where(F.col("product_category_name").isNotNull()),
                "product_category_name",
                translation,
                "product_category_name",
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def lookup_key_violations(t: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated keys on the "one" side of the model's lookups, as (table_name, key, surplus).

    One small job can check all four before a model build writes anything.
    """
    lookups = [
        ("order_customers", "customer_id"),
        ("products", "product_id"),
        ("order_records", "order_id"),
        ("category_translation", "product_category_name"),
    ]
    parts = [
        surplus_rows(t[name].where(F.col(key).isNotNull()), [key]).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key"), "surplus"
        )
        for name, key in lookups
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- the same in plain SQL
# Plain DuckDB statements of the audit and the checks over the raw tables.


def _audit_sql_for(name: str) -> str:
    from mercato.sources.schemas import RAW_SCHEMAS

    cols = [f.name for f in RAW_SCHEMAS[name].fields]
    nulls = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in cols)
    by_column = ", ".join(f"CASE WHEN n_{c} > 0 THEN '{c}=' || n_{c} END" for c in cols)

    def ts(expr: str) -> str:
        return (
            f"strftime({expr}, '%Y-%m-%d %H:%M:%S') || "
            f"CASE WHEN microsecond({expr}) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond({expr}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END"
        )

    stamps = PROFILED_TIMESTAMPS.get(name, ())
    stamp_aggs = "".join(f", min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in stamps)
    ranges = (
        "concat_ws('; ', " + ", ".join(f"'{c}: ' || {ts('lo_' + c)} || ' to ' || {ts('hi_' + c)}" for c in stamps) + ")"
        if stamps
        else "''"
    )
    return f"""
SELECT '{name}' AS table_name, rows AS row_count, CAST({len(cols)} AS INTEGER) AS column_count,
       rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS duplicate_full_rows,
       CAST({' + '.join('n_' + c for c in cols)} AS BIGINT) AS missing_cells,
       concat_ws('; ', {by_column}) AS missing_by_column,
       {ranges} AS date_ranges
FROM (SELECT count(*) AS rows, {nulls}{stamp_aggs} FROM {name})"""


AUDIT_RAW_TABLES_SQL = "\nUNION ALL".join(_audit_sql_for(n) for n in RAW_TABLES)

RELATIONSHIP_CHECKS_SQL = """
SELECT 'orders_without_customer' AS "check", count(*) AS count FROM order_records o
  WHERE NOT EXISTS (SELECT 1 FROM order_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'items_without_order', count(*) FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM order_records o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'items_without_product', count(*) FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'items_without_seller', count(*) FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
UNION ALL SELECT 'payments_without_order', count(*) FROM order_payments p
  WHERE NOT EXISTS (SELECT 1 FROM order_records o WHERE o.order_id = p.order_id)
UNION ALL SELECT 'reviews_without_order', count(*) FROM order_reviews r
  WHERE NOT EXISTS (SELECT 1 FROM order_records o WHERE o.order_id = r.order_id)
UNION ALL SELECT 'duplicate_order_primary_keys',
  (SELECT count(*) FROM order_records) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_records))
UNION ALL SELECT 'duplicate_customer_primary_keys',
  (SELECT count(*) FROM order_customers) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM order_customers))
UNION ALL SELECT 'duplicate_item_composite_keys',
  (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items))
UNION ALL SELECT 'duplicate_payment_composite_keys',
  (SELECT count(*) FROM order_payments)
  - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments))
UNION ALL SELECT 'duplicate_product_primary_keys',
  (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products))
UNION ALL SELECT 'duplicate_seller_primary_keys',
  (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers))
UNION ALL SELECT 'repeated_review_id_rows',
  (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews))
UNION ALL SELECT 'geolocation_exact_duplicate_rows',
  (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation))
UNION ALL SELECT 'seller_zip_without_geo', count(*) FROM sellers s
  WHERE NOT EXISTS (SELECT 1 FROM geolocation g WHERE g.geolocation_zip_code_prefix = s.seller_zip_code_prefix)
UNION ALL SELECT 'customer_zip_without_geo', count(*) FROM order_customers c
  WHERE NOT EXISTS (SELECT 1 FROM geolocation g WHERE g.geolocation_zip_code_prefix = c.customer_zip_code_prefix)
UNION ALL SELECT 'product_categories_without_translation', count(*) FROM products p
  WHERE p.product_category_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)
"""

ORPHAN_ITEM_LINES_SQL = """
SELECT i.*,
       NOT EXISTS (SELECT 1 FROM order_records o WHERE o.order_id = i.order_id) AS missing_order,
       NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) AS missing_product,
       NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id) AS missing_seller
FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM order_records o WHERE o.order_id = i.order_id)
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
   OR NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
"""
