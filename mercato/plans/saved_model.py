"""The saved model: written whole, updated in parts, and switched from one version to the next at once.

Every fact is stored by its orders' purchase month. A later delivery of orders therefore replaces
only the months that its changes touch. Records of unknown or undated orders share a part of their own.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators import quality
from mercato.plans.model import MODEL_TABLES, Model, dim_date
from mercato.sources.schemas import RAW_SCHEMAS
from mercato.sources.tables import Sources
from mercato.sources.versions import NoVersionError, Saved, Versions

MONTH = "purchase_month"
# The raw table that each fact holds, and what tells its records apart.
DELIVERED = {
    "order_records": ("fact_orders", ["order_id"]),
    "order_items": ("fact_order_items", ["order_id", "order_item_id"]),
    "order_payments": ("fact_payments", ["order_id", "payment_sequential"]),
    "order_reviews": ("fact_reviews", ["review_id", "order_id"]),
}
# What tells the rows of a fact apart. Payment records have copies, so none can be called changed.
FACT_KEYS = {
    "fact_orders": ["order_id"],
    "fact_order_items": ["order_id", "order_item_id"],
    "fact_payments": None,
    "fact_reviews": ["review_id", "order_id"],
    "fact_reviews_by_order": ["order_id"],
    "fact_order_category": ["order_id", "category_english"],
}


class DuplicateLookupKeyError(ValueError):
    """A table on the "one" side of a model lookup repeats a key; nothing was written."""


def check_lookup_keys(sources: Sources) -> None:
    """Fail, naming every offending table, if a lookup key repeats.

    One small job aggregates the four key columns; its result has at most four rows.
    """
    bad = quality.lookup_key_violations(sources).where(F.col("surplus") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['table_name']}.{r['key']} ({r['surplus']} repeated rows)" for r in bad)
        raise DuplicateLookupKeyError(f"repeated lookup keys: {detail}")


def _read(versions: Versions, name: str, saved: Saved) -> DataFrame:
    table = versions.read(name, saved)
    return table if name == "fact_orders" or name not in FACT_KEYS else table.drop(MONTH)


def _write(versions: Versions, model: Model, name: str, dated: DataFrame | None = None) -> tuple[Saved, int]:
    """Write a table of ``model``, a fact by its orders' month, and use the written rows from now on.

    ``dated`` has the rows of a fact with their months, where these are known already.
    """
    table = model[name] if dated is None else dated
    if dated is None and name in FACT_KEYS and name != "fact_orders":
        table = table.join(model.fact_orders.where("order_id is not null").select("order_id", MONTH), "order_id", "left")
        table = table.select(*model[name].columns, MONTH)
    saved, rows = versions.write(name, table, MONTH if name in FACT_KEYS else None)
    model.use(name, _read(versions, name, saved))
    return saved, rows


def write_model(sources: Sources, out: str) -> list[tuple[str, int]]:
    """Check the lookup keys, write the twelve tables and publish them as the newest version under ``out``.

    Later tables are built from the written ones. Returns the tables' names and row counts.
    """
    check_lookup_keys(sources)
    versions, model = Versions(sources.spark, out), Model(sources)
    written = {name: _write(versions, model, name) for name in MODEL_TABLES}
    versions.publish({name: saved for name, (saved, _) in written.items()})
    return [(name, rows) for name, (_, rows) in written.items()]


def _load(versions: Versions) -> Model:
    if not versions.base:
        raise NoVersionError(f"no saved model under {versions.root}")
    return Model(Sources.of(versions.spark, {}), {name: _read(versions, name, versions.tables[name]) for name in MODEL_TABLES})


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """The newest version of a saved model. Its tables are all that reports need; no raw table is read."""
    return _load(Versions(spark, model_dir))


def _differing(before: DataFrame, after: DataFrame, key: str, value: str) -> DataFrame:
    """Keys that only one of two tables has, or that have another value in each."""
    both = before.select(key, value).distinct().unionAll(after.select(key, value).distinct())
    return both.groupBy(key, value).count().where("count = 1").select(key).distinct()


def _touched_months(saved: Model, delivery: Sources, products: DataFrame) -> set[str | None]:
    """Months whose facts a delivery changes; a calendar bounds their number.

    Changed keys lead there from table to table: records to their orders, buyers to orders, and
    categories through products and item lines.
    """
    regrouped = _differing(saved.dim_products, products, "product_id", "category_english")
    orders = [delivery[name].select("order_id") for name in DELIVERED]
    orders.append(saved.fact_order_items.join(regrouped, "product_id", "left_semi").select("order_id"))
    by_order = saved.fact_orders.join(reduce(DataFrame.unionAll, orders), "order_id", "left_semi")
    rebought = _differing(saved.dim_customers, delivery["order_customers"], "customer_id", "customer_unique_id")
    by_buyer = saved.fact_orders.join(rebought, "customer_id", "left_semi")
    arrived = Model(delivery).order_facts
    months = reduce(DataFrame.unionAll, [t.select(MONTH) for t in (by_order, by_buyer, arrived)]).distinct()
    return {r[MONTH] for r in months.collect()} | {None}


def _changed(before: DataFrame, after: DataFrame, keys: list[str]) -> int:
    """Rows whose key is in both tables and whose other values differ; only keys and digests are moved."""
    values = [c for c in before.columns if c not in keys]
    old, new = (t.select(*keys, C.digest(*values).alias(name)) for t, name in ((before, "__old"), (after, "__new")))
    return old.join(new, keys).where("__old != __new").count()


def refresh_model(delivery: Sources, model_dir: str) -> DataFrame:
    """Bring a saved model up to date with a later delivery; returns what changed in each fact table.

    A delivered order, item line, payment or review replaces the saved one with its key, or is new.
    The other five tables are delivered whole. Facts are read and written only for the months that
    the changes touch. Readers find the earlier version until the new one is complete.
    """
    spark = delivery.spark
    versions = Versions(spark, model_dir)
    saved = _load(versions)
    tables = dict(delivery.require().items())
    months = _touched_months(saved, delivery, Model(delivery).dim_products)
    part = {name: _read(versions, name, versions.tables[name].only(months)) for name in FACT_KEYS}
    for name, (fact, keys) in DELIVERED.items():
        kept = part[fact].select(*RAW_SCHEMAS[name].names)
        tables[name] = kept.join(delivery[name].select(*keys), keys, "left_anti").unionByName(delivery[name])
    sources = Sources.of(spark, tables)
    check_lookup_keys(sources)

    fresh, after = Model(sources), {}
    for name in MODEL_TABLES:
        if name == "dim_date":
            others = _read(versions, "fact_orders", versions.tables["fact_orders"].without(months))
            bought = [t.select("order_purchase_timestamp") for t in (others, sources["order_records"])]
            fresh.use(name, dim_date(bought[0].unionAll(bought[1])))
        after[name], _ = _write(versions, fresh, name)
        if name in FACT_KEYS:
            after[name] = versions.tables[name].without(months).plus(after[name])
    changes = [
        (name, saved[name].count(), versions.read(name, after[name]).count(), _changed(part[name], fresh[name], keys) if keys else 0)
        for name, keys in FACT_KEYS.items()
    ]
    versions.publish(after)
    return spark.createDataFrame(changes, "table_name string, rows_before bigint, rows_after bigint, rows_changed bigint")


def erase_buyers(spark: SparkSession, model_dir: str, buyers: DataFrame) -> DataFrame:
    """Erase all records of the buyers in ``customer_unique_id``; returns each table's rows before and after.

    Their customer records go, the orders that name these, and the orders' lines, payments and reviews.
    A new version without them is published first. Then the rows of all earlier versions are overwritten,
    so that no file holds them; jobs that still read an earlier version fail.
    """
    versions = Versions(spark, model_dir)
    saved = _load(versions)
    customers = saved.dim_customers.join(buyers.select("customer_unique_id"), "customer_unique_id", "left_semi").select("customer_id").persist()
    orders = saved.fact_orders.join(customers, "customer_id", "left_semi").select("order_id").persist()
    rest = Model(Sources.of(spark, {}), {name: saved[name] for name in MODEL_TABLES})
    after, rows = dict(versions.tables), {}
    try:
        rest.use("dim_customers", saved.dim_customers.join(customers, "customer_id", "left_anti").select(*saved.dim_customers.columns))
        after["dim_customers"], rows["dim_customers"] = _write(versions, rest, "dim_customers")
        for name in FACT_KEYS:
            dated = versions.read(name)
            after[name], rows[name] = _write(versions, rest, name, dated.join(orders, "order_id", "left_anti").select(*dated.columns))
    finally:
        orders.unpersist()
        customers.unpersist()
    rest.use("dim_date", dim_date(rest.fact_orders))
    after["dim_date"], rows["dim_date"] = _write(versions, rest, "dim_date")
    counts = []
    for name in MODEL_TABLES:
        before = saved[name].count()
        left = rows.get(name, before)
        counts.append((name, before, before - left, left))
    versions.publish(after)
    versions.empty_earlier(list(rows))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def publish_deliveries(spark: SparkSession, deliveries: Iterable[Sources], model_dir: str) -> DataFrame:
    """Publish the model of each delivery in turn, if its lookup keys are sound.

    A refused delivery leaves the published model as it is, and the log names the table and key at
    fault. Returns, for each delivery and model table, whether it was accepted and how many rows a
    reader then finds; ``row_count`` is NULL as long as nothing has been published.
    """
    found = []
    for number, delivery in enumerate(deliveries, 1):
        try:
            write_model(delivery, model_dir)
            accepted = True
        except DuplicateLookupKeyError as problem:
            logging.getLogger(__name__).warning("delivery %d refused: %s", number, problem)
            accepted = False
        versions = Versions(spark, model_dir)
        for name in MODEL_TABLES:
            found.append((number, name, accepted, versions.read(name).count() if versions.base else None))
    return spark.createDataFrame(found, "delivery int, table_name string, accepted boolean, row_count bigint")
