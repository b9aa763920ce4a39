"""Feeds loaded into typed tables, reports from the saved model alone, and later deliveries."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from builders import customer, item, model, money, order, payment, product, review, sources
from conftest import normalized

from mercato.plans import ingest, publish, saved_model
from mercato.plans.model import MODEL_TABLES
from mercato.sources.schemas import RAW_SCHEMAS
from mercato.sources.tables import MissingTablesError, load_sources


def folder(name: str) -> str:
    return f"{tempfile.mkdtemp(prefix='saved-')}/{name}"


def test_unreadable_times_and_missing_feeds(spark):
    feeds = folder("feeds")
    os.makedirs(feeds)
    with open(f"{feeds}/order_records.csv", "w") as file:
        file.write(",".join(RAW_SCHEMAS["order_records"].names) + "\no1,c1,delivered,not a date,,,2022-01-02 03:04:05,\n")
    row = load_sources(spark, feeds, ["order_records"], fmt="feed")["order_records"].first()
    assert row.order_purchase_timestamp is None and str(row.order_delivered_customer_date) == "2022-01-02 03:04:05"
    with pytest.raises(MissingTablesError) as missing:
        ingest.ingest_csv_feeds(spark, feeds, folder("sources"))
    assert set(missing.value.missing) == set(RAW_SCHEMAS) - {"order_records"}


def test_a_delivery_replaces_and_adds(spark):
    before = {
        "order_records": [order("o1", "a", "shipped", bought="2022-01-02 00:00:00"), order("o2", "a", bought="2022-01-03 00:00:00")],
        "order_items": [item("o1", 1, price=5), item("o2", 1)],
        "order_payments": [payment("o1", 1), payment("o1", 1)],
        "order_reviews": [review("r1", "o2", 1)],
    }
    whole = {"order_customers": [customer("a", "x")], "products": [product("p1", "toys")]}
    changed = order("o1", "a", bought="2022-01-02 00:00:00", delivered="2022-01-05 00:00:00")
    new = {
        "order_records": [changed, order("o3", "a", bought="2022-02-01 00:00:00")],
        "order_items": [item("o3", 1, price=7)],
        "order_reviews": [review("r2", "o2", 4)],
    }
    out = folder("model")
    saved_model.write_model(sources(spark, **before, **whole), out)
    report = {tuple(r) for r in saved_model.refresh_model(sources(spark, **new, **whole), out).collect()}
    assert report == {
        ("fact_orders", 2, 3, 1), ("fact_order_items", 2, 3, 0), ("fact_payments", 2, 2, 0),
        ("fact_reviews", 1, 2, 0), ("fact_reviews_by_order", 1, 1, 1), ("fact_order_category", 2, 3, 2),
    }
    at_once = {k: before[k] + new.get(k, []) for k in before} | whole
    at_once["order_records"] = [before["order_records"][1], *new["order_records"]]
    expected, saved = model(spark, **at_once), saved_model.load_model(spark, out)
    for name in MODEL_TABLES:
        assert normalized(saved[name].collect()) == normalized(expected[name].collect()), name
    assert os.listdir(os.path.dirname(out)) == ["model"]
    assert saved.fact_order_items.agg({"price": "sum"}).first()[0] == money(22)


def same_tables(saved, expected):
    for name in MODEL_TABLES:
        assert normalized(saved[name].collect()) == normalized(expected[name].collect()), name


def test_erased_buyers_are_in_no_file(spark):
    rows = {
        "order_records": [order("o1", "a", bought="2022-01-02 00:00:00"), order("o2", "b", bought="2022-02-02 00:00:00"), order("o3", "gone")],
        "order_items": [item("o1", 1), item("o2", 1), item("unknown", 1)],
        "order_payments": [payment("o1", 1), payment("o1", 1), payment("o2", 1)],
        "order_reviews": [review("r1", "o1", 1), review("r1", "o2", 4)],
        "order_customers": [customer("a", "x"), customer("b", "y")],
        "products": [product("p1", "toys")],
    }
    out = folder("model")
    saved_model.write_model(sources(spark, **rows), out)
    saved_model.write_model(sources(spark, **rows), out)
    report = {r.table_name: r.rows_removed for r in saved_model.erase_buyers(spark, out, spark.createDataFrame([("x",), (None,)], "customer_unique_id string")).collect()}
    assert report["fact_orders"] == report["dim_customers"] == report["fact_reviews"] == 1 and report["fact_payments"] == 2
    left = {n: [r for r in t if "o1" not in r and r[0] != "a"] for n, t in rows.items()}
    same_tables(saved_model.load_model(spark, out), model(spark, **left))
    for file in glob.glob(f"{out}/fact_*/**/*.parquet", recursive=True):
        assert all(r.order_id != "o1" for r in spark.read.parquet(file).select("order_id").collect())


def test_unreadable_values_are_kept_with_their_records(spark):
    """The feeds hold values that were spoiled for this test."""
    feeds, out = folder("feeds"), folder("sources")
    os.makedirs(feeds)
    header = {name: ",".join(RAW_SCHEMAS[name].names) for name in ("order_items", "order_reviews")}
    with open(f"{feeds}/order_items.csv", "w") as file:
        file.write(header["order_items"] + '\no1,1,p,s,2023-02-30 00:00:00,"76,63",1.50\no1,2,p,s,,5.00,\n')
    with open(f"{feeds}/order_reviews.csv", "w") as file:
        file.write(header["order_reviews"] + '\nr1,o1,5,,"two\nlines",2022-01-20 00:00:00,yesterday\nr2,o2,"",,,,\n')
    found = ingest.quarantine_feed_values(spark, feeds, out, ("order_items", "order_reviews")).collect()
    assert {tuple(r) for r in found} == {
        ("order_items", "shipping_limit_date", "o1", "1", "2023-02-30 00:00:00"),
        ("order_items", "price", "o1", "1", "76,63"),
        ("order_reviews", "review_answer_timestamp", "o1", "r1", "yesterday"),
    }
    typed = load_sources(spark, out, ["order_items", "order_reviews"])
    assert [r.price for r in typed["order_items"].orderBy("order_item_id").collect()] == [None, money(5)]
    assert typed["order_items"].columns == RAW_SCHEMAS["order_items"].names
    assert typed["order_reviews"].where("review_id = 'r1'").first().review_comment_message == "two\nlines"


def test_a_value_that_moves_to_an_empty_column_is_a_change(spark):
    schema = "k int, a string, b string"
    before = spark.createDataFrame([(1, "x", None), (2, None, None), (3, "x", "y"), (4, "x", "y")], schema)
    after = spark.createDataFrame([(1, None, "x"), (2, None, None), (3, "x", "y"), (5, "x", "y")], schema)
    assert saved_model._changed(before, after, ["k"]) == 1
