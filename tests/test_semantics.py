"""Hand-built cases for the rules that are easy to get wrong (grain, flags, weighting, fallbacks)."""

from __future__ import annotations

import pytest

from mercato.operators import quality
from mercato.plans.saved_model import DuplicateLookupKeyError, check_lookup_keys

from builders import customer, item, model, order, product, sources


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_delivery_days_and_late_flag(spark):
    m = model(
        spark,
        order_records=[
            order("a", bought="2022-01-01 00:00:00", delivered="2022-01-03 12:00:00", estimate="2022-01-05 00:00:00"),
            order("b", bought="2022-01-01 00:00:00", delivered="2022-01-05 00:00:00", estimate="2022-01-05 00:00:00"),
            order("c", bought="2022-01-01 00:00:00", delivered="2022-01-05 00:00:01", estimate="2022-01-05 00:00:00"),
            order("d", bought="2022-01-01 00:00:00", delivered="2022-01-02 00:00:00"),
            order("e", bought="2022-01-01 00:00:00"),
            order("f", status="canceled", bought="2022-01-01 00:00:00", delivered="2022-01-02 00:00:00"),
            order("g", delivered="2022-01-02 00:00:00", estimate="2022-01-05 00:00:00"),
        ],
    )
    got = {r["order_id"]: r for r in m.fact_orders.collect()}
    assert got["a"]["delivery_days"] == 2.5 and got["a"]["delivery_late"] is False
    assert got["b"]["delivery_late"] is False
    assert got["c"]["delivery_late"] is True
    assert got["d"]["delivery_late"] is False  # no estimate: not late
    assert got["e"]["delivery_late"] is None and got["e"]["delivery_days"] is None
    assert got["f"]["delivery_days"] == 1.0 and got["f"]["delivery_late"] is None
    assert got["g"]["purchase_month"] is None and got["g"]["delivery_days"] is None


def test_display_category_fallbacks(spark):
    m = model(
        spark,
        products=[
            product("p1", "beleza_saude"), product("p2", "pc_gamer"), product("p3", None),
            product("p4", "games_consoles_2"), product("p5", " x-ray_o'neil ")
        ],
        category_translation=[("beleza_saude", "health_beauty")],
    )
    got = {r["product_id"]: r["category_english"] for r in m.dim_products.collect()}
    assert got == {
        "p1": "Health Beauty", "p2": "Pc Gamer", "p3": "Unknown", "p4": "Games Consoles 2", "p5": "X-Ray O'Neil",
    }


def test_unknown_product_has_null_category_and_is_an_orphan(spark):
    src = sources(
        spark,
        order_records=[order("o1", bought="2022-01-01 00:00:00")],
        order_items=[item("o1", 1, product="missing")],
        products=[product("p1", "casa")],
        sellers=[("s1", "01000", "x", "AA")],
    )
    m = model(spark, order_records=[order("o1", bought="2022-01-01 00:00:00")], order_items=[item("o1", 1, product="missing")])
    assert m.fact_order_items.collect()[0]["category_english"] is None
    assert m.fact_order_category.count() == 0
    checks = {r["check"]: r["count"] for r in quality.relationship_checks(src).collect()}
    assert checks["items_without_product"] == 1 and checks["items_without_order"] == 0


def test_median_interpolates_even_counts(spark):
    m = model(spark, geolocation=[("01000", lat, -1.0, "x", "AA") for lat in (1.0, 1.0, 3.0, 9.0)])
    assert one(m.dim_geolocation)["latitude"] == 2.0


def test_duplicate_lookup_key_fails_and_check_counts_it(spark):
    src = sources(spark, order_customers=[customer("c1", "u1"), customer("c1", "u2")])
    with pytest.raises(DuplicateLookupKeyError):
        check_lookup_keys(src)
    checks = {r["check"]: r["count"] for r in quality.relationship_checks(src).collect()}
    assert checks["duplicate_customer_primary_keys"] == 1
    m = model(spark, order_records=[order("o1", cust="c1")], order_customers=[customer("c1", "u1"), customer("c1", "u2")])
    with pytest.raises(Exception, match="duplicate key"):
        m.fact_orders.collect()


def test_identical_rows_with_null_count_as_duplicates(spark):
    src = sources(spark, sellers=[("s1", None, "x", "AA")] * 3)
    row = [r for r in quality.audit_tables(src).collect() if r["table_name"] == "sellers"][0]
    assert row["duplicate_full_rows"] == 2
    assert row["missing_by_column"] == "seller_zip_code_prefix=3"


def test_calendar_covers_every_day(spark):
    m = model(spark, order_records=[order("a", bought="2020-02-28 10:00:00"), order("b", bought="2020-03-01 23:00:00")])
    assert m.dim_date.count() == 3


def test_written_tables_replace_built_ones(spark):
    m = model(
        spark,
        order_customers=[customer("c1", "u1", prefix="01000")],
        geolocation=[("01000", -1.0, -2.0, "x", "AA")],
    )
    assert one(m.dim_geolocation)["latitude"] == -1.0
    written = spark.createDataFrame([("01000", -9.0, -8.0)], "geolocation_zip_code_prefix string, latitude double, longitude double")
    m.use("dim_geolocation", written)
    assert one(m.dim_customers)["latitude"] == -9.0
