"""The general measure evaluator agrees with the dedicated measure queries and respects filter direction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.plans import measures, operations
from mercato.plans.model import Model

from conftest import normalized


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_by_month_equals_monthly_measures(spark, odd):
    m = Model.from_root(spark, odd)
    expected = measures.monthly_measures(m)
    got = measures.evaluate_measures(m, "year_month", expected.columns[1:])
    assert got.columns == expected.columns
    assert _rows(got) == _rows(expected)


def test_status_grouping_is_overridden_by_delivered_measures(spark, odd):
    m = Model.from_root(spark, odd)
    expected = measures.status_measures(m)
    got = measures.evaluate_measures(m, "order_status", expected.columns[1:])
    assert _rows(got) == _rows(expected)
    delivered = {r["delivered_orders"] for r in got.collect()}
    assert len(delivered) == 1


def test_category_reaches_lines_only(spark, odd):
    m = Model.from_root(spark, odd)
    expected = measures.category_measures(m)
    got = measures.evaluate_measures(m, "category_english", expected.columns[1:]).where(
        F.col("category_english").isNotNull()
    )
    carried = got.select("category_english")
    # The evaluator lists the categories that some fact carries; the others have no measures.
    assert _rows(got) == _rows(expected.join(carried, "category_english", "left_semi"))
    empty = expected.join(carried, "category_english", "left_anti").collect()
    assert all(r["product_revenue"] is None and r["category_review_score"] is None for r in empty)


def test_seller_attribute_repeats_order_totals(spark, sf001):
    m = Model.from_root(spark, sf001)
    got = measures.evaluate_measures(m, "seller_state", ["product_revenue", "orders", "payment_value"]).collect()
    total = measures.measure_summary(m).collect()[0]
    assert {r["orders"] for r in got} == {total["orders"]}
    assert {r["payment_value"] for r in got} == {total["payment_value"]}


def test_unknown_attribute_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        measures.evaluate_measures(Model.from_root(spark, sf001), "colour")


def test_filters_flow_along_relationships(spark, sf01):
    from conftest import duck

    m = Model.from_root(spark, sf01)
    state = "AE"
    got = measures.evaluate_measures(
        m, "seller_state", ["product_revenue", "orders", "payment_value"], {"customer_state": [state]}
    ).collect()
    con = duck(sf01)
    expected_rev = dict(
        con.execute(
            "SELECT s.seller_state, sum(i.price) FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id "
            "JOIN order_records o ON i.order_id = o.order_id JOIN order_customers c ON o.customer_id = c.customer_id "
            f"WHERE c.customer_state = '{state}' GROUP BY 1"
        ).fetchall()
    )
    orders = con.execute(
        "SELECT count(DISTINCT o.order_id) FROM order_records o JOIN order_customers c ON o.customer_id = c.customer_id "
        f"WHERE c.customer_state = '{state}'"
    ).fetchone()[0]
    paid = con.execute(
        "SELECT sum(p.payment_value) FROM order_payments p JOIN order_records o ON p.order_id = o.order_id "
        f"JOIN order_customers c ON o.customer_id = c.customer_id WHERE c.customer_state = '{state}'"
    ).fetchone()[0]
    assert {r["seller_state"]: r["product_revenue"] for r in got} == expected_rev
    assert {r["orders"] for r in got} == {orders}
    assert {r["payment_value"] for r in got} == {paid}


def test_category_filter_never_narrows_orders_and_status_filter_spares_delivered(spark, sf01):
    m = Model.from_root(spark, sf01)
    names = ["product_revenue", "orders", "delivered_orders"]
    plain = {r["year_month"]: r for r in measures.evaluate_measures(m, "year_month", names).collect()}
    by_cat = measures.evaluate_measures(m, "year_month", names, {"category_english": ["Climate Fashion"]}).collect()
    for r in by_cat:
        assert r["orders"] == plain[r["year_month"]]["orders"]
        assert r["product_revenue"] is None or r["product_revenue"] <= plain[r["year_month"]]["product_revenue"]
    shipped = measures.evaluate_measures(m, "year_month", names, {"order_status": ["shipped"]}).collect()
    for r in shipped:
        assert r["delivered_orders"] == plain[r["year_month"]]["delivered_orders"]
        assert r["orders"] is None or r["orders"] <= plain[r["year_month"]]["orders"]


def test_slicers_change_only_their_own_fact(spark, sf01):
    from conftest import duck

    m = Model.from_root(spark, sf01)
    got = measures.sliced_measures(m, payment_types=["voucher", "boleto"], scores=[1, 2]).collect()[0]
    plain = measures.sliced_measures(m).collect()[0]
    con = duck(sf01)
    pay = con.execute(
        "SELECT sum(payment_value), count(*) FROM order_payments WHERE payment_type IN ('voucher', 'boleto')"
    ).fetchone()
    rev = con.execute("SELECT count(*), avg(review_score) FROM order_reviews WHERE review_score IN (1, 2)").fetchone()
    assert (got["product_revenue"], got["orders"]) == (plain["product_revenue"], plain["orders"])
    assert (got["payment_value"], got["payment_records"]) == pay
    assert got["review_records"] == rev[0] and abs(got["average_review_score"] - rev[1]) < 1e-12


def test_month_state_and_status_equal_the_overview(spark, odd):
    m = Model.from_root(spark, odd)
    expected = operations.overview_measures(m)
    names = [c for c in expected.columns if c not in ("year_month", "customer_state", "order_status")]
    got = measures.evaluate_measures(m, ["year_month", "customer_state", "order_status"], names)
    # The evaluator counts a missing buyer as one more.
    assert m.fact_orders.where("customer_unique_id is null").join(m.dim_customers, "customer_id").count() == 0
    assert _rows(got) == _rows(expected.where("customer_state is not null"))


def test_facts_repeat_over_attributes_that_do_not_reach_them(spark, odd):
    m = Model.from_root(spark, odd)
    names = ["product_revenue", "orders", "payment_value", "category_review_score"]
    both = measures.evaluate_measures(m, ["seller_state", "year_month", "category_english"], names).collect()
    monthly = {r.year_month: r for r in measures.monthly_measures(m).collect()}
    assert len({(r.seller_state, r.year_month, r.category_english) for r in both}) == len(both) > len(monthly)
    assert all(r.orders == monthly[r.year_month].orders for r in both)
    assert all(r.payment_value == monthly[r.year_month].payment_value for r in both)
    known = m.items_raw.join(m.dim_sellers, "seller_id").join(m.order_facts.where("purchase_month is not null"), "order_id")
    assert sum(r.product_revenue for r in both if r.product_revenue) == known.agg(F.sum("price")).first()[0]


def test_filters_on_several_attributes(spark, odd):
    m = Model.from_root(spark, odd)
    filters = {"customer_state": ["SP", "RJ"], "category_english": ["Toys", "Health Beauty"]}
    got = measures.evaluate_measures(m, ["year", "customer_state"], ["product_revenue", "orders"], filters).collect()
    lines = m.fact_order_items.join(m.order_facts, "order_id").join(m.dim_customers, "customer_id")
    lines = lines.where(F.col("customer_state").isin("SP", "RJ") & F.col("category_english").isin("Toys", "Health Beauty") & F.col("purchase_date").isNotNull())
    orders = m.order_facts.join(m.dim_customers, "customer_id").where(F.col("customer_state").isin("SP", "RJ") & F.col("purchase_date").isNotNull())
    assert sum(r.product_revenue or 0 for r in got) == (lines.agg(F.sum("price")).first()[0] or 0)
    assert sum(r.orders for r in got) == orders.count()
