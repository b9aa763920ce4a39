"""Retention, baskets, payments and shipping: plain SQL on the test tables, and cases worked out by hand."""

from __future__ import annotations

import pytest
from builders import customer, item, model, money, order, payment, product, review, ts
from conftest import assert_same_rows

from mercato import jobs
from mercato.plans import operations

REPORTS = [
    "buyer_cohorts", "category_pairs", "overview_measures", "payment_reconciliation", "seller_handover", "shipping_lanes",
]


@pytest.mark.parametrize("name", REPORTS)
def test_equals_plain_sql(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), getattr(operations, f"{name.upper()}_SQL"), odd)


@pytest.mark.parametrize("name", REPORTS)
def test_no_rows(spark, name):
    assert getattr(operations, name)(model(spark)).collect() == []


def test_cohorts_count_calendar_months(spark):
    m = model(
        spark,
        order_records=[
            order("o1", "a", bought="2022-01-31 23:00:00"), order("o2", "b", bought="2022-02-01 00:00:00"),
            order("o3", "c", bought="2022-01-02 00:00:00"), order("o4", "d"), order("o5", "gone", bought="2022-01-02 00:00:00"),
        ],
        order_customers=[customer("a", "x"), customer("b", "x"), customer("c", "y"), customer("d", "y")],
        order_items=[item("o2", 1, price=7), item("o2", 2, price=5)],
    )
    rows = [tuple(r) for r in operations.buyer_cohorts(m).orderBy("months_since").collect()]
    assert rows == [("2022-01", 0, 2, 2, 1.0, 2, None), ("2022-01", 1, 1, 2, 0.5, 1, money(12))]


def test_pairs_and_their_lift(spark):
    m = model(
        spark,
        products=[product("pa", "a"), product("pb", "b"), product("pc", "c")],
        order_items=[
            item("o1", 1, "pb"), item("o1", 2, "pa"), item("o1", 3, "pa"), item("o2", 1, "pa"), item("o2", 2, "pb"),
            item("o3", 1, "pa"), item("o4", 1, "pc"), item("o5", 1, "unknown"),
        ],
    )
    assert [tuple(r) for r in operations.category_pairs(m).collect()] == [("A", "B", 2, 3, 2, pytest.approx(4 / 3))]


def test_delivered_orders_replace_the_status(spark):
    bought = "2022-01-02 00:00:00"
    m = model(
        spark,
        order_records=[
            order("o1", "a", bought=bought, delivered="2022-01-04 00:00:00"), order("o2", "b", bought=bought),
            order("o3", "c", "shipped", bought=bought),
        ],
        order_customers=[customer("a", "x"), customer("b", "x"), customer("c", "y")],
        order_items=[item("o1", 1, price=9)],
        order_reviews=[review("r1", "o1", 1), review("r2", "o1", 4), review("r3", "o2", 5)],
    )
    rows = [tuple(r)[2:] for r in operations.overview_measures(m).orderBy("order_status").collect()]
    assert rows == [("delivered", 2, 2, 1, money(9), 4.5, 2.0, 3.75), ("shipped", 1, 2, 1, None, None, None, None)]


def test_a_repeated_payment_shows(spark):
    m = model(
        spark,
        order_records=[order("o1"), order("o2")],
        order_items=[item(o, n, price=10 * n, freight=n + 1) for o in ("o1", "o2") for n in (1, 2)],
        order_payments=[payment("o1", 1, value=30), payment("o1", 2, value=5), payment("o2", 1, value=30)]
        + [payment("o2", 2, value=5)] * 2 + [payment("unknown", 1, value=1)],
    )
    rows = [tuple(r) for r in operations.payment_reconciliation(m).orderBy("order_id").collect()]
    assert rows == [
        ("o2", "delivered", 2, money(35), 3, 1, money(40), money(5)),
        ("unknown", None, 0, money(0), 1, 0, money(1), money(1)),
    ]


def test_handover_at_the_limit_is_punctual(spark):
    def handed(oid, at):
        row = list(order(oid, delivered="2022-02-01 00:00:00", estimate="2022-01-20 00:00:00"))
        row[5] = ts(at)
        return tuple(row)

    m = model(
        spark,
        order_records=[handed("o1", "2022-01-10 00:00:00"), handed("o2", "2022-01-10 00:00:01"), order("o3")],
        order_items=[item("o1", 1), item("o2", 1), item("o2", 2), item("o3", 1), item("o2", 3, seller="unknown")],
        sellers=[("s1", "01000", "city", "AA")],
    )
    assert [tuple(r) for r in operations.seller_handover(m).collect()] == [("s1", 3, 2, 2 / 3, 2, 1)]


def test_a_lane_a_quarter_round_the_earth(spark):
    m = model(
        spark,
        order_records=[order("o1", "a", bought="2022-01-02 00:00:00", delivered="2022-01-05 00:00:00")],
        order_customers=[customer("a", "x", "02000", state="BB")],
        order_items=[item("o1", 1, freight=2), item("o1", 2, seller="s2", freight=3)],
        sellers=[("s1", "01000", "city", "AA"), ("s2", "09999", "city", "AA")],
        geolocation=[("01000", 0.0, 0.0, "city", "AA"), ("02000", 0.0, 90.0, "city", "BB")],
    )
    row = tuple(operations.shipping_lanes(m).first())
    assert row == ("AA", "BB", 2, 1, money(5), pytest.approx(6371 * 3.141592653589793 / 2), 3.0, 0.0)
