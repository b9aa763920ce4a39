"""Backlog, delivery stages, review words and city names: plain SQL on the test tables, and cases worked out by hand."""

from __future__ import annotations

import pytest
from builders import customer, model, order, review, ts
from conftest import assert_same_rows

from mercato import jobs
from mercato.plans import progress, wording

REPORTS = {"open_orders_by_day": progress, "delivery_stages": progress, "review_words": wording, "standard_cities": wording}


@pytest.mark.parametrize("name", REPORTS)
def test_equals_plain_sql(spark, odd, sf001, name):
    for root in (odd, sf001):
        assert_same_rows(getattr(jobs, name)(spark, root), getattr(REPORTS[name], f"{name.upper()}_SQL"), root)


@pytest.mark.parametrize("name", REPORTS)
def test_no_rows(spark, name):
    assert getattr(REPORTS[name], name)(model(spark)).collect() == []


def test_orders_are_open_until_delivered(spark):
    m = model(
        spark,
        order_records=[
            order("o1", bought="2022-05-01 09:00:00", delivered="2022-05-04 10:00:00", estimate="2022-05-03 00:00:00"),
            order("o2", bought="2022-05-02 09:00:00", delivered="2022-05-01 10:00:00"),  # delivered before its purchase
            order("o3", status="canceled", bought="2022-05-05 09:00:00"),
            order("o4", status="shipped", bought="2022-05-04 23:59:59", estimate="2022-05-01 00:00:00"),
        ],
    )
    got = [tuple(r)[1:] for r in progress.open_orders_by_day(m).orderBy("date").collect()]
    assert got == [(1, 1, 1, 0), (1, 0, 1, 0), (0, 0, 1, 1), (1, 1, 1, 1), (0, 0, 1, 1)]


def test_percentiles_lie_between_neighbours(spark):
    rows = []
    for i in (1, 2, 3, 4):  # made-up orders that take one to four days from carrier to buyer
        row = list(order(f"o{i}", bought="2022-05-01 00:00:00", delivered=f"2022-05-0{i + 1} 00:00:00"))
        row[4] = row[5] = ts("2022-05-01 00:00:00")
        rows.append(tuple(row))
    got = {r.stage: tuple(r)[3:] for r in progress.delivery_stages(model(spark, order_records=rows)).collect()}
    assert got["transit"] == got["total"] == (4, 2.5, pytest.approx(2.5), pytest.approx(3.7))
    assert got["approval"] == got["handling"] == (4, 0, 0, 0)


def test_words_count_once_per_review(spark):
    texts = [(5, None, "Ótimo, ótimo!"), (4, "ótimo2x", None), (1, None, None), (3, "12", "🙂")]
    rows = [(*review(f"r{i}", "o", score)[:3], title, message, *review("", "", 1)[5:]) for i, (score, title, message) in enumerate(texts)]
    got = {tuple(r) for r in wording.review_words(model(spark, order_reviews=rows)).collect()}
    assert got == {("ótimo", 2, 4.5, 0.0), ("x", 1, 4.0, -0.5)}


def test_spellings_of_a_city_share_a_name(spark):
    cities = ["são lá"] * 5 + [" São  Lá"] + ["SAO LA"] * 4 + ["other"]
    m = model(spark, order_customers=[customer(f"c{i}", "b", city=c) for i, c in enumerate(cities)])
    got = {r.spelling: (r.rows, r.city) for r in wording.standard_cities(m).collect()}
    assert got == {"são lá": (5, "são lá"), " São  Lá": (1, "são lá"), "SAO LA": (4, "são lá"), "other": (1, "other")}
