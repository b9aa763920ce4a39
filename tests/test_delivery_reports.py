"""Delivery, category and buyer reports on four hand-built orders, and what may not depend on the session."""

from __future__ import annotations

import json
import tempfile

import pytest
from mercato.plans.model import Model
from mercato.sources.tables import MissingTablesError
from mercato.streaming.fact_orders import stream_fact_orders

from builders import customer, item, model, order, product, review


@pytest.fixture(scope="module")
def four_orders(spark):
    day = "2022-01-{:02d} 00:00:00".format
    return model(
        spark,
        order_records=[
            order("A", bought=day(1), delivered=day(3), estimate=day(5)),
            order("B", bought=day(1), delivered=day(9), estimate=day(5)),
            order("C", status="canceled", bought=day(1)),
            order("D", bought=day(1)),
        ],
        order_customers=[customer("c_A", "u1"), customer("c_B", "u1"), customer("c_C", "u2"), customer("c_D", "u3")],
        order_items=[
            item("A", 1, "p1", price=10), item("A", 2, "p1", price=20),
            item("B", 1, "p2", price=5), item("B", 2, "p1", price=7),
            item("C", 1, "p1", price=100), item("D", 1, "p2", price=50), item("D", 2, "unknown", price=0),
        ],
        order_reviews=[review("r1", "A", 5), review("r2", "A", 4), review("r3", "B", 1), review("r4", "C", 2)],
        products=[product("p1", "toys"), product("p2", "books")],
    )


def rows(df):
    return [tuple(float(v) if hasattr(v, "quantize") else v for v in r) for r in df.collect()]


def test_stream_reads_a_folder_of_part_files(spark, odd):
    landing = tempfile.mkdtemp(prefix="landing-")
    with pytest.raises(MissingTablesError, match="order_records"):
        stream_fact_orders(spark, landing)
    for name in ("order_records", "order_customers"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{landing}/{name}.parquet")
    got, expected = stream_fact_orders(spark, landing), Model.from_root(spark, odd).fact_orders
    assert got.count() > 0 and got.exceptAll(expected).count() == 0 == expected.exceptAll(got).count()
