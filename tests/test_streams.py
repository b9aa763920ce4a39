"""Streaming jobs: any arrival order, several micro-batches and restarts give the batch result."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
from mercato.plans.model import Model
from mercato.streaming.fact_orders import stream_fact_orders
from mercato.streaming.monthly_sales import stream_monthly_sales


def _stage(src_root: str, landing: str, name: str, parts: int, part: int) -> None:
    """Land one slice (every parts-th row starting at part) of a table as its own file."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    idx = [i for i in range(table.num_rows) if i % parts == part]
    pq.write_table(table.take(idx), f"{landing}/{name}-{part:03d}.parquet")


def _equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_orders_stream_with_late_customers_and_restarts(spark, odd):
    landing = tempfile.mkdtemp(prefix="landing-")
    expected = Model.from_root(spark, odd).fact_orders
    # Orders first, customers later (buyers are filled in by upserts), then the rest interleaved.
    _stage(odd, landing, "order_records", 3, 0)
    stream_fact_orders(spark, landing, max_files_per_trigger=1)
    _stage(odd, landing, "order_customers", 3, 0)
    _stage(odd, landing, "order_customers", 3, 1)
    _stage(odd, landing, "order_records", 3, 1)
    stream_fact_orders(spark, landing, max_files_per_trigger=1)
    _stage(odd, landing, "order_records", 3, 2)
    _stage(odd, landing, "order_customers", 3, 2)
    current = stream_fact_orders(spark, landing, max_files_per_trigger=1)
    assert _equal(current, expected)
    again = stream_fact_orders(spark, landing)
    assert _equal(again, expected)
