"""Small hand-built raw tables for tests: every table present, the named ones filled."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from mercato.plans.model import Model
from mercato.sources.schemas import RAW_SCHEMAS
from mercato.sources.tables import Sources


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def order(oid, cust=None, status="delivered", bought=None, delivered=None, estimate=None):
    """An order_records row; ``cust`` defaults to a customer id derived from the order id."""
    return (
        oid, cust or f"c_{oid}", status,
        ts(bought) if bought else None, None, None,
        ts(delivered) if delivered else None,
        ts(estimate) if estimate else None,
    )


def customer(cid, buyer, prefix="01000", city="city", state="AA"):
    return (cid, buyer, prefix, city, state)


def item(oid, n, product="p1", seller="s1", price=10, freight=1):
    return (oid, n, product, seller, ts("2022-01-10 00:00:00"), money(price), money(freight))


def review(rid, oid, score):
    return (rid, oid, score, None, None, ts("2022-01-20 00:00:00"), None)


def payment(oid, seq, kind="credit_card", installments=1, value=10):
    return (oid, seq, kind, installments, money(value))


def product(pid, category):
    return (pid, category, None, None, None, None, None, None, None)


def sources(spark: SparkSession, **rows) -> Sources:
    tables = {name: spark.createDataFrame(rows.get(name, []), RAW_SCHEMAS[name]) for name in RAW_SCHEMAS}
    return Sources.of(spark, tables)


def model(spark: SparkSession, **rows) -> Model:
    return Model(sources(spark, **rows))
