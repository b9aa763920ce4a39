"""The chance of a late delivery: better than the plain share, blind to what follows a purchase, and never missing."""

from __future__ import annotations

import math

import pytest
from builders import customer, item, model, order
from pyspark.sql import Observation
from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans.model import Model
from mercato.plans.risk import late_delivery_risk
from mercato.sources.schemas import RAW_TABLES
from mercato.sources.tables import Sources


def test_beats_the_share_of_late_orders(spark, sf01):
    rows = jobs.late_delivery_risk(spark, sf01).collect()
    orders = spark.read.parquet(f"{sf01}/order_records.parquet")
    start = F.lit("2024-01-01").cast("timestamp_ntz")
    assert len(rows) == orders.where(F.col("order_purchase_timestamp") >= start).count()
    done = Model.from_root(spark, sf01).order_facts.where(F.col("order_delivered_customer_date") < start)
    share = done.where(F.col("order_purchase_timestamp") < start).agg(F.avg(F.col("delivery_late").cast("int"))).first()[0]
    known = [(r.late_probability, r.delivery_late) for r in rows if r.delivery_late is not None]

    def loss(chances):
        return -sum(math.log(p if late else 1 - p) for p, (_, late) in zip(chances, known)) / len(known)

    assert loss([p for p, _ in known]) < 0.9 * loss([share] * len(known))


def test_what_follows_a_purchase_changes_nothing(spark, sf001):
    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in RAW_TABLES}
    before = late_delivery_risk(Model(Sources.of(spark, tables))).select("order_id", "late_probability").collect()
    new = F.col("order_purchase_timestamp") >= F.lit("2024-01-01").cast("timestamp_ntz")
    orders = tables["order_records"].withColumn("order_status", F.when(new, "canceled").otherwise(F.col("order_status")))
    for name in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"):
        orders = orders.withColumn(name, F.when(~new, F.col(name)))
    after = late_delivery_risk(Model(Sources.of(spark, tables | {"order_records": orders}))).collect()
    assert before and dict(map(tuple, before)) == pytest.approx({r.order_id: r.late_probability for r in after}, abs=2e-6)
    assert {r.delivery_late for r in after} == {None}


def test_orders_of_which_nothing_is_known(spark):
    new = [order("n1", bought="2024-01-01 00:00:00"), order("n2", status="created", bought="2024-02-01 00:00:00")]
    got = late_delivery_risk(model(spark, order_records=new)).collect()
    assert {(r.order_id, r.late_probability) for r in got} == {("n1", 0.5), ("n2", 0.5)}
    past = [order(f"p{i}", bought="2023-05-01 00:00:00", delivered=f"2023-05-1{i} 00:00:00", estimate="2023-05-15 00:00:00") for i in range(9)]
    m = model(spark, order_records=new + past, order_items=[item("n1", 1), item("p1", 1)], order_customers=[customer("c_p1", "b")])
    got = {r.order_id: r.late_probability for r in late_delivery_risk(m).collect()}
    assert set(got) == {"n1", "n2"} and all(0 <= p <= 1 for p in got.values())


def test_rows_observed_earlier_in_the_session(spark):
    rows = Observation()
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("n")).collect()
    assert rows.get == {"n": 3}
    orders = [order(f"p{i}", bought="2023-05-01 00:00:00", delivered=f"2023-05-1{i} 00:00:00", estimate="2023-05-15 00:00:00") for i in range(9)]
    got = late_delivery_risk(model(spark, order_records=[*orders, order("n1", bought="2024-01-01 00:00:00")])).collect()
    assert [r.order_id for r in got] == ["n1"] and 0 < got[0].late_probability < 1
