"""Reading and writing: missing tables, lenient CSV typing, exact CSV round trips, manifests."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from mercato.plans.publish import build_model, export_model_csv, kpi_dashboard, publish_reports
from mercato.sources.schemas import RAW_SCHEMAS
from mercato.sources.tables import MissingTablesError, Sources, load_sources


def test_missing_tables_are_all_named(spark):
    empty = tempfile.mkdtemp(prefix="empty-")
    with pytest.raises(MissingTablesError) as err:
        Sources(spark, empty).require()
    assert err.value.missing == list(RAW_SCHEMAS)


def test_raw_csv_reading_is_lenient(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    os.makedirs(f"{root}/order_reviews.csv")
    with open(f"{root}/order_reviews.csv/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                 "review_creation_date,review_answer_timestamp\n")
        # Made-up review rows: a quoted multi-line message, a bad timestamp and NA tokens.
        fh.write('r1,o1,5,NA,"first line\nsecond, with ""quotes""",2022-01-01 00:00:00,not a date\n')
        fh.write("r2,o2,,,,2022-01-02 00:00:00,2022-01-03 10:00:00\n")
    rows = load_sources(spark, root, ["order_reviews"], fmt="csv")["order_reviews"].orderBy("review_id").collect()
    assert len(rows) == 2
    assert rows[0]["review_comment_message"] == 'first line\nsecond, with "quotes"'
    assert rows[0]["review_comment_title"] is None and rows[0]["review_answer_timestamp"] is None
    assert rows[1]["review_score"] is None


def test_writing_jobs_report_what_they_wrote(spark, sf001):
    out = tempfile.mkdtemp(prefix="jobs-")
    manifest = {r["table_name"]: r["row_count"] for r in build_model(spark, sf001, f"{out}/model").collect()}
    assert len(manifest) == 12
    assert manifest["fact_orders"] == spark.read.parquet(f"{sf001}/order_records.parquet").count()
    assert spark.read.parquet(f"{out}/model/relationship_checks").count() == 17
    assert spark.read.parquet(f"{out}/model/data_quality_audit").count() == 9
    reports = {r["report_name"]: r["row_count"] for r in publish_reports(spark, sf001, f"{out}/reports").collect()}
    assert len(reports) == 10 and reports["region_sales"] == reports["state_sales"]
    kpis = kpi_dashboard(spark, sf001, f"{out}/dashboard").collect()
    assert len(kpis) == 1
    lines = spark.read.text(f"{out}/dashboard/data").count()
    assert lines > 8
    exported = {r["table_name"]: r["row_count"] for r in export_model_csv(spark, sf001, f"{out}/csv").collect()}
    assert exported == manifest


def test_model_views_answer_sql(spark, sf001):
    from mercato.plans.model import Model
    from mercato.plans.publish import register_views

    names = register_views(Model.from_root(spark, sf001))
    assert len(names) == 12
    got = spark.sql(
        "SELECT count(*) AS n FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id"
    ).collect()[0]["n"]
    assert got == spark.read.parquet(f"{sf001}/order_records.parquet").count() - spark.sql(
        "SELECT count(*) FROM fact_orders WHERE customer_unique_id IS NULL"
    ).collect()[0][0]


def test_published_reports_load_back(spark, sf001):
    from mercato.plans.publish import MissingReportsError, load_published, publish_reports

    out = tempfile.mkdtemp(prefix="published-")
    with pytest.raises(MissingReportsError) as err:
        load_published(spark, out)
    assert "monthly_sales" in err.value.missing and "dashboard_metrics" in err.value.missing
    publish_reports(spark, sf001, out)
    tables = load_published(spark, out)
    assert tables["monthly_sales"].count() > 0 and tables["dashboard_metrics"].count() == 1


def test_build_model_writes_nothing_on_a_repeated_lookup_key(spark, sf001):
    from mercato.plans.saved_model import DuplicateLookupKeyError

    raw = tempfile.mkdtemp(prefix="dirty-")
    for name in RAW_SCHEMAS:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "products":
            df = df.unionByName(df.limit(1))
        df.write.parquet(f"{raw}/{name}.parquet")
    out = tempfile.mkdtemp(prefix="model-") + "/model"
    with pytest.raises(DuplicateLookupKeyError, match="products.product_id"):
        build_model(spark, raw, out)
    assert not os.path.exists(out)


def test_build_model_names_every_missing_table(spark, sf001):
    raw = tempfile.mkdtemp(prefix="partial-")
    for name in ("order_records", "order_items"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{raw}/{name}.parquet")
    with pytest.raises(MissingTablesError) as err:
        build_model(spark, raw, tempfile.mkdtemp(prefix="model-"))
    assert set(err.value.missing) == set(RAW_SCHEMAS) - {"order_records", "order_items"}


def test_written_orders_are_partitioned_by_month_and_load_back(spark, odd):
    from pyspark.sql import functions as F

    from mercato.plans.model import Model
    from mercato.plans.saved_model import load_model

    out = tempfile.mkdtemp(prefix="model-") + "/model"
    build_model(spark, odd, out)
    assert Model.from_root(spark, odd).fact_orders.where(F.col("purchase_month").isNull()).count() > 0
    folders = glob.glob(f"{out}/fact_orders/version=*/purchase_month=*")
    assert len(folders) > 10
    loaded = load_model(spark, out).fact_orders
    fresh = Model.from_root(spark, odd).fact_orders
    assert loaded.columns == fresh.columns
    assert loaded.exceptAll(fresh).count() == 0 and fresh.exceptAll(loaded).count() == 0
    pruned = loaded.where(F.col("purchase_month") == "2023-01")
    assert "PartitionFilters: [isnotnull(purchase_month" in pruned._jdf.queryExecution().executedPlan().toString()
