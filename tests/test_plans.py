"""Plan shape: no Python UDFs, filters and column pruning reach the Parquet scan, no stray cartesian products."""

from __future__ import annotations

import pytest

from mercato import jobs
from mercato.operators import quality


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    "monthly_sales", "category_sales", "top_products", "state_sales", "customer_metrics", "fact_order_category",
    "dim_geolocation", "scoped_kpis", "scoped_states", "measure_summary", "monthly_measures", "relationship_checks",
    "audit_raw_tables", "approx_state_buyers", "category_measures",
]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_udfs(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text, marker


def test_filter_and_columns_reach_scan(spark, sf001):
    df = jobs.monthly_sales(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in text
    assert "ReadSchema: struct<order_id:string,price:decimal(12,2)>" in text


def test_cartesian_products_only_between_one_row_aggregates(spark, sf001):
    for name in ("headline_summary", "dashboard_metrics", "measure_summary", "scoped_kpis"):
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in text


def test_duplicate_rows_are_counted_without_moving_their_texts(spark):
    reviews = spark.createDataFrame([("r1", "text"), ("r1", "text"), ("r1", None)], "review_id string, review_comment_message string")
    audit = quality.profile_table("order_reviews", reviews)
    exchanges = [line for line in audit._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("review_comment_message" in line for line in exchanges)
    assert audit.first().duplicate_full_rows == 1
