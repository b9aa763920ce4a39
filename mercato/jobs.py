"""Jobs: each takes a Spark session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each builds the
model lazily over the raw tables under ``root`` and returns the result;
nothing is collected to the driver. Model tables, the audit, the checks, the
quarantined lines and the headline rows are also written as tables (replacing
earlier ones) under ``<output>/tables/`` and returned as written; the model
build, report publishing, exports and streams write their own folders. The
output root is the session's, see ``mercato.session.output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import quality
from mercato.plans import (
    cube, exploration, ingest, measures, operations, progress, publish, reports, risk, saved_model, scope, wording,
)
from mercato.plans.model import Model
from mercato.plans.scope import Scope, ScopedModel
from mercato.session import output_dir
from mercato.sources import sinks
from mercato.sources.schemas import RAW_TABLES
from mercato.sources.tables import Sources
from mercato.streaming import fact_orders as fact_orders_stream
from mercato.streaming import monthly_sales as monthly_sales_stream


def _model(spark: SparkSession, root: str) -> Model:
    return Model.from_root(spark, root)


def _written(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet", order: list[str] | None = None) -> DataFrame:
    """Write a result as the table ``name`` under the output folder (replacing it) and return the written table."""
    path = f"{output_dir(spark)}/tables/{name}"
    if fmt == "csv":
        sinks.write_csv(df, path)
        table = sinks.read_csv_table(spark, path, df.schema)
    else:
        sinks.write_parquet(df, path)
        table = spark.read.parquet(path)
    return table.orderBy(*order) if order else table


# ---------------------------------------------------------------- model tables


def dim_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _model(spark, root).dim_geolocation, "dim_geolocation")


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _model(spark, root).dim_customers, "dim_customers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _model(spark, root).dim_products, "dim_products")


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _model(spark, root).dim_category, "dim_category", order=["category_english"])


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _model(spark, root).dim_date, "dim_date")


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _model(spark, root).dim_sellers, "dim_sellers")


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _model(spark, root).fact_orders, "fact_orders")


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _model(spark, root).fact_order_items, "fact_order_items")


def fact_payments(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _model(spark, root).fact_payments, "fact_payments")


def fact_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _model(spark, root).fact_reviews, "fact_reviews")


def fact_reviews_by_order(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _model(spark, root).fact_reviews_by_order, "fact_reviews_by_order")


def fact_order_category(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _model(spark, root).fact_order_category, "fact_order_category")


# ---------------------------------------------------------------- reports


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_lines(_model(spark, root))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_sales(_model(spark, root))


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_sales(_model(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products(_model(spark, root))


def state_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_sales(_model(spark, root))


def delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_kpis(_model(spark, root))


def review_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.review_distribution(_model(spark, root))


def category_review_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders per display category and order-level mean review score."""
    return reports.category_review_distribution(_model(spark, root))


def delivery_review(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_review(_model(spark, root))


def payment_methods(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_methods(_model(spark, root))


def installment_patterns(spark: SparkSession, root: str) -> DataFrame:
    return reports.installment_patterns(_model(spark, root))


def category_delivery(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_delivery(_model(spark, root))


def slowest_categories(spark: SparkSession, root: str) -> DataFrame:
    return reports.slowest_categories(_model(spark, root))


def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_metrics(_model(spark, root))


def repeat_buyer_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeat_buyer_rate(_model(spark, root))


def delivery_by_lateness(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_by_lateness(_model(spark, root))


def revenue_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_kpis(_model(spark, root))


def review_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.review_kpis(_model(spark, root))


def headline_summary(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, reports.headline_summary(_model(spark, root)), "headline_summary")


def revenue_leaders(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_leaders(_model(spark, root))


def dashboard_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The KPI row, also written as the headed CSV ``dashboard_metrics`` that the aggregate-only dashboard reads."""
    return _written(spark, reports.dashboard_metrics(_model(spark, root)), "dashboard_metrics", fmt="csv")


# ---------------------------------------------------------------- data quality


def audit_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    audit = quality.audit_tables(_model(spark, root).sources.require(RAW_TABLES))
    return _written(spark, audit, "data_quality_audit")


def relationship_checks(spark: SparkSession, root: str) -> DataFrame:
    checks = quality.relationship_checks(_model(spark, root).sources.require(RAW_TABLES))
    return _written(spark, checks, "relationship_checks")


def orphan_item_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _model(spark, root).sources
    lines = quality.orphan_item_lines(t["order_items"], t["order_records"], t["products"], t["sellers"])
    return _written(spark, lines, "orphan_item_lines")


# ---------------------------------------------------------------- dashboard scope (default filters)


def _scoped(spark: SparkSession, root: str, s: Scope | None = None) -> ScopedModel:
    return ScopedModel(_model(spark, root), s or Scope())


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return scope.filter_options(_model(spark, root))


def scoped_orders(spark: SparkSession, root: str) -> DataFrame:
    return scope.scoped_orders(_scoped(spark, root))


def scoped_kpis(spark: SparkSession, root: str) -> DataFrame:
    return scope.scoped_kpis(_scoped(spark, root))


def scoped_monthly(spark: SparkSession, root: str) -> DataFrame:
    return scope.scoped_monthly(_scoped(spark, root))


def scoped_experience(spark: SparkSession, root: str) -> DataFrame:
    return scope.scoped_experience(_scoped(spark, root))


def scoped_categories(spark: SparkSession, root: str) -> DataFrame:
    return scope.scoped_categories(_scoped(spark, root))


def scoped_top_products(spark: SparkSession, root: str) -> DataFrame:
    return scope.scoped_top_products(_scoped(spark, root))


def scoped_states(spark: SparkSession, root: str) -> DataFrame:
    return scope.scoped_states(_scoped(spark, root))


def delivery_review_points(spark: SparkSession, root: str) -> DataFrame:
    return scope.delivery_review_points(_scoped(spark, root))


def scoped_category_delivery(spark: SparkSession, root: str) -> DataFrame:
    return scope.scoped_category_delivery(_scoped(spark, root))


def scoped_category_reviews(spark: SparkSession, root: str) -> DataFrame:
    return scope.scoped_category_reviews(_scoped(spark, root))


def scoped_review_scores(spark: SparkSession, root: str) -> DataFrame:
    return scope.scoped_review_scores(_scoped(spark, root))


def scoped_payments(spark: SparkSession, root: str) -> DataFrame:
    return scope.scoped_payments(_scoped(spark, root))


# ---------------------------------------------------------------- measures


def measure_summary(spark: SparkSession, root: str) -> DataFrame:
    return measures.measure_summary(_model(spark, root))


def monthly_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.monthly_measures(_model(spark, root))


def status_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.status_measures(_model(spark, root))


def category_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.category_measures(_model(spark, root))


def seller_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.seller_measures(_model(spark, root))


def customer_geography_state(spark: SparkSession, root: str) -> DataFrame:
    return measures.customer_geography_state(_model(spark, root))


def customer_geography_prefix(spark: SparkSession, root: str) -> DataFrame:
    return measures.customer_geography_prefix(_model(spark, root))


def customer_city_geography(spark: SparkSession, root: str) -> DataFrame:
    return measures.customer_city_geography(_model(spark, root))


def payment_type_by_month(spark: SparkSession, root: str) -> DataFrame:
    return measures.payment_type_by_month(_model(spark, root))


def seller_state_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.seller_state_measures(_model(spark, root))


def quarterly_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.quarterly_measures(_model(spark, root))


def sliced_measures(spark: SparkSession, root: str) -> DataFrame:
    """Slicers at their defaults (no payment-type or score filter)."""
    return measures.sliced_measures(_model(spark, root))


# ---------------------------------------------------------------- exploration


def approx_geolocation_medians(spark: SparkSession, root: str) -> DataFrame:
    return exploration.approx_geolocation_medians(_model(spark, root))


def approx_state_buyers(spark: SparkSession, root: str) -> DataFrame:
    return exploration.approx_state_buyers(_model(spark, root))


# ---------------------------------------------------------------- jobs that write


def build_model(spark: SparkSession, root: str) -> DataFrame:
    return publish.build_model(spark, root)


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    return publish.publish_reports(spark, root)


def kpi_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return publish.kpi_dashboard(spark, root)


def export_model_csv(spark: SparkSession, root: str) -> DataFrame:
    return publish.export_model_csv(spark, root)


# ---------------------------------------------------------------- streams


def stream_fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order and customer records under ``root`` into fact_orders; return the current table."""
    return fact_orders_stream.stream_fact_orders(spark, root)


def stream_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stream the orders and item lines under ``root`` into monthly sales; return the current result."""
    return monthly_sales_stream.stream_monthly_sales(spark, root)


# ---------------------------------------------------------------- retention, baskets, payments, shipping


def buyer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return operations.buyer_cohorts(_model(spark, root))


def category_pairs(spark: SparkSession, root: str) -> DataFrame:
    return operations.category_pairs(_model(spark, root))


def overview_measures(spark: SparkSession, root: str) -> DataFrame:
    return operations.overview_measures(_model(spark, root))


def measure_cube(spark: SparkSession, root: str) -> DataFrame:
    return cube.measure_cube(_model(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return operations.payment_reconciliation(_model(spark, root))


def seller_handover(spark: SparkSession, root: str) -> DataFrame:
    return operations.seller_handover(_model(spark, root))


def shipping_lanes(spark: SparkSession, root: str) -> DataFrame:
    return operations.shipping_lanes(_model(spark, root))


def open_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    return progress.open_orders_by_day(_model(spark, root))


def delivery_stages(spark: SparkSession, root: str) -> DataFrame:
    return progress.delivery_stages(_model(spark, root))


def review_words(spark: SparkSession, root: str) -> DataFrame:
    return wording.review_words(_model(spark, root))


def standard_cities(spark: SparkSession, root: str) -> DataFrame:
    return wording.standard_cities(_model(spark, root))


def late_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    return risk.late_delivery_risk(_model(spark, root))


# ---------------------------------------------------------------- loading and updating


def ingest_csv_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Load headed CSV feeds into ``<output>/sources``, which every other job can read."""
    return ingest.ingest_csv_feeds(spark, root)


def reports_from_model(spark: SparkSession, root: str) -> DataFrame:
    return publish.reports_from_model(spark, root)


def refresh_model(spark: SparkSession, root: str) -> DataFrame:
    """Update the model under ``<output>/model`` with the delivery in ``root``."""
    return saved_model.refresh_model(Sources(spark, root), f"{output_dir(spark)}/model")
