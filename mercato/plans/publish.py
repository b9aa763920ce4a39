"""Jobs that write: the model build, report publishing, the dashboard data and the CSV export.

Each returns a small manifest of what it wrote. Written tables replace the
earlier ones at the same place, once their rows are computed. Publishing, the dashboard
and the export read the raw tables, or with ``saved`` the model that was built there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators import quality
from mercato.plans import reports
from mercato.plans.model import MODEL_TABLES, Model
from mercato.plans.saved_model import load_model, write_model
from mercato.session import output_dir
from mercato.sources import sinks
from mercato.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from mercato.sources.tables import Sources


def build_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the nine raw tables, build and write the twelve model tables, the audit and the checks.

    Tables are written in dependency order and later tables are built from the
    written ones, which cuts lineage (a lost executor recomputes from storage,
    not from the raw inputs) and computes shared pieces such as the medians once.
    Readers of the saved model (``load_model``) see all twelve change at once.
    """
    out = (out or f"{output_dir(spark)}/model").rstrip("/")
    sources = Sources(spark, root).require(RAW_TABLES)
    counts = write_model(sources, out)
    sinks.write_parquet(quality.audit_tables(sources), f"{out}/data_quality_audit")
    sinks.write_parquet(quality.relationship_checks(sources), f"{out}/relationship_checks")
    return sinks.manifest(spark, counts, "table_name")


def _empty_sources(spark: SparkSession) -> dict[str, DataFrame]:
    return {n: spark.createDataFrame([], s) for n, s in RAW_SCHEMAS.items()}


# Model pieces that most reports read; kept in executor storage while a job publishes.
SHARED_BY_REPORTS = ("order_facts", "fact_order_items", "fact_reviews_by_order")

PUBLISHED_REPORTS = (
    "monthly_sales",
    "category_sales",
    "top_products",
    "state_sales",
    "payment_methods",
    "review_distribution",
    "delivery_review",
    "category_delivery",
    "customer_metrics",
)


def publish_reports(spark: SparkSession, root: str, out: str | None = None, saved: str | None = None) -> DataFrame:
    """Write the nine reports (and state sales again as region sales) as headed CSV; return a manifest.

    The headline summary and the revenue leaders are written beside them.
    """
    out = (out or f"{output_dir(spark)}/reports").rstrip("/")
    m = load_model(spark, saved) if saved else Model.from_root(spark, root)
    counts: list[tuple[str, int]] = []
    with m.persisted(*SHARED_BY_REPORTS):
        for name in PUBLISHED_REPORTS:
            counts.append((name, sinks.write_csv(getattr(reports, name)(m), f"{out}/{name}")))
            if name == "state_sales":
                written = sinks.read_csv_table(spark, f"{out}/state_sales", reports.state_sales(m).schema)
                counts.append(("region_sales", sinks.write_csv(written, f"{out}/region_sales")))
        sinks.write_csv(reports.headline_summary(m), f"{out}/headline_summary")
        sinks.write_csv(reports.revenue_leaders(m), f"{out}/revenue_leaders")
        sinks.write_csv(reports.dashboard_metrics(m), f"{out}/dashboard_metrics")
    return sinks.manifest(spark, counts, "report_name")


VALUE_COLUMNS = ("product_revenue", "recorded_payment_value", "delivered_product_revenue")


def reports_from_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the model, then compute and write the nine reports from the saved tables alone.

    Returns control totals per written report: its rows, its orders and, where it has one, the sum
    of its money column.
    """
    out = (out or output_dir(spark)).rstrip("/")
    build_model(spark, root, f"{out}/model")
    m = load_model(spark, f"{out}/model")
    totals = []
    for name in PUBLISHED_REPORTS:
        path = f"{out}/report_tables/{name}"
        sinks.write_parquet(getattr(reports, name)(m), path)
        report = spark.read.parquet(path)
        orders = "orders_using_method" if name == "payment_methods" else "orders"
        value = next((F.sum(c) for c in VALUE_COLUMNS if c in report.columns), F.lit(None))
        totals.append(report.agg(
            F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count"),
            F.sum(orders).alias("orders_total"), value.cast("decimal(22,2)").alias("value_total"),
        ))
    return reduce(DataFrame.unionByName, totals)


DASHBOARD_REPORTS = (
    "monthly_sales",
    "category_sales",
    "top_products",
    "state_sales",
    "payment_methods",
    "review_distribution",
    "delivery_review",
    "category_delivery",
)


def kpi_dashboard(spark: SparkSession, root: str, out: str | None = None, saved: str | None = None) -> DataFrame:
    """Write the static dashboard's data (eight reports and the KPI row as JSON records); return the KPI row.

    The KPI row is also kept as a one-row table, which is what the job returns.

    Every record is one JSON line ``{"report": ..., "data": {...}}``; all parts are
    aggregates, so the data file stays small whatever the input size.
    """
    out = (out or f"{output_dir(spark)}/dashboard").rstrip("/")
    m = load_model(spark, saved) if saved else Model.from_root(spark, root)
    with m.persisted(*SHARED_BY_REPORTS):
        kpis = reports.kpi_row(m)
        parts = [sinks.json_records(getattr(reports, name)(m), name) for name in DASHBOARD_REPORTS]
        parts.append(sinks.json_records(kpis, "kpis"))
        sinks.write_text(reduce(DataFrame.unionByName, parts).repartition(1), f"{out}/data")
        sinks.write_parquet(kpis, f"{out}/kpis")
    return spark.read.parquet(f"{out}/kpis")


def export_model_csv(spark: SparkSession, root: str, out: str | None = None, saved: str | None = None) -> DataFrame:
    """Export the twelve model tables as headed CSV folders that round-trip exactly; return a manifest."""
    out = (out or f"{output_dir(spark)}/model_csv").rstrip("/")
    m = load_model(spark, saved) if saved else Model.from_root(spark, root)
    with m.persisted("dim_geolocation", "dim_products", "order_facts", "fact_order_items", "fact_reviews_by_order"):
        counts = [(name, sinks.write_csv(m[name], f"{out}/{name}")) for name in MODEL_TABLES]
    return sinks.manifest(spark, counts, "table_name")


def register_views(m: Model) -> list[str]:
    """Make the twelve model tables queryable with ``spark.sql`` under their own names."""
    for name in MODEL_TABLES:
        m[name].createOrReplaceTempView(name)
    return list(MODEL_TABLES)


class MissingReportsError(FileNotFoundError):
    """Raised when published reports are missing; names every missing one."""

    def __init__(self, folder: str, missing: list[str]):
        self.folder = folder
        self.missing = missing
        super().__init__(f"missing published reports under {folder}: {', '.join(missing)}")


def report_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """The column types of the published reports (taken from their plans over empty tables)."""
    m = Model(Sources.of(spark, _empty_sources(spark)))
    names = (*PUBLISHED_REPORTS, "dashboard_metrics")
    return {name: getattr(reports, name)(m).schema for name in names}


def load_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the published reports (and the KPI row) when no detailed model is available.

    Fails once, naming every report that is missing.
    """
    tables: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name, schema in report_schemas(spark).items():
        try:
            tables[name] = sinks.read_csv_table(spark, f"{folder.rstrip('/')}/{name}", schema)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingReportsError(folder, missing)
    return tables
