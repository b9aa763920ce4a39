"""Reading the raw tables.

Every table is read with its declared schema. A folder of raw tables is
either Parquet (``<root>/<name>.parquet``, a file or a folder of part files)
or headed CSV (``<root>/<name>.csv``). CSV comes in two kinds: ``csv`` from a
spreadsheet, where words such as NA stand for a missing value, and ``feed``,
where only an empty field without quotes does and all text stays as it is. Reading is lazy apart from Spark's file
listing, so a missing table is noticed at once; all missing tables are named
in one error.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources import sinks
from mercato.sources.schemas import RAW_SCHEMAS, RAW_TABLES


class MissingTablesError(FileNotFoundError):
    """Raised when one or more raw tables cannot be found under the root."""

    def __init__(self, root: str, missing: list[str]):
        self.root = root
        self.missing = missing
        super().__init__(f"missing raw tables under {root}: {', '.join(missing)}")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{'csv' if fmt == 'feed' else fmt}"


# Tokens that a spreadsheet-style CSV export uses for a missing value; all read as NULL.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "<NA>", "NaT")


# Only these have line breaks inside fields. A file read with multiLine can't be split.
TABLES_WITH_LINE_BREAKS = ("order_reviews",)


def _typed_from_text(name: str, text: Column, dtype: T.DataType) -> Column:
    """Lenient typing of a CSV text field: bad input becomes NULL instead of failing."""
    value = F.when(~text.isin(*NULL_TOKENS), text)
    if isinstance(dtype, T.StringType):
        return F.when(~text.isin(*NULL_TOKENS[1:]), text).alias(name)
    return value.try_cast(dtype).alias(name)


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool) -> DataFrame:
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select(*[_typed_from_text(f.name, F.col(f.name), f.dataType) for f in schema.fields])


def feed_text(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A headed CSV feed with every field as its text; an empty field without quotes is NULL."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in RAW_SCHEMAS[name].names])
    return sinks.read_csv_table(spark, table_path(root, name, "feed"), schema, name in TABLES_WITH_LINE_BREAKS)


def read_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema (columns in declared order)."""
    schema = RAW_SCHEMAS[name]
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return _read_csv(spark, path, schema, multi_line=name in TABLES_WITH_LINE_BREAKS)
    if fmt == "feed":
        return feed_text(spark, root, name).select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    raise ValueError(f"unsupported raw format: {fmt}")


def load_sources(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = RAW_TABLES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read the named raw tables; fail once, naming every table that is missing."""
    tables: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        try:
            tables[name] = read_source(spark, root, name, fmt)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                missing.append(name)
            else:
                raise
    if missing:
        raise MissingTablesError(root, missing)
    return tables


class Sources(Mapping[str, DataFrame]):
    """The raw tables of one root, read on first use and then shared."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> "Sources":
        """Wrap DataFrames that are already loaded (for example built in a test)."""
        src = cls(spark, "<in memory>")
        src._tables.update(tables)
        return src

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in RAW_SCHEMAS:
                raise KeyError(name)
            self._tables.update(load_sources(self.spark, self.root, [name], self.fmt))
        return self._tables[name]

    def __iter__(self):
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)

    def require(self, names: Iterable[str] = RAW_TABLES) -> "Sources":
        """Resolve the named tables now, failing with the full list of missing ones."""
        wanted = [n for n in names if n not in self._tables]
        self._tables.update(load_sources(self.spark, self.root, wanted, self.fmt))
        return self
