"""Shared pieces of the streaming jobs: file-stream sources, batch logs and locations.

Raw records land as Parquet in a folder. What starts with the table name is the
table's: one file (``order_records.parquet``), a folder of part files under that
name, or files and folders that land over time (``order_records-0001.parquet``, ...). Each job runs a Structured Streaming query
whose ``foreachBatch`` writes everything it produces for micro-batch ``N`` into
folders named after ``N`` (replacing them if the batch is replayed after a
failure), and reads earlier batches only. A replayed batch therefore rewrites
exactly what it wrote before: no record is lost or counted twice, and a
restart resumes from the checkpoint, kept beside the job's output.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import output_dir
from mercato.sources.schemas import RAW_SCHEMAS
from mercato.sources.tables import MissingTablesError

BATCH = "batch"


def source_id(root: str) -> str:
    """A short stable name for an input folder, so that outputs of different inputs never mix."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def stream_locations(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    """(output folder, streaming checkpoint folder) of one job over one input folder.

    The checkpoint lives inside the job's output folder, so the record of what
    was processed and what was written always move, and survive, together.
    """
    base = f"{output_dir(spark)}/streams/{job}/{source_id(root)}"
    return base, f"{base}/_checkpoint"


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one raw table's Parquet files in ``folder``, with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def require_input(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Fail, naming the tables, if none of them has any input yet; one may land before another."""
    for name in names:
        try:
            spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}*.parquet")
            return
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
    raise MissingTablesError(folder, names)


def tagged_union(streams: dict[str, tuple[DataFrame, list[str]]], columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """One stream of all inputs: a ``kind`` tag plus the union of the listed columns (NULL where absent)."""
    parts = []
    for kind, (df, present) in streams.items():
        parts.append(
            df.select(
                F.lit(kind).alias("kind"),
                *[(F.col(c) if c in present else F.lit(None).cast(t)).alias(c) for c, t in columns],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_folder(base: str, log: str, batch_id: int) -> str:
    return f"{base}/{log}/{BATCH}_{batch_id:012d}"


def write_batch(df: DataFrame, base: str, log: str, batch_id: int) -> None:
    """Write (or on a replay, rewrite) one micro-batch's rows of a log."""
    df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(batch_folder(base, log, batch_id))


def seed_logs(spark: SparkSession, base: str, logs: dict[str, T.StructType]) -> None:
    """Give every log an empty folder beside its batches, so that reading a log never meets a missing path."""
    for log, schema in logs.items():
        empty = spark.createDataFrame([], schema).withColumn(BATCH, F.lit(None).cast("long"))
        empty.write.mode("overwrite").parquet(f"{base}/{log}/{BATCH}_seed")


def read_log(spark: SparkSession, base: str, log: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows of a log (optionally only of batches before ``before``), empty if nothing was written yet."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        df = spark.read.schema(full).parquet(f"{base}/{log}/{BATCH}_*")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise
    return df.where(F.col(BATCH) < before) if before is not None else df


def run_available(query_builder, checkpoint: str, name: str):
    """Start the stream, process all input available now, and wait for it to finish."""
    query = query_builder.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
