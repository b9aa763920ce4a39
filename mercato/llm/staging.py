"""Written intermediate tables.

A step whose result is read more than once, or that ends an iteration, is
written to the folder that the cluster shares (``spark.checkpoint.dir``) and read
back. A lost executor then costs a re-read, not a re-run, and both sides of a
join on such tables are plain scans, which adaptive execution can split where a
key is hot.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a temporary folder only on a local master without one."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="mercato-staging-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own under the shared folder, removed when the session's JVM ends."""
    path = f"{shared_folder(spark)}/mercato-{uuid.uuid4().hex}/{label}"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path.getParent())
    return path


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read back."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """A text column as its UTF-8 bytes, which Python reads without decoding."""
    return F.col(column).cast("binary")
