"""Session helpers: where jobs write, and a session configured for large inputs.

The output folder comes from the session so that on a cluster it is the shared
folder the cluster is configured with: ``mercato.output.dir`` (a session
setting) is the root for written tables; when unset,
``<spark.sql.warehouse.dir>/mercato`` is used.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "mercato.output.dir"


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return f"{warehouse.rstrip('/')}/mercato"


# Settings for large inputs on many executors. Adaptive execution re-plans at run
# time: it coalesces small shuffle partitions, splits skewed join partitions and
# turns a join into a broadcast only when the measured side is under the
# threshold (the size check behind every broadcast that is not hinted).
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "mercato", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the cluster settings above; values passed in ``conf`` replace them.

    Size ``spark.sql.shuffle.partitions`` to the input (about 256 MB of shuffle data
    per partition); adaptive execution coalesces it down when a stage is smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(CLUSTER_SETTINGS)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
