"""Session-level locations and settings.

Jobs write their tables and staging data under the shared folder the cluster
names in ``spark.checkpoint.dir``, so every executor can read what another
wrote and a lost executor never loses a finished table.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and shuffle
# sizes at runtime and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or a directory set on the
    SparkContext). Only when neither is set is one derived from the session's
    table location, ``spark.sql.warehouse.dir``, and registered as the
    checkpoint directory.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution where the session allows runtime changes."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
