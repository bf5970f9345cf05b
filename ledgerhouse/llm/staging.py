"""Intermediate tables in the cluster's shared folder.

A staged table cuts the lineage: a later failure re-reads finished files instead
of repeating the work, and a table used twice is computed once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.session import shared_dir

#: A table whose rows take at most this many bytes may be sent to every executor.
BROADCAST_BYTES = 32 << 20


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return the table read from there."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hint_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a staged table for broadcast when its counted rows fit ``BROADCAST_BYTES``.

    A larger table comes back unmarked, and the same join then shuffles.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def sample_groups(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """At most ``size`` rows of each group, those whose ``key`` has the lowest hashes.

    Groups are few, such as labels or languages. They are counted first, so that few more
    rows than wanted are shuffled and put in order, whatever the size of a group. Reruns agree.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / F.lit(float(1 << 40))
    totals = rows.groupBy(group).agg(F.count("*").alias("_total"))
    near = rows.join(F.broadcast(totals), group).where(place * F.col("_total") < size * 1.2 + 100)
    order = Window.partitionBy(group).orderBy(place, key)
    return near.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= size).select(rows.columns)
