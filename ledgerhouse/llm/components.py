"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.staging import stage


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of each node to the least node among them and itself.

    With ``both_ways`` only the larger neighbours move (their links shorten towards
    the least node); otherwise the smaller ones and the node itself do.
    """
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # grouped before the join, so a node with very many links sends one row per task
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = edges.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``edges`` has columns ``a`` and ``b`` of one comparable type; direction, repeats,
    loops and links with a null end change nothing. Returns one row per node with its
    ``component``, the least node in it. An empty table of links gives an empty table.

    Alternates two steps that tie nodes to ever smaller neighbours until every node is
    tied to the least node of its component; the number of passes grows with the
    logarithm of the number of nodes. Each pass is written to the shared folder.
    """
    edges = stage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    marks = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before, now = None, edges.agg(*marks).first()
    while now != before and now[0]:
        edges = stage(_to_least(_to_least(edges, True), False), "links")
        before, now = now, edges.agg(*marks).first()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
