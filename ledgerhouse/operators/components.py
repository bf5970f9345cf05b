"""Groups of linked rows in a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.sources.store import TableStore


def linked_groups(links: DataFrame, store: TableStore) -> DataFrame:
    """The group of every node that has a link: columns ``node`` and ``root``, one node for the whole group.

    ``links`` has columns ``a`` and ``b``; direction and repeats don't matter, and loops and NULL ends are ignored.

    In each round every node moves to the neighbour (or itself) that comes first in a random order, and links are
    redrawn between those. At least a constant share of the nodes disappears each time, so the number of rounds grows
    with the logarithm of the number of nodes, long chains included.
    """
    links = links.select("a", "b").where("a <> b")
    links = store.stage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    turn = 0
    while not links.isEmpty():
        turn += 1
        place = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("place"), F.col(c).alias("node"))
        first = links.groupBy("a").agg(F.min(place("b")).alias("first"))
        moves = store.stage(first.select("a", F.least("first", place("a"))["node"].alias("to")), "moves")
        groups = groups.join(moves, F.col("root") == F.col("a"), "left").select("node", F.coalesce("to", "root").alias("root"))
        groups = store.stage(groups, "groups")
        ends = moves.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = links.join(moves, "a").join(ends, "b").select(F.col("to").alias("a"), F.col("to_b").alias("b"))
        links = store.stage(links.where("a <> b").distinct(), "links")
    return groups
