"""Exact search for the vectors with the highest inner product, by dual-tree search over cover trees.

Queries and candidates are dealt into blocks, and each pair of blocks is searched on its
own. There, both sides are put into cover trees: a node has a centre and a radius that
covers all vectors below it. For two nodes, centres and radii bound every inner product
between them; a pair is left out if the bound is below the worst k-th score that any query of the
query node has so far. The best of all blocks are then merged.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.staging import stage

#: Vectors in a block of each side.
QUERY_BLOCK = 2048
BLOCK = 16384
#: Vectors in a leaf of each tree, and branches of a node.
QUERY_LEAF = 64
LEAF = 256
BRANCHES = 16


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)

    @property
    def length(self) -> float:
        return float(np.sqrt(self.centre @ self.centre))


def cover_tree(x: np.ndarray, rows: np.ndarray, leaf: int, keep: int | None = None) -> Node:
    """A tree over ``x[rows]``, whose rows ascend by id.

    Children of a node are at least half its radius apart. Once a node has ``BRANCHES``
    children, what they don't cover at half the radius goes to the nearest, and their radii grow to
    what they hold. Of equal vectors only the first ``keep`` rows stay, as no others can be among
    the best.
    """
    centre = x[rows[0]]
    far = np.sqrt(((x[rows] - centre) ** 2).sum(axis=1))
    node = Node(centre, float(far.max()), rows)
    if node.radius == 0:
        node.rows = rows[:keep]
        return node
    if len(rows) <= leaf:
        return node
    nearest, at = np.zeros(len(rows), int), far.copy()
    for child in range(1, BRANCHES):
        furthest = int(at.argmax())
        if at[furthest] <= node.radius / 2:
            break
        away = np.sqrt(((x[rows] - x[rows[furthest]]) ** 2).sum(axis=1))
        closer = away < at
        nearest[closer], at[closer] = child, away[closer]
    node.children = [cover_tree(x, rows[nearest == c], leaf, keep) for c in np.unique(nearest)]
    return node


def _bound(q: Node, x: Node) -> float:
    """No inner product between vectors below the two nodes is higher."""
    return float(q.centre @ x.centre) + q.radius * x.length + x.radius * q.length + q.radius * x.radius


def dual_tree_search(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query and their ids, ties to the smaller id; -1 where there are fewer.

    ``ids`` ascend. A query isn't compared with the row of its own id. Vectors hold whole numbers.
    """
    none = np.iinfo(np.int64)
    scores = np.full((len(queries), k), none.min)
    found = np.full((len(queries), k), none.max)
    exact = float(np.abs(queries).max()) * float(np.abs(x).max()) * x.shape[1] < 2**53
    product = (queries.astype(float), x.astype(float)) if exact else (queries, x)
    tree_q = cover_tree(queries.astype(float), np.arange(len(queries)), QUERY_LEAF)
    tree_x = cover_tree(x.astype(float), np.arange(len(x)), LEAF, k + 1)
    slack = 1 + 1e-9 * (tree_q.length + tree_q.radius) * (tree_x.length + tree_x.radius)

    order, heap = 0, [(-_bound(tree_q, tree_x), 0, tree_q, tree_x)]
    while heap:
        bound, _, q, c = heapq.heappop(heap)
        if -bound + slack < scores[q.rows, -1].min():
            continue
        if q.children or c.children:
            split_q = q.children and (not c.children or q.radius > c.radius)
            for a, b in [(a, c) for a in q.children] if split_q else [(q, b) for b in c.children]:
                order += 1
                heapq.heappush(heap, (-_bound(a, b), order, a, b))
            continue
        new = (product[0][q.rows] @ product[1][c.rows].T).astype(np.int64)
        own = query_ids[q.rows][:, None] == ids[c.rows]
        better = np.flatnonzero(((new >= scores[q.rows, -1:]) & ~own).any(axis=1))
        if len(better):
            at = q.rows[better]
            s = np.hstack([scores[at], np.where(own, none.min, new)[better]])
            i = np.hstack([found[at], np.where(own, none.max, ids[c.rows])[better]])
            best = np.lexsort((i, -s.astype(float) if exact else ~s), axis=1)[:, :k]
            scores[at], found[at] = np.take_along_axis(s, best, 1), np.take_along_axis(i, best, 1)
    return scores, np.where(found == none.max, -1, found)


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query its ``k`` best rows (all, if fewer): ``query_id``, ``rank`` from 1, the id and ``score``.

    Queries are the rows for which ``is_query`` holds; candidates are all rows but the query's own. The
    vector column is an array of whole numbers. Null vectors, vectors with a null and rows
    with a null id take no part; vectors are compared with those of the same length. Ids are whole
    numbers; rows that repeat an id and its vector count once.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<bigint>").alias("x"), is_query.alias("query"))
    rows = stage(rows.where("id is not null and x is not null and size(x) > 0 and not exists(x, v -> v is null)").distinct(), "vectors")
    total, asked = rows.select(F.count("*"), F.count_if("query")).first()
    blocks, query_blocks = -(-total // BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("id", "x", F.lit(False).alias("query"), deal(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.where("query").select("id", "x", "query", every(blocks).alias("block"), deal(query_blocks).alias("query_block"))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id")
        q, c = pdf[pdf["query"]], pdf[~pdf["query"]]
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "found": [], "score": []}, dtype="int64")
        ids = q.id.to_numpy()
        scores, found = dual_tree_search(np.stack(q.x), ids, np.stack(c.x), c.id.to_numpy(), k)
        out = pd.DataFrame({"query_id": np.repeat(ids, k), "found": found.ravel(), "score": scores.ravel()})
        return out[out.score != np.iinfo(np.int64).min]

    pairs = candidates.unionByName(queries).groupBy("block", "query_block", F.size("x").alias("length"))
    best = pairs.applyInPandas(search, "query_id bigint, found bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("found").alias(id_col), "score")
    )
