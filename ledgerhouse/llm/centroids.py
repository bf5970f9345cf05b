"""K-means clustering of whole-number vectors, exact, with bounds that save most distances.

Each vector keeps, for every centroid, the distance at its last evaluation and the round in which that was. A centroid that
has since moved by a total displacement of length ``d`` is now at most ``d`` nearer or further. The displacement is taken
between the two positions, not summed over the rounds between them, so centroids that swing back loosen nothing; for this
the centroids of all rounds are kept. Only where the loosened bounds leave the nearest centroid open are
distances computed anew. Centroids are whole numbers too, so sums and distances have no rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.staging import stage

#: Vectors compared at once.
ROWS = 4096
#: Components must be smaller than this in magnitude, so that squared distances of up to 1,024 of them fit in 64 bits.
LIMIT = 1 << 25
#: Relative error allowed for in bounds, far above that of their arithmetic.
SLACK = 1e-9

STATE = "x array<bigint>, cluster int, before int, distance bigint, seen array<int>, far array<double>, computed bigint"


@dataclass
class Clustering:
    """Clustered vectors and their final centroids.

    ``vectors`` has the id column, ``cluster``, ``distance`` (squared) and ``computed``, the number of distances that were
    computed for the vector in all rounds. ``inertia`` has the sum of distances of each cluster.
    """

    vectors: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def nearest(x: np.ndarray, history: np.ndarray, cluster: np.ndarray, seen: np.ndarray, far: np.ndarray):
    """Assign vectors to the nearest of the newest centroids, ties to the smaller number.

    ``history[r, j]`` is centroid ``j`` in round ``r``, ``far[i, j]`` the distance of vector ``i`` from it in round ``seen[i, j]``.
    Updates ``cluster``, ``seen`` and ``far`` in place; returns the squared distances and how many were computed for each vector.
    """
    now = len(history) - 1
    everyone, each = np.arange(len(x)), np.arange(history.shape[1])
    squares = lambda rows, of: ((x[rows] - history[now, of]) ** 2).sum(axis=1)

    def evaluate(rows: np.ndarray, of: np.ndarray) -> np.ndarray:
        found = squares(rows, of)
        far[rows, of], seen[rows, of] = np.sqrt(found.astype(float)), now
        return found

    moved = np.sqrt(((history - history[now]).astype(float) ** 2).sum(axis=2))
    own = evaluate(everyone, cluster)
    shift = moved[seen, each]
    least = far - shift - SLACK * (far + shift + 1)
    open_ = least <= far[everyone, cluster][:, None] * (1 + SLACK)
    open_[everyone, cluster] = False
    rows, of = np.nonzero(open_)
    best, at = own.copy(), cluster.copy()
    found = evaluate(rows, of)
    for j in each:
        which = of == j
        i, d = rows[which], found[which]
        better = (d < best[i]) | ((d == best[i]) & (j < at[i]))
        best[i[better]], at[i[better]] = d[better], j
    cluster[:] = at
    return best, 1 + open_.sum(axis=1)


def _assign(history: np.ndarray, dims: int):
    """A function that assigns Arrow batches of vectors and their bounds; batches without bounds are new."""
    k = history.shape[1]

    def flat(column: pa.Array, width: int, dtype: type) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, width)

    def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.ravel(), kind))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, ROWS):
                batch = whole.slice(begin, ROWS)
                x = flat(batch["x"], dims, np.int64)
                if "seen" in batch.schema.names:
                    before = batch["cluster"].to_numpy().astype(np.int32)
                    seen, far = flat(batch["seen"], k, np.int32), flat(batch["far"], k, float)
                    computed = batch["computed"].to_numpy()
                else:
                    before, computed = np.full(len(x), -1, np.int32), 0
                    seen, far = np.zeros((len(x), k), np.int32), np.zeros((len(x), k))
                cluster = np.maximum(before, 0)
                distance, new = nearest(x, history, cluster, seen, far)
                columns = [batch["id"], batch["x"], cluster, before, distance, lists(seen, pa.int32()), lists(far, pa.float64()), new + computed]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                    ["id", "x", "cluster", "before", "distance", "seen", "far", "computed"],
                )

    return assign


def _changes(state: DataFrame, dims: int) -> DataFrame:
    """For each cluster, by how much its number of vectors and their sum changed in the last round."""
    moved = state.where("cluster <> before")
    joined = moved.select(F.col("cluster").alias("c"), F.lit(1).alias("sign"), "x")
    left = moved.where("before >= 0").select(F.col("before").alias("c"), F.lit(-1).alias("sign"), "x")
    sums = [F.sum(F.col("sign") * F.col("x")[d]).alias(f"s{d}") for d in range(dims)]
    return joined.unionByName(left).groupBy("c").agg(F.sum("sign").alias("n"), *sums)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, first: Column, id_col: str = "vec_id", vector_col: str = "embedding") -> Clustering:
    """Cluster whole-number vectors of one length.

    The ``clusters`` vectors that come first in the order of ``first`` (ties by id, then vector) are the initial centroids, all of them if there are
    fewer vectors. Each round assigns every vector to its nearest centroid and replaces each
    centroid that has vectors by their mean, rounded down; at the end vectors are assigned once more. Null vectors and those with a null
    component take no part. Raises ValueError if lengths differ or a component reaches ``LIMIT``. Repeated rows count each time, null ids
    are kept. An empty table gives no centroids and no rows.

    Only centroids and sums for each cluster pass through the driver. Each round writes the vectors with their bounds to the shared folder.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("x"), first.alias("first"))
    rows = stage(rows.where("x is not null and not exists(x, v -> v is null)"), "vectors")
    shape = rows.select(F.min(F.size("x")), F.max(F.size("x")), F.max(F.greatest(F.array_max("x"), -F.array_min("x")))).first()
    if shape[0] != shape[1] or (shape[2] or 0) >= LIMIT:
        raise ValueError(f"vectors have {shape[0]} to {shape[1]} components of up to {shape[2]}")
    dims = shape[0] or 0
    seeds = [r.x for r in rows.orderBy("first", "id", "x").limit(clusters).collect()]
    kind = rows.schema["id"].dataType.simpleString()
    if not seeds or not dims:
        none = rows.limit(0).select(F.col("id").alias(id_col), *(F.lit(0).cast(t).alias(c) for c, t in (("cluster", "int"), ("distance", "bigint"), ("computed", "bigint"))))
        return Clustering(none, [], [])
    history, state = [seeds], rows.select("id", "x")
    counts, sums = [0] * len(seeds), [[0] * dims for _ in seeds]
    for _ in range(rounds):
        state = stage(state.mapInArrow(_assign(np.array(history), dims), f"id {kind}, {STATE}"), "assigned")
        for r in _changes(state, dims).collect():
            counts[r.c] += r.n
            sums[r.c] = [s + r[f"s{d}"] for d, s in enumerate(sums[r.c])]
        history.append([[s // n for s in total] if n else old for n, total, old in zip(counts, sums, history[-1])])
    final = state.mapInArrow(_assign(np.array(history), dims), f"id {kind}, {STATE}")
    final = stage(final.select(F.col("id").alias(id_col), "cluster", "distance", "computed"), "clusters")
    inertia = {r.cluster: int(r.total) for r in final.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    return Clustering(final, history[-1], [inertia.get(j, 0) for j in range(len(seeds))])
