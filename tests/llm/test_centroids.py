"""Clustering with bounds against plain k-means."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhouse.llm import jobs
from ledgerhouse.llm.centroids import LIMIT, cluster_vectors


def plain_k_means(x, seeds, rounds):
    """Every distance, in every round, in whole numbers."""
    centres = [list(map(int, s)) for s in seeds]
    for r in range(rounds + 1):
        distances = np.stack([((x - np.array(c)) ** 2).sum(axis=1) for c in centres], axis=1)
        cluster = distances.argmin(axis=1)
        if r < rounds:
            centres = [(x[cluster == j].sum(axis=0) // (cluster == j).sum()).tolist() if (cluster == j).any() else c for j, c in enumerate(centres)]
    return cluster, distances.min(axis=1), centres


@pytest.mark.parametrize("spread,rounds", [(3, 6), (60, 4)])
def test_equals_plain_k_means(spark, spread, rounds):
    rng = np.random.default_rng(spread)
    x = rng.integers(-50, 50, (12, 5))[rng.integers(0, 12, 3000)] + rng.integers(-spread, spread + 1, (3000, 5))
    x[100:140] = x[100]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<int>").repartition(5)
    found = cluster_vectors(vectors, 9, rounds, F.lit(0))
    cluster, distance, centres = plain_k_means(x, x[:9], rounds)
    rows = sorted(found.vectors.collect())
    assert [(r.vec_id, r.cluster, r.distance) for r in rows] == list(zip(range(3000), cluster, distance))
    assert found.centroids == centres
    assert found.inertia == [distance[cluster == j].sum() for j in range(9)]
    if spread == 3:  # groups lie apart: bounds save most of the distances
        assert sum(r.computed for r in rows) < 0.5 * 3000 * 9 * (rounds + 1)


def test_nulls_repeats_few_vectors_and_no_rows(spark):
    rows = [(1, [0, 0], "a"), (1, [0, 0], "b"), (None, [9, 9], None), (3, None, "c"), (4, [1, None], "d")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>, cluster string")
    found = cluster_vectors(vectors, 5, 2, F.col("vec_id"))
    assert sorted(tuple(r)[:3] for r in found.vectors.where("vec_id is not null").collect()) == [(1, 1, 0), (1, 1, 0)]
    assert found.centroids == [[9, 9], [0, 0], [0, 0]] and found.inertia == [0, 0, 0]
    empty = cluster_vectors(vectors.limit(0), 5, 2, F.col("vec_id"))
    assert empty.vectors.count() == 0 and empty.centroids == []


def test_refuses_what_it_cannot_compute_exactly(spark):
    for rows in ([(1, [1, 2]), (2, [1])], [(1, [LIMIT])]):
        with pytest.raises(ValueError):
            cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<long>"), 2, 1, F.col("vec_id"))


def test_job(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    kept = {}
    for r in spark.read.parquet(f"{source}/embeddings.parquet").collect():
        v = np.array(r.embedding if r.embedding else [np.nan], float)
        if len(v) == 64 and np.isfinite(v).all():
            kept[r.vec_id] = np.floor(v * 64).astype(int)
    ids = sorted(kept)
    seeds = sorted(ids, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    cluster, distance, centres = plain_k_means(np.stack([kept[i] for i in ids]), [kept[i] for i in seeds], 3)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    expected = [(i, c, d, distance[cluster == c].sum(), distance.sum(), digest[c]) for i, c, d in zip(ids, cluster, distance)]
    assert sorted(tuple(r) for r in jobs.vector_clusters(spark, source).collect()) == expected
