"""Clusters and hard negatives against direct computations over small made-up vectors."""

import hashlib

import numpy as np
import pytest

from dimforge.llm import hard_negatives, near_vectors
from dimforge.llm.centroid_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def vectors(n: int, dimensions: int) -> list[tuple]:
    """Made-up vectors: a third are copies of one, others repeat, and some can't be used."""
    rng = np.random.default_rng(8)
    rows = rng.normal(scale=0.2, size=(n, dimensions)).astype(np.float32)
    rows[::3] = rows[0]
    rows[1] = 900.0
    data = [(i * 10, v, i % 4, "clash") for i, v in enumerate(rows.tolist())]
    odd = [None, [], [float("nan")] * dimensions, [float("inf")] * dimensions, [None] * dimensions]
    return data + [(-i * 10 - 10, v, 1, None) for i, v in enumerate(odd)]


@pytest.mark.parametrize("n,clusters", [(500, 16), (9, 16)])
def test_clusters_equal_a_direct_computation(spark, n, clusters):
    data = vectors(n, 6)
    x = np.floor(np.array([v for i, v, *_ in data[:n]], float) * 64).astype(np.int64)
    order = sorted(range(n), key=lambda i: hashlib.sha256(f"1:{data[i][0]}".encode()).hexdigest())
    centroids = x[order[:clusters]].copy()
    for last in (False, False, False, True):
        distance = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for k in range(len(centroids)):
            if not last and (cluster == k).any():
                centroids[k] = x[cluster == k].sum(axis=0) // (cluster == k).sum()
    own = distance[np.arange(n), cluster]
    want = [(data[i][0], int(k), int(d), int(own[cluster == k].sum()), int(own.sum()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
            for i, (k, d) in enumerate(zip(cluster, own))]
    found = cluster_vectors(spark.createDataFrame(data, SCHEMA).repartition(3), dimensions=6, clusters=clusters)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cluster_vectors(empty).count() == 0
    assert hard_negatives.mine_hard_negatives(empty).count() == 0
    assert near_vectors.near_vectors(empty).count() == 0


def test_hard_negatives_equal_a_direct_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    data = vectors(400, 11)
    ids, labels = np.array([r[0] for r in data[:400]] + [-20]), np.array([r[2] for r in data[:400]] + [1])
    # The empty vector takes part as one of zeros.
    x = np.vstack([np.floor(np.array([r[1] for r in data[:400]], float) * 256).astype(np.int64), np.zeros(11, np.int64)])
    want = []
    for a in np.flatnonzero(ids % 100 == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        others = order[labels[order] != labels[a]]
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = others[(80 * score[p] <= 100 * score[others]) & (score[others] <= score[p])][:5]
            want += [tuple(map(int, (ids[a], ids[p], rank, ids[i], score[p], score[i]))) for rank, i in enumerate(fits, 1)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(data, SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 100


@pytest.mark.parametrize("size", [1, 300, 2**20])
def test_scores_from_bit_planes_are_inner_products(size):
    rng = np.random.default_rng(size)
    anchors, rows = rng.integers(-size, size + 1, (5, 24)), rng.integers(-size, size + 1, (70, 24))
    assert (hard_negatives.scores(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows)) == rows @ anchors.T).all()


def test_near_copies_are_found_among_many_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(6000, 32))
    copies = base[:600] + 0.1 * rng.normal(size=(600, 32))
    data = [(i, v, 0) for i, v in enumerate(np.vstack([base, copies]).tolist())] + [(9000, [1.0, 2.0], 0), (9001, [1.0, 2.0, 0.0], 0)]
    found = near_vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()
    unit = np.vstack([base, copies])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = int((unit @ unit.T >= 0.98).sum()) - len(unit) + 2
    assert links > 1000 and 0.98 * links <= sum(r.n_links for r in found) <= links
    assert {r.vec_id: r.n_links for r in found if r.vec_id >= 9000} == {9000: 1, 9001: 1}
