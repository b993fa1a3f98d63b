"""K-means in whole numbers over vectors kept as subvector dictionaries.

Vectors lie in chunks.  Each chunk cuts its dimensions into narrow blocks and stores, for each block, the distinct
subvectors and one code per vector, so nothing is lost.  A round computes the distance of each distinct subvector to
the centroids once, and a vector's distance is the sum of what its codes point to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import written
from dimforge.sources.tables import read_table

DIMENSIONS, CLUSTERS, ROUNDS, SCALE = 64, 16, 3, 64
#: Dimensions in a block, and vectors that share dictionaries.
BLOCK_DIMENSIONS, CHUNK_VECTORS = 2, 65_536
#: Scaled components beyond this size count as this size, so that squared distances fit a long.
LARGEST = 1 << 27


def usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vectors`` with exactly ``dimensions`` components, all of them finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.coalesce((F.size("embedding") == dimensions) & finite, F.lit(False)))


def whole_numbers(column: pa.Array | pa.ChunkedArray, scale: int, largest: int) -> np.ndarray:
    """A column of vectors of one length as a matrix of floor(scale * x)."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    numbers = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(numbers * scale), -largest, largest).astype(np.int64).reshape(len(column), -1)


def in_chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches of a task as tables of about ``rows`` rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def _encoded(numbers: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct subvectors and codes of each block of dimensions."""
    dictionaries, codes = [], []
    for at in range(0, numbers.shape[1], BLOCK_DIMENSIONS):
        block = numbers[:, at:at + BLOCK_DIMENSIONS]
        key = np.zeros(len(block), np.int64)
        for column in block.T:
            # Codes so far are below the number of vectors, so the joint key stays small.
            values, places = np.unique(column, return_inverse=True)
            key = np.unique(key * len(values) + places, return_inverse=True)[1]
        first = np.zeros(int(key.max()) + 1, np.int64)
        first[key] = np.arange(len(key))
        dictionaries.append(block[first])
        codes.append(key.astype(np.int32))
    return dictionaries, codes


def _chunks(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for table in in_chunks(batches, CHUNK_VECTORS):
        dictionaries, codes = _encoded(whole_numbers(table["embedding"], scale, LARGEST))
        yield pa.RecordBatch.from_arrays(
            [pa.array([table["vec_id"].to_pylist()], pa.list_(pa.int64())), pa.array([[d.tobytes() for d in dictionaries]], pa.list_(pa.binary())),
             pa.array([[c.tobytes() for c in codes]], pa.list_(pa.binary()))], ["vec_ids", "subvectors", "codes"])


def _nearest(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """For each chunk its row, its blocks (dimensions, subvectors, codes), and each vector's centroid and squared distance to it."""
    for batch in batches:
        for row in batch.to_pylist():
            distance, blocks, at = np.zeros((len(row["vec_ids"]), len(centroids)), np.int64), [], 0
            for subvectors, codes in zip(row["subvectors"], row["codes"]):
                codes = np.frombuffer(codes, np.int32)
                width = min(BLOCK_DIMENSIONS, centroids.shape[1] - at)
                subvectors = np.frombuffer(subvectors, np.int64).reshape(-1, width)
                partial = ((subvectors[:, None] - centroids[None, :, at:at + width]) ** 2).sum(axis=2)
                distance += partial[codes]
                blocks.append((slice(at, at + width), subvectors, codes))
                at += width
            cluster = distance.argmin(axis=1)
            yield row, blocks, cluster, distance[np.arange(len(cluster)), cluster]


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Vectors and componentwise sums of each cluster in a task."""
    k = len(centroids)
    counts, sums = np.zeros(k, np.int64), np.zeros(centroids.shape, np.int64)
    for _, blocks, cluster, _ in _nearest(batches, centroids):
        counts += np.bincount(cluster, minlength=k)
        for place, subvectors, codes in blocks:
            often = np.bincount(codes.astype(np.int64) * k + cluster, minlength=len(subvectors) * k).reshape(-1, k)
            sums[:, place] += often.T @ subvectors
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(k, dtype=np.int32)), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                                     ["cluster", "n", "sums"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for row, _, cluster, distance in _nearest(batches, centroids):
        yield pa.RecordBatch.from_arrays([pa.array(row["vec_ids"], pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                         ["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    scale: int = SCALE, seed: int = 1) -> DataFrame:
    """One row per usable row of ``vectors`` (vec_id, embedding, ...): its cluster and squared distance, and figures of the cluster.

    A component x counts as floor(scale * x).  The first centroids are the vectors whose checksum of ``seed`` and vec_id is smallest.
    Each round assigns every vector to its nearest centroid, the smaller number among equals, and moves centroids to the floor
    of their vectors' mean; a centroid without vectors stays.  Then vectors are assigned once more.  Fewer vectors than
    ``clusters`` give fewer clusters, none give no rows.  Rows that repeat a vec_id are vectors of their own.
    """
    rows = usable(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), dimensions)
    checksum = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = rows.orderBy(checksum, "embedding").limit(clusters).select("embedding").toArrow()
    if not drawn.num_rows:
        return rows.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
                           F.lit("").alias("centroid_sha256"))
    centroids = whole_numbers(drawn["embedding"], scale, LARGEST)
    chunks = written(rows.mapInArrow(lambda batches: _chunks(batches, scale), "vec_ids array<long>, subvectors array<binary>, codes array<binary>"), "vector_chunks")
    for _ in range(rounds):
        tasks = chunks.mapInArrow(lambda batches, now=centroids: _sums(batches, now), "cluster int, n long, sums array<long>")
        moved = tasks.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(dimensions)])
        centroids = centroids.copy()
        for row in moved.where("n > 0").collect():
            centroids[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(dimensions)]
    found = written(chunks.mapInArrow(lambda batches: _assigned(batches, centroids), "vec_id long, cluster int, distance long"), "vector_clusters")

    # Sums beyond the range of a long stay at its end.
    total = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertia = {r["cluster"]: int(r["d"]) for r in found.groupBy("cluster").agg(total.alias("d")).collect()}
    cut = lambda n: min(n, (1 << 63) - 1)
    figures = found.sparkSession.createDataFrame(
        [(c, cut(d), cut(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, d in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each embedding of 64 numbers, with its distance and the figures of the cluster."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
