"""Near-duplicate embeddings by a pivot-permutation index.

Vectors are described by their nearest reference vectors (pivots), in order.  Vectors that point almost the same way
have almost the same nearest pivots.  The index keeps an inverted list for each label and two pivots, so two vectors
meet if they share at least two of their nearest pivots.  What meets is verified by its cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import components, written
from dimforge.llm.shingle_join import spanning_links
from dimforge.sources.tables import read_table

MIN_COSINE = 0.98
#: Fewest pivots; there are at least two for each vector in the square root of their number.  So the lists stay about as
#: long while the vectors grow in number, and what is compared grows with the vectors, not with their square.
PIVOTS = 128
#: Cosine from which a vector is too close to a pivot to be one as well, and vectors looked at for each of the fewest pivots.
PIVOT_COSINE, PIVOT_DRAWS = 0.9, 32
#: Nearest pivots that a vector is listed under.
NEAREST = 6
#: Vectors of an inverted list that meet in one task, at most about twice as many.
BLOCK_VECTORS = 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rows(column, width: int = 0) -> np.ndarray:
    """A column of lists as a matrix of at least ``width`` columns; shorter lists end in zeros."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    numbers, lengths = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64), flat.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = max(width, int(lengths.max(initial=0)))
    if len(numbers) == width * len(flat):
        return numbers.reshape(len(flat), width)
    out = np.zeros((len(flat), width))
    out[np.repeat(np.arange(len(flat)), lengths), np.arange(len(numbers)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = numbers
    return out


def spread_pivots(drawn: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """The first ``pivots`` unit vectors of ``drawn`` that are not close to one taken before.

    Near copies of one vector would rank close pivots by noise alone, so that they would share too few of them to meet.
    """
    chosen, free = [], np.ones(len(drawn), bool)
    while free.any() and len(chosen) < pivots:
        chosen.append(int(free.argmax()))
        free &= drawn @ drawn[chosen[-1]] < PIVOT_COSINE
        free[chosen[-1]] = False
    return drawn[chosen]


def inverted_lists(vectors: DataFrame, pivots: np.ndarray, nearest: int = NEAREST) -> DataFrame:
    """``vectors`` (node, label, embedding, copies) under every two of their nearest pivots; ``near`` lists these pivots."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(-(_unit(_rows(batch.column("embedding"), pivots.shape[1])) @ pivots.T), axis=1, kind="stable")
            near = np.sort(order[:, :nearest], axis=1)
            pairs = list(combinations(range(near.shape[1]), 2)) or [(0, 0)]
            rows = pa.array(np.repeat(np.arange(batch.num_rows), len(pairs)))
            keys = np.stack([near[:, [i for i, _ in pairs]], near[:, [j for _, j in pairs]]], axis=2).reshape(-1, 2).astype(np.int32)
            taken = [batch.column(c).take(rows) for c in ("node", "label", "embedding", "copies")]
            yield pa.RecordBatch.from_arrays([*taken, pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32())).take(rows)],
                                             ["node", "label", "embedding", "copies", "p", "q", "near"])

    listing = vectors.select("node", "label", "embedding", "copies", F.lit(0).alias("p"), F.lit(0).alias("q"), F.array(F.lit(0)).alias("near"))
    return vectors.select("node", "label", "embedding", "copies").mapInArrow(listed, listing.schema)


def _links(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links of a task's pairs of blocks: rows (a, b, n), where a has n more links; b, if not null, spans what is connected.

    Rows come sorted by list and pair of blocks.  A pair counts where its two first common pivots are those of the list, so once.
    """
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
    keys = np.stack([table[c].to_numpy() for c in ("list", "p", "q", "i", "j")], axis=1)
    vectors = _unit(_rows(table["embedding"]))
    near = _rows(table["near"]).astype(np.int64)
    cuts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1), [True])))
    for start, stop in zip(cuts.tolist(), cuts[1:].tolist()):
        _, p, q, i, j = keys[start].tolist()
        own = slice(start, stop)
        first, second = np.flatnonzero(block[own] == i), np.flatnonzero(block[own] == j)
        linked = vectors[own][first] @ vectors[own][second].T >= min_cosine
        if i == j:
            linked = np.triu(linked, 1)
        at, to = np.nonzero(linked)
        if not len(at):
            continue
        # No common pivot before p, and none between p and q.
        of_first, of_second = near[own][first[at]], near[own][second[to]]
        common = (of_first[:, :, None] == of_second[:, None, :]).any(axis=2)
        counted = ~(common & (of_first < q) & (of_first != p)).any(axis=1)
        linked[at[~counted], to[~counted]] = False
        at, to = first[at[counted]], second[to[counted]]
        names, weight = node[own], copies[own]
        more = np.bincount(at, weight[to], len(names)) + np.bincount(to, weight[at], len(names))
        spans = np.array(spanning_links(linked, first, second), np.int64).reshape(-1, 2)
        some = np.flatnonzero(more)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((names[some], names[spans[:, 0]]))), pa.array([None] * len(some) + names[spans[:, 1]].tolist(), pa.int64()),
             pa.array(np.concatenate((more[some], np.zeros(len(spans)))).astype(np.int64))], ["a", "b", "n"])


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, pivots: int | None = None, nearest: int = NEAREST) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label, ...): vec_id, n_links, component_id and kept.

    Vectors link when their labels are equal and not null and their cosine is at least ``min_cosine``.  Equal vectors
    are one node of the index.  Null, empty and zero vectors and those with null or non-finite components link with nothing.
    Rows that repeat a vec_id are rows of their own.  Shorter vectors are compared as if they ended in zeros.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", "label", F.coalesce(usable, F.lit(False)).alias("usable"))
    nodes = written(rows.where("usable").groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("low"))
                    .withColumn("node", F.monotonically_increasing_id()), "vector_nodes")
    size = nodes.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    pivots = pivots or max(PIVOTS, 2 * math.isqrt(size["n"]))
    drawn = nodes.orderBy(F.xxhash64("embedding"), "node").limit(max(PIVOTS * PIVOT_DRAWS, 4 * pivots)).select("embedding").toArrow()
    if not drawn.num_rows:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    lists = inverted_lists(nodes, spread_pivots(_unit(_rows(drawn["embedding"], size["width"])), pivots), nearest)

    key = ["label", "p", "q"]
    sizes = lists.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int")).drop("n")
    paired = lists.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other", "blocks")
    order = ["list", "p", "q", "i", "j"]
    met = paired.withColumn("list", F.xxhash64("label")).drop("label") \
        .repartition(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    links = written(met.mapInArrow(lambda batches: _links(batches, min_cosine), "a long, b long, n long"), "vector_links")

    more = links.groupBy("a").agg(F.sum("n").alias("more"))
    joined = components(links.where("b is not null").select("a", "b"), "vector_components")
    known = nodes.join(more, nodes["node"] == more["a"], "left").join(joined.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left") \
        .withColumn("component", F.coalesce("component", "node"))
    lowest = known.groupBy("component").agg(F.min("low").alias("component_id"))
    named = known.join(lowest, "component").select("label", "embedding", (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"), "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = rows.where("usable").join(named, ["label", "embedding"]).select("vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding its number of near duplicates, its group of them, and whether it speaks for the group."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
