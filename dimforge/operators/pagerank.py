"""PageRank over a weighted, undirected graph, as joins and partially aggregated sums."""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dimforge.session import run_folder


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005, max_rounds: int = 100) -> DataFrame:
    """Scores (node, score) that add up to 1: the share of time of a walk that follows edges by weight.

    ``nodes`` holds each node once, ``edges`` (a, b, weight) each pair once, in either direction.  With probability
    1 - ``damping``, and always from nodes without edges, the walk jumps to any node.

    In an undirected graph the rounds can be Chebyshev steps, which need about a quarter as many as repeated
    averaging.  They go on until every score is within ``tolerance``, as a share of itself.  That follows from what
    the scores still miss of their equation, weighed by the nodes' total weights.
    """
    spark = nodes.sparkSession
    folder = run_folder(spark, "pagerank")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = posixpath.join(folder, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    every = nodes.select(F.col(nodes.columns[0]).alias("node"))
    # Several steps read the edges; what made them may be large, and it runs once.
    edges = stored(edges.select("a", "b", "weight"), "edges")
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    totals = both.groupBy(F.col("a").alias("node")).agg(F.sum("weight").cast("double").alias("total"))
    links = stored(both.join(totals, F.col("a") == F.col("node")).select("node", F.col("b").alias("to"), (F.col("weight") / F.col("total")).alias("share")), "links")
    n, linked = every.count(), totals.count()
    if not n:
        return every.withColumn("score", F.lit(0.0))
    # Nodes without edges get jumps only, and they pass on all they have, so the share of jumps is known beforehand.
    jump = (1 - damping) / (n - damping * (n - linked))
    scores = stored(totals.withColumn("score", F.lit(1.0 / n)).withColumn("before", F.lit(0.0)), "round-0")
    step = 1.0
    for i in range(1, max_rounds + 1):
        received = scores.join(links, "node").groupBy("to").agg(F.sum(F.col("score") * F.col("share")).alias("received"))
        moved = scores.join(received, F.col("node") == F.col("to")).withColumn("moved", jump + damping * F.col("received"))
        seen = Observation()
        checked = moved.observe(seen, F.sum(F.pow(F.col("moved") - F.col("score"), 2) / F.col("total")).alias("missed"),
                                F.min(F.col("moved") / F.sqrt("total")).alias("least"))
        scores = stored(checked.select("node", "total", (step * (F.col("moved") - F.col("before")) + F.col("before")).alias("score"), F.col("score").alias("before")), f"round-{i}")
        missed, least = seen.get["missed"], seen.get["least"]
        if not linked or math.sqrt(missed) / (1 - damping) <= tolerance * least:
            return every.join(scores.select("node", "score"), "node", "left").select("node", F.coalesce("score", F.lit(jump)).alias("score"))
        step = 1 / (1 - damping ** 2 / 2) if i == 1 else 1 / (1 - damping ** 2 * step / 4)
    raise RuntimeError(f"PageRank did not settle in {max_rounds} rounds")
