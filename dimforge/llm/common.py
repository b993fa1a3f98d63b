"""Pieces the corpus operators share: word rules, written intermediate tables, connected components."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dimforge.session import run_folder
from dimforge.sources import storage

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]+"
WORD_CLASS = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, never a recomputation.
    """
    path = posixpath.join(run_folder(df.sparkSession, job), "t.parquet")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text):
    """Number of words of a text column; null counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_CLASS)), F.lit(0)).cast("long")


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Connected components of undirected ``edges`` (a, b): one row (node, component) per node.

    ``component`` is the smallest node reachable.  Large-star and small-star steps alternate:
    each links a node's neighbours to its smallest neighbour, so that the number of edges never
    grows, and a hub costs a partial minimum and a join that adaptive execution can split.
    Loops and repeated edges are harmless; a null end drops the edge.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, job)

    def stored(df: DataFrame, i: int) -> tuple[DataFrame, tuple]:
        """Round ``i`` as a table, with what tells it from others; the round before is no longer needed then."""
        seen, path = Observation(), posixpath.join(folder, f"round-{i}")
        df.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).write.parquet(path)
        if i:
            storage.remove_own(spark, posixpath.join(folder, f"round-{i - 1}"))
        return spark.read.schema(df.schema).parquet(path), (seen.get["n"], seen.get["h"])

    now, state = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0)
    i = 0
    while state[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        before, i = state, i + 1
        now, state = stored(small.select("e.a", "e.b").where("a <> b").distinct(), i)
        if state == before:
            break
    return now.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("node"), "component") \
        .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
