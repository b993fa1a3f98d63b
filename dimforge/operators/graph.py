"""Property-graph tables: vertices keyed by (identifier, type), edges by
(subject, object, edge type), properties as JSON text."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.session import run_folder

VERTEX_COLUMNS = ["identifier", "type", "properties"]
EDGE_COLUMNS = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type",
                "properties"]

#: Pairs of members that one task makes, at most about so many.
PAIRS_PER_TASK = 1_000_000


class GroupTooLarge(ValueError):
    """Raised instead of truncating when a group would emit too many pairs."""


def json_properties(cols: Sequence[str | Column]) -> Column:
    """Properties as a JSON object; NULL values are kept as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def vertices(df: DataFrame, id_col: str, vtype: str, props: Sequence[str]) -> DataFrame:
    return df.select(F.col(id_col).cast("string").alias("identifier"), F.lit(vtype).alias("type"),
                     json_properties(props).alias("properties"))


def edges(df: DataFrame, subject: str, subject_type: str, obj: str, object_type: str, edge_type: str | Column,
          props: Sequence[str]) -> DataFrame:
    et = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(F.col(subject).cast("string").alias("subject_identifier"),
                     F.lit(subject_type).alias("subject_type"),
                     F.col(obj).cast("string").alias("object_identifier"), F.lit(object_type).alias("object_type"),
                     et.alias("edge_type"), json_properties(props).alias("properties"))


def type_counts(*vertex_frames: DataFrame) -> DataFrame:
    out = vertex_frames[0].select("identifier", "type")
    for v in vertex_frames[1:]:
        out = out.unionByName(v.select("identifier", "type"))
    return out.groupBy("type").agg(F.count(F.lit(1)).alias("n_vertices"))


def check_group_sizes(df: DataFrame, group: str, max_rows: int) -> None:
    """Fail when a group holds more than ``max_rows`` rows (pairs grow quadratically)."""
    worst = df.groupBy(group).count().where(F.col("count") > max_rows).limit(1).collect()
    if worst:
        raise GroupTooLarge(f"{group}={worst[0][group]} has {worst[0]['count']} rows, over {max_rows}")


def cooccurrence_edges(df: DataFrame, *, group: str, member: str, side: str, measure: str,
                       same: str, other: str, max_group_rows: int = 200) -> DataFrame:
    """Pairs of members in the same group, the larger member id as subject.

    The edge type is ``same`` when both rows share ``side`` and ``other`` otherwise
    (NULL included).  One row per (subject, object, type) with the number of distinct
    groups and each side's summed measure.  The rows are written once, so that the check of the group
    sizes and both sides of the join do not repeat what made them.
    """
    path = posixpath.join(run_folder(df.sparkSession, "cooccurrence"), "rows")
    df.select(group, member, side, measure).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    check_group_sizes(rows, group, max_group_rows)
    sizes = rows.groupBy(group).count()
    n_pairs = sizes.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0
    # Rows are few beside their pairs, so the tasks are dealt by pairs.
    dealt = rows.repartition(max(1, math.ceil(n_pairs / PAIRS_PER_TASK)), group)
    pairs = dealt.alias("a").join(dealt.alias("b"), group).where(F.col(f"a.{member}") > F.col(f"b.{member}"))
    same_side = F.coalesce(F.col(f"a.{side}") == F.col(f"b.{side}"), F.lit(False))
    # A pair counts once for its group.  All of a group is in one task, so this moves nothing.
    once = (pairs.groupBy(group, F.col(f"a.{member}").alias("subject"), F.col(f"b.{member}").alias("object"), same_side.alias("_same"))
            .agg(F.sum(f"a.{measure}").alias("_sm"), F.sum(f"b.{measure}").alias("_om")))
    return (once.groupBy("subject", "object", "_same")
            .agg(F.count(F.lit(1)).alias("num_groups"), F.sum("_sm").cast("long").alias("subject_sum"),
                 F.sum("_om").cast("long").alias("object_sum"))
            .select("subject", "object", F.when(F.col("_same"), F.lit(same)).otherwise(F.lit(other)).alias("edge_type"),
                    "num_groups", "subject_sum", "object_sum"))
