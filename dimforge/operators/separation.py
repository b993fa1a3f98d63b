"""Steps between members of groups: how many shared groups separate each member from the best-connected one."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.operators.graph import check_group_sizes
from dimforge.session import run_folder


def separation(members: DataFrame, group: str, member: str, max_group_rows: int) -> DataFrame:
    """Per member: ``n_linked``, the distinct others that share a group with it; ``centre``, the member with the most of them
    (the smallest among equals); and ``distance``, the fewest links from the centre, NULL if none lead there.

    Each round goes from the members reached last to their groups and on to the members of these, so no pairs are kept.
    Only counting the linked members pairs them, and groups of more than ``max_group_rows`` members fail the job.
    """
    spark = members.sparkSession
    folder = run_folder(spark, "separation")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = posixpath.join(folder, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    rows = stored(members.select(group, member).distinct(), "members")
    check_group_sizes(rows, group, max_group_rows)
    pairs = rows.join(rows.withColumnRenamed(member, "_other"), group).select(member, "_other").distinct()
    # Everybody is paired with themselves as well.
    linked = stored(pairs.groupBy(member).agg((F.count(F.lit(1)) - 1).alias("n_linked")), "linked")
    first = linked.orderBy(F.desc("n_linked"), member).limit(1).collect()
    if not first:
        return linked.select(member, "n_linked", F.col(member).alias("centre"), F.lit(0).alias("distance"))
    centre = first[0][member]
    last = stored(linked.where(F.col(member) == centre).select(member, F.lit(0).alias("distance")), "distance-0")
    reached, distance = last, 0
    while not last.isEmpty():
        distance += 1
        groups = rows.join(last.select(member), member, "left_semi").select(group).distinct()
        near = rows.join(groups, group, "left_semi").select(member).distinct()
        last = stored(near.join(reached, member, "left_anti").select(member, F.lit(distance).alias("distance")), f"distance-{distance}")
        reached = spark.read.schema(last.schema).parquet(posixpath.join(folder, "distance-*"))
    return linked.join(reached, member, "left").select(member, "n_linked", F.lit(centre).alias("centre"), "distance")
