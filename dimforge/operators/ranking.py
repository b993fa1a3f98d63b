"""Distributed positions (1, 2, 3, ...) under a total order, without a global window.

A window with no partition moves every row into one task.  Instead the rows are
range-sorted across partitions, materialised with ``checkpoint()`` so the order
is fixed, and each row's position is its partition's offset plus its place in the
partition.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.session import work_root


def positions(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order`` (which must be total)."""
    spark = df.sparkSession
    work_root(spark)  # checkpoints below need the shared folder
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ordered.join(F.broadcast(offset_df), "_pid")
            .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
            .drop("_pid", "_mid", "_offset"))
