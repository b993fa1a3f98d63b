"""Incremental loads driven by Structured Streaming.

State lives in the output tables, as in the batch loads.  Each micro-batch is first
landed keyed by (period, batch id) with dynamic partition overwrite, so a replayed
batch rewrites exactly its own rows.  The job then recomputes the state from the
earliest period the batch touched, reading each period's rows from all landed
batches, and overwrites those state partitions.  Late rows are therefore applied
to their own period and never dropped, no watermark is needed, and a restart from
the checkpoint re-runs at most the last batch with the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def stream_files(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over Parquet files at ``path`` (a folder or a single file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        # A single file is read through a glob so the source sees a folder as its base.
        path = path[:-1] + "[t]"
    return reader.parquet(path)


def land_batch(batch: DataFrame, batch_id: int, landing: str, period_col: str) -> list:
    """Write the batch under (period, batch_id) and return the distinct periods it holds."""
    tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(period_col, "batch_id").parquet(landing))
    return sorted(r[0] for r in batch.select(period_col).distinct().collect() if r[0] is not None)


def run_stream(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
               query_name: str | None = None, available_now: bool = True):
    """Run ``on_batch`` for every micro-batch until the available input is consumed."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q
