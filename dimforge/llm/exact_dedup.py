"""Exact deduplication of texts with keyed streaming state on disk."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import SPACE_CLASS, written
from dimforge.session import run_folder
from dimforge.sources.tables import read_table

#: State lies in RocksDB files, which take only the disk that they fill: by default each partition reserves several megabytes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The compared form of a text: every run of white space is one space; null is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_CLASS, " ")


def located(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_text_place`` (file, row): where a row's content lies.  Rows that lie in no file are written first."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn("_text_place", place)
    except AnalysisException:
        return written(docs, "located_documents").withColumn("_text_place", place)


def digest_state(digests_path: str, schema, folder: str, spark: SparkSession) -> DataFrame:
    """Stream digest rows into keyed state: per digest the first row (by doc_id, then place) and the count.

    The state lies in RocksDB files, checkpointed to the shared folder, and never expires.  Each micro-batch
    writes the keys that it changed.  Counts only grow and first rows only fall, so a maximum and a minimum over
    all batches give the final state, also after a replay.
    """
    changes = posixpath.join(folder, "changes")
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        state = spark.readStream.schema(schema).parquet(digests_path).groupBy("text_sha256") \
            .agg(F.min("entry").alias("first"), F.count("*").alias("group_size"))
        state.writeStream.outputMode("update").trigger(availableNow=True) \
            .option("checkpointLocation", posixpath.join(folder, "checkpoint")) \
            .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(posixpath.join(changes, f"batch={n}"))) \
            .start().awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    fields = "text_sha256 string, first struct<unnamed:boolean,doc_id:{0},at:struct<file:string,row:bigint>>, group_size bigint"
    read = spark.read.schema(fields.format(schema["entry"].dataType["doc_id"].dataType.simpleString()))
    return read.parquet(posixpath.join(changes, "batch=*")).groupBy("text_sha256") \
        .agg(F.min("first").alias("first"), F.max("group_size").alias("group_size"))


def text_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, ...): doc_id, keep_id, group_size, kept, text_sha256, and its place ``_text_place``.

    Texts are equal when their normalised forms are.  The row with the smallest doc_id stays; a null doc_id
    comes last, and of rows that repeat a doc_id the first by file and row stays.  Null texts equal empty ones.
    An empty input gives an empty result; other columns play no part.

    Digests find the candidates.  The texts behind a digest seen twice are then compared in full; equal copies are
    merged before they are moved.  Should different texts ever share a digest, the job fails.
    """
    return _groups(located(docs))


def _groups(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    folder = run_folder(spark, "exact_dedup")
    digest = F.sha2(normalised(F.col("text")), 256)
    entry = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_text_place").alias("at"))
    digests_path = posixpath.join(folder, "digests")
    docs.select(digest.alias("text_sha256"), entry.alias("entry")).write.parquet(digests_path)
    digests = spark.read.parquet(digests_path)
    state = digest_state(digests_path, digests.schema, folder, spark)

    texts = docs.select(normalised(F.col("text")).alias("_text")).withColumn("text_sha256", F.sha2("_text", 256))
    hits = texts.join(state.where("group_size > 1").select("text_sha256"), "text_sha256", "left_semi")
    compared = hits.groupBy("text_sha256", "_text").agg(F.count("*").alias("n")).groupBy("text_sha256").agg(F.count("*").alias("texts"))
    checked = state.join(compared, "text_sha256", "left").where(
        F.when(F.coalesce("texts", F.lit(1)) == 1, True)
        .otherwise(F.raise_error(F.concat(F.lit("different texts share the digest "), "text_sha256")).cast("boolean")))
    return digests.join(checked, "text_sha256").select(
        F.col("entry.doc_id").alias("doc_id"), F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("entry") == F.col("first")).alias("kept"), "text_sha256", F.col("entry.at").alias("_text_place"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged."""
    docs = located(docs)
    return docs.join(_groups(docs).where("kept").select("_text_place"), "_text_place", "left_semi").drop("_text_place")


def exact_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the group of equal texts that it is in, and which document of the group stays."""
    return text_groups(read_table(spark, data_dir, "documents")).drop("_text_place")
