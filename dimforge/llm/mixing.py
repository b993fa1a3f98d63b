"""Mixing of sources to target weights by Sainte-Lague apportionment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.common import word_count, written
from dimforge.sources.tables import read_table

#: Words in a block, the unit of the quotas.
BLOCK_WORDS = 100
#: Documents of its source that a shard holds on average, if the source has so many.
SHARD_DOCS = 1000
#: A document is taken at most so many times.
MAX_REPEATS = 3


def cycling_weight(rank: Column) -> Column:
    """Weights 5, 2, 1, 5, 2, 1, ... by the 1-based rank of a source."""
    return F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), ((rank - 1) % 3 + 1).cast("int"))


def source_targets(sizes: DataFrame, weight=cycling_weight, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets of sources from ``sizes`` (source, source_size): the words of all sources, shared by weight.

    A target stops at ``max_repeats`` times its source's size, and the excess is shared anew by
    weight.  Sources sorted by size over weight fill up in that order, so running sums give the
    final level at once.  The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = sizes.withColumn("weight", weight(F.row_number().over(by_name))) \
        .withColumn("room", F.col("source_size") * F.lit(float(max_repeats))).withColumn("fill", F.col("room") / F.col("weight"))
    level = (F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    ranked = ranked.withColumn("level", level)
    final = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(everything)["level"]
    return ranked.select("source", "source_size", F.least("room", F.coalesce(final, F.lit(0.0)) * F.col("weight")).alias("target"))


def block_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Adds ``blocks``: equal blocks given one by one to the source with the highest target / (2 * blocks so far + 1).

    A source's blocks differ from target / block_words by at most about half its share of the number
    of sources.  So all blocks below that band are certain, and only the quotients inside it are ranked.
    """
    everything = Window.partitionBy()
    total = F.sum("target").over(everything)
    share = F.when(total > 0, F.col("target") / total).otherwise(0.0)
    band = F.ceil(share * F.count("*").over(everything) / 2) + 2
    exact = F.col("target") / block_words
    start = F.greatest(F.lit(0), F.floor(exact) - band).cast("long")
    banded = targets.withColumn("start", start).withColumn("stop", (F.ceil(exact) + band).cast("long")) \
        .withColumn("free", F.round(total / block_words).cast("long") - F.sum("start").over(everything))
    seats = banded.select("*", F.explode(F.sequence("start", "stop")).alias("seat"))
    order = Window.orderBy((F.col("target") / (2 * F.col("seat") + 1)).desc(), F.col("source").asc_nulls_last(), "seat")
    won = (F.row_number().over(order) <= F.col("free")) & (F.col("target") > 0)
    return seats.withColumn("won", won.cast("long")).groupBy("source", "source_size", "target") \
        .agg((F.min("start") + F.sum("won")).alias("blocks"))


def mix_sources(docs: DataFrame, *, weight=cycling_weight, seed: int = 17, block_words: int = BLOCK_WORDS,
                shard_docs: int = SHARD_DOCS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, source, ...) with what a mix by source weights takes of it.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted of the source) and ``taken``
    (words taken, repeats counted, at most ``max_repeats`` times the size).  Blocks are apportioned to sources and, by the
    same rounding, to shards of one source each.  A shard lays its documents out in a seeded order and takes whole
    passes, then a run of words from a seeded start, so at most two documents a shard are cut.

    Null texts have size 0 and a null source is a source of its own, weighed last.  Repeated rows count
    each time.  Columns of the input with an added name are replaced.  An empty input gives an empty result.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    sized = docs.withColumn("size", word_count(F.col("text")))
    sources = written(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / shard_docs).alias("_shards")), "source_sizes")
    quotas = block_quotas(source_targets(sources.select("source", "source_size"), weight, max_repeats), block_words)
    quotas = quotas.join(sources.select(F.col("source").alias("_source"), "_shards"), F.col("source").eqNullSafe(F.col("_source"))) \
        .select("_source", "source_size", "target", "blocks", "_shards")
    known = sized.join(quotas, sized["source"].eqNullSafe(quotas["_source"])) \
        .withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_shards"))).drop("_source", "_shards")

    shard = Window.partitionBy("source", "_shard")
    order = shard.orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = known.withColumn("_room", F.sum("size").over(shard)).withColumn("_end", F.sum("size").over(order))
    room = F.col("_room")
    words = F.least(F.round(F.col("blocks") * room / F.col("source_size")) * block_words, room * max_repeats).cast("long")
    return placed.withColumn("_words", F.when(room > 0, words).otherwise(0)) \
        .withColumn("_passes", F.when(room > 0, F.floor(F.col("_words") / room)).otherwise(0)) \
        .withColumn("_run", F.col("_words") - F.col("_passes") * room) \
        .withColumn("_from", F.when(room > 0, F.pmod(F.xxhash64(F.lit(seed + 2), "source", "_shard"), room)).otherwise(0)) \
        .withColumn("taken", (F.col("_passes") * F.col("size") + _overlap("_from") + _overlap("_from", wrapped=True)).cast("long")) \
        .drop("_shard", "_room", "_end", "_words", "_passes", "_run", "_from", "blocks")


def _overlap(start: str, wrapped: bool = False) -> Column:
    """Words of a document inside the taken run, or inside the part of it that wraps round the shard's end."""
    low = F.col(start) - (F.col("_room") if wrapped else F.lit(0))
    return F.greatest(F.lit(0), F.least("_end", low + F.col("_run")) - F.greatest(F.col("_end") - F.col("size"), low))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each repeated as often as the mix takes it, to the nearest whole."""
    mixed = mix_sources(docs, **options)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    return mixed.withColumn("_times", times).where("_times > 0") \
        .select(*docs.columns, F.explode(F.sequence(F.lit(1), "_times")).alias("_copy")).drop("_copy")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")
