"""Streaming incremental loads: web_events into date lists and monthly arrays,
player_seasons into the cumulative players dimension, and the price tick tee."""

from __future__ import annotations

import datetime as dt
import posixpath

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators import activity as A
from dimforge.plans import players as P
from dimforge.plans import web_activity as W
from dimforge.session import run_folder
from dimforge.sources import storage
from dimforge.sources.tables import SCHEMAS, table_path
from dimforge.sources.writers import VersionedTable, keyed_upsert, write_snapshot
from dimforge.streaming.incremental import land_batch, run_stream, stream_files



def _iso(d) -> str:
    return d.isoformat() if isinstance(d, (dt.date, dt.datetime)) else str(d)


def _snapshot_days(spark: SparkSession, table: str) -> list[str]:
    return [n.split("=", 1)[1] for n in storage.list_subdirs(spark, table) if n.startswith("snapshot_date=")]


def datelist_stream(spark: SparkSession, source: str, folder: str, *, active, keys: list[str], list_col: str,
                    newest_first: bool, max_files_per_trigger: int | None = None) -> str:
    """Maintain a day-partitioned cumulative date-list table from a web_events stream.

    Each batch is landed by (event_date, batch_id); the snapshots are then rebuilt in one plan,
    from the earliest event day in the batch through the latest day seen.  They grow from the last snapshot
    before that day, which the batch leaves alone, so a batch that broke off can run again.
    """
    landing, table = posixpath.join(folder, "landing"), posixpath.join(folder, "state")
    state_schema = T.StructType([T.StructField(k, T.StringType()) for k in keys]
                                + [T.StructField(list_col, T.ArrayType(T.DateType()))])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = W.with_event_time(batch).where(F.col("event_date").isNotNull()).select("user_id", "host", "event_date")
        touched = land_batch(parsed, batch_id, landing, "event_date")
        if not touched:
            return
        before = [day for day in _snapshot_days(spark, table) if day < _iso(touched[0])]
        last = max([_iso(touched[-1])] + _snapshot_days(spark, table))
        prev, since = None, _iso(touched[0])
        if before:
            # Days without events after the last snapshot get theirs too.
            since = W.next_day(max(before))
            prev = spark.read.schema(state_schema).parquet(posixpath.join(table, f"snapshot_date={max(before)}"))
        landed = spark.read.parquet(landing).where(F.col("event_date").between(F.to_date(F.lit(since)), F.to_date(F.lit(last))))
        snaps = A.datelist_backfill(active(landed), keys=keys, day_col="event_date", through=last, list_col=list_col,
                                    newest_first=newest_first, prev=prev, since=since)
        (snaps.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(table))

    stream = stream_files(spark, source, SCHEMAS["web_events"], max_files_per_trigger)
    run_stream(stream, on_batch, posixpath.join(folder, "checkpoint"))
    return table


def _final_snapshot(spark: SparkSession, table: str, day: str) -> DataFrame:
    return spark.read.parquet(table).where(F.col("snapshot_date") == F.to_date(F.lit(day)))


def events_stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users date lists maintained from the web_events stream; the 2023-03-31 state."""
    folder = run_folder(spark, "stream_users_cumulated")
    table = datelist_stream(spark, table_path(data_dir, "web_events"), folder, active=W._known_users,
                            keys=["user_id"], list_col="dates_active", newest_first=True)
    return _final_snapshot(spark, table, W.LAST_DAY).select("user_id", "snapshot_date", "dates_active")


def stream_hosts_datelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts date lists maintained from the web_events stream; the 2023-03-31 state."""
    folder = run_folder(spark, "stream_hosts_cumulated")
    table = datelist_stream(spark, table_path(data_dir, "web_events"), folder, active=W._host_with_user,
                            keys=["host"], list_col="active_days", newest_first=False)
    return _final_snapshot(spark, table, W.LAST_DAY).select("host", "snapshot_date", "active_days")


def metric_array_stream(spark: SparkSession, source: str, folder: str,
                        max_files_per_trigger: int | None = None) -> VersionedTable:
    """Maintain monthly per-user hit arrays from a web_events stream.

    The days that a batch touches are counted again from all their landed rows, and their slots are upserted into
    the month's current version.  Slots are written, never appended, so replays and late rows leave the right counts.
    """
    landing = posixpath.join(folder, "landing")
    store = VersionedTable(spark, posixpath.join(folder, "long_array_metrics"), "month_start",
                           ["user_id", "metric_name"], schema=W.USER_METRIC_SCHEMA, keep=2)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = W.with_event_time(batch).where(F.col("event_date").between(W.FIRST_DAY, W.LAST_DAY)).select("user_id", "event_date")
        touched = land_batch(parsed, batch_id, landing, "event_date")
        for month in sorted({day.replace(day=1) for day in touched}):
            days = [day for day in touched if day.replace(day=1) == month]
            daily = (spark.read.parquet(landing).where(F.col("event_date").isin(days) & F.col("user_id").isNotNull())
                     .groupBy("user_id", "event_date").agg(F.count(F.lit(1)).alias("hits")))
            arrays = A.metric_arrays(daily, keys=["user_id"], day_col="event_date", metrics={"hits": "metric_array"}).select(
                "user_id", F.lit("site_hits").alias("metric_name"), "metric_array")
            now, slots = store.current(_iso(month)), [day.day - 1 for day in days]
            if now is not None:
                arrays = keyed_upsert(now, arrays, ["user_id", "metric_name"], ["metric_array"],
                                      merge=lambda old, new: A.upsert_slots(old, new, slots))
            store.publish(arrays, _iso(month))

    stream = stream_files(spark, source, SCHEMAS["web_events"], max_files_per_trigger)
    run_stream(stream, on_batch, posixpath.join(folder, "checkpoint"))
    return store


def stream_user_metric_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly per-user hit arrays maintained from the web_events stream."""
    store = metric_array_stream(spark, table_path(data_dir, "web_events"), run_folder(spark, "stream_metric_arrays"))
    return store.read().select("user_id", F.col("month_start").cast("date").alias("month_start"), "metric_name",
                               "metric_array")


LANDED_PLAYER_SCHEMA = T.StructType(list(SCHEMAS["player_seasons"].fields)
                                    + [T.StructField("batch_id", T.LongType())])


def players_stream(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> str:
    """Apply player seasons as they arrive: the snapshots from the earliest season a batch touches are rebuilt in one plan."""
    landing, table = posixpath.join(folder, "landing"), posixpath.join(folder, "players")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        touched = land_batch(batch, batch_id, landing, "season")
        if not touched:
            return
        seen = [int(n.split("=", 1)[1]) for n in storage.list_subdirs(spark, landing) if n.startswith("season=")]
        rows = spark.read.schema(LANDED_PLAYER_SCHEMA).parquet(landing).select(*P.KEYS, *P.ATTRS, *P.STATS).distinct()
        snaps = P.player_snapshots(rows, through=max(seen)).where(F.col("current_season") >= int(touched[0]))
        write_snapshot(snaps, table, "current_season", P.KEYS)

    stream = stream_files(spark, source, SCHEMAS["player_seasons"], max_files_per_trigger)
    run_stream(stream, on_batch, posixpath.join(folder, "checkpoint"))
    return table


def stream_players_cumulative(spark: SparkSession, data_dir: str, season: int = P.LAST_SEASON) -> DataFrame:
    """The players snapshot for ``season`` maintained from a player_seasons stream."""
    table = players_stream(spark, table_path(data_dir, "player_seasons"), run_folder(spark, "stream_players"))
    snap = spark.read.parquet(posixpath.join(table, f"current_season={season}"))
    return snap.select("player_name", F.lit(season).cast("int").alias("current_season"), "season_stats",
                       "scoring_class", "years_since_last_season", "is_active")


@F.pandas_udf(T.StringType())
def two_decimals(prices: pd.Series) -> pd.Series:
    """The exact binary value rounded to two decimals, exact ties to even (as Python's
    float formatting does); Java's formatter rounds the shortest decimal instead."""
    return prices.map(lambda v: None if v is None or pd.isna(v) else format(v, ".2f"))


TICK_SCHEMA = T.StructType([T.StructField("tick_id", T.LongType()), T.StructField("symbol", T.StringType()),
                            T.StructField("tick_time", T.TimestampNTZType()), T.StructField("price", T.DoubleType()),
                            T.StructField("price_text", T.StringType())])


def price_tee(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> str:
    """Tee a price stream: two-decimal text lines to one folder, unrounded ticks to a table.

    A tick is written once: each batch drops ids already written by earlier batches
    (reading only the tick days it touches), and writes under its own batch id, so a
    replayed batch overwrites its own output.
    """
    text_root, ticks = posixpath.join(folder, "price_text"), posixpath.join(folder, "ticks")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.dropDuplicates(["tick_id"])
                .select("tick_id", "symbol", "tick_time", "price", two_decimals("price").alias("price_text"))
                .withColumn("tick_date", F.to_date("tick_time")))
        days = sorted(r[0] for r in rows.select("tick_date").distinct().collect() if r[0] is not None)
        earlier = [posixpath.join(ticks, f"tick_date={_iso(d)}") for d in days]
        earlier = [p for p in earlier if storage.exists(spark, p)]
        fresh = rows
        if earlier:
            seen = (spark.read.option("basePath", ticks).parquet(*earlier)
                    .where(F.col("batch_id") < batch_id).select("tick_id"))
            fresh = rows.join(seen, "tick_id", "left_anti")
        fresh = fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("tick_date", "batch_id").parquet(ticks))
        mine = [posixpath.join(ticks, f"tick_date={_iso(d)}", f"batch_id={batch_id}") for d in days]
        mine = [p for p in mine if storage.exists(spark, p)]
        if not mine:
            return
        written = spark.read.option("basePath", ticks).parquet(*mine)
        (written.where(F.col("price_text").isNotNull())
         .select(F.col("price_text").alias("value"))
         .write.mode("overwrite").text(posixpath.join(text_root, f"batch_id={batch_id}")))

    stream = stream_files(spark, source, SCHEMAS["price_ticks"], max_files_per_trigger)
    run_stream(stream, on_batch, posixpath.join(folder, "checkpoint"))
    return ticks


def price_stream_tee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded ticks, once per tick_id, with their two-decimal text."""
    ticks = price_tee(spark, table_path(data_dir, "price_ticks"), run_folder(spark, "price_tee"))
    return spark.read.parquet(ticks).select("tick_id", "symbol", "tick_time", "price", "price_text")


def price_bars(ticks: DataFrame) -> DataFrame:
    """Hourly bars per symbol from ticks: open, high, low, close and number of ticks that have a price.  A repeated tick counts once."""
    priced = ticks.where(F.col("price").isNotNull() & ~F.isnan("price")).select("tick_id", "symbol", "price", "tick_time").distinct()
    order = F.struct("tick_time", "tick_id")
    return priced.groupBy("symbol", F.date_trunc("hour", "tick_time").cast("timestamp_ntz").alias("hour_start")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"), F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("n_ticks"))


def price_bar_stream(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> str:
    """Maintain hourly bars from a price stream.

    Each batch is landed by (day, batch id), and the bars of the days it touches are built again from all their landed
    ticks.  So a late tick corrects its own hour, and a batch that runs twice changes nothing.
    """
    landing, table = posixpath.join(folder, "landing"), posixpath.join(folder, "bars")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ticks = batch.select("tick_id", "symbol", "price", "tick_time", F.to_date("tick_time").alias("tick_date"))
        touched = land_batch(ticks, batch_id, landing, "tick_date")
        if touched:
            landed = spark.read.parquet(landing).where(F.col("tick_date").isin(touched))
            (price_bars(landed).withColumn("bar_date", F.to_date("hour_start")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("bar_date").parquet(table))

    stream = stream_files(spark, source, SCHEMAS["price_ticks"], max_files_per_trigger)
    run_stream(stream, on_batch, posixpath.join(folder, "checkpoint"))
    return table


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly open, high, low, close and tick count per symbol, maintained from the price stream."""
    table = price_bar_stream(spark, table_path(data_dir, "price_ticks"), run_folder(spark, "price_bars"))
    return spark.read.parquet(table).select("symbol", "hour_start", "open", "high", "low", "close", "n_ticks")


PRICE_BARS_SQL = """
SELECT symbol, date_trunc('hour', tick_time) AS hour_start, arg_min(price, (tick_time, tick_id)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (tick_time, tick_id)) AS close, count(*) AS n_ticks
FROM (SELECT DISTINCT tick_id, symbol, price, tick_time FROM price_ticks WHERE price IS NOT NULL AND NOT isnan(price)) GROUP BY ALL
"""
