"""Web activity jobs over ``web_events`` and ``devices``: landing and cleaning the raw
events, daily cumulative date lists, bitmasks, monthly metric arrays and traffic
measures.

Daily loads first land the events partitioned by event day, so each day's step
reads one partition (partition pruning) plus the previous day's state.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.bitmask import bits_string, is_set
from dimforge.functions.timeparse import parse_event_time
from dimforge.operators import activity as A
from dimforge.session import run_folder
from dimforge.sources import storage
from dimforge.sources.tables import SCHEMAS, read_table
from dimforge.sources.writers import Buckets, VersionedTable, read_buckets, read_partition, write_parquet, write_snapshot

FIRST_DAY, LAST_DAY = "2023-01-01", "2023-03-31"
CLEAN_COLUMNS = ["url", "referrer", "user_id", "device_id", "host", "event_ts", "event_date", "received_at"]
RAW_COLUMNS = [f.name for f in SCHEMAS["web_events"].fields]
#: Events whose keys one bucket of a daily load takes, about.
EVENTS_PER_BUCKET = 5_000_000


def days_between(first: str, last: str) -> list[str]:
    """Calendar days from ``first`` to ``last`` inclusive, as ISO text."""
    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def _prev_day(day: str) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()


def next_day(day: str) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


def with_event_time(events: DataFrame) -> DataFrame:
    """Add the parsed ``event_ts`` and its ``event_date`` (NULL when event_time does not parse)."""
    return (events.withColumn("event_ts", parse_event_time("event_time"))
            .withColumn("event_date", F.to_date("event_ts")))


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """web_events rows whose event_time parses, with event_ts and event_date."""
    return with_event_time(read_table(spark, data_dir, "web_events")).where(F.col("event_date").isNotNull())


def ingest(events: DataFrame, clean_path: str, quarantine_path: str, batch: str) -> None:
    """Land the raw events of one delivery: clean rows by batch and event day, rows with a NULL or unparseable event_time
    quarantined with a reason.

    ``batch`` names the delivery.  A rerun of a batch replaces all of its own rows, on days that it no longer holds too,
    and a batch of late events adds to their days without touching what other batches landed.
    """
    parsed = with_event_time(events)
    (parsed.where(F.col("event_date").isNotNull()).select(*CLEAN_COLUMNS).write.mode("overwrite")
     .partitionBy("event_date").parquet(posixpath.join(clean_path, f"batch={batch}")))
    reason = F.when(F.col("event_time").isNull(), F.lit("event_time is NULL")).otherwise(
        F.lit("event_time does not parse"))
    (parsed.where(F.col("event_date").isNull()).select(*RAW_COLUMNS, reason.alias("reason"))
     .write.mode("overwrite").parquet(posixpath.join(quarantine_path, f"batch={batch}")))


def landed_events(spark: SparkSession, data_dir: str) -> str:
    """Land web_events for a run and return the event-day partitioned table path."""
    folder = run_folder(spark, "web_events_landed")
    clean = posixpath.join(folder, "web_events_clean")
    ingest(read_table(spark, data_dir, "web_events"), clean, posixpath.join(folder, "web_events_quarantine"), batch="first")
    return clean


def events_by_day(spark: SparkSession, data_dir: str, *columns: str) -> str:
    """Write only ``columns`` of the parsed events by event day, for loads that step through the days; returns the path."""
    path = posixpath.join(run_folder(spark, "events_by_day"), "events")
    parsed_events(spark, data_dir).select("event_date", *columns).write.partitionBy("event_date").parquet(path)
    return path


class DealtDays(NamedTuple):
    """Rows by event day whose keys lie in the same ``buckets`` on all days, so that a day joins the state before it file by file."""

    path: str
    schema: T.StructType
    buckets: Buckets


def deal_by_day(spark: SparkSession, data_dir: str, rows: DataFrame, keys: list[str],
                unfold: Callable[[DataFrame], DataFrame] = lambda dealt: dealt) -> DealtDays:
    """Write ``rows``, made from web_events with few rows per key and day, for loads that step through the days.

    ``unfold`` makes the rows per ``event_date``, where it is not a column yet, from rows that lie together by ``keys``.
    """
    events = read_table(spark, data_dir, "web_events").count()
    buckets = Buckets(max(spark.sparkContext.defaultParallelism, -(-events // EVENTS_PER_BUCKET)), tuple(keys))
    path = posixpath.join(run_folder(spark, "keys_by_day"), "keys")
    by_day = unfold(rows.repartition(buckets.count, *keys))
    write_parquet(by_day, path, ["event_date"], buckets)
    return DealtDays(path, by_day.drop("event_date").schema, buckets)


CLEAN_SCHEMA = T.StructType([f for f in SCHEMAS["web_events"].fields if f.name != "event_time"]
                            + [T.StructField("event_ts", T.TimestampNTZType())])


def read_day(spark: SparkSession, clean: str | DealtDays, day: str) -> DataFrame:
    """One event day from a table partitioned by event day, reading only that day's folder.  Columns it lacks are NULL."""
    dealt = isinstance(clean, DealtDays)
    path = posixpath.join(clean.path if dealt else clean, f"event_date={day}")
    if not storage.exists(spark, path):
        rows = spark.createDataFrame([], clean.schema if dealt else CLEAN_SCHEMA)
    elif dealt:
        rows = read_buckets(spark, path, clean.schema, clean.buckets)
    else:
        rows = spark.read.schema(CLEAN_SCHEMA).parquet(path)
    return rows.withColumn("event_date", F.to_date(F.lit(day)))


def web_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event_time, quarantine failures and write clean rows by event day."""
    return spark.read.parquet(landed_events(spark, data_dir)).select(*CLEAN_COLUMNS)


def web_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct web_events rows (NULLs equal NULLs, every column compared)."""
    return read_table(spark, data_dir, "web_events").distinct()


def period_scan(spark: SparkSession, data_dir: str, day: str = "2023-01-15") -> DataFrame:
    """Every web_events row of one event day, as stored (repeats kept).

    Both accepted layouts begin with the date, so a prefix filter reaches the Parquet
    scan and skips row groups; the exact parse then decides.
    """
    events = read_table(spark, data_dir, "web_events")
    return (events.where(F.col("event_time").startswith(day))
            .where(F.to_date(parse_event_time("event_time")) == F.to_date(F.lit(day))))


def period_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day between the first and last event day, with an events flag."""
    days = parsed_events(spark, data_dir).select(F.col("event_date").alias("day")).distinct()
    grid = (days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
            .select(F.col("lo"), F.posexplode(F.sequence("lo", "hi")).alias("day_index", "day")))
    return (grid.join(days.withColumn("has_events", F.lit(True)), "day", "left")
            .select("day", F.col("day_index").cast("int").alias("day_index"),
                    F.coalesce("has_events", F.lit(False)).alias("has_events")))


# ---- daily date lists -------------------------------------------------------

def load_datelists(spark: SparkSession, clean: str | DealtDays, table: str, *, active: Callable[[DataFrame], DataFrame],
                   keys: list[str], list_col: str, newest_first: bool, first: str = FIRST_DAY,
                   last: str = LAST_DAY, days: list[str] | None = None) -> None:
    """Day-by-day load of a cumulative date-list table partitioned by snapshot day.

    Each day reads only the previous day's partition and that day's events, and
    overwrites only its own partition, so a day can be rerun alone.  Only the day ``first`` starts
    without a previous one; any other day fails while the day before it is missing or unfinished.
    Over ``DealtDays`` the snapshots are kept in the same buckets, and a day needs no exchange of the state.
    """
    buckets = clean.buckets if isinstance(clean, DealtDays) else None
    schema, in_buckets = None, set()
    for day in days or days_between(first, last):
        before = _prev_day(day)
        prev = None if day == first else read_partition(spark, table, "snapshot_date", before, schema, buckets if before in in_buckets else None)
        today = active(read_day(spark, clean, day))
        snap = A.datelist_step(prev, today, keys=keys, day=day, list_col=list_col, newest_first=newest_first)
        schema = snap.schema
        if write_snapshot(snap, table, "snapshot_date", keys, day, keys_checked=True, buckets=buckets):
            in_buckets.add(day)
        else:
            in_buckets.discard(day)


def _known_users(events: DataFrame) -> DataFrame:
    return (events.where(F.col("user_id").isNotNull())
            .select(F.col("user_id").cast("string").alias("user_id"), "event_date").distinct())


def _host_with_user(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull()).select("host", "event_date").distinct()


def device_browsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (device_id, browser_type) pairs with a browser (exact repeats count once)."""
    return (read_table(spark, data_dir, "devices").select("device_id", "browser_type")
            .where(F.col("browser_type").isNotNull()).distinct())


def _mask_days(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda masks: A.calendar_mask_days(masks, keys=keys, day_col="event_date")


def users_datelist_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """users_cumulated: per user and snapshot day, the active days so far, newest first."""
    known = parsed_events(spark, data_dir).where(F.col("user_id").isNotNull())
    masks = A.calendar_mask_agg(known, keys=["user_id"], day_col="event_date").withColumn("user_id", F.col("user_id").cast("string"))
    days = deal_by_day(spark, data_dir, masks, ["user_id"], unfold=_mask_days("user_id"))
    table = posixpath.join(run_folder(spark, "users_cumulated"), "users_cumulated")
    load_datelists(spark, days, table, active=lambda rows: rows, keys=["user_id"], list_col="dates_active", newest_first=True)
    return spark.read.parquet(table).select("user_id", "snapshot_date", "dates_active")


def user_devices_datelist_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_devices_cumulated: per user and browser type, the active days, oldest first."""
    keys = ["user_id", "browser_type"]
    # The devices are looked up once for all days, which travel as one mask per month until then.
    known = parsed_events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    masks = A.calendar_mask_agg(known, keys=["user_id", "device_id"], day_col="event_date") \
        .join(device_browsers(spark, data_dir), "device_id").withColumn("user_id", F.col("user_id").cast("string"))
    days = deal_by_day(spark, data_dir, masks, keys, unfold=_mask_days(*keys))
    table = posixpath.join(run_folder(spark, "user_devices_cumulated"), "user_devices_cumulated")
    load_datelists(spark, days, table, active=lambda rows: rows, keys=keys, list_col="active_days", newest_first=False)
    return spark.read.parquet(table).select("user_id", "browser_type", "snapshot_date", "active_days")


def hosts_datelist_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """hosts_cumulated: per host, the days with activity from a known user, oldest first."""
    clean = events_by_day(spark, data_dir, "user_id", "host")
    table = posixpath.join(run_folder(spark, "hosts_cumulated"), "hosts_cumulated")
    load_datelists(spark, clean, table, active=_host_with_user, keys=["host"], list_col="active_days",
                   newest_first=False)
    return spark.read.parquet(table).select("host", "snapshot_date", "active_days")


def user_days(spark: SparkSession, data_dir: str, through: str = LAST_DAY) -> DataFrame:
    """Distinct (user_id as text, day) pairs of known users up to ``through``."""
    return (parsed_events(spark, data_dir).where(F.col("user_id").isNotNull() & (F.col("event_date") <= through))
            .select(F.col("user_id").cast("string").alias("user_id"), F.col("event_date").alias("day")).distinct())


def user_browser_days(spark: SparkSession, data_dir: str, through: str = LAST_DAY) -> DataFrame:
    pairs = (parsed_events(spark, data_dir).where(F.col("user_id").isNotNull() & (F.col("event_date") <= through))
             .select("user_id", "device_id", F.col("event_date").alias("day")).distinct())
    return (pairs.join(device_browsers(spark, data_dir), "device_id", "inner")
            .select(F.col("user_id").cast("string").alias("user_id"), "browser_type", "day").distinct())


def users_activity_bitmask(spark: SparkSession, data_dir: str, as_of: str = LAST_DAY) -> DataFrame:
    """32-day activity bitmask per user ending at ``as_of`` (as_of in bit 31), with flags."""
    masks = A.recency_mask_agg(user_days(spark, data_dir, as_of), keys=["user_id"], day_col="day", as_of=as_of)
    return masks.select("user_id", F.to_date(F.lit(as_of)).alias("snapshot_date"), "datelist_int",
                        bits_string("datelist_int").alias("datelist_bits"),
                        (F.col("datelist_int") > 0).alias("is_monthly_active"),
                        is_set("datelist_int", 31).alias("is_daily_active"))


def user_devices_datelist_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month bitmask (day 1 in bit 0) per user, browser and active month."""
    masks = A.calendar_mask_agg(user_browser_days(spark, data_dir), keys=["user_id", "browser_type"], day_col="day")
    return masks.select("user_id", "browser_type", "month_start", "datelist_int",
                        bits_string("datelist_int").alias("datelist_bits"))


def user_devices_datelist_map(spark: SparkSession, data_dir: str, as_of: str = LAST_DAY) -> DataFrame:
    """One row per user: browser type to its active days (oldest first) as of ``as_of``."""
    lists = A.datelists(user_browser_days(spark, data_dir, as_of), keys=["user_id", "browser_type"], day_col="day",
                        list_col="days", newest_first=False)
    return lists.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("browser_type", "days"))).alias("device_activity")).select(
        "user_id", F.to_date(F.lit(as_of)).alias("snapshot_date"), "device_activity")


def daily_active_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-active and 32-day-window-active users for each day of the span."""
    return A.active_user_counts(user_days(spark, data_dir), user_col="user_id", day_col="day",
                                first=FIRST_DAY, last=LAST_DAY)


# ---- monthly metric arrays --------------------------------------------------

USER_METRIC_SCHEMA = T.StructType([T.StructField("user_id", T.DecimalType(20, 0)),
                                   T.StructField("metric_name", T.StringType()),
                                   T.StructField("metric_array", T.ArrayType(T.LongType()))])
HOST_METRIC_SCHEMA = T.StructType([T.StructField("host", T.StringType()),
                                   T.StructField("hit_array", T.ArrayType(T.LongType())),
                                   T.StructField("unique_visitors_array", T.ArrayType(T.LongType()))])


def load_metric_arrays(spark: SparkSession, clean_path: str, store: VersionedTable, *,
                       daily: Callable[[DataFrame], DataFrame], keys: list[str], metrics: dict[str, str],
                       first: str = FIRST_DAY, last: str = LAST_DAY, days: list[str] | None = None) -> None:
    """Day-by-day upsert of monthly arrays: each day reads the month's current version,
    writes the day's slot and publishes the month as a new version."""
    for day in days or days_between(first, last):
        month = day[:8] + "01"
        prev = store.current(month)
        today = daily(read_day(spark, clean_path, day))
        nxt = A.metric_array_step(prev, today, keys=keys, day=day, metrics=metrics)
        store.publish(nxt, month, keys_checked=True)


def _user_hits(day_events: DataFrame) -> DataFrame:
    return (day_events.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("hits")).withColumn("metric_name", F.lit("site_hits")))


def _host_hits(day_events: DataFrame) -> DataFrame:
    return day_events.groupBy("host").agg(F.count(F.lit(1)).alias("hits"),
                                          F.count_distinct("user_id").alias("visitors"))


def user_metric_array_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """long_array_metrics: per user and month the daily hit counts, upserted day by day."""
    clean = events_by_day(spark, data_dir, "user_id")
    store = VersionedTable(spark, posixpath.join(run_folder(spark, "long_array_metrics"), "long_array_metrics"),
                           "month_start", ["user_id", "metric_name"], schema=USER_METRIC_SCHEMA, keep=2)
    load_metric_arrays(spark, clean, store, daily=_user_hits, keys=["user_id", "metric_name"],
                       metrics={"hits": "metric_array"})
    return store.read().select("user_id", F.col("month_start").cast("date").alias("month_start"),
                               "metric_name", "metric_array")


def host_activity_reduced_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """host_activity_reduced: per host and month, daily hits and daily distinct visitors."""
    clean = events_by_day(spark, data_dir, "user_id", "host")
    store = VersionedTable(spark, posixpath.join(run_folder(spark, "host_activity_reduced"),
                                                 "host_activity_reduced"), "month_start", ["host"], schema=HOST_METRIC_SCHEMA, keep=2)
    load_metric_arrays(spark, clean, store, daily=_host_hits, keys=["host"],
                       metrics={"hits": "hit_array", "visitors": "unique_visitors_array"})
    return store.read().select("host", F.col("month_start").cast("date").alias("month_start"), "hit_array",
                               "unique_visitors_array")


def user_hit_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of long_array_metrics (the same rows the daily load ends with)."""
    daily = (parsed_events(spark, data_dir)
             .where(F.col("user_id").isNotNull() & F.col("event_date").between(F.lit(FIRST_DAY), F.lit(LAST_DAY)))
             .groupBy("user_id", "event_date").agg(F.count(F.lit(1)).alias("hits")))
    arrays = A.metric_arrays(daily, keys=["user_id"], day_col="event_date", metrics={"hits": "metric_array"})
    return arrays.select("user_id", "month_start", F.lit("site_hits").alias("metric_name"), "metric_array")


def metric_array_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position-wise sum of all users' monthly hit arrays."""
    return A.sum_arrays(user_hit_arrays(spark, data_dir), ["month_start", "metric_name"], "metric_array", max_len=31)


def metric_array_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summed monthly arrays as one row per metric and date."""
    return A.array_to_daily(metric_array_sum(spark, data_dir), ["metric_name"], "month_start", "summed_array")


# ---- traffic measures -------------------------------------------------------

def host_unique_visitors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct known visitors per host and day (HyperLogLog++), exact hits."""
    return (parsed_events(spark, data_dir).groupBy("host", F.col("event_date").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors_estimate"),
                 F.count(F.lit(1)).alias("n_hits")))


def host_share_kl_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """KL divergence (nats) of each month's host traffic shares from the previous month's."""
    counts = (parsed_events(spark, data_dir).groupBy(F.trunc("event_date", "month").alias("month_start"), "host")
              .agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("month_start").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "month_start").select("month_start", "host", (F.col("n") / F.col("total")).alias("p"))
    months = totals.select("month_start")
    cur = shares.alias("c")
    prev = shares.select(F.add_months("month_start", 1).alias("month_start"), "host", F.col("p").alias("p_prev"))
    has_prev = months.select(F.add_months("month_start", 1).alias("month_start"), F.col("month_start").alias("prev_month_start"))
    j = (cur.join(has_prev, "month_start").join(prev, ["month_start", "host"], "left"))
    term = F.when(F.col("p_prev").isNull(), F.lit(float("inf"))).otherwise(F.col("p") * F.log(F.col("p") / F.col("p_prev")))
    return j.groupBy("month_start", "prev_month_start").agg(
        F.count(F.lit(1)).alias("n_hosts"), F.sum(term).alias("kl"))


def column_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy (bits) of the browser mix of each host's hits joined to devices."""
    per_device = (read_table(spark, data_dir, "web_events").where(F.col("device_id").isNotNull())
                  .groupBy("host", "device_id").agg(F.count(F.lit(1)).alias("hits")))
    devices = read_table(spark, data_dir, "devices").distinct().select("device_id", "browser_type")
    counts = (per_device.join(devices, "device_id", "inner").groupBy("host", "browser_type")
              .agg(F.sum("hits").alias("n")))
    return A.entropy_from_counts(counts, ["host"], "n")


# ---- DuckDB statements of the expected results -------------------------------

_EV = r"""(SELECT *, CAST(ts AS DATE) AS event_date FROM (
    SELECT *, CASE
        WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(event_time AS TIMESTAMP)
        WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
            THEN TRY_CAST(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
    FROM web_events) WHERE ts IS NOT NULL)"""
_USER_DAYS = f"(SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, event_date AS day FROM {_EV} " \
             f"WHERE user_id IS NOT NULL AND event_date <= DATE '{LAST_DAY}')"
_DEVICES = "(SELECT DISTINCT device_id, browser_type FROM devices WHERE browser_type IS NOT NULL)"
_USER_BROWSER_DAYS = f"""(SELECT DISTINCT CAST(e.user_id AS VARCHAR) AS user_id, d.browser_type, e.event_date AS day
    FROM {_EV} e JOIN {_DEVICES} d ON e.device_id = d.device_id
    WHERE e.user_id IS NOT NULL AND e.event_date <= DATE '{LAST_DAY}')"""
_SPINE = f"(SELECT CAST(unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY)) AS DATE) AS d)"

WEB_DEDUP_SQL = "SELECT DISTINCT * FROM web_events"
INGEST_SQL = f"""SELECT url, referrer, user_id, device_id, host, ts AS event_ts, event_date, received_at FROM {_EV}"""
PERIOD_SCAN_SQL = f"""SELECT url, referrer, user_id, device_id, host, event_time, received_at FROM {_EV}
WHERE event_date = DATE '2023-01-15'"""
PERIOD_SPINE_SQL = f"""
WITH days AS (SELECT DISTINCT event_date AS day FROM {_EV}),
grid AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days)
SELECT g.day, CAST(g.day - (SELECT min(day) FROM days) AS INTEGER) AS day_index, d.day IS NOT NULL AS has_events
FROM grid g LEFT JOIN days d ON g.day = d.day
"""
USERS_BITMASK_SQL = f"""
SELECT user_id, DATE '{LAST_DAY}' AS snapshot_date, v AS datelist_int,
       lpad(bin(v), 32, '0') AS datelist_bits, v > 0 AS is_monthly_active, (v >> 31) & 1 = 1 AS is_daily_active
FROM (SELECT user_id, CAST(coalesce(sum(CASE WHEN DATE '{LAST_DAY}' - day BETWEEN 0 AND 31
                                     THEN CAST(pow(2, 31 - (DATE '{LAST_DAY}' - day)) AS BIGINT) END), 0) AS BIGINT) AS v
      FROM {_USER_DAYS} GROUP BY user_id)
"""
DEVICES_INT_SQL = f"""
SELECT user_id, browser_type, CAST(date_trunc('month', day) AS DATE) AS month_start,
       CAST(sum(CAST(pow(2, dayofmonth(day) - 1) AS BIGINT)) AS BIGINT) AS datelist_int,
       lpad(bin(CAST(sum(CAST(pow(2, dayofmonth(day) - 1) AS BIGINT)) AS BIGINT)), 32, '0') AS datelist_bits
FROM {_USER_BROWSER_DAYS} GROUP BY ALL
"""
DEVICES_MAP_SQL = f"""
SELECT user_id, DATE '{LAST_DAY}' AS snapshot_date, map_from_entries(list((browser_type, days))) AS device_activity
FROM (SELECT user_id, browser_type, list(day ORDER BY day) AS days FROM {_USER_BROWSER_DAYS} GROUP BY ALL)
GROUP BY user_id
"""
DAILY_ACTIVE_SQL = f"""
SELECT s.d AS day, count(DISTINCT u.user_id) FILTER (WHERE u.day = s.d) AS daily_active,
       count(DISTINCT u.user_id) AS monthly_active
FROM {_SPINE} s LEFT JOIN {_USER_DAYS} u ON u.day BETWEEN s.d - 31 AND s.d
GROUP BY s.d
"""
USERS_DATELIST_SQL = f"""
SELECT u.user_id, s.d AS snapshot_date, list(DISTINCT u.day ORDER BY u.day DESC) AS dates_active
FROM {_SPINE} s JOIN {_USER_DAYS} u ON u.day <= s.d GROUP BY ALL
"""
HOSTS_DATELIST_SQL = f"""
SELECT h.host, s.d AS snapshot_date, list(DISTINCT h.day ORDER BY h.day) AS active_days
FROM {_SPINE} s JOIN (SELECT DISTINCT host, event_date AS day FROM {_EV} WHERE user_id IS NOT NULL) h
  ON h.day <= s.d GROUP BY ALL
"""
USER_DEVICES_DATELIST_SQL = f"""
SELECT u.user_id, u.browser_type, s.d AS snapshot_date, list(DISTINCT u.day ORDER BY u.day) AS active_days
FROM {_SPINE} s JOIN {_USER_BROWSER_DAYS} u ON u.day <= s.d GROUP BY ALL
"""
_MONTH_SLOTS = f"""(SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, d FROM {_SPINE})"""
USER_METRIC_SQL = f"""
WITH hits AS (SELECT user_id, event_date AS d, count(*) AS c FROM {_EV} WHERE user_id IS NOT NULL GROUP BY ALL),
um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', d) AS DATE) AS month_start FROM hits)
SELECT um.user_id, um.month_start, 'site_hits' AS metric_name,
       list(CAST(coalesce(h.c, 0) AS BIGINT) ORDER BY m.d) AS metric_array
FROM um JOIN {_MONTH_SLOTS} m USING (month_start) LEFT JOIN hits h ON h.user_id = um.user_id AND h.d = m.d
GROUP BY ALL
"""
HOST_ACTIVITY_SQL = f"""
WITH hits AS (SELECT host, event_date AS d, count(*) AS c, count(DISTINCT user_id) AS v FROM {_EV} GROUP BY ALL),
hm AS (SELECT DISTINCT host, CAST(date_trunc('month', d) AS DATE) AS month_start FROM hits)
SELECT hm.host, hm.month_start, list(CAST(coalesce(h.c, 0) AS BIGINT) ORDER BY m.d) AS hit_array,
       list(CAST(coalesce(h.v, 0) AS BIGINT) ORDER BY m.d) AS unique_visitors_array
FROM hm JOIN {_MONTH_SLOTS} m USING (month_start) LEFT JOIN hits h ON h.host = hm.host AND h.d = m.d
GROUP BY ALL
"""
METRIC_SUM_SQL = f"""
WITH hits AS (SELECT event_date AS d, count(*) AS c FROM {_EV} WHERE user_id IS NOT NULL GROUP BY ALL),
months AS (SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS month_start FROM hits)
SELECT months.month_start, 'site_hits' AS metric_name, list(CAST(coalesce(h.c, 0) AS BIGINT) ORDER BY m.d)
       AS summed_array
FROM months JOIN {_MONTH_SLOTS} m USING (month_start) LEFT JOIN hits h ON h.d = m.d GROUP BY ALL
"""
METRIC_DAILY_SQL = f"""
SELECT 'site_hits' AS metric_name, s.d AS metric_date, CAST(count(e.event_date) AS BIGINT) AS value
FROM {_SPINE} s LEFT JOIN (SELECT event_date FROM {_EV} WHERE user_id IS NOT NULL) e ON e.event_date = s.d
GROUP BY s.d
"""
KL_BY_MONTH_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('month', event_date) AS DATE) AS m, host, count(*) AS n FROM {_EV} GROUP BY ALL),
p AS (SELECT m, host, n * 1.0 / sum(n) OVER (PARTITION BY m) AS p FROM c)
SELECT cur.m AS month_start, CAST(cur.m - INTERVAL 1 MONTH AS DATE) AS prev_month_start, count(*) AS n_hosts,
       CASE WHEN bool_or(prv.p IS NULL) THEN CAST('inf' AS DOUBLE) ELSE sum(cur.p * ln(cur.p / prv.p)) END AS kl
FROM p cur LEFT JOIN p prv ON prv.host = cur.host AND prv.m = CAST(cur.m - INTERVAL 1 MONTH AS DATE)
WHERE CAST(cur.m - INTERVAL 1 MONTH AS DATE) IN (SELECT m FROM c)
GROUP BY cur.m
"""
COLUMN_ENTROPY_SQL = """
WITH j AS (SELECT e.host, d.browser_type FROM web_events e JOIN (SELECT DISTINCT * FROM devices) d
           ON e.device_id = d.device_id),
c AS (SELECT host, browser_type, count(*) AS k FROM j GROUP BY ALL),
t AS (SELECT host, sum(k) AS n FROM c GROUP BY host)
SELECT c.host, CAST(t.n AS BIGINT) AS n, greatest(-sum(k * 1.0 / t.n * log2(k * 1.0 / t.n)), 0.0) AS entropy
FROM c JOIN t USING (host) GROUP BY c.host, t.n
"""
VISITORS_EXACT_SQL = f"""
SELECT host, event_date AS day, CAST(count(DISTINCT user_id) AS DOUBLE) AS visitors_estimate, count(*) AS n_hits
FROM {_EV} GROUP BY ALL
"""
USERS_FINAL_SQL = f"SELECT * FROM ({USERS_DATELIST_SQL}) WHERE snapshot_date = DATE '{LAST_DAY}'"
HOSTS_FINAL_SQL = f"SELECT * FROM ({HOSTS_DATELIST_SQL}) WHERE snapshot_date = DATE '{LAST_DAY}'"


def users_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the span: active, new, retained, resurrected and churned known users."""
    return A.growth_accounting(user_days(spark, data_dir), user_col="user_id", day_col="day", first=FIRST_DAY,
                               last=LAST_DAY)


GROWTH_SQL = f"""
WITH u AS {_USER_DAYS},
f AS (SELECT user_id, min(day) AS first FROM u GROUP BY user_id),
t AS (SELECT u.user_id, u.day, u.day = f.first AS is_new,
             EXISTS (SELECT 1 FROM u p WHERE p.user_id = u.user_id AND p.day = u.day - 1) AS had_prev
      FROM u JOIN f USING (user_id)),
c AS (SELECT u.day + 1 AS d, count(*) AS n FROM u
      WHERE NOT EXISTS (SELECT 1 FROM u x WHERE x.user_id = u.user_id AND x.day = u.day + 1) GROUP BY 1)
SELECT s.d AS day, count(t.user_id) AS n_active, count(*) FILTER (WHERE t.is_new) AS n_new,
       count(*) FILTER (WHERE t.had_prev) AS n_retained,
       count(*) FILTER (WHERE NOT t.is_new AND NOT t.had_prev) AS n_resurrected,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_churned
FROM {_SPINE} s LEFT JOIN t ON t.day = s.d LEFT JOIN c ON c.d = s.d GROUP BY s.d, c.n
"""


def hosts_activity_bitmask(spark: SparkSession, data_dir: str, as_of: str = LAST_DAY) -> DataFrame:
    """32-day activity bitmask per host (days with a known user), ending at ``as_of``."""
    days = (parsed_events(spark, data_dir).where(F.col("user_id").isNotNull() & (F.col("event_date") <= as_of))
            .select("host", F.col("event_date").alias("day")).distinct())
    masks = A.recency_mask_agg(days, keys=["host"], day_col="day", as_of=as_of)
    return masks.select("host", F.to_date(F.lit(as_of)).alias("snapshot_date"), "datelist_int",
                        bits_string("datelist_int").alias("datelist_bits"),
                        (F.col("datelist_int") > 0).alias("is_monthly_active"),
                        is_set("datelist_int", 31).alias("is_daily_active"))


HOSTS_BITMASK_SQL = f"""
SELECT host, DATE '{LAST_DAY}' AS snapshot_date, v AS datelist_int, lpad(bin(v), 32, '0') AS datelist_bits,
       v > 0 AS is_monthly_active, (v >> 31) & 1 = 1 AS is_daily_active
FROM (SELECT host, CAST(coalesce(sum(CASE WHEN DATE '{LAST_DAY}' - day BETWEEN 0 AND 31
                                  THEN CAST(pow(2, 31 - (DATE '{LAST_DAY}' - day)) AS BIGINT) END), 0) AS BIGINT) AS v
      FROM (SELECT DISTINCT host, event_date AS day FROM {_EV}
            WHERE user_id IS NOT NULL AND event_date <= DATE '{LAST_DAY}') GROUP BY host)
"""


def users_datelist_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """users_cumulated rebuilt in one pass (the same rows as the day-by-day load)."""
    return A.datelist_backfill(user_days(spark, data_dir), keys=["user_id"], day_col="day", through=LAST_DAY,
                               list_col="dates_active", newest_first=True).select(
        "user_id", "snapshot_date", "dates_active")


def hosts_datelist_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """hosts_cumulated rebuilt in one pass (the same rows as the day-by-day load)."""
    days = (parsed_events(spark, data_dir).where(F.col("user_id").isNotNull())
            .select("host", F.col("event_date").alias("day")))
    return A.datelist_backfill(days, keys=["host"], day_col="day", through=LAST_DAY, list_col="active_days",
                               newest_first=False).select("host", "snapshot_date", "active_days")
