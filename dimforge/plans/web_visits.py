"""Visitor jobs over ``web_events``: sessions, first and latest touch, retention, the checkout funnel, who anonymous
hits belong to, and how late events arrive."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators import visits as V
from dimforge.plans.web_activity import _EV, FIRST_DAY, LAST_DAY, deal_by_day, parsed_events, read_day, user_days
from dimforge.session import run_folder
from dimforge.sources import storage
from dimforge.sources.writers import VersionedTable, keyed_upsert

#: Pages that a user passes on the way to a purchase, in order.
CHECKOUT_PATHS = ["/products/item", "/cart", "/checkout/confirm"]


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each known user: hits at most 30 minutes apart, across hosts, devices and midnight."""
    hits = parsed_events(spark, data_dir).where("user_id is not null").select("user_id", "event_ts", "host", "url")
    found = V.sessions(hits, user="user_id", time="event_ts", place="host", page="url")
    return found.select("user_id", "session_start", "session_end", "n_hits", F.col("n_places").alias("n_hosts"),
                        F.col("entry_page").alias("entry_url"), F.col("exit_page").alias("exit_url"))


def apply_touches(store: VersionedTable, day_events: DataFrame, part: str = "users") -> None:
    """Upsert one day's known users: new ones whole, of existing ones only the latest visit.

    A day that was applied before changes nothing, also after later days, because only a later visit replaces the stored one.
    """
    upsert_touches(store, touches(day_events, "user_id"), part)


def touches(events: DataFrame, *keys: str) -> DataFrame:
    """First and latest visit of known users per ``keys``."""
    return V.first_and_last(events.where("user_id is not null"), keys, "event_ts", ["host", "referrer"], ["host"])


def upsert_touches(store: VersionedTable, today: DataFrame, part: str = "users") -> None:
    """Upsert the ``touches`` of one day, as ``apply_touches`` does with its events."""
    now = store.current(part)
    rows = today if now is None else keyed_upsert(now, today, ["user_id"], ["last"], merge=F.greatest, insert_cols=["first"])
    # The day's users are grouped and the join keeps them apart.
    store.publish(rows, part, keys_checked=True)


def user_touch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per known user with first and latest visit, stored and upserted day by day."""
    days = deal_by_day(spark, data_dir, touches(parsed_events(spark, data_dir), "user_id", "event_date"), ["user_id"])
    store = VersionedTable(spark, posixpath.join(run_folder(spark, "user_touches"), "user_touches"), "part", ["user_id"], keep=2, buckets=days.buckets)
    for day in sorted(n.split("=", 1)[1] for n in storage.list_subdirs(spark, days.path) if n.startswith("event_date=")):
        upsert_touches(store, read_day(spark, days, day).drop("event_date"))
    return store.read().select("user_id", F.col("first.seen_at").alias("first_seen_at"), F.col("first.host").alias("first_host"),
                               F.col("first.referrer").alias("first_referrer"), F.col("last.seen_at").alias("last_seen_at"),
                               F.col("last.host").alias("last_host"))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first active day and later day, the share of the users who are active again."""
    days = user_days(spark, data_dir).where(F.col("day") >= F.to_date(F.lit(FIRST_DAY)))
    return V.cohort_retention(days, user="user_id", day="day", last=LAST_DAY)


def web_checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users who get from a product page to the cart to a confirmed checkout, by the day of the first product page."""
    step = F.array_position(F.array(*map(F.lit, CHECKOUT_PATHS)), V.path_of("url")).cast("int")
    hits = parsed_events(spark, data_dir).where("user_id is not null").select("user_id", "event_ts", step.alias("step")).where("step > 0")
    times = V.funnel_times(hits, user="user_id", time="event_ts", step="step", steps=len(CHECKOUT_PATHS))
    counts = times.groupBy(F.to_date("t1").alias("entry_date")).agg(*[F.count(f"t{i}").alias(f"n{i}") for i in range(1, len(CHECKOUT_PATHS) + 1)])
    rows = F.explode(F.array(*[F.struct(F.lit(i).alias("step"), F.col(f"n{i}").alias("n_users"), (F.col(f"n{i}") / F.col("n1")).alias("share"))
                               for i in range(1, len(CHECKOUT_PATHS) + 1)])).alias("r")
    return counts.select("entry_date", rows).select("entry_date", "r.*")


def web_anonymous_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each anonymous hit with the known user who was last seen on its device."""
    events = parsed_events(spark, data_dir)
    hits = events.where("user_id is null").select("url", "host", "device_id", "event_ts")
    known = events.where("user_id is not null").select("device_id", "event_ts", "user_id")
    return V.last_known(hits, known, key="device_id", time="event_ts", value="user_id").select(
        "url", "host", "device_id", "event_ts", "user_id", F.col("marked_at").alias("last_seen_at"))


def web_events_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's events have arrived after each number of days."""
    waited = F.greatest(F.datediff(F.to_date("received_at"), "event_date"), F.lit(0)).alias("days_after")
    counts = parsed_events(spark, data_dir).groupBy("event_date", waited).agg(F.count(F.lit(1)).alias("n_arrived"))
    day = Window.partitionBy("event_date")
    so_far = F.sum("n_arrived").over(day.orderBy("days_after").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select("event_date", "days_after", "n_arrived", so_far.alias("n_so_far"), (so_far / F.sum("n_arrived").over(day)).alias("share_so_far"))


# ---- DuckDB statements of the expected results -------------------------------

SESSIONS_SQL = f"""
WITH e AS (SELECT user_id, ts, url, host FROM {_EV} WHERE user_id IS NOT NULL),
m AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM e),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS sid FROM m),
b AS (SELECT *, min(ts) OVER (PARTITION BY user_id, sid) AS a, max(ts) OVER (PARTITION BY user_id, sid) AS z FROM s)
SELECT user_id, a AS session_start, z AS session_end, count(*) AS n_hits, count(DISTINCT host) AS n_hosts,
       min(url) FILTER (WHERE ts = a) AS entry_url, min(url) FILTER (WHERE ts = z) AS exit_url
FROM b GROUP BY user_id, sid, a, z
"""
TOUCH_SQL = f"""
WITH e AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, host NULLS FIRST, referrer NULLS FIRST) AS f,
                  row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, host NULLS FIRST, referrer NULLS FIRST) AS l
           FROM {_EV} WHERE user_id IS NOT NULL)
SELECT f.user_id, f.ts AS first_seen_at, f.host AS first_host, f.referrer AS first_referrer, l.ts AS last_seen_at, l.host AS last_host
FROM e f JOIN e l ON f.user_id = l.user_id AND f.f = 1 AND l.l = 1
"""
COHORTS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, event_date AS day FROM {_EV}
           WHERE user_id IS NOT NULL AND event_date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'),
c AS (SELECT user_id, min(day) AS cohort_date FROM d GROUP BY user_id),
n AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date),
g AS (SELECT cohort_date, cohort_size, CAST(unnest(range(DATE '{LAST_DAY}' - cohort_date + 1)) AS INTEGER) AS day_number FROM n),
a AS (SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number, count(*) AS active FROM c JOIN d USING (user_id) GROUP BY ALL)
SELECT cohort_date, day_number, cohort_size, coalesce(active, 0) AS active_users, coalesce(active, 0) / cohort_size AS retention
FROM g LEFT JOIN a USING (cohort_date, day_number)
"""
FUNNEL_SQL = f"""
WITH e AS (SELECT user_id, ts, split_part(url, '?', 1) AS path FROM {_EV} WHERE user_id IS NOT NULL),
a AS (SELECT user_id, min(ts) AS t1 FROM e WHERE path = '{CHECKOUT_PATHS[0]}' GROUP BY user_id),
b AS (SELECT user_id, min(ts) AS t2 FROM e JOIN a USING (user_id) WHERE path = '{CHECKOUT_PATHS[1]}' AND ts > t1 GROUP BY user_id),
c AS (SELECT user_id, min(ts) AS t3 FROM e JOIN b USING (user_id) WHERE path = '{CHECKOUT_PATHS[2]}' AND ts > t2 GROUP BY user_id),
n AS (SELECT CAST(t1 AS DATE) AS entry_date, count(*) AS n1, count(t2) AS n2, count(t3) AS n3
      FROM a LEFT JOIN b USING (user_id) LEFT JOIN c USING (user_id) GROUP BY 1)
SELECT entry_date, 1 AS step, n1 AS n_users, 1.0::DOUBLE AS share FROM n
UNION ALL SELECT entry_date, 2, n2, n2 / n1 FROM n UNION ALL SELECT entry_date, 3, n3, n3 / n1 FROM n
"""
ATTRIBUTION_SQL = f"""
WITH k AS (SELECT device_id, ts, min(user_id) AS user_id FROM {_EV} WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY device_id, ts)
SELECT e.url, e.host, e.device_id, e.ts AS event_ts, k.user_id, k.ts AS last_seen_at
FROM (SELECT * FROM {_EV} WHERE user_id IS NULL) e ASOF LEFT JOIN k ON e.device_id = k.device_id AND e.ts >= k.ts
"""
COMPLETENESS_SQL = f"""
WITH c AS (SELECT event_date, CAST(greatest(CAST(received_at AS DATE) - event_date, 0) AS INTEGER) AS days_after, count(*) AS n_arrived FROM {_EV} GROUP BY ALL)
SELECT *, sum(n_arrived) OVER w AS n_so_far, sum(n_arrived) OVER w / sum(n_arrived) OVER (PARTITION BY event_date) AS share_so_far
FROM c WINDOW w AS (PARTITION BY event_date ORDER BY days_after)
"""
