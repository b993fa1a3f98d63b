"""Operators over timed hits: sessions split by gaps, ordered funnels, cohorts and the last known value before a hit.

One user or device may hold a large share of all hits.  Hits are therefore summed up per short stretch of time before
anything is ordered by user, so that what one task orders is bounded by the calendar and not by the number of hits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.timeparse import wall_micros


def sessions(hits: DataFrame, *, user: str, time: str, place: str, page: str, gap_minutes: int = 30) -> DataFrame:
    """Maximal runs of a user's hits that follow each other within ``gap_minutes``, exactly that long included.

    One row per session: ``session_start``, ``session_end``, ``n_hits``, ``n_places``, and the smallest ``page`` among the
    hits at either end.  Hits in one stretch of ``gap_minutes`` are never further apart than that, so each stretch and place is
    one row before the user's stretches are put in order.
    """
    micros = wall_micros(time)
    stretches = hits.groupBy(user, place, F.floor(micros / (gap_minutes * 60_000_000)).cast("long").alias("_stretch")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(time).alias("_start"), F.max(time).alias("_end"),
        F.min(F.struct(F.col(time).alias("at"), page)).alias("_first"), F.min(F.struct((-micros).alias("at"), page)).alias("_last"))
    by_user = Window.partitionBy(user).orderBy("_stretch")
    timed = stretches.withColumn("_from", F.min("_start").over(by_user.rangeBetween(0, 0))) \
        .withColumn("_before", F.max("_end").over(by_user.rangeBetween(Window.unboundedPreceding, -1)))
    opens = F.col("_before").isNull() | (F.col("_from") > F.col("_before") + F.make_dt_interval(mins=F.lit(gap_minutes)))
    started = timed.withColumn("session_start", F.max(F.when(opens, F.col("_from"))).over(by_user.rangeBetween(Window.unboundedPreceding, 0)))
    return started.groupBy(user, "session_start").agg(
        F.max("_end").alias("session_end"), F.sum("_n").alias("n_hits"), F.count_distinct(place).alias("n_places"),
        F.min("_first")[page].alias("entry_page"), F.min("_last")[page].alias("exit_page"))


def cohort_retention(user_days: DataFrame, *, user: str, day: str, last: str) -> DataFrame:
    """For each first active day and each later day up to ``last``: the cohort's size and how many of it are active.

    ``user_days`` holds each user and active day once.  Only the counts are laid out on a grid of days, never the users.
    """
    cohort = F.min(day).over(Window.partitionBy(user))
    counts = user_days.withColumn("cohort_date", cohort).groupBy("cohort_date", F.datediff(day, "cohort_date").alias("day_number")) \
        .agg(F.count(F.lit(1)).alias("active_users"))
    cohorts = counts.where("day_number = 0").select("cohort_date", F.col("active_users").alias("cohort_size"))
    grid = cohorts.withColumn("day_number", F.explode(F.sequence(F.lit(0), F.datediff(F.to_date(F.lit(last)), "cohort_date"))))
    active = F.coalesce("active_users", F.lit(0)).cast("long")
    return grid.join(counts, ["cohort_date", "day_number"], "left").select(
        "cohort_date", "day_number", "cohort_size", active.alias("active_users"), (active / F.col("cohort_size")).alias("retention"))


def funnel_times(hits: DataFrame, *, user: str, time: str, step: str, steps: int) -> DataFrame:
    """Per user who reaches step 1, the time of reaching each step in columns ``t1``, ``t2``, ...; NULL where a step isn't reached.

    A user reaches the first step with the first hit on it, and each later one with the first hit on it after the step before.
    """
    # Repeated instants say nothing new, so they are dropped before users are joined.
    hits = hits.select(user, time, step).distinct()
    reached = hits.where(F.col(step) == 1).groupBy(user).agg(F.min(time).alias("t1"))
    for i in range(2, steps + 1):
        later = hits.where(F.col(step) == i).join(reached.select(user, F.col(f"t{i - 1}").alias("_since")), user) \
            .where(F.col(time) > F.col("_since")).groupBy(user).agg(F.min(time).alias(f"t{i}"))
        reached = reached.join(later, user, "left")
    return reached


def last_known(rows: DataFrame, marks: DataFrame, *, key: str, time: str, value: str) -> DataFrame:
    """``rows`` with the ``value`` of the latest of ``marks`` for the same ``key`` at or before their ``time``, and its time.

    Of several marks at one instant the smallest value counts; a NULL key has none.  Added columns: ``value`` and ``marked_at``.
    Rows are ordered within a key and day only.  Each day starts with the last mark of the days before it.
    """
    day = F.to_date(time).alias("_day")
    instants = marks.where(F.col(key).isNotNull()).groupBy(key, time).agg(F.min(value).alias(value)).select(key, day, F.struct(F.col(time).alias("at"), F.col(value).alias("value")).alias("_mark"))
    keyed = rows.where(F.col(key).isNotNull())
    per_day = instants.groupBy(key, "_day").agg(F.max("_mark").alias("_mark"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = keyed.select(key, day).distinct().withColumn("_needed", F.lit(True)).join(per_day, [key, "_day"], "full") \
        .withColumn("_mark", F.last("_mark", ignorenulls=True).over(before)).where("_needed and _mark is not null")
    known = instants.unionByName(carried.select(key, "_day", "_mark")).withColumn("_at", F.col("_mark")["at"])
    packed = keyed.select(key, day, F.col(time).alias("_at"), F.struct(*rows.columns).alias("_row"))
    so_far = Window.partitionBy(key, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = packed.unionByName(known, allowMissingColumns=True).withColumn("_mark", F.max("_mark").over(so_far)).where("_row is not null")
    marked = found.select("_row.*", F.col("_mark")["value"].alias(value), F.col("_mark")["at"].alias("marked_at"))
    return marked.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)


def first_and_last(hits: DataFrame, keys: Sequence[str], time: str, first: Sequence[str], last: Sequence[str]) -> DataFrame:
    """Per key the struct ``first`` (seen_at, ...) of its earliest hit and ``last`` of its latest.

    Among hits at one instant, the one whose ``first`` columns are smallest counts at either end, NULL first.
    """
    at_end = F.struct((-wall_micros(time)).alias("at"), *[c for c in first])
    return hits.groupBy(*keys).agg(F.min(F.struct(F.col(time).alias("seen_at"), *first)).alias("first"), F.max(time).alias("_end"), F.min(at_end).alias("_last")) \
        .select(*keys, "first", F.struct(F.col("_end").alias("seen_at"), *[F.col("_last")[c].alias(c) for c in last]).alias("last"))


def path_of(url: str | Column) -> Column:
    """The part of a url before its first question mark."""
    return F.substring_index(url, "?", 1)
