"""Activity compaction: cumulative date lists, bitmasks and monthly metric arrays.

Step operators read one period's activity plus the previous state; batch operators
build the same result from all activity at once and are used to backfill and to
check the steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.bitmask import _bit
from dimforge.operators.quality import one_row_per_key
from dimforge.session import work_root

#: Snapshot rows that one task of a backfill makes, about.
SNAPSHOTS_PER_TASK = 2_000_000


def datelist_step(prev: DataFrame | None, active: DataFrame, *, keys: Sequence[str], day: str,
                  list_col: str, newest_first: bool, snapshot_col: str = "snapshot_date") -> DataFrame:
    """Snapshot for ``day`` from the previous day's snapshot and the keys active on ``day``.

    Active keys get ``day`` added (at the front when ``newest_first``); inactive keys
    carry their list.  A NULL key in ``active`` fails the step.
    """
    keys = list(keys)
    d = F.to_date(F.lit(day))
    a = one_row_per_key(active.select(*keys).distinct(), keys).withColumn("_active", F.lit(True))
    if prev is None:
        out = a.select(*keys, F.array(d).alias(list_col))
    else:
        p = prev.select(*keys, list_col)
        j = p.join(a, keys, "full")
        today = F.array(d)
        old = F.coalesce(F.col(list_col), F.array().cast("array<date>"))
        grown = F.concat(today, old) if newest_first else F.concat(old, today)
        out = j.select(*keys, F.when(F.col("_active").isNotNull(), grown).otherwise(F.col(list_col)).alias(list_col))
    return out.withColumn(snapshot_col, d)


def datelists(active_days: DataFrame, *, keys: Sequence[str], day_col: str, list_col: str,
              newest_first: bool) -> DataFrame:
    """All distinct active days per key in one aggregate (the batch form of the step)."""
    return active_days.groupBy(*keys).agg(
        F.sort_array(F.collect_set(day_col), asc=not newest_first).alias(list_col))


def recency_mask_agg(active_days: DataFrame, *, keys: Sequence[str], day_col: str, as_of: str,
                     days: int = 32) -> DataFrame:
    """Per key, the trailing ``days``-day activity window ending at ``as_of`` as bits
    (age 0 in the highest bit), by a grouped ``bit_or``; keys active only earlier get 0."""
    ref = F.to_date(F.lit(as_of))
    age = F.datediff(ref, F.col(day_col))
    bit = F.when((age >= 0) & (age <= days - 1), _bit(F.lit(days - 1) - age)).otherwise(F.lit(0).cast("long"))
    return (active_days.where(F.col(day_col) <= ref).groupBy(*keys)
            .agg(F.bit_or(bit).alias("datelist_int")))


def calendar_mask_agg(active_days: DataFrame, *, keys: Sequence[str], day_col: str) -> DataFrame:
    """Per key and calendar month with activity, day 1 in bit 0."""
    return (active_days.groupBy(*keys, F.trunc(F.col(day_col), "month").alias("month_start"))
            .agg(F.bit_or(_bit(F.dayofmonth(day_col) - 1)).alias("datelist_int")))


def calendar_mask_days(masks: DataFrame, *, keys: Sequence[str], day_col: str) -> DataFrame:
    """The distinct keys and active days of ``calendar_mask_agg``; masks of one key and month are put together."""
    month = masks.groupBy(*keys, "month_start").agg(F.bit_or("datelist_int").alias("_mask"))
    days = F.filter(F.sequence("month_start", F.last_day("month_start")), lambda day: F.col("_mask").bitwiseAND(_bit(F.dayofmonth(day) - 1)) != 0)
    return month.select(*keys, F.explode(days).alias(day_col))


def metric_array_step(prev: DataFrame | None, today: DataFrame, *, keys: Sequence[str], day: str,
                      metrics: dict[str, str]) -> DataFrame:
    """Upsert one day into monthly arrays: slot ``dayofmonth - 1`` gets the day's value.

    ``today`` holds keys and one value column per metric; ``metrics`` maps each value
    column to its array column.  Gaps are zero-filled, so a late joiner's array starts
    with zeros; every array is extended to the day, so absent keys get 0.  Writing
    the slot (rather than appending) makes a rerun of a day change nothing.  A NULL or repeated key in ``today`` fails the step.
    """
    keys = list(keys)
    d = F.to_date(F.lit(day))
    slot = F.dayofmonth(d) - 1
    t = one_row_per_key(today.select(*keys, *metrics.keys()), keys)
    if prev is None:
        j = t
        for arr in metrics.values():
            j = j.withColumn(arr, F.lit(None).cast("array<long>"))
    else:
        j = prev.select(*keys, *metrics.values()).join(t, keys, "full")
    cols = []
    for value, arr in metrics.items():
        base = F.coalesce(F.col(arr), F.array().cast("array<long>"))
        length = F.greatest(F.size(base), slot + 1)
        filled = F.transform(F.sequence(F.lit(0), length - 1),
                             lambda i: F.when(i == slot, F.coalesce(F.col(value).cast("long"), F.lit(0).cast("long")))
                             .otherwise(F.coalesce(F.get(base, i), F.lit(0).cast("long"))))
        cols.append(filled.alias(arr))
    return j.select(*keys, *cols)


def metric_arrays(daily: DataFrame, *, keys: Sequence[str], day_col: str, metrics: dict[str, str]) -> DataFrame:
    """Batch form: per key and month, full-month arrays of daily values (0 on quiet days)."""
    month = F.trunc(F.col(day_col), "month")
    grouped = daily.groupBy(*keys, month.alias("month_start")).agg(
        *[F.map_from_entries(F.collect_list(F.struct((F.dayofmonth(day_col) - 1).alias("k"),
                                                     F.col(v).cast("long").alias("v")))).alias(f"_m_{v}")
          for v in metrics])
    n_days = F.dayofmonth(F.last_day("month_start"))

    def dense(v: str) -> Column:
        by_slot = F.col(f"_m_{v}")
        return F.transform(F.sequence(F.lit(0), n_days - 1),
                           lambda i: F.coalesce(F.try_element_at(by_slot, i), F.lit(0).cast("long")))

    out = [dense(v).alias(arr) for v, arr in metrics.items()]
    return grouped.select(*keys, "month_start", *out)


def upsert_slots(old: Column, new: Column, slots: Sequence[int]) -> Column:
    """The array ``old`` with the elements at the 0-based ``slots`` taken from ``new``, an array of the same length."""
    return F.transform(old, lambda v, i: F.when(i.isin(list(slots)), F.get(new, i)).otherwise(v))


def sum_arrays(df: DataFrame, group: Sequence[str], col: str, out: str = "summed_array", max_len: int | None = None) -> DataFrame:
    """Position-wise sum of arrays across rows; the result is as long as the longest of them.

    Arrays may have any length; their elements are summed by position.  With ``max_len`` each slot is a sum
    of its own, so map tasks send one row per group, and a longer array fails the job.
    """
    if max_len is None:
        slots = df.where(F.col(col).isNotNull()).select(*group, F.posexplode_outer(col).alias("_pos", "_value")) \
            .groupBy(*group, "_pos").agg(F.sum("_value").cast("long").alias("_sum"))
        placed = F.array_sort(F.collect_list(F.when(F.col("_pos").isNotNull(), F.struct("_pos", "_sum"))))
        return slots.groupBy(*group).agg(placed.alias("_slots")).select(*group, F.col("_slots")["_sum"].alias(out))
    sums = df.groupBy(*group).agg(F.max(F.size(col)).alias("_len"),
                                  *[F.sum(F.get(F.col(col), F.lit(i))).cast("long").alias(f"_s{i}") for i in range(max_len)])
    fits = F.when(F.col("_len") <= max_len, F.col("_len")).otherwise(
        F.raise_error(F.lit(f"{col} has an array of more than {max_len} elements")).cast("int"))
    return sums.where(F.col("_len").isNotNull()).select(
        *group, F.slice(F.array(*[f"_s{i}" for i in range(max_len)]), F.lit(1), fits).alias(out))


def array_to_daily(df: DataFrame, keep: Sequence[str], start_col: str, col: str,
                   date_col: str = "metric_date", value_col: str = "value") -> DataFrame:
    """One row per slot: the date is ``start + slot`` (0-based)."""
    return df.select(*keep, start_col, F.posexplode(col).alias("_pos", value_col)).select(
        *keep, F.date_add(F.col(start_col), F.col("_pos")).alias(date_col), value_col)


def entropy_from_counts(counts: DataFrame, group: Sequence[str], count_col: str = "n") -> DataFrame:
    """Entropy in bits per group from value counts: ``log2 N - sum(n log2 n) / N``."""
    n = F.col(count_col).cast("double")
    agg = counts.groupBy(*group).agg(F.sum(n).alias("_N"), F.sum(n * F.log2(n)).alias("_s"))
    ent = F.greatest(F.log2("_N") - F.col("_s") / F.col("_N"), F.lit(0.0))
    return agg.select(*group, F.col("_N").cast("long").alias("n"), ent.alias("entropy"))


def active_user_counts(user_days: DataFrame, *, user_col: str, day_col: str, first: str, last: str,
                       window_days: int = 32) -> DataFrame:
    """Daily-active and trailing-window-active user counts per day from distinct (user, day).

    Each active day opens an interval of ``window_days`` days that is cut where the
    user's next active day takes over, so intervals of one user never overlap; the
    count per day is a running sum of interval starts and ends over the day spine.
    No row is repeated per window day.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(user_col).orderBy(day_col)
    nxt = F.lead(day_col, 1).over(w)
    span_end = F.least(F.date_add(F.col(day_col), window_days - 1),
                       F.coalesce(F.date_sub(nxt, 1), F.date_add(F.col(day_col), window_days - 1)))
    spans = user_days.select(day_col, span_end.alias("_end"))
    starts = spans.groupBy(F.col(day_col).alias("day")).agg(F.count(F.lit(1)).alias("_plus"))
    ends = spans.groupBy(F.date_add("_end", 1).alias("day")).agg(F.count(F.lit(1)).alias("_minus"))
    daily = user_days.groupBy(F.col(day_col).alias("day")).agg(F.count(F.lit(1)).alias("daily_active"))
    lo, hi = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    # The spine starts at the earliest activity so intervals opened before ``first`` count.
    grid = (user_days.agg(F.least(F.min(day_col), lo).alias("_lo"))
            .select(F.explode(F.sequence(F.coalesce("_lo", lo), hi)).alias("day")))
    j = (grid.join(starts, "day", "left").join(ends, "day", "left").join(daily, "day", "left")
         .select("day", F.coalesce("daily_active", F.lit(0)).cast("long").alias("daily_active"),
                 (F.coalesce("_plus", F.lit(0)) - F.coalesce("_minus", F.lit(0))).alias("_delta")))
    # The spine holds one row per calendar day, so this window stays small.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (j.select("day", "daily_active", F.sum("_delta").over(running).cast("long").alias("monthly_active"))
            .where(F.col("day") >= lo))


def growth_accounting(user_days: DataFrame, *, user_col: str, day_col: str, first: str, last: str) -> DataFrame:
    """Daily growth accounting from distinct (user, day) activity.

    Per day: active users, and among them new (first day ever), retained (also active
    the day before) and resurrected (not active the day before, active earlier);
    churned counts users active the day before but not this day.  Each user's days
    are one window partition, bounded by the calendar span.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(user_col).orderBy(day_col)
    prev, nxt = F.lag(day_col, 1).over(w), F.lead(day_col, 1).over(w)
    marked = user_days.select(
        day_col,
        F.when(prev.isNull(), F.lit("new")).when(F.datediff(F.col(day_col), prev) == 1, F.lit("retained"))
        .otherwise(F.lit("resurrected")).alias("_status"),
        F.when(nxt.isNull() | (F.datediff(nxt, F.col(day_col)) > 1), F.date_add(F.col(day_col), 1)).alias("_churn"))
    per_day = marked.groupBy(F.col(day_col).alias("day")).agg(
        F.count(F.lit(1)).alias("n_active"), F.count_if(F.col("_status") == "new").alias("n_new"),
        F.count_if(F.col("_status") == "retained").alias("n_retained"),
        F.count_if(F.col("_status") == "resurrected").alias("n_resurrected"))
    churn = (marked.where(F.col("_churn").isNotNull()).groupBy(F.col("_churn").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_churned")))
    spark = user_days.sparkSession
    grid = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("day"))
    counts = ["n_active", "n_new", "n_retained", "n_resurrected", "n_churned"]
    return (grid.join(per_day, "day", "left").join(churn, "day", "left")
            .select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]))


def datelist_backfill(active_days: DataFrame, *, keys: Sequence[str], day_col: str, through: str, list_col: str,
                      newest_first: bool, snapshot_col: str = "snapshot_date", prev: DataFrame | None = None,
                      since: str | None = None) -> DataFrame:
    """Every daily date-list snapshot up to ``through`` in one plan.

    Each key's days are listed once, and each of its snapshots is the part of the list up to that day.  The keys are dealt
    out by the number of their snapshots, so that a task holds no more of them in larger tables.  Equals applying
    ``datelist_step`` day by day.  With ``since``, only snapshots from that day on are built; they grow from ``prev``, the
    snapshot of the day before, if there is one.
    """
    keys = list(keys)
    work_root(active_days.sparkSession)  # the checkpoint below needs the shared folder
    end = F.to_date(F.lit(through))
    days = active_days.where(F.col(day_col) <= end).select(*keys, F.col(day_col).alias("_day")).distinct()
    if since is not None:
        days = days.where(F.col("_day") >= F.to_date(F.lit(since)))
    none, first = F.array().cast("array<date>"), F.get("_days", F.lit(0))
    lists = datelists(days, keys=keys, day_col="_day", list_col="_days", newest_first=False)
    if prev is not None:
        lists = prev.select(*keys, F.col(list_col).alias("_carried")).join(lists, keys, "full")
        first = F.when(F.col("_carried").isNotNull(), F.to_date(F.lit(since))).otherwise(first)
    else:
        lists = lists.withColumn("_carried", none)
    lists = lists.select(*keys, first.alias("_first"), F.coalesce("_days", none).alias("_days"), F.coalesce("_carried", none).alias("_carried")).checkpoint()
    tasks = -(-(lists.agg(F.sum(F.datediff(end, "_first") + 1)).first()[0] or 0) // SNAPSHOTS_PER_TASK)
    if tasks > lists.rdd.getNumPartitions():
        lists = lists.repartition(tasks, *keys)
    # A list stays the same until the key's next active day, so it is put together once for all snapshots until then.
    runs = lists.withColumn("_starts", F.array_union(F.array("_first"), "_days")).select("*", F.posexplode("_starts").alias("_i", "_from"))
    so_far = F.slice("_days", F.lit(1), F.col("_i") + 1 + F.size("_days") - F.size("_starts"))
    grown = F.concat(F.reverse(so_far), "_carried") if newest_first else F.concat("_carried", so_far)
    until = F.coalesce(F.date_sub(F.get("_starts", F.col("_i") + 1), 1), end)
    return runs.select(*keys, "_from", until.alias("_until"), grown.alias(list_col)).select(
        *keys, F.explode(F.sequence("_from", "_until")).alias(snapshot_col), list_col)
