"""Type-2 slowly changing dimensions built from periodic snapshots.

Ranges use integer periods, both bounds inclusive.  Open rows end at the as-of
period, which every row carries.  Tracked values compare null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changed(tracked: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def mark_streaks(snapshots: DataFrame, keys: Sequence[str], period_col: str, tracked: Sequence[str]) -> DataFrame:
    """Previous tracked values, a change flag (0 on the first row) and the running
    sum of changes as ``streak_id``.  A gap in periods also starts a new streak."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(period_col)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = snapshots
    for c in tracked:
        df = df.withColumn(f"prev_{c}", F.lag(c, 1).over(w))
    prev_period = F.lag(period_col, 1).over(w)
    changed = _changed(tracked, "", "prev_") | (F.col(period_col) - prev_period > 1)
    df = df.withColumn("changed", F.when(prev_period.isNull(), F.lit(0))
                       .when(changed, F.lit(1)).otherwise(F.lit(0)))
    return df.withColumn("streak_id", F.sum("changed").over(running).cast("int"))


def scd2_backfill(snapshots: DataFrame, *, keys: Sequence[str], period_col: str, tracked: Sequence[str],
                  as_of: int, start_col: str, end_col: str, current_col: str,
                  carry: Sequence[str] = ()) -> DataFrame:
    """One row per maximal run of unchanged tracked values, from periods up to ``as_of``.

    ``carry`` columns (such as a display name) take their largest value in the run.
    """
    keys = list(keys)
    marked = mark_streaks(snapshots.where(F.col(period_col) <= as_of), keys, period_col, tracked)
    return (marked.groupBy(*keys, "streak_id", *tracked)
            .agg(*[F.max(c).alias(c) for c in carry],
                 F.min(period_col).cast("int").alias(start_col), F.max(period_col).cast("int").alias(end_col))
            .select(*carry, *keys, *tracked, start_col, end_col, F.lit(as_of).cast("int").alias(current_col)))


def scd2_step(scd: DataFrame, snapshot: DataFrame, *, keys: Sequence[str], period: int,
              tracked: Sequence[str], start_col: str, end_col: str, current_col: str,
              carry: Sequence[str] = ()) -> DataFrame:
    """Advance an SCD2 table to ``period`` with that period's snapshot, in one full join.

    Closed rows pass through.  An open row whose tracked values are unchanged is
    extended; a changed one is kept and a new one-period row opens; a new key gets
    exactly one row; an open row missing from the snapshot is kept as it is.
    """
    keys = list(keys)
    carry = list(carry)
    out_cols = [*carry, *keys, *tracked, start_col, end_col]
    is_open = F.col(end_col) == F.col(current_col)
    closed = scd.where(~is_open).select(*out_cols)
    opened = scd.where(is_open).select(*carry, *keys, *tracked, start_col, end_col,
                                       F.lit(True).alias("_old"))
    snap = snapshot.select(*carry, *keys, *tracked, F.lit(True).alias("_new"))
    j = opened.alias("o").join(snap.alias("s"), keys, "full")
    has_old, has_new = F.col("o._old").isNotNull(), F.col("s._new").isNotNull()
    changed = _changed(tracked, "o.", "s.")

    def row(side: str, start: Column, end: Column, names: str | None = None) -> Column:
        carried = [F.col(f"{names or side}.{c}").alias(c) for c in carry]
        return F.struct(*carried, *[F.col(k).alias(k) for k in keys],
                        *[F.col(f"{side}.{c}").alias(c) for c in tracked],
                        start.cast("int").alias(start_col), end.cast("int").alias(end_col))

    p = F.lit(period)
    old_kept = row("o", F.col(f"o.{start_col}"), F.col(f"o.{end_col}"))
    extended = F.struct(*[F.coalesce(F.col(f"s.{c}"), F.col(f"o.{c}")).alias(c) for c in carry],
                        *[F.col(k).alias(k) for k in keys], *[F.col(f"o.{c}").alias(c) for c in tracked],
                        F.col(f"o.{start_col}").cast("int").alias(start_col), p.cast("int").alias(end_col))
    fresh = row("s", p, p)
    rows = (F.when(has_old & has_new & ~changed, F.array(extended))
            .when(has_old & has_new, F.array(old_kept, fresh))
            .when(has_new, F.array(fresh))
            .otherwise(F.array(old_kept)))
    merged = j.select(F.inline(rows))
    return closed.unionByName(merged).withColumn(current_col, F.lit(period).cast("int"))
