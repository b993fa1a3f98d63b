"""Cumulative dimensions: a snapshot per entity per period carrying its history so far.

Two shapes are supported:

* one detail row per entity and period (``cumulate_step`` / ``cumulate_backfill``):
  the history appends, attributes take the latest non-NULL value;
* many detail rows per entity and period (``cumulate_grouped_step`` /
  ``cumulate_grouped_backfill``): the period's items are collected and scored,
  and an active period replaces the carried items.

Each step reads only the previous snapshot and one period; each backfill builds
every snapshot in one plan with windows partitioned by the entity key, whose
partitions are bounded by the number of periods.  Both give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.tiers import tier
from dimforge.operators.quality import one_row_per_key


def _present(alias: str) -> Column:
    return F.col(f"{alias}._present").isNotNull()


def spine(df: DataFrame, keys: Sequence[str], first_col: str, through: int, period_col: str) -> DataFrame:
    """Every period from each entity's first period to ``through``, inclusive."""
    return (df.where(F.col(first_col) <= through)
            .select(*keys, F.explode(F.sequence(F.col(first_col), F.lit(through))).alias(period_col)))


def cumulate_step(prev: DataFrame | None, today: DataFrame, *, keys: Sequence[str], period: int,
                  attrs: Sequence[str], stats: Sequence[str], score: str, cuts, default: str,
                  season_col: str = "season", period_col: str = "current_season",
                  history_col: str = "season_stats", class_col: str = "scoring_class",
                  idle_col: str = "years_since_last_season", active_col: str = "is_active") -> DataFrame:
    """Snapshot ``period`` from snapshot ``period - 1`` and that period's rows (one per key).

    New entity: one-element history.  Present: append, re-score, idle 0.  Absent: carry
    the history and class, idle + 1.  Attributes take today's value unless it is NULL.
    A NULL or repeated key in ``today`` fails the step.
    """
    keys = list(keys)
    t = one_row_per_key(today, keys).select(*keys, *attrs, F.struct(*stats).alias("_stat"), F.col(score).alias("_score"),
                     F.lit(True).alias("_present"))
    if prev is None:
        p = t.sparkSession.createDataFrame([], t.select(*keys).schema).select(
            *keys, *[F.lit(None).cast(today.schema[a].dataType).alias(a) for a in attrs],
            F.lit(None).cast(f"array<{t.schema['_stat'].dataType.simpleString()}>").alias(history_col),
            F.lit(None).cast("string").alias(class_col), F.lit(None).cast("int").alias(idle_col))
    else:
        p = prev.select(*keys, *attrs, history_col, class_col, idle_col)
    j = p.alias("p").join(t.alias("t"), keys, "full")
    here = _present("t")
    hist = F.col(f"p.{history_col}")
    return j.select(
        *keys,
        F.lit(period).cast("int").alias(period_col),
        *[F.coalesce(F.col(f"t.{a}"), F.col(f"p.{a}")).alias(a) for a in attrs],
        F.when(here, F.concat(F.coalesce(hist, F.array().cast(p.schema[history_col].dataType)),
                              F.array(F.col("t._stat"))))
        .otherwise(hist).alias(history_col),
        F.when(here, tier("t._score", cuts, default)).otherwise(F.col(f"p.{class_col}")).alias(class_col),
        F.when(here, F.lit(0)).otherwise(F.col(f"p.{idle_col}") + 1).cast("int").alias(idle_col),
        here.alias(active_col),
    )


def cumulate_backfill(rows: DataFrame, *, keys: Sequence[str], through: int, attrs: Sequence[str],
                      stats: Sequence[str], score: str, cuts, default: str,
                      season_col: str = "season", period_col: str = "current_season",
                      history_col: str = "season_stats", class_col: str = "scoring_class",
                      idle_col: str = "years_since_last_season", active_col: str = "is_active",
                      last_only: bool = False, attrs_mode: str = "latest") -> DataFrame:
    """Every snapshot from each entity's first period to ``through`` in one pass.

    ``rows`` holds at most one row per (key, period).  With ``last_only`` only the
    ``through`` snapshot is kept, avoiding the quadratic growth of all histories.
    ``attrs_mode`` says which value an attribute takes: the ``"latest"`` known by then, as in
    repeated steps, or the ``"max"`` over all periods up to ``through``, the same in every snapshot.
    """
    if attrs_mode not in ("latest", "max"):
        raise ValueError(f"attrs_mode is 'latest' or 'max', not {attrs_mode!r}")
    keys = list(keys)
    detail = (rows.where(F.col(season_col) <= through)
              .select(*keys, F.col(season_col).alias(period_col), *attrs,
                      F.struct(*stats).alias("_stat"), F.col(score).alias("_score"),
                      F.lit(True).alias("_present")))
    firsts = detail.groupBy(*keys).agg(F.min(period_col).alias("_first"))
    grid = spine(firsts, keys, "_first", through, period_col)
    j = grid.join(detail, keys + [period_col], "left")
    w = Window.partitionBy(*keys).orderBy(period_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = F.col("_present").isNotNull()
    attr = (lambda a: F.max(a).over(Window.partitionBy(*keys))) if attrs_mode == "max" else (lambda a: F.last(a, ignorenulls=True).over(w))
    out = j.select(
        *keys, F.col(period_col).cast("int").alias(period_col),
        *[attr(a).alias(a) for a in attrs],
        F.collect_list(F.when(here, F.col("_stat"))).over(w).alias(history_col),
        F.last(F.when(here, tier("_score", cuts, default)), ignorenulls=True).over(w).alias(class_col),
        (F.col(period_col) - F.max(F.when(here, F.col(period_col))).over(w)).cast("int").alias(idle_col),
        here.alias(active_col),
    )
    return out.where(F.col(period_col) == through) if last_only else out


def period_items(detail: DataFrame, *, keys: Sequence[str], season_col: str, item_cols: Sequence[str],
                 sort_cols: Sequence[str], score: str, name_col: str | None = None,
                 items_col: str = "films") -> DataFrame:
    """Collapse many detail rows per (key, period) to one: the sorted items, their
    average score and the largest name."""
    keys = list(keys)
    order = list(sort_cols) + [c for c in item_cols if c not in sort_cols]
    packed = F.struct(*order)
    aggs = [F.sort_array(F.collect_list(packed)).alias("_items"), F.avg(score).alias("_avg")]
    if name_col:
        aggs.append(F.max(name_col).alias(name_col))
    grouped = detail.groupBy(*keys, season_col).agg(*aggs)
    reorder = F.transform("_items", lambda x: F.struct(*[x[c].alias(c) for c in item_cols]))
    cols = [*keys, season_col, reorder.alias(items_col), "_avg"]
    if name_col:
        cols.append(name_col)
    return grouped.select(*cols)


def _check_history(history: str) -> None:
    if history not in ("replace", "append"):
        raise ValueError(f"history is 'replace' or 'append', not {history!r}")


def cumulate_grouped_step(prev: DataFrame | None, items: DataFrame, *, keys: Sequence[str], period: int,
                          cuts, default: str, name_col: str | None = "actor", season_col: str = "year",
                          period_col: str = "current_year", items_col: str = "films",
                          class_col: str = "quality_class", active_col: str = "is_active",
                          history: str = "replace") -> DataFrame:
    """Snapshot ``period`` from the previous snapshot and that period's collapsed items.

    An active period replaces the class and the items, or adds its items to those carried with
    ``history="append"``; an inactive one carries them.  The name is the largest seen so far.
    A NULL or repeated key in the period's items fails the step.
    """
    _check_history(history)
    keys = list(keys)
    t = one_row_per_key(items.where(F.col(season_col) == period), keys).select(
        *keys, *([name_col] if name_col else []), items_col, "_avg", F.lit(True).alias("_present"))
    if prev is None:
        p = t.where(F.lit(False)).select(
            *keys, *([F.col(name_col)] if name_col else []), items_col,
            F.lit(None).cast("string").alias(class_col))
    else:
        p = prev.select(*keys, *([name_col] if name_col else []), items_col, class_col)
    j = p.alias("p").join(t.alias("t"), keys, "full")
    here = _present("t")
    cols = []
    if name_col:
        cols.append(F.greatest(F.col(f"p.{name_col}"), F.col(f"t.{name_col}")).alias(name_col))
    old, new = F.col(f"p.{items_col}"), F.col(f"t.{items_col}")
    grown = F.when(old.isNotNull(), F.concat(old, new)).otherwise(new) if history == "append" else new
    return j.select(
        *cols, *keys, F.lit(period).cast("int").alias(period_col),
        F.when(here, grown).otherwise(old).alias(items_col),
        F.when(here, tier("t._avg", cuts, default)).otherwise(F.col(f"p.{class_col}")).alias(class_col),
        here.alias(active_col),
    )


def cumulate_grouped_backfill(items: DataFrame, *, keys: Sequence[str], through: int, cuts, default: str,
                              name_col: str | None = "actor", season_col: str = "year",
                              period_col: str = "current_year", items_col: str = "films",
                              class_col: str = "quality_class", active_col: str = "is_active",
                              last_only: bool = False, history: str = "replace") -> DataFrame:
    """All grouped snapshots up to ``through`` in one plan: aggregate per period, join the
    spine, and carry the last active period forward with ``last(..., ignorenulls)``.
    ``history="append"`` keeps the items of all periods so far, oldest period first."""
    _check_history(history)
    keys = list(keys)
    detail = (items.where(F.col(season_col) <= through)
              .withColumnRenamed(season_col, period_col).withColumn("_present", F.lit(True)))
    firsts = detail.groupBy(*keys).agg(F.min(period_col).alias("_first"))
    grid = spine(firsts, keys, "_first", through, period_col)
    j = grid.join(detail, keys + [period_col], "left")
    w = Window.partitionBy(*keys).orderBy(period_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = F.col("_present").isNotNull()
    cols = [F.max(name_col).over(w).alias(name_col)] if name_col else []
    out = j.select(
        *cols, *keys, F.col(period_col).cast("int").alias(period_col),
        (F.flatten(F.collect_list(items_col).over(w)) if history == "append"
         else F.last(items_col, ignorenulls=True).over(w)).alias(items_col),
        F.last(F.when(here, tier("_avg", cuts, default)), ignorenulls=True).over(w).alias(class_col),
        here.alias(active_col),
    )
    return out.where(F.col(period_col) == through) if last_only else out


def first_last_ratio(df: DataFrame, history: str, field: str) -> tuple[Column, Column, Column]:
    """First and latest ``field`` of a history array and latest / first (a first of 0 divides by 1)."""
    first = F.try_element_at(F.col(history), F.lit(1))[field].cast("double")
    last = F.try_element_at(F.col(history), F.lit(-1))[field].cast("double")
    ratio = last / F.when(first == 0, F.lit(1.0)).otherwise(first)
    return first, last, ratio


def explode_history(df: DataFrame, keys: Sequence[str], history: str) -> DataFrame:
    """One row per history element, its fields as columns."""
    return df.select(*keys, F.inline(F.col(history)))
