"""Players dimension jobs over ``player_seasons``: yearly cumulative snapshots, their
one-pass backfill, the type-2 history of scoring class and activity, and lookups."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.tiers import CLASS_DEFAULT, SCORING_CUTS, grade, scoring_class
from dimforge.operators.cumulative import (cumulate_backfill, cumulate_step, explode_history,
                                           first_last_ratio as _ratio)
from dimforge.operators.nearest import nearest_rows
from dimforge.operators.scd import mark_streaks, scd2_backfill, scd2_step
from dimforge.session import run_folder
from dimforge.sources.tables import read_table
from dimforge.sources.writers import VersionedTable, read_partition, write_checked, write_snapshot

KEYS = ["player_name"]
ATTRS = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]
STATS = ["season", "gp", "pts", "reb", "ast"]
FIRST_SEASON, LAST_SEASON = 1996, 2022
SNAPSHOT_COLUMNS = ["player_name", "current_season", *ATTRS, "season_stats", "scoring_class",
                    "years_since_last_season", "is_active"]
SCD_COLUMNS = ["player_name", "scoring_class", "is_active", "start_season", "end_season", "current_season"]
TRACKED = ["scoring_class", "is_active"]


def player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct player seasons (repeated rows are exact copies and count once)."""
    return read_table(spark, data_dir, "player_seasons").select(*KEYS, *ATTRS, *STATS).distinct()


def _step_kwargs() -> dict:
    return dict(keys=KEYS, attrs=ATTRS, stats=STATS, score="pts", cuts=SCORING_CUTS, default=CLASS_DEFAULT)


def player_snapshots(rows: DataFrame, through: int = LAST_SEASON, last_only: bool = False, attrs_mode: str = "latest") -> DataFrame:
    """Every players snapshot up to ``through`` in one plan (or only the last one)."""
    return cumulate_backfill(rows, through=through, last_only=last_only, attrs_mode=attrs_mode, **_step_kwargs()).select(*SNAPSHOT_COLUMNS)


def load_players_cumulative(spark: SparkSession, rows: DataFrame, table: str,
                            first: int = FIRST_SEASON, through: int = LAST_SEASON) -> None:
    """Season-by-season load into a season-partitioned table.

    Season N reads only snapshot N-1 (one partition) and season N's rows, and
    replaces partition N, so any season can be rerun on its own.
    """
    schema = None
    for season in range(first, through + 1):
        schema = load_players_season(spark, rows, table, season, first, schema)


def load_players_season(spark: SparkSession, rows: DataFrame, table: str, season: int,
                        first: int = FIRST_SEASON, schema=None):
    """One season's step; returns the snapshot schema so the next read skips inference."""
    prev = None
    if season > first:
        prev = read_partition(spark, table, "current_season", season - 1, schema)
    today = rows.where(F.col("season") == season)
    snap = cumulate_step(prev, today, period=season, **_step_kwargs()).select(*SNAPSHOT_COLUMNS)
    write_snapshot(snap, table, "current_season", KEYS, season, keys_checked=True)
    return snap.schema


def _read_snapshots(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*SNAPSHOT_COLUMNS)


def players_cumulative_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cumulative players dimension, loaded one season at a time."""
    folder = run_folder(spark, "players_cumulative")
    table, seasons = posixpath.join(folder, "players"), posixpath.join(folder, "seasons")
    player_rows(spark, data_dir).write.partitionBy("season").parquet(seasons)
    load_players_cumulative(spark, spark.read.parquet(seasons), table)
    return _read_snapshots(spark, table)


def players_cumulative_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All players snapshots 1996-2022 in one pass, written partitioned by season."""
    table = posixpath.join(run_folder(spark, "players_backfill"), "players")
    write_snapshot(player_snapshots(player_rows(spark, data_dir)), table, "current_season", KEYS)
    return _read_snapshots(spark, table)


def players_fixed_attributes_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All players snapshots with attributes that never change: each is the largest value that the player ever had."""
    table = posixpath.join(run_folder(spark, "players_fixed"), "players")
    write_snapshot(player_snapshots(player_rows(spark, data_dir), attrs_mode="max"), table, "current_season", KEYS)
    return _read_snapshots(spark, table)


def players_scd(rows: DataFrame, as_of: int) -> DataFrame:
    snaps = player_snapshots(rows, through=as_of)
    return scd2_backfill(snaps, keys=KEYS, period_col="current_season", tracked=TRACKED, as_of=as_of,
                         start_col="start_season", end_col="end_season",
                         current_col="current_season").select(*SCD_COLUMNS)


def players_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """players_scd as of 2022: one row per run of unchanged (scoring_class, is_active)."""
    table = posixpath.join(run_folder(spark, "players_scd"), "players_scd")
    write_checked(players_scd(player_rows(spark, data_dir), LAST_SEASON), table,
                  ["player_name", "start_season"], what="players_scd")
    return spark.read.parquet(table).select(*SCD_COLUMNS)


def players_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance players_scd from 2021 to 2022 with the 2022 snapshot, publishing a new version."""
    rows = player_rows(spark, data_dir)
    store = VersionedTable(spark, posixpath.join(run_folder(spark, "players_scd_versions"), "players_scd"),
                           "as_of", [*KEYS, "start_season"])
    store.publish(players_scd(rows, LAST_SEASON - 1), LAST_SEASON - 1)
    return advance_players_scd(store, player_snapshots(rows, LAST_SEASON, last_only=True), LAST_SEASON)


def advance_players_scd(store: VersionedTable, snapshot: DataFrame, season: int) -> DataFrame:
    previous = store.current(season - 1)
    nxt = scd2_step(previous, snapshot, keys=KEYS, period=season, tracked=TRACKED,
                    start_col="start_season", end_col="end_season", current_col="current_season")
    store.publish(nxt.select(*SCD_COLUMNS), season)
    return store.current(season).select(*SCD_COLUMNS)


def tier_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter grade and scoring class of every distinct player season."""
    rows = read_table(spark, data_dir, "player_seasons").select("player_name", "season", "pts").distinct()
    return rows.select("player_name", "season", "pts", grade("pts").alias("grade"),
                       scoring_class("pts").alias("scoring_class"))


def first_last_ratio(spark: SparkSession, data_dir: str, season: int = 2001) -> DataFrame:
    """Latest over first season points for A- and B-grade players in one snapshot."""
    snap = player_snapshots(player_rows(spark, data_dir), through=season, last_only=True)
    first, last, ratio = _ratio(snap, "season_stats", "pts")
    return (snap.where(grade(F.try_element_at("season_stats", F.lit(-1))["pts"]).isin("A", "B"))
            .select("player_name", first.alias("first_season_pts"), last.alias("latest_season_pts"),
                    ratio.alias("improvement_ratio")))


def snapshot_lookup(spark: SparkSession, data_dir: str, season: int = 2010, prefix: str = "M") -> DataFrame:
    """The players snapshot at ``season`` for names starting with ``prefix`` (case-sensitive)."""
    snap = player_snapshots(player_rows(spark, data_dir).where(F.col("player_name").startswith(prefix)),
                            through=season, last_only=True)
    return (snap.select("player_name", "current_season", "is_active", "scoring_class",
                        "years_since_last_season", F.size("season_stats").cast("int").alias("n_seasons"))
            .orderBy("player_name"))


def history_explode(spark: SparkSession, data_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """The season history of the ``season`` snapshot back as one row per player season."""
    snap = player_snapshots(player_rows(spark, data_dir), through=season, last_only=True)
    return explode_history(snap, KEYS, "season_stats")


def scd2_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change flags and streak numbers over the yearly players snapshots."""
    snaps = player_snapshots(player_rows(spark, data_dir))
    return mark_streaks(snaps, KEYS, "current_season", TRACKED).select(
        "player_name", "current_season", "scoring_class", "is_active", "prev_scoring_class",
        "prev_is_active", "changed", "streak_id")


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons, span, games and total points per player over the distinct rows."""
    rows = read_table(spark, data_dir, "player_seasons").select("player_name", "season", "gp", "pts").distinct()
    return (rows.groupBy("player_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_seasons"),
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.coalesce(F.sum("gp"), F.lit(0)).cast("long").alias("career_gp"),
        F.sum(F.col("pts").cast("double") * F.col("gp")).alias("career_points"))
        .withColumn("gap_seasons", (F.col("last_season") - F.col("first_season") + 1 - F.col("n_seasons"))
                    .cast("int")))


CAREER_TOTALS_SQL = """
SELECT player_name, CAST(count(*) AS INTEGER) AS n_seasons, min(season) AS first_season,
       max(season) AS last_season, CAST(coalesce(sum(gp), 0) AS BIGINT) AS career_gp,
       sum(CAST(pts AS DOUBLE) * gp) AS career_points,
       CAST(max(season) - min(season) + 1 - count(*) AS INTEGER) AS gap_seasons
FROM (SELECT DISTINCT player_name, season, gp, pts FROM player_seasons)
GROUP BY player_name
"""

TIER_SQL = """
SELECT player_name, season, pts,
       CASE WHEN pts > 25 THEN 'A' WHEN pts > 20 THEN 'B' WHEN pts > 15 THEN 'C'
            WHEN pts > 10 THEN 'D' WHEN pts > 5 THEN 'E' ELSE 'F' END AS grade,
       CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average'
            ELSE 'bad' END AS scoring_class
FROM (SELECT DISTINCT player_name, season, pts FROM player_seasons)
"""

HISTORY_SQL = """
SELECT DISTINCT player_name, season, gp, pts, reb, ast FROM player_seasons
"""

# The snapshots stated with a range join instead of windows: each (player, season) on the
# spine aggregates every played season up to it.
_ATTR_LATEST = ",\n       ".join(f"arg_max(r.{a}, r.season) FILTER (WHERE r.{a} IS NOT NULL) AS {a}" for a in ATTRS)
SNAPSHOTS_SQL = f"""
WITH r AS (SELECT DISTINCT player_name, {', '.join(ATTRS)}, season, gp, pts, reb, ast FROM player_seasons
           WHERE season <= {LAST_SEASON}),
f AS (SELECT player_name, min(season) AS first FROM r GROUP BY player_name),
g AS (SELECT player_name, CAST(s AS INTEGER) AS current_season
      FROM f, LATERAL (SELECT unnest(range(f.first, {LAST_SEASON} + 1)) AS s)),
a AS (SELECT g.player_name, g.current_season,
       {_ATTR_LATEST},
       list({{'season': r.season, 'gp': r.gp, 'pts': r.pts, 'reb': r.reb, 'ast': r.ast}} ORDER BY r.season)
           AS season_stats,
       max(r.season) AS last_played
      FROM g JOIN r ON r.player_name = g.player_name AND r.season <= g.current_season
      GROUP BY g.player_name, g.current_season)
SELECT a.player_name, a.current_season, {', '.join('a.' + x for x in ATTRS)}, a.season_stats,
       CASE WHEN l.pts > 20 THEN 'star' WHEN l.pts > 15 THEN 'good' WHEN l.pts > 10 THEN 'average' ELSE 'bad' END
           AS scoring_class,
       CAST(a.current_season - a.last_played AS INTEGER) AS years_since_last_season,
       a.last_played = a.current_season AS is_active
FROM a JOIN r l ON l.player_name = a.player_name AND l.season = a.last_played
"""
STREAKS_SQL = f"""
WITH s AS ({SNAPSHOTS_SQL}),
m AS (SELECT player_name, current_season, scoring_class, is_active,
             lag(scoring_class) OVER w AS prev_scoring_class, lag(is_active) OVER w AS prev_is_active,
             CASE WHEN lag(current_season) OVER w IS NULL THEN 0
                  WHEN lag(scoring_class) OVER w IS DISTINCT FROM scoring_class
                    OR lag(is_active) OVER w IS DISTINCT FROM is_active THEN 1 ELSE 0 END AS changed
      FROM s WINDOW w AS (PARTITION BY player_name ORDER BY current_season))
SELECT *, CAST(sum(changed) OVER (PARTITION BY player_name ORDER BY current_season
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS streak_id
FROM m
"""
SCD_SQL = f"""
SELECT player_name, scoring_class, is_active, min(current_season) AS start_season, max(current_season) AS end_season,
       {LAST_SEASON} AS current_season
FROM ({STREAKS_SQL}) GROUP BY player_name, streak_id, scoring_class, is_active
"""
LOOKUP_SQL = f"""
SELECT player_name, current_season, is_active, scoring_class, years_since_last_season,
       CAST(len(season_stats) AS INTEGER) AS n_seasons
FROM ({SNAPSHOTS_SQL}) WHERE current_season = 2010 AND starts_with(player_name, 'M')
"""
RATIO_SQL = f"""
SELECT player_name, CAST(season_stats[1].pts AS DOUBLE) AS first_season_pts,
       CAST(season_stats[-1].pts AS DOUBLE) AS latest_season_pts,
       CAST(season_stats[-1].pts AS DOUBLE)
           / CASE WHEN season_stats[1].pts = 0 THEN 1.0 ELSE CAST(season_stats[1].pts AS DOUBLE) END
           AS improvement_ratio
FROM ({SNAPSHOTS_SQL}) WHERE current_season = 2001 AND season_stats[-1].pts > 20
"""
LAST_SNAPSHOT_SQL = f"""
SELECT player_name, current_season, season_stats, scoring_class, years_since_last_season, is_active
FROM ({SNAPSHOTS_SQL}) WHERE current_season = {LAST_SEASON}
"""

FIXED_ATTRIBUTES_SQL = f"""
SELECT s.* EXCLUDE ({', '.join(ATTRS)}), {', '.join('a.' + x for x in ATTRS)}
FROM ({SNAPSHOTS_SQL}) s JOIN (SELECT player_name, {', '.join(f'max({x}) AS {x}' for x in ATTRS)} FROM player_seasons GROUP BY player_name) a
  ON a.player_name = s.player_name
"""

COMPARED = ["age", "pts", "reb", "ast"]


def player_comparables(spark: SparkSession, data_dir: str, season: int = LAST_SEASON, keep: int = 5) -> DataFrame:
    """For each player of ``season`` the most similar earlier seasons of other players, by age, points, rebounds and assists."""
    usable = F.lit(True)
    for c in COMPARED:
        usable = usable & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) & (F.abs(F.col(c).cast("double")) < float("inf"))
    rows = read_table(spark, data_dir, "player_seasons").distinct().where(usable).select("player_name", "season", *[F.col(c).cast("double").alias(c) for c in COMPARED])
    spread = rows.agg(*[F.stddev_pop(c).alias(c) for c in COMPARED]).first()
    varied = [c for c in COMPARED if spread[c]]
    scaled = rows.select("player_name", "season", *[(F.col(c) / spread[c]).alias(c) for c in varied])
    found = nearest_rows(scaled.where(F.col("season") == season), scaled.where(F.col("season") < season), varied, "player_name", "season", keep)
    return found.select(F.col("name").alias("player_name"), "rank", F.col("found_name").alias("similar_player"), F.col("found_order").alias("similar_season"), "distance")


COMPARABLES_SQL = f"""
WITH r AS (SELECT DISTINCT player_name, season, CAST(age AS DOUBLE) AS age, CAST(pts AS DOUBLE) AS pts, CAST(reb AS DOUBLE) AS reb, CAST(ast AS DOUBLE) AS ast
           FROM player_seasons WHERE age IS NOT NULL AND isfinite(pts) AND isfinite(reb) AND isfinite(ast)),
s AS (SELECT stddev_pop(age) AS a, stddev_pop(pts) AS p, stddev_pop(reb) AS r, stddev_pop(ast) AS t FROM r),
d AS (SELECT q.player_name, o.player_name AS similar_player, o.season AS similar_season,
             round(sqrt(((q.age - o.age) / s.a) ** 2 + ((q.pts - o.pts) / s.p) ** 2 + ((q.reb - o.reb) / s.r) ** 2 + ((q.ast - o.ast) / s.t) ** 2), 9) AS distance
      FROM r q JOIN r o ON q.season = {LAST_SEASON} AND o.season < {LAST_SEASON} AND o.player_name <> q.player_name CROSS JOIN s)
SELECT player_name, CAST(row_number() OVER w AS INTEGER) AS rank, similar_player, similar_season, distance
FROM d WINDOW w AS (PARTITION BY player_name ORDER BY distance, similar_player, similar_season) QUALIFY row_number() OVER w <= 5
"""
