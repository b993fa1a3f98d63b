"""Reports over games and box scores: season standings, totals at several grains, what tells wins from losses,
the check of box scores against results, and how central players are among their teammates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.information import rank_features
from dimforge.operators.pagerank import pagerank
from dimforge.plans.box_scores import _DEDUP, _FACT, _GAMES, box_scores, fact_rows, games_table, pair_edge_rows
from dimforge.sources.tables import read_table

#: Team statistics that may tell wins from losses, and the number of equally filled bins that they are cut into.
DRIVERS = ["m_fgm", "m_fga", "m_fg3m", "m_fg3a", "m_oreb", "m_dreb", "m_reb", "m_ast", "m_stl", "m_blk", "m_turnovers"]
BINS = 5


def team_results(games: DataFrame) -> DataFrame:
    """Two rows per played game, one for each team: won, points for and against.  Games of a team against itself are left out."""
    played = games.where(F.col("home_team_wins").isNotNull() & (F.col("home_team_id") != F.col("visitor_team_id")))
    home_won = F.col("home_team_wins") == 1

    def side(team: str, won, own: str, other: str):
        return F.struct(F.col(team).alias("team_id"), won.alias("won"), F.coalesce(own, F.lit(0)).alias("points_for"), F.coalesce(other, F.lit(0)).alias("points_against"))

    sides = F.array(side("home_team_id", home_won, "pts_home", "pts_away"), side("visitor_team_id", ~home_won, "pts_away", "pts_home"))
    return played.select("season", "game_id", "game_date_est", F.explode(sides).alias("s")).select("season", "game_id", "game_date_est", "s.*")


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's team table with ranks and longest winning streaks."""
    results = team_results(games_table(spark, data_dir))
    in_order = Window.partitionBy("season", "team_id").orderBy("game_date_est", "game_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Wins between two losses share the number of losses so far.
    runs = results.withColumn("_lost", F.count_if(~F.col("won")).over(in_order)).groupBy("season", "team_id", "_lost").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("won").alias("w"), F.sum("points_for").alias("pf"), F.sum("points_against").alias("pa"))
    table = runs.groupBy("season", "team_id").agg(
        F.sum("n").alias("n_games"), F.sum("w").alias("wins"), F.sum(F.col("n") - F.col("w")).alias("losses"), F.sum("pf").alias("points_for"),
        F.sum("pa").alias("points_against"), F.max("w").alias("longest_win_streak")).withColumn("win_share", F.col("wins") / F.col("n_games"))
    teams = read_table(spark, data_dir, "teams").groupBy("team_id").agg(F.min("abbreviation").alias("abbreviation"))
    rank = F.rank().over(Window.partitionBy("season").orderBy(F.desc("win_share")))
    return table.withColumn("rank", rank).join(teams, "team_id", "left").select(
        "season", "team_id", "abbreviation", "n_games", "wins", "losses", "points_for", "points_against", "win_share", "rank", "longest_win_streak")


def fact_game_details_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, minutes, points, rebounds and assists per player and team, per player and season, and per team, in one pass."""
    facts = fact_rows(spark, data_dir)
    player, team, season = (F.col(c) for c in ("dim_player_id", "dim_team_id", "dim_season"))

    def total(measure: str):
        return F.sum(F.coalesce(measure, F.lit(0))).alias(measure.replace("m_", "total_"))

    sets = facts.groupingSets([[player, team], [player, season], [team]], player, team, season).agg(
        F.grouping("dim_player_id").alias("_all_players"), F.grouping("dim_team_id").alias("_all_teams"),
        F.count_distinct("dim_game_id").alias("n_games"), total("m_minutes"), total("m_pts"), total("m_reb"), total("m_ast"))
    level = F.when(F.col("_all_players") == 1, "team").when(F.col("_all_teams") == 1, "player_season").otherwise("player_team")
    return sets.select(level.alias("level"), "dim_player_id", "dim_team_id", "dim_season", "n_games", "total_minutes", "total_pts", "total_reb", "total_ast")


def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game with how well its box scores and its result agree."""
    games = games_table(spark, data_dir).select("game_id", "home_team_id", "visitor_team_id", "pts_home", "pts_away")
    per_team = box_scores(spark, data_dir).groupBy("game_id", "team_id").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("pts"), F.lit(0)).alias("pts"))
    joined = per_team.join(games.withColumn("in_games", F.lit(True)), "game_id", "full")
    home = F.coalesce(F.col("team_id") == F.col("home_team_id"), F.lit(False))
    visitor = F.coalesce(F.col("team_id") == F.col("visitor_team_id"), F.lit(False)) & ~home

    def rows(where, what: str = "n"):
        return F.coalesce(F.sum(F.when(where, F.col(what))), F.lit(0)).cast("long")

    sums = joined.groupBy("game_id").agg(
        F.max(F.coalesce("in_games", F.lit(False))).alias("in_games"), F.max("pts_home").alias("pts_home"), F.max("pts_away").alias("pts_away"),
        rows(home).alias("home_rows"), rows(visitor).alias("visitor_rows"), rows(~home & ~visitor).alias("other_rows"), rows(home, "pts").alias("_home"), rows(visitor, "pts").alias("_visitor"))
    gaps = sums.withColumn("home_points_gap", F.when(F.col("home_rows") > 0, F.col("_home") - F.col("pts_home"))) \
        .withColumn("visitor_points_gap", F.when(F.col("visitor_rows") > 0, F.col("_visitor") - F.col("pts_away")))
    status = F.when(~F.col("in_games"), "missing game").when(F.col("other_rows") > 0, "foreign team") \
        .when(F.col("pts_home").isNull() | F.col("pts_away").isNull(), "no result").when((F.col("home_rows") == 0) | (F.col("visitor_rows") == 0), "missing team") \
        .when((F.col("home_points_gap") != 0) | (F.col("visitor_points_gap") != 0), "points differ").otherwise("ok")
    return gaps.select("game_id", "in_games", "home_rows", "visitor_rows", "other_rows", "home_points_gap", "visitor_points_gap", status.alias("status"))


def team_win_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team statistics ranked by how much they tell about winning, from box scores to mutual information."""
    totals = fact_rows(spark, data_dir).groupBy(F.col("dim_game_id").alias("game_id"), F.col("dim_team_id").alias("team_id")) \
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in DRIVERS])
    samples = totals.join(team_results(games_table(spark, data_dir)).select("game_id", "team_id", F.col("won").cast("int").alias("won")), ["game_id", "team_id"])
    # Counted by value, a statistic has few rows, however many games there are.
    counts = samples.unpivot(["won"], DRIVERS, "feature", "value").groupBy("feature", "value", "won").agg(F.count(F.lit(1)).alias("n"))
    by_value = counts.groupBy("feature", "value").agg(F.sum("n").alias("n"))
    feature = Window.partitionBy("feature")
    smaller = F.coalesce(F.sum("n").over(feature.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bins = by_value.select("feature", "value", F.floor(BINS * smaller / F.sum("n").over(feature)).alias("bin"))
    table = counts.join(bins, ["feature", "value"]).groupBy("feature", F.col("bin").alias("value"), "won").agg(F.sum("n").alias("n"))
    return rank_features(table, "won").select("feature", F.round("mi", 12).alias("mutual_information"), "rank")


def graph_player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each player is among teammates, weighted by games together."""
    pairs = pair_edge_rows(box_scores(spark, data_dir)).where("edge_type = 'shares_team'")
    players = read_table(spark, data_dir, "game_details").select("player_id").distinct()
    edges = pairs.select(F.col("subject").alias("a"), F.col("object").alias("b"), F.col("num_groups").alias("weight"))
    return pagerank(players, edges).select(F.col("node").alias("player_id"), "score")


# ---- DuckDB statements of the expected results -------------------------------

_RESULTS = f"""(SELECT season, game_id, game_date_est, home_team_id AS team_id, home_team_wins = 1 AS won,
       coalesce(pts_home, 0) AS pf, coalesce(pts_away, 0) AS pa FROM {_GAMES} WHERE home_team_wins IS NOT NULL AND home_team_id <> visitor_team_id
UNION ALL SELECT season, game_id, game_date_est, visitor_team_id, home_team_wins <> 1, coalesce(pts_away, 0), coalesce(pts_home, 0)
       FROM {_GAMES} WHERE home_team_wins IS NOT NULL AND home_team_id <> visitor_team_id)"""
STANDINGS_SQL = f"""
WITH r AS (SELECT *, count(*) FILTER (WHERE NOT won) OVER (PARTITION BY season, team_id ORDER BY game_date_est, game_id) AS lost FROM {_RESULTS}),
k AS (SELECT season, team_id, max(w) AS longest_win_streak FROM (SELECT season, team_id, lost, count(*) FILTER (WHERE won) AS w FROM r GROUP BY ALL) GROUP BY ALL),
t AS (SELECT season, team_id, count(*) AS n_games, count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE NOT won) AS losses,
             sum(pf) AS points_for, sum(pa) AS points_against, count(*) FILTER (WHERE won) / count(*) AS win_share FROM r GROUP BY season, team_id)
SELECT t.*, rank() OVER (PARTITION BY t.season ORDER BY win_share DESC) AS rank, k.longest_win_streak, a.abbreviation
FROM t JOIN k USING (season, team_id) LEFT JOIN (SELECT DISTINCT team_id, abbreviation FROM teams) a USING (team_id)
"""
ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(dim_player_id) = 1 THEN 'team' WHEN grouping(dim_team_id) = 1 THEN 'player_season' ELSE 'player_team' END AS level,
       dim_player_id, dim_team_id, dim_season, count(DISTINCT dim_game_id) AS n_games, sum(coalesce(m_minutes, 0)) AS total_minutes,
       sum(coalesce(m_pts, 0)) AS total_pts, sum(coalesce(m_reb, 0)) AS total_reb, sum(coalesce(m_ast, 0)) AS total_ast
FROM {_FACT} GROUP BY GROUPING SETS ((dim_player_id, dim_team_id), (dim_player_id, dim_season), (dim_team_id))
"""
RECONCILIATION_SQL = f"""
WITH j AS (SELECT coalesce(g.game_id, d.game_id) AS game_id, g.game_id IS NOT NULL AS in_games, pts_home, pts_away, d.pts, d.game_id IS NOT NULL AS has_row,
                  coalesce(d.team_id = g.home_team_id, false) AS h, coalesce(d.team_id = g.visitor_team_id AND d.team_id <> g.home_team_id, false) AS v
           FROM {_GAMES} g FULL JOIN {_DEDUP} d ON g.game_id = d.game_id),
s AS (SELECT game_id, in_games, pts_home, pts_away, count(*) FILTER (WHERE h) AS home_rows, count(*) FILTER (WHERE v) AS visitor_rows,
             count(*) FILTER (WHERE has_row AND NOT h AND NOT v) AS other_rows, coalesce(sum(pts) FILTER (WHERE h), 0) - pts_home AS hg,
             coalesce(sum(pts) FILTER (WHERE v), 0) - pts_away AS vg FROM j GROUP BY game_id, in_games, pts_home, pts_away),
g AS (SELECT * EXCLUDE (hg, vg), CASE WHEN home_rows > 0 THEN hg END AS home_points_gap, CASE WHEN visitor_rows > 0 THEN vg END AS visitor_points_gap FROM s)
SELECT game_id, in_games, home_rows, visitor_rows, other_rows, home_points_gap, visitor_points_gap,
       CASE WHEN NOT in_games THEN 'missing game' WHEN other_rows > 0 THEN 'foreign team' WHEN pts_home IS NULL OR pts_away IS NULL THEN 'no result'
            WHEN home_rows = 0 OR visitor_rows = 0 THEN 'missing team' WHEN home_points_gap <> 0 OR visitor_points_gap <> 0 THEN 'points differ' ELSE 'ok' END AS status
FROM g
"""
_SAMPLES = f"""(SELECT r.won, {', '.join(f'CAST(coalesce(sum(f.{c}), 0) AS BIGINT) AS {c}' for c in DRIVERS)}
    FROM {_FACT} f JOIN {_RESULTS} r ON r.game_id = f.dim_game_id AND r.team_id = f.dim_team_id GROUP BY r.game_id, r.team_id, r.won)"""
DRIVERS_SQL = f"""
WITH l AS (UNPIVOT {_SAMPLES} ON {', '.join(DRIVERS)} INTO NAME feature VALUE value),
b AS (SELECT feature, won, (5 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)) // count(*) OVER (PARTITION BY feature) AS bin FROM l),
c AS (SELECT feature, bin, won, count(*) AS n FROM b GROUP BY ALL),
p AS (SELECT *, sum(n) OVER (PARTITION BY feature) AS t, sum(n) OVER (PARTITION BY feature, bin) AS nb, sum(n) OVER (PARTITION BY feature, won) AS nw FROM c),
m AS (SELECT feature, round(sum(n / t * ln(n * t / (nb * nw))), 12) AS mutual_information FROM p GROUP BY feature)
SELECT feature, mutual_information, CAST(row_number() OVER (ORDER BY mutual_information DESC, feature) AS INTEGER) AS rank FROM m
"""
