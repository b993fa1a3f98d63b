"""Box-score jobs over ``game_details``, ``games`` and ``teams``: deduplication, the
``fact_game_details`` fact table and its reports, and the player/game/team
property graph."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.boxscore import clock_minutes, token_flag
from dimforge.operators import graph as G
from dimforge.operators.facts import flag_counts, leaderboard
from dimforge.operators.quality import encode_enum, first_per_key, key_counts
from dimforge.operators.ranking import positions
from dimforge.session import run_folder
from dimforge.sources.tables import read_table
from dimforge.sources.writers import write_checked

BOX_KEY = ["game_id", "team_id", "player_id"]
# Declared domain of start_position, in order: guard, forward, centre.
START_POSITIONS = ["G", "F", "C"]
MEASURES = ["fgm", "fga", "fg3m", "fg3a", "oreb", "dreb", "reb", "ast", "stl", "blk", "TO", "pts", "plus_minus"]
FACT_COLUMNS = ["dim_game_date", "dim_season", "dim_game_id", "dim_team_id", "dim_player_id", "dim_player_name",
                "dim_start_position", "dim_is_playing_home", "dim_did_not_play", "dim_did_not_dress",
                "dim_not_with_team", "m_minutes"] + [f"m_{'turnovers' if m == 'TO' else m}" for m in MEASURES]
FACT_KEY = ["dim_game_id", "dim_team_id", "dim_player_id"]
# Largest number of box-score rows one game may hold before pair edges refuse to run.
MAX_ROWS_PER_GAME = 200


def dedup_box_scores(details: DataFrame) -> DataFrame:
    """One row per (game, team, player): the smallest row comparing columns in table order,
    NULL first."""
    return first_per_key(details, BOX_KEY)


def box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_box_scores(read_table(spark, data_dir, "game_details"))


def games_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games with exact repeats collapsed (rows sharing a game_id are copies)."""
    return read_table(spark, data_dir, "games").dropDuplicates(["game_id"])


def build_fact(details: DataFrame, games: DataFrame) -> DataFrame:
    """fact_game_details from deduplicated box scores and games; columns matched by name."""
    g = games.select("game_id", F.col("game_date_est").alias("dim_game_date"), F.col("season").alias("dim_season"),
                     "home_team_id")
    j = details.join(g, "game_id", "inner")
    measures = [F.col(m).alias(f"m_{'turnovers' if m == 'TO' else m}") for m in MEASURES]
    return j.select(
        "dim_game_date", "dim_season", F.col("game_id").alias("dim_game_id"), F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"), F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_home"),
        token_flag("comment", "DNP").alias("dim_did_not_play"), token_flag("comment", "DND").alias("dim_did_not_dress"),
        token_flag("comment", "NWT").alias("dim_not_with_team"), clock_minutes("min").alias("m_minutes"), *measures)


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_fact(box_scores(spark, data_dir), games_table(spark, data_dir))


def game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_details with exactly one row per player per team per game, written out."""
    table = posixpath.join(run_folder(spark, "game_details_dedup"), "game_details")
    write_checked(box_scores(spark, data_dir), table, BOX_KEY, what="game_details")
    return spark.read.parquet(table)


def fact_game_details_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fact_game_details partitioned by season, refusing a repeated key."""
    table = posixpath.join(run_folder(spark, "fact_game_details"), "fact_game_details")
    write_checked(fact_rows(spark, data_dir), table, FACT_KEY, partition_by=["dim_season"], what="fact_game_details")
    return spark.read.parquet(table).select(*FACT_COLUMNS)


def fact_game_details_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with its team's abbreviation, nickname and city."""
    teams = read_table(spark, data_dir, "teams").dropDuplicates(["team_id"]).select(
        F.col("team_id").alias("dim_team_id"), "abbreviation", "nickname", "city")
    return (fact_rows(spark, data_dir).select("dim_game_id", "dim_team_id", "dim_player_id", "m_pts")
            .join(teams, "dim_team_id", "inner")
            .select("dim_game_id", "dim_team_id", "dim_player_id", "m_pts", "abbreviation", "nickname", "city"))


def fact_comment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did-not-play, did-not-dress and not-with-team flags of each deduplicated box score."""
    return box_scores(spark, data_dir).select(
        *BOX_KEY, "comment", token_flag("comment", "DNP").alias("dnp"), token_flag("comment", "DND").alias("dnd"),
        token_flag("comment", "NWT").alias("nwt"))


def fact_clock_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes played as a fraction, from the text clock of each deduplicated box score."""
    return box_scores(spark, data_dir).select(*BOX_KEY, "min", clock_minutes("min").alias("minutes"))


def fact_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per player split by home and away, ranked 1, 2, 3, ... without gaps."""
    board = leaderboard(fact_rows(spark, data_dir), ["dim_player_id", "dim_is_playing_home"], "m_pts",
                        name_col="dim_player_name").withColumnRenamed("total", "total_pts")
    # The name is the player's largest over home and away (at most two rows per player).
    board = board.withColumn("dim_player_name",
                             F.max("dim_player_name").over(Window.partitionBy("dim_player_id")))
    ranked = positions(board, [F.col("total_pts").desc(), F.col("dim_player_id").asc(),
                               F.col("dim_is_playing_home").desc()])
    return ranked.select("dim_player_id", "dim_is_playing_home", "dim_player_name", "total_pts", "n_games", "rank")


def fact_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season: rows, and rows flagged did-not-play, did-not-dress, not-with-team."""
    return flag_counts(fact_rows(spark, data_dir), ["dim_player_id", "dim_season"],
                       {"n_dnp": "dim_did_not_play", "n_dnd": "dim_did_not_dress", "n_nwt": "dim_not_with_team"})


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-score keys occurring more than once, with row and distinct-row counts."""
    return key_counts(read_table(spark, data_dir, "game_details"), BOX_KEY, min_count=2)


def enum_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """start_position values with their ordinal in the declared domain and a domain flag."""
    counts = (read_table(spark, data_dir, "game_details").groupBy("start_position")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    ordinal, in_domain = encode_enum("start_position", START_POSITIONS)
    return counts.select("start_position", ordinal.alias("ordinal"), in_domain.alias("in_domain"), "n_rows")


# ---- property graph ---------------------------------------------------------

GAME_PROPS = ["pts_home", "pts_away", "winning_team"]
PLAYER_PROPS = ["player_name", "number_of_games", "total_points", "teams"]
TEAM_PROPS = ["abbreviation", "nickname", "city", "arena", "year_founded"]
PLAYS_IN_PROPS = ["start_position", "pts", "team_id"]


def game_vertex_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    g = games_table(spark, data_dir)
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    return g.select("game_id", "pts_home", "pts_away", winner.alias("winning_team"))


def player_vertex_rows(boxes: DataFrame) -> DataFrame:
    return boxes.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"), F.count(F.lit(1)).alias("number_of_games"),
        F.sum("pts").cast("long").alias("total_points"), F.sort_array(F.collect_set("team_id")).alias("teams"))


def team_vertex_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "teams").dropDuplicates(["team_id"])
            .select("team_id", "abbreviation", "nickname", "city", "arena", F.col("yearfounded").alias("year_founded")))


def plays_in_rows(boxes: DataFrame) -> DataFrame:
    """One row per (player, game), the smallest team_id when a player has two teams."""
    return first_per_key(boxes.select("player_id", "game_id", "team_id", "start_position", "pts"),
                         ["player_id", "game_id"], order=["team_id"])


def pair_edge_rows(boxes: DataFrame) -> DataFrame:
    return G.cooccurrence_edges(boxes, group="game_id", member="player_id", side="team_id", measure="pts",
                                same="shares_team", other="plays_against", max_group_rows=MAX_ROWS_PER_GAME)


def plays_on_rows(details: DataFrame) -> DataFrame:
    return details.groupBy("player_id", "team_id").agg(F.count_distinct("game_id").alias("num_games"))


def _write_and_parse(df: DataFrame, folder: str, name: str, keep: list[str], props: DataFrame) -> DataFrame:
    """Write a vertex or edge table with JSON properties and expose the properties as columns."""
    path = posixpath.join(folder, name)
    write_checked(df, path, keep, what=name)
    schema = props.schema.simpleString()
    back = df.sparkSession.read.parquet(path)
    return back.select(*keep, F.from_json("properties", schema).alias("_p")).select(*keep, "_p.*")


def graph_game_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """'game' vertices with both scores and the winning team."""
    rows = game_vertex_rows(spark, data_dir)
    v = G.vertices(rows, "game_id", "game", GAME_PROPS)
    return _write_and_parse(v, run_folder(spark, "graph"), "vertices_game", ["identifier", "type"],
                            rows.select(*GAME_PROPS))


def graph_player_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """'player' vertices with name, games, total points and teams."""
    rows = player_vertex_rows(box_scores(spark, data_dir))
    v = G.vertices(rows, "player_id", "player", PLAYER_PROPS)
    return _write_and_parse(v, run_folder(spark, "graph"), "vertices_player", ["identifier", "type"],
                            rows.select(*PLAYER_PROPS))


def graph_team_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """'team' vertices from the teams table with its repeats collapsed."""
    rows = team_vertex_rows(spark, data_dir)
    return rows.select(F.col("team_id").cast("string").alias("identifier"), F.lit("team").alias("type"), *TEAM_PROPS)


def graph_vertex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per type."""
    games = G.vertices(game_vertex_rows(spark, data_dir), "game_id", "game", GAME_PROPS)
    players = read_table(spark, data_dir, "game_details").select(
        F.col("player_id").cast("string").alias("identifier"), F.lit("player").alias("type")).distinct()
    teams = G.vertices(team_vertex_rows(spark, data_dir), "team_id", "team", TEAM_PROPS)
    return G.type_counts(games, players, teams)


def graph_plays_in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """'plays_in' edges from players to games, with position, points and team."""
    rows = plays_in_rows(box_scores(spark, data_dir))
    e = G.edges(rows, "player_id", "player", "game_id", "game", "plays_in", PLAYS_IN_PROPS)
    keep = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]
    return _write_and_parse(e, run_folder(spark, "graph"), "edges_plays_in", keep, rows.select(*PLAYS_IN_PROPS))


def graph_pair_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """'shares_team' and 'plays_against' edges between players of the same game."""
    e = pair_edge_rows(box_scores(spark, data_dir))
    out = e.select(F.col("subject").alias("subject_player_id"), F.col("object").alias("object_player_id"),
                   "edge_type", F.col("num_groups").alias("num_games"),
                   F.col("subject_sum").alias("subject_points"), F.col("object_sum").alias("object_points"))
    path = posixpath.join(run_folder(spark, "graph"), "edges_pairs")
    write_checked(out, path, ["subject_player_id", "object_player_id", "edge_type"], what="edges_pairs")
    return spark.read.parquet(path)


def graph_plays_on_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """'plays_on' edges from players to the teams they played for."""
    rows = plays_on_rows(read_table(spark, data_dir, "game_details"))
    return rows.select(F.col("player_id").cast("string").alias("subject_identifier"), F.lit("player").alias("subject_type"),
                       F.col("team_id").cast("string").alias("object_identifier"), F.lit("team").alias("object_type"),
                       F.lit("plays_on").alias("edge_type"), "num_games")


def graph_player_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct teammates and opponents per player."""
    e = pair_edge_rows(box_scores(spark, data_dir))
    ends = (e.select(F.col("subject").alias("player_id"), "edge_type")
            .unionByName(e.select(F.col("object").alias("player_id"), "edge_type")))
    degree = ends.groupBy("player_id").agg(
        F.count_if(F.col("edge_type") == "shares_team").cast("long").alias("n_teammates"),
        F.count_if(F.col("edge_type") == "plays_against").cast("long").alias("n_opponents"))
    players = read_table(spark, data_dir, "game_details").select("player_id").distinct()
    return (players.join(degree, "player_id", "left")
            .select("player_id", F.coalesce("n_teammates", F.lit(0)).cast("long").alias("n_teammates"),
                    F.coalesce("n_opponents", F.lit(0)).cast("long").alias("n_opponents")))


def network_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole property graph (vertices and edges with JSON properties) and
    return it as one table: vertices carry only subject columns."""
    folder = run_folder(spark, "network_graph")
    details = read_table(spark, data_dir, "game_details")
    boxes = dedup_box_scores(details)
    vertex_table = (G.vertices(game_vertex_rows(spark, data_dir), "game_id", "game", GAME_PROPS)
                    .unionByName(G.vertices(player_vertex_rows(boxes), "player_id", "player", PLAYER_PROPS))
                    .unionByName(G.vertices(team_vertex_rows(spark, data_dir), "team_id", "team", TEAM_PROPS)))
    pairs = pair_edge_rows(boxes)
    edge_table = (G.edges(plays_in_rows(boxes), "player_id", "player", "game_id", "game", "plays_in", PLAYS_IN_PROPS)
                  .unionByName(G.edges(plays_on_rows(details), "player_id", "player", "team_id", "team", "plays_on",
                                       ["num_games"]))
                  .unionByName(G.edges(pairs.withColumnRenamed("num_groups", "num_games")
                                       .withColumnRenamed("subject_sum", "subject_points")
                                       .withColumnRenamed("object_sum", "object_points"),
                                       "subject", "player", "object", "player", F.col("edge_type"),
                                       ["num_games", "subject_points", "object_points"])))
    write_checked(vertex_table, posixpath.join(folder, "vertices"), ["identifier", "type"], what="vertices")
    write_checked(edge_table, posixpath.join(folder, "edges"),
                  ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"],
                  what="edges")
    v = spark.read.parquet(posixpath.join(folder, "vertices")).select(
        F.lit("vertex").alias("kind"), F.col("identifier").alias("subject_identifier"),
        F.col("type").alias("subject_type"), F.lit(None).cast("string").alias("object_identifier"),
        F.lit(None).cast("string").alias("object_type"), F.lit(None).cast("string").alias("edge_type"), "properties")
    e = spark.read.parquet(posixpath.join(folder, "edges")).select(F.lit("edge").alias("kind"), *G.EDGE_COLUMNS)
    return v.unionByName(e)


# ---- DuckDB statements of the expected results -------------------------------

_ALL_COLUMNS = ("game_id, team_id, team_abbreviation, team_city, player_id, player_name, nickname, start_position, "
                "comment, min, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct, oreb, dreb, reb, ast, stl, "
                "blk, \"TO\", pf, pts, plus_minus")
_DEDUP = f"""(SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id
        ORDER BY {', '.join(c.strip() + ' ASC NULLS FIRST' for c in _ALL_COLUMNS.split(','))}) AS rn
    FROM game_details) WHERE rn = 1)"""
_GAMES = "(SELECT DISTINCT * FROM games)"
_FACT = f"""(SELECT g.game_date_est AS dim_game_date, g.season AS dim_season, d.game_id AS dim_game_id,
       d.team_id AS dim_team_id, d.player_id AS dim_player_id, d.player_name AS dim_player_name,
       d.start_position AS dim_start_position, d.team_id = g.home_team_id AS dim_is_playing_home,
       coalesce(contains(d.comment, 'DNP'), false) AS dim_did_not_play,
       coalesce(contains(d.comment, 'DND'), false) AS dim_did_not_dress,
       coalesce(contains(d.comment, 'NWT'), false) AS dim_not_with_team,
       CASE WHEN contains(d.min, ':') THEN TRY_CAST(trim(split_part(d.min, ':', 1)) AS DOUBLE)
                 + TRY_CAST(trim(split_part(d.min, ':', 2)) AS DOUBLE) / 60
            ELSE TRY_CAST(trim(d.min) AS DOUBLE) END AS m_minutes,
       d.fgm AS m_fgm, d.fga AS m_fga, d.fg3m AS m_fg3m, d.fg3a AS m_fg3a, d.oreb AS m_oreb, d.dreb AS m_dreb,
       d.reb AS m_reb, d.ast AS m_ast, d.stl AS m_stl, d.blk AS m_blk, d."TO" AS m_turnovers, d.pts AS m_pts,
       d.plus_minus AS m_plus_minus
FROM {_DEDUP} d JOIN {_GAMES} g ON d.game_id = g.game_id)"""

DEDUP_SQL = f"SELECT * FROM {_DEDUP}"
FACT_SQL = f"SELECT * FROM {_FACT}"
DUPLICATE_KEYS_SQL = """
SELECT game_id, team_id, player_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS c FROM game_details GROUP BY ALL)
GROUP BY game_id, team_id, player_id HAVING sum(c) >= 2
"""
ENUM_SQL = """
SELECT start_position, CASE start_position WHEN 'G' THEN 1 WHEN 'F' THEN 2 WHEN 'C' THEN 3 END AS ordinal,
       CASE WHEN start_position IS NULL THEN NULL ELSE start_position IN ('G', 'F', 'C') END AS in_domain,
       count(*) AS n_rows
FROM game_details GROUP BY start_position
"""
COMMENT_FLAGS_SQL = f"""
SELECT game_id, team_id, player_id, comment, coalesce(contains(comment, 'DNP'), false) AS dnp,
       coalesce(contains(comment, 'DND'), false) AS dnd, coalesce(contains(comment, 'NWT'), false) AS nwt
FROM {_DEDUP}
"""
CLOCK_SQL = f"""
SELECT game_id, team_id, player_id, min,
       CASE WHEN contains(min, ':') THEN TRY_CAST(trim(split_part(min, ':', 1)) AS DOUBLE)
                 + TRY_CAST(trim(split_part(min, ':', 2)) AS DOUBLE) / 60
            ELSE TRY_CAST(trim(min) AS DOUBLE) END AS minutes
FROM {_DEDUP}
"""
ENRICH_SQL = f"""
SELECT f.dim_game_id, f.dim_team_id, f.dim_player_id, f.m_pts, t.abbreviation, t.nickname, t.city
FROM {_FACT} f JOIN (SELECT DISTINCT * FROM teams) t ON f.dim_team_id = t.team_id
"""
LEADERBOARD_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY total_pts DESC, dim_player_id ASC, dim_is_playing_home DESC) AS INTEGER)
          AS rank
FROM (SELECT dim_player_id, dim_is_playing_home,
             max(max(dim_player_name)) OVER (PARTITION BY dim_player_id) AS dim_player_name,
             CAST(sum(m_pts) AS BIGINT) AS total_pts, count(*) AS n_games
      FROM {_FACT} WHERE m_pts IS NOT NULL GROUP BY dim_player_id, dim_is_playing_home)
"""
FLAG_COUNTS_SQL = f"""
SELECT dim_player_id, dim_season, count(*) AS n_rows, count(*) FILTER (WHERE dim_did_not_play) AS n_dnp,
       count(*) FILTER (WHERE dim_did_not_dress) AS n_dnd, count(*) FILTER (WHERE dim_not_with_team) AS n_nwt
FROM {_FACT} GROUP BY dim_player_id, dim_season
"""
GAME_VERTICES_SQL = f"""
SELECT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type, pts_home, pts_away,
       CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END AS winning_team
FROM {_GAMES}
"""
PLAYER_VERTICES_SQL = f"""
SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type, max(player_name) AS player_name,
       count(*) AS number_of_games, CAST(sum(pts) AS BIGINT) AS total_points,
       list(DISTINCT team_id ORDER BY team_id) AS teams
FROM {_DEDUP} GROUP BY player_id
"""
TEAM_VERTICES_SQL = """
SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type, abbreviation, nickname, city, arena,
       yearfounded AS year_founded
FROM (SELECT DISTINCT * FROM teams)
"""
VERTEX_COUNTS_SQL = """
SELECT 'game' AS type, count(DISTINCT game_id) AS n_vertices FROM games
UNION ALL SELECT 'player', count(DISTINCT player_id) FROM game_details
UNION ALL SELECT 'team', count(DISTINCT team_id) FROM teams
"""
PLAYS_IN_SQL = f"""
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       start_position, pts, team_id
FROM (SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY team_id) AS rn FROM {_DEDUP})
WHERE rn = 1
"""
PAIR_EDGES_SQL = f"""
SELECT a.player_id AS subject_player_id, b.player_id AS object_player_id,
       CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
       count(DISTINCT a.game_id) AS num_games, CAST(sum(a.pts) AS BIGINT) AS subject_points,
       CAST(sum(b.pts) AS BIGINT) AS object_points
FROM {_DEDUP} a JOIN {_DEDUP} b ON a.game_id = b.game_id AND a.player_id > b.player_id
GROUP BY ALL
"""
PLAYS_ON_SQL = """
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(team_id AS VARCHAR) AS object_identifier, 'team' AS object_type, 'plays_on' AS edge_type,
       count(DISTINCT game_id) AS num_games
FROM game_details GROUP BY player_id, team_id
"""
PLAYER_DEGREE_SQL = f"""
WITH pairs AS (SELECT DISTINCT a.player_id AS p, b.player_id AS o,
                      CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END AS t
               FROM {_DEDUP} a JOIN {_DEDUP} b ON a.game_id = b.game_id AND a.player_id <> b.player_id)
SELECT p.player_id, count(DISTINCT x.o) FILTER (WHERE x.t = 'shares_team') AS n_teammates,
       count(DISTINCT x.o) FILTER (WHERE x.t = 'plays_against') AS n_opponents
FROM (SELECT DISTINCT player_id FROM game_details) p LEFT JOIN pairs x ON x.p = p.player_id
GROUP BY p.player_id
"""
