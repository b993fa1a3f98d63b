"""Raw-table checks: declared keys and period bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.timeparse import event_day
from dimforge.operators.quality import bounds, key_violations
from dimforge.sources.tables import read_table

# Declared key of each raw table, in order.
DECLARED_KEYS = {
    "player_seasons": ["player_name", "season"],
    "actor_films": ["actorid", "filmid"],
    "games": ["game_id"],
    "game_details": ["game_id", "team_id", "player_id"],
    "teams": ["team_id"],
    "devices": ["device_id"],
}


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, distinct keys, NULL-key rows, repeated-key rows, conflicting keys."""
    out = None
    for table, keys in DECLARED_KEYS.items():
        stats = key_violations(read_table(spark, data_dir, table), keys).select(
            F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "*")
        out = stats if out is None else out.unionByName(stats)
    return out


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest period of each raw table, as text, with the NULL count."""
    specs = [
        ("player_seasons", "season", lambda df: F.col("season")),
        ("actor_films", "year", lambda df: F.col("year")),
        ("games", "game_date_est", lambda df: F.col("game_date_est")),
        ("web_events", "event_time", lambda df: event_day("event_time")),
    ]
    out = None
    for table, col, period in specs:
        df = read_table(spark, data_dir, table).select(period(None).alias("_period"))
        b = bounds(df, "_period").select(
            F.lit(table).alias("table_name"), F.lit(col).alias("period_column"),
            F.col("min_value").cast("string").alias("min_value"), F.col("max_value").cast("string").alias("max_value"),
            "n_null")
        out = b if out is None else out.unionByName(b)
    return out


PRIMARY_KEY_SQL_TEMPLATE = """
SELECT '{table}' AS table_name, '{cols}' AS key_columns,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE NOT is_null) AS BIGINT) AS n_keys,
       CAST(coalesce(sum(c) FILTER (WHERE is_null), 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS repeated_key_rows,
       CAST(count(*) FILTER (WHERE variants > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT {cols}, sum(n) AS c, count(*) AS variants, bool_or({null_test}) AS is_null
      FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {cols})
"""

PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    PRIMARY_KEY_SQL_TEMPLATE.format(table=t, cols=",".join(k), null_test=" OR ".join(f"{c} IS NULL" for c in k))
    for t, k in DECLARED_KEYS.items())

PERIOD_BOUNDS_SQL = r"""
SELECT 'player_seasons' AS table_name, 'season' AS period_column, CAST(min(season) AS VARCHAR) AS min_value,
       CAST(max(season) AS VARCHAR) AS max_value, count(*) FILTER (WHERE season IS NULL) AS n_null
FROM player_seasons
UNION ALL
SELECT 'actor_films', 'year', CAST(min(year) AS VARCHAR), CAST(max(year) AS VARCHAR),
       count(*) FILTER (WHERE year IS NULL) FROM actor_films
UNION ALL
SELECT 'games', 'game_date_est', CAST(min(game_date_est) AS VARCHAR), CAST(max(game_date_est) AS VARCHAR),
       count(*) FILTER (WHERE game_date_est IS NULL) FROM games
UNION ALL
SELECT 'web_events', 'event_time', CAST(min(d) AS VARCHAR), CAST(max(d) AS VARCHAR), count(*) FILTER (WHERE d IS NULL)
FROM (SELECT CAST(CASE
        WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(event_time AS TIMESTAMP)
        WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
            THEN TRY_CAST(replace(replace(event_time, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS DATE) AS d
      FROM web_events)
"""
