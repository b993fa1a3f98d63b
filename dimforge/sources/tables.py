"""Explicit schemas for the raw tables and a reader that applies them.

Columns are always matched by name; reading with a declared schema keeps a job
independent of file-level type drift and lets the scan prune unused columns.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _F, _D = T.StringType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()
_ID = T.DecimalType(20, 0)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "player_seasons": _schema(
        ("player_name", _S), ("age", _I), ("height", _S), ("weight", _I), ("college", _S),
        ("country", _S), ("draft_year", _S), ("draft_round", _S), ("draft_number", _S),
        ("season", _I), ("gp", _I), ("pts", _F), ("reb", _F), ("ast", _F)),
    "actor_films": _schema(
        ("actor", _S), ("actorid", _S), ("film", _S), ("year", _I), ("votes", _I),
        ("rating", _F), ("filmid", _S)),
    "games": _schema(
        ("game_id", _L), ("game_date_est", T.DateType()), ("season", _I), ("home_team_id", _L),
        ("visitor_team_id", _L), ("pts_home", _I), ("pts_away", _I), ("home_team_wins", _I)),
    "game_details": _schema(
        ("game_id", _L), ("team_id", _L), ("team_abbreviation", _S), ("team_city", _S),
        ("player_id", _L), ("player_name", _S), ("nickname", _S), ("start_position", _S),
        ("comment", _S), ("min", _S), ("fgm", _I), ("fga", _I), ("fg_pct", _F), ("fg3m", _I),
        ("fg3a", _I), ("fg3_pct", _F), ("ftm", _I), ("fta", _I), ("ft_pct", _F), ("oreb", _I),
        ("dreb", _I), ("reb", _I), ("ast", _I), ("stl", _I), ("blk", _I), ("TO", _I),
        ("pf", _I), ("pts", _I), ("plus_minus", _I)),
    "teams": _schema(
        ("team_id", _L), ("abbreviation", _S), ("nickname", _S), ("city", _S), ("arena", _S),
        ("headcoach", _S), ("yearfounded", _I)),
    "web_events": _schema(
        ("url", _S), ("referrer", _S), ("user_id", _ID), ("device_id", _ID), ("host", _S),
        ("event_time", _S), ("received_at", T.TimestampNTZType())),
    "devices": _schema(
        ("device_id", _ID), ("browser_type", _S), ("browser_version_major", _I),
        ("os_type", _S), ("device_type", _S)),
    "mutation_samples": _schema(
        ("sample", _S), *[(f"mutation_{i}", _I) for i in range(1, 17)]),
    "distributions": _schema(("dist_id", _L), ("outcome", _S), ("p", _D), ("q", _D)),
    "price_ticks": _schema(
        ("tick_id", _L), ("symbol", _S), ("price", _D), ("tick_time", T.TimestampNTZType()),
        ("received_at", T.TimestampNTZType())),
    "text_lines": _schema(("line_id", _L), ("file_name", _S), ("line_no", _I), ("line", _S)),
    "num_arrays": _schema(
        ("row_id", _L), ("tag", _S), ("vals", T.ArrayType(_D)), ("ints", T.ArrayType(_I)),
        ("texts", T.ArrayType(_S))),
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
