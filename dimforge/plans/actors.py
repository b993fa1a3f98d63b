"""Actors dimension jobs over ``actor_films``: yearly cumulative snapshots keyed by
``actorid`` (names have namesakes) and the type-2 history of quality class."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.tiers import CLASS_DEFAULT, QUALITY_CUTS
from dimforge.operators.cumulative import cumulate_grouped_backfill, cumulate_grouped_step, period_items
from dimforge.operators.quality import first_per_key
from dimforge.operators.scd import mark_streaks, scd2_backfill, scd2_step
from dimforge.operators.separation import separation
from dimforge.session import run_folder
from dimforge.sources.tables import read_table
from dimforge.sources.writers import VersionedTable, read_partition, write_checked, write_snapshot

KEYS = ["actorid"]
FILM_FIELDS = ["film", "votes", "rating", "filmid"]
FIRST_YEAR, LAST_YEAR = 1970, 2021
SNAPSHOT_COLUMNS = ["actor", "actorid", "current_year", "films", "quality_class", "is_active"]
SCD_COLUMNS = ["actor", "actorid", "quality_class", "is_active", "start_date", "end_date", "current_year"]
TRACKED = ["quality_class", "is_active"]
# Largest cast whose actors are paired; a film with more rows than this is taken for an error.
MAX_CAST = 5_000


def actor_year_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (actorid, year): the year's distinct films sorted by (film, filmid),
    their average non-NULL rating and the largest name."""
    films = read_table(spark, data_dir, "actor_films").select("actor", "actorid", "year", *FILM_FIELDS).distinct()
    return period_items(films, keys=KEYS, season_col="year", item_cols=FILM_FIELDS,
                        sort_cols=["film", "filmid"], score="rating", name_col="actor", items_col="films")


def _kw() -> dict:
    return dict(keys=KEYS, cuts=QUALITY_CUTS, default=CLASS_DEFAULT, name_col="actor", season_col="year",
                period_col="current_year", items_col="films", class_col="quality_class")


def actor_snapshots(items: DataFrame, through: int = LAST_YEAR, last_only: bool = False) -> DataFrame:
    return cumulate_grouped_backfill(items, through=through, last_only=last_only, **_kw()).select(*SNAPSHOT_COLUMNS)


def load_actors_year(spark: SparkSession, items: DataFrame, table: str, year: int, first: int = FIRST_YEAR,
                     schema=None, history: str = "replace"):
    """Year N from snapshot N-1 and year N's films; replaces partition N only.

    Returns the snapshot schema so the next read skips inference."""
    prev = read_partition(spark, table, "current_year", year - 1, schema) if year > first else None
    snap = cumulate_grouped_step(prev, items, period=year, history=history, **_kw()).select(*SNAPSHOT_COLUMNS)
    write_snapshot(snap, table, "current_year", KEYS, year, keys_checked=True)
    return snap.schema


def load_actors(spark: SparkSession, data_dir: str, job: str, history: str = "replace") -> DataFrame:
    """All yearly snapshots, each written from the one before."""
    folder = run_folder(spark, job)
    table, years = posixpath.join(folder, "actors"), posixpath.join(folder, "years")
    actor_year_films(spark, data_dir).write.partitionBy("year").parquet(years)
    items = spark.read.parquet(years)
    schema = None
    for year in range(FIRST_YEAR, LAST_YEAR + 1):
        schema = load_actors_year(spark, items, table, year, schema=schema, history=history)
    return spark.read.parquet(table).select(*SNAPSHOT_COLUMNS)


def actors_cumulative_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cumulative actors dimension, 1970-2021, loaded one year at a time."""
    return load_actors(spark, data_dir, "actors_cumulative")


def actors_filmography_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly actors dimension whose list of films grows: each year appends its films to the list of the year before."""
    return load_actors(spark, data_dir, "actors_filmography", history="append")


def actors_scd(items: DataFrame, as_of: int) -> DataFrame:
    return scd2_backfill(actor_snapshots(items, through=as_of), keys=KEYS, period_col="current_year",
                         tracked=TRACKED, as_of=as_of, start_col="start_date", end_col="end_date",
                         current_col="current_year", carry=["actor"]).select(*SCD_COLUMNS)


def actors_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """actors_history_scd as of 2021: runs of unchanged (quality_class, is_active) per actorid."""
    table = posixpath.join(run_folder(spark, "actors_scd"), "actors_history_scd")
    write_checked(actors_scd(actor_year_films(spark, data_dir), LAST_YEAR), table, ["actorid", "start_date"],
                  what="actors_history_scd")
    return spark.read.parquet(table).select(*SCD_COLUMNS)


def actors_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance actors_history_scd from 2020 to 2021 with the 2021 snapshot, as a new version."""
    items = actor_year_films(spark, data_dir)
    store = VersionedTable(spark, posixpath.join(run_folder(spark, "actors_scd_versions"), "actors_history_scd"),
                           "as_of", [*KEYS, "start_date"])
    store.publish(actors_scd(items, LAST_YEAR - 1), LAST_YEAR - 1)
    snapshot = actor_snapshots(items, through=LAST_YEAR, last_only=True)
    nxt = scd2_step(store.current(LAST_YEAR - 1), snapshot, keys=KEYS, period=LAST_YEAR, tracked=TRACKED,
                    start_col="start_date", end_col="end_date", current_col="current_year", carry=["actor"])
    store.publish(nxt.select(*SCD_COLUMNS), LAST_YEAR)
    return store.current(LAST_YEAR).select(*SCD_COLUMNS)


# The snapshots stated with a range join over per-year film lists instead of windows.
SNAPSHOTS_SQL = f"""
WITH f AS (SELECT DISTINCT actor, actorid, film, year, votes, rating, filmid FROM actor_films WHERE year <= {LAST_YEAR}),
y AS (SELECT actorid, year, max(actor) AS actor, avg(rating) AS avg_rating,
             list({{'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid}} ORDER BY film, filmid) AS films
      FROM f GROUP BY actorid, year),
fi AS (SELECT actorid, min(year) AS first FROM y GROUP BY actorid),
g AS (SELECT actorid, CAST(s AS INTEGER) AS current_year FROM fi, LATERAL (SELECT unnest(range(fi.first, {LAST_YEAR} + 1)) AS s)),
a AS (SELECT g.actorid, g.current_year, max(y.year) AS last_year, max(y.actor) AS actor
      FROM g JOIN y ON y.actorid = g.actorid AND y.year <= g.current_year GROUP BY g.actorid, g.current_year)
SELECT a.actor, a.actorid, a.current_year, l.films,
       CASE WHEN l.avg_rating > 8 THEN 'star' WHEN l.avg_rating > 7 THEN 'good' WHEN l.avg_rating > 6 THEN 'average'
            ELSE 'bad' END AS quality_class,
       a.last_year = a.current_year AS is_active
FROM a JOIN y l ON l.actorid = a.actorid AND l.year = a.last_year
"""
SCD_SQL = f"""
WITH m AS (SELECT *, CASE WHEN lag(current_year) OVER w IS NULL THEN 0
                          WHEN lag(quality_class) OVER w IS DISTINCT FROM quality_class
                            OR lag(is_active) OVER w IS DISTINCT FROM is_active THEN 1 ELSE 0 END AS changed
           FROM ({SNAPSHOTS_SQL}) WINDOW w AS (PARTITION BY actorid ORDER BY current_year)),
s AS (SELECT *, sum(changed) OVER (PARTITION BY actorid ORDER BY current_year
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_id FROM m)
SELECT max(actor) AS actor, actorid, quality_class, is_active, min(current_year) AS start_date,
       max(current_year) AS end_date, {LAST_YEAR} AS current_year
FROM s GROUP BY actorid, streak_id, quality_class, is_active
"""


def actors_quality_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor, the longest run of consecutive years in one quality class (active or not);
    ties go to the most recent run."""
    snaps = actor_snapshots(actor_year_films(spark, data_dir))
    runs = (mark_streaks(snaps, KEYS, "current_year", ["quality_class"])
            .groupBy("actorid", "streak_id", "quality_class")
            .agg(F.max("actor").alias("actor"), F.min("current_year").alias("run_start"),
                 F.max("current_year").alias("run_end"))
            .withColumn("run_years", (F.col("run_end") - F.col("run_start") + 1).cast("int"))
            .withColumn("_neg_years", -F.col("run_years")).withColumn("_neg_start", -F.col("run_start")))
    best = first_per_key(runs.drop("streak_id"), KEYS, order=["_neg_years", "_neg_start"])
    return best.select("actor", "actorid", "quality_class", "run_years", "run_start", "run_end")


QUALITY_STREAKS_SQL = f"""
WITH m AS (SELECT *, CASE WHEN lag(current_year) OVER w IS NULL THEN 0
                          WHEN lag(quality_class) OVER w IS DISTINCT FROM quality_class THEN 1 ELSE 0 END AS changed
           FROM ({SNAPSHOTS_SQL}) WINDOW w AS (PARTITION BY actorid ORDER BY current_year)),
s AS (SELECT *, sum(changed) OVER (PARTITION BY actorid ORDER BY current_year
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m),
r AS (SELECT actorid, quality_class, max(actor) AS actor, min(current_year) AS run_start,
             max(current_year) AS run_end, CAST(max(current_year) - min(current_year) + 1 AS INTEGER) AS run_years
      FROM s GROUP BY actorid, sid, quality_class)
SELECT actor, actorid, quality_class, run_years, run_start, run_end
FROM (SELECT *, row_number() OVER (PARTITION BY actorid ORDER BY run_years DESC, run_start DESC) AS rn FROM r)
WHERE rn = 1
"""

FILMOGRAPHY_SQL = f"""
SELECT s.* EXCLUDE (films), (SELECT list({{'film': f.film, 'votes': f.votes, 'rating': f.rating, 'filmid': f.filmid}} ORDER BY f.year, f.film, f.filmid)
                             FROM (SELECT DISTINCT * FROM actor_films) f WHERE f.actorid = s.actorid AND f.year <= s.current_year) AS films
FROM ({SNAPSHOTS_SQL}) s
"""


def film_cast_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film with the quality classes that its cast had in the year before, looked up in the type-2 history."""
    rows = read_table(spark, data_dir, "actor_films").where(F.col("year") <= LAST_YEAR).distinct()
    films = rows.groupBy("filmid").agg(F.max("film").alias("film"), F.min("year").alias("year"), F.avg("rating").alias("avg_rating"))
    cast = rows.select("filmid", "actorid").distinct().join(films.select("filmid", "year"), "filmid")
    history = actors_scd(actor_year_films(spark, data_dir), LAST_YEAR).select("actorid", "quality_class", "start_date", "end_date")
    # An actor has at most one history row for a year, so the join keeps one row per film and actor.
    known = cast.join(history, (cast["actorid"] == history["actorid"]) & (F.col("year") - 1).between(F.col("start_date"), F.col("end_date")), "left")
    counts = known.groupBy("filmid").agg(
        F.count(F.lit(1)).alias("cast_size"), *[F.count_if(F.col("quality_class") == c).alias(f"n_{c}") for c in ("star", "good", "average", "bad")],
        F.count_if(F.col("quality_class").isNull()).alias("n_newcomers"))
    return films.join(counts, "filmid").select("filmid", "film", "year", "cast_size", "n_star", "n_good", "n_average", "n_bad", "n_newcomers", "avg_rating")


CAST_STANDING_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM actor_films WHERE year <= {LAST_YEAR}),
f AS (SELECT filmid, max(film) AS film, min(year) AS year, avg(rating) AS avg_rating FROM r GROUP BY filmid),
c AS (SELECT DISTINCT filmid, actorid FROM r),
k AS (SELECT c.filmid, s.quality_class AS q FROM c JOIN f USING (filmid)
      LEFT JOIN ({SNAPSHOTS_SQL}) s ON s.actorid = c.actorid AND s.current_year = f.year - 1)
SELECT f.*, count(*) AS cast_size, count(*) FILTER (WHERE q = 'star') AS n_star, count(*) FILTER (WHERE q = 'good') AS n_good,
       count(*) FILTER (WHERE q = 'average') AS n_average, count(*) FILTER (WHERE q = 'bad') AS n_bad, count(*) FILTER (WHERE q IS NULL) AS n_newcomers
FROM k JOIN f USING (filmid) GROUP BY ALL
"""


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shared films separate each actor from the one with the most co-stars."""
    found = separation(read_table(spark, data_dir, "actor_films"), "filmid", "actorid", MAX_CAST)
    return found.select("actorid", F.col("n_linked").alias("n_costars"), F.col("centre").alias("centre_id"), "distance")


SEPARATION_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT filmid, actorid FROM actor_films),
l AS (SELECT DISTINCT a.actorid AS a, b.actorid AS b FROM c a JOIN c b ON a.filmid = b.filmid AND a.actorid <> b.actorid),
n AS (SELECT actorid, count(b) AS n_costars FROM (SELECT DISTINCT actorid FROM c) LEFT JOIN l ON a = actorid GROUP BY actorid),
z AS (SELECT actorid FROM n ORDER BY n_costars DESC, actorid LIMIT 1),
w AS (SELECT actorid, 0 AS d FROM z UNION SELECT l.b, w.d + 1 FROM w JOIN l ON l.a = w.actorid WHERE w.d < 30)
SELECT n.actorid, n.n_costars, (SELECT actorid FROM z) AS centre_id, CAST(min(w.d) AS INTEGER) AS distance
FROM n LEFT JOIN w ON w.actorid = n.actorid GROUP BY n.actorid, n.n_costars
"""
