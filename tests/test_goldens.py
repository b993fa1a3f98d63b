"""Hand-sized cases with known answers, on rows the tests build."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dimforge.functions.bitmask import bits_string, calendar_mask, recency_mask
from dimforge.functions.boxscore import clock_minutes, token_flags
from dimforge.functions.text import array_entropy_bits, code_points, first_match
from dimforge.functions.tiers import grade, scoring_class
from dimforge.functions.timeparse import parse_event_time
from dimforge.functions.vectors import element, truncate_to_int
from dimforge.operators import activity as A
from dimforge.operators.cumulative import first_last_ratio
from dimforge.operators import graph
from dimforge.operators.graph import GroupTooLarge, cooccurrence_edges
from dimforge.operators.quality import KeyViolation, decode_enum, encode_enum, strict_enum
from dimforge.operators.scd import scd2_backfill, scd2_step
from dimforge.plans import players as P
from dimforge.plans.streams import two_decimals
from dimforge.sources import writers

D = dt.date


def test_tiers(spark):
    df = spark.createDataFrame([(25.0,), (25.1,), (5.0,), (None,)], "pts float")
    got = [tuple(r) for r in df.select(grade("pts"), scoring_class("pts")).collect()]
    assert got == [("B", "star"), ("A", "star"), ("F", "bad"), ("F", "bad")]


def _player_rows(spark, rows):
    return spark.createDataFrame(
        [(name, None, None, None, None, None, None, season, 10, pts, 1.0, 1.0) for name, season, pts in rows],
        "player_name string, height string, college string, country string, draft_year string, "
        "draft_round string, draft_number string, season int, gp int, pts float, reb float, ast float")


def test_scd_with_gap(spark):
    rows = _player_rows(spark, [("p", 2000, 22.0), ("p", 2001, 21.0), ("p", 2003, 12.0)])
    got = sorted(tuple(r) for r in P.players_scd(rows, 2003).collect())
    assert got == [("p", "average", True, 2003, 2003, 2003), ("p", "star", False, 2002, 2002, 2003),
                   ("p", "star", True, 2000, 2001, 2003)]


def test_scd_null_tracked_values_split_runs(spark):
    snaps = spark.createDataFrame([("k", 1, "A"), ("k", 2, None), ("k", 3, "A")], "k string, p int, v string")
    got = sorted((tuple(r) for r in scd2_backfill(snaps, keys=["k"], period_col="p", tracked=["v"], as_of=3,
                                                  start_col="s", end_col="e", current_col="c").collect()),
                 key=lambda r: r[2])
    assert got == [("k", "A", 1, 1, 3), ("k", None, 2, 2, 3), ("k", "A", 3, 3, 3)]


def test_scd_step_new_key_gets_one_row(spark):
    scd = spark.createDataFrame([("old", "bad", True, 2020, 2021, 2021)],
                                "k string, v string, a boolean, s int, e int, c int")
    snap = spark.createDataFrame([("old", "bad", True), ("new", "star", True)], "k string, v string, a boolean")
    got = sorted(tuple(r) for r in scd2_step(scd, snap, keys=["k"], period=2022, tracked=["v", "a"], start_col="s",
                                             end_col="e", current_col="c").collect())
    assert got == [("new", "star", True, 2022, 2022, 2022), ("old", "bad", True, 2020, 2022, 2022)]


def test_first_last_ratio(spark):
    df = spark.createDataFrame([([(0.0,), (8.0,)],), ([(10.0,), (25.0,)],)], "h array<struct<pts:double>>")
    first, last, ratio = first_last_ratio(df, "h", "pts")
    assert [r[0] for r in df.select(ratio).collect()] == [8.0, 2.5]


def test_comment_flags_and_clock(spark):
    df = spark.createDataFrame([("DNP - rest", "34:30"), (None, "12"), ("x", None), ("y", " 7 : 30 ")],
                               "comment string, min string")
    flags = token_flags("comment")
    got = df.select(flags["dnp"], flags["dnd"], flags["nwt"], clock_minutes("min").alias("m")).collect()
    assert [tuple(r)[:3] for r in got] == [(True, False, False), (False, False, False), (False, False, False),
                                           (False, False, False)]
    assert [r["m"] for r in got] == [34.5, 12.0, None, 7.5]


def test_bitmasks(spark):
    df = spark.createDataFrame([([D(2023, 1, 1), D(2023, 1, 30), D(2023, 1, 31)], D(2023, 1, 31), D(2023, 1, 1))],
                               "d array<date>, asof date, m date")
    r = df.select(recency_mask("d", "asof").alias("r"), calendar_mask("d", "m").alias("c")).collect()[0]
    assert r["r"] == 3221225474 and r["c"] == 1610612737
    days = spark.createDataFrame([("u", D(2023, 1, 1)), ("u", D(2023, 1, 30)), ("u", D(2023, 1, 31)),
                                  ("old", D(2022, 11, 1))], "user_id string, day date")
    masks = {r["user_id"]: r["datelist_int"] for r in
             A.recency_mask_agg(days, keys=["user_id"], day_col="day", as_of="2023-01-31").collect()}
    assert masks == {"u": 3221225474, "old": 0}
    bits = spark.createDataFrame([(3221225474,)], "m long").select(bits_string("m")).collect()[0][0]
    assert bits == "11000000000000000000000000000010"


def test_metric_array_upsert(spark):
    day3 = spark.createDataFrame([("u", 2)], "k string, hits long")
    s3 = A.metric_array_step(None, day3, keys=["k"], day="2023-01-03", metrics={"hits": "arr"})
    assert s3.collect()[0]["arr"] == [0, 0, 2]
    again = A.metric_array_step(s3, day3, keys=["k"], day="2023-01-03", metrics={"hits": "arr"})
    assert again.collect()[0]["arr"] == [0, 0, 2]
    day4 = spark.createDataFrame([], "k string, hits long")
    assert A.metric_array_step(again, day4, keys=["k"], day="2023-01-04",
                               metrics={"hits": "arr"}).collect()[0]["arr"] == [0, 0, 2, 0]


def test_pair_edges_across_teams(spark):
    rows = spark.createDataFrame([(10, 1, "X", 5), (10, 2, "X", 7), (11, 1, "Y", 1), (11, 2, "Y", 2)],
                                 "g int, p int, t string, pts int")
    e = cooccurrence_edges(rows, group="g", member="p", side="t", measure="pts", same="shares_team",
                           other="plays_against").collect()
    assert [tuple(r) for r in e] == [(2, 1, "shares_team", 2, 9, 6)]
    with pytest.raises(GroupTooLarge):
        cooccurrence_edges(rows, group="g", member="p", side="t", measure="pts", same="a", other="b",
                           max_group_rows=1)


def test_vector_cast_and_gather(spark):
    df = spark.createDataFrame([([3.7, -1.2, -2.6, 0.5, 12.9, 10.1],)], "v array<double>")
    assert df.select(truncate_to_int("v")).collect()[0][0] == [3, -1, -2, 0, 12, 10]
    grid = spark.createDataFrame([(i, [float(4 * i + j) for j in range(4)]) for i in range(8)], "r int, v array<double>")
    cells = [(1, 0), (5, 3), (7, 1), (2, 2)]
    got = [grid.where(F.col("r") == r).select(element("v", c + 1)).collect()[0][0] for r, c in cells]
    assert got == [4.0, 23.0, 29.0, 10.0]


def test_text_functions(spark):
    df = spark.createDataFrame([("Some days Stay dry",), ("Plain words",), ("",), ("ÜSx Sé",)], "t string")
    got = df.select(first_match("t", r"\bS\w+").alias("m"), array_entropy_bits(code_points("t")).alias("h")).collect()
    assert [r["m"] for r in got] == ["Some", None, None, "Sé"]
    assert round(got[1]["h"], 6) == 3.459432 and got[2]["h"] == 0.0
    bits = spark.createDataFrame([([1, 0, 1, 1, 0, 1, 1, 0],)], "a array<int>")
    assert round(bits.select(array_entropy_bits("a")).collect()[0][0], 6) == 0.954434


MUTATIONS = [("C1", 1, 1, 1, 0), ("C2", 1, 1, 0, 1), ("C3", 1, 0, 1, 1), ("C4", 0, 1, 1, 0),
             ("NC1", 0, 0, 0, 0), ("NC2", 0, 1, 0, 0), ("NC3", 1, 1, 0, 0)]


def test_event_time_layouts(spark):
    df = spark.createDataFrame([("2023-01-15 10:11:12.5",), ("2023-01-15T09:25:25Z",), ("2023-01-15",),
                                ("2023-02-30 10:00:00",), (None,), ("junk",)], "e string")
    got = [r[0] for r in df.select(parse_event_time("e")).collect()]
    assert got[:2] == [dt.datetime(2023, 1, 15, 10, 11, 12, 500000), dt.datetime(2023, 1, 15, 9, 25, 25)]
    assert got[2:] == [None, None, None, None]


def test_two_decimal_text_rounds_the_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.375,), (None,), (1.005,)], "p double")
    assert [r[0] for r in df.select(two_decimals("p")).collect()] == ["2.67", "0.12", "0.38", None, "1.00"]


def test_fold_reshape_swap(spark):
    from dimforge.functions.vectors import fold, reshape, swap_axes
    df = spark.createDataFrame([([1, 2, 3, 4, -6],)], "v array<int>")
    got = df.select(fold("v", lambda x: x * x, lambda x: x % 2 == 0, F.lit(0), lambda a, x: a + x)).collect()[0][0]
    assert got == 4 + 16 + 36
    m = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0, 5.0, 6.0],)], "v array<double>")
    r = m.select(reshape("v", 3).alias("m")).select("m", swap_axes("m").alias("t")).collect()[0]
    assert r["m"] == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]]
    assert r["t"] == [[1.0, 4.0], [2.0, 5.0], [3.0, 6.0]]


def test_keyed_upsert(spark):
    from dimforge.sources.writers import keyed_upsert
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, keep int")
    updates = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    got = sorted(tuple(r) for r in keyed_upsert(target, updates, ["k"], ["v"]).collect())
    assert got == [(1, "a", 10), (2, "B", 20), (3, "C", None)]


def test_enum_round_trip_and_strict_mode(spark):
    members = ["star", "good", "bad"]
    df = spark.createDataFrame([("good",), (None,), ("odd",)], "label string")
    back = df.select(decode_enum(encode_enum("label", members)[0], members).alias("b")).collect()
    assert [r["b"] for r in back] == ["good", None, None]
    known = spark.createDataFrame([("good",), (None,)], "label string")
    assert [r["s"] for r in known.select(strict_enum("label", members).alias("s")).collect()] == ["good", None]
    with pytest.raises(Exception, match="outside the domain: odd"):
        df.select(strict_enum("label", members)).collect()


def test_pairs_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    """Few rows make many pairs, so no task may get them all."""
    rows = spark.range(400).selectExpr("id div 20 as g", "id % 20 as p", "id % 2 as t", "1 as pts")
    want = {(a, b, "same" if a % 2 == b % 2 else "other", 20, 20, 20) for a in range(20) for b in range(a)}
    monkeypatch.setattr(graph, "PAIRS_PER_TASK", 380)
    e = cooccurrence_edges(rows, group="g", member="p", side="t", measure="pts", same="same", other="other")
    assert {tuple(r) for r in e.collect()} == want
    assert "RepartitionByExpression [g" in (plan := e._jdf.queryExecution().optimizedPlan().toString()) and "], 10" in plan


def test_keys_are_checked_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(writers, "KEYS_PER_TASK", 10)
    spark.range(100).withColumn("k", F.col("id").cast("string")).write.parquet(f"{scratch}/good")
    writers.check_keys(spark, f"{scratch}/good", ["k"], "good")
    spark.range(100).selectExpr("cast(if(id = 99, 5, id) as string) as k").write.parquet(f"{scratch}/bad")
    with pytest.raises(KeyViolation):
        writers.check_keys(spark, f"{scratch}/bad", ["k"], "bad")
