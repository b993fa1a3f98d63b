"""Laws: stepwise loads equal backfills, reruns change nothing, streams equal batch
after restarts and late rows, and plans stay native."""

import math
import os
import posixpath
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimforge.operators import activity as A
from dimforge.operators.cumulative import cumulate_backfill, cumulate_grouped_backfill, cumulate_grouped_step
from dimforge.operators.pagerank import pagerank
from dimforge.operators.quality import KeyViolation
from dimforge.operators.visits import sessions
from dimforge.plans import actors as AC
from dimforge.plans import box_scores as B
from dimforge.plans import players as P
from dimforge.plans import streams as S
from dimforge.plans import text_jobs as X
from dimforge.plans import web_activity as W
from dimforge.plans import web_visits as V
from dimforge.sources.tables import SCHEMAS
from dimforge.sources.writers import UnfinishedPeriod, VersionedTable, read_partition, write_checked, write_snapshot
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_players_load_equals_backfill_and_reruns_replace(spark, scratch):
    rows = P.player_rows(spark, SMALL)
    table = posixpath.join(scratch, "players")
    P.load_players_cumulative(spark, rows, table)
    loaded = spark.read.parquet(table).select(*P.SNAPSHOT_COLUMNS)
    assert same_rows(loaded, P.player_snapshots(rows))
    before = read_partition(spark, table, "current_season", 2010).select(*P.SNAPSHOT_COLUMNS).collect()
    P.load_players_season(spark, rows, table, 2010)
    after = read_partition(spark, table, "current_season", 2010).select(*P.SNAPSHOT_COLUMNS).collect()
    assert sorted(map(str, before)) == sorted(map(str, after))


def test_actors_load_equals_backfill(spark):
    loaded = AC.actors_cumulative_load(spark, SMALL)
    assert same_rows(loaded, AC.actor_snapshots(AC.actor_year_films(spark, SMALL)))


def test_scd_increments_equal_backfills(spark):
    assert same_rows(P.players_scd_incremental(spark, SMALL), P.players_scd_backfill(spark, SMALL))
    assert same_rows(AC.actors_scd_incremental(spark, SMALL), AC.actors_scd_backfill(spark, SMALL))


def test_scd_ranges_cover_history_without_overlap(spark):
    scd = P.players_scd(P.player_rows(spark, SMALL), 2022)
    expanded = scd.select("player_name", F.explode(F.sequence("start_season", "end_season")).alias("s"))
    assert expanded.groupBy("player_name", "s").count().where("count > 1").count() == 0
    firsts = P.player_rows(spark, SMALL).groupBy("player_name").agg(F.min("season").alias("f"))
    covered = expanded.groupBy("player_name").agg(F.count(F.lit(1)).alias("n"))
    assert firsts.join(covered, "player_name").where(F.col("n") != 2022 - F.col("f") + 1).count() == 0


def test_checked_writer_refuses_repeated_keys(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(KeyViolation):
        write_checked(df, posixpath.join(scratch, "t"), ["k"])


def test_metric_array_totals_equal_event_rows(spark):
    sums = W.metric_array_sum(spark, data_dir("sf0.01"))
    total = sums.select(F.aggregate("summed_array", F.lit(0).cast("long"), lambda a, x: a + x).alias("t")) \
        .agg(F.sum("t")).collect()[0][0]
    rows = W.parsed_events(spark, data_dir("sf0.01")).where(F.col("user_id").isNotNull()).count()
    assert total == rows


def test_bitmask_popcount_equals_active_days(spark):
    d = data_dir("sf0.01")
    masks = W.users_activity_bitmask(spark, d)
    days = (W.user_days(spark, d).where(F.col("day") >= F.date_sub(F.lit("2023-03-31").cast("date"), 31))
            .groupBy("user_id").count())
    j = masks.join(days, "user_id", "left").select(F.bit_count("datelist_int").alias("b"),
                                                   F.coalesce("count", F.lit(0)).alias("c"))
    assert j.where(F.col("b") != F.col("c")).count() == 0


def test_approximate_visitors_within_bounds(spark):
    d = data_dir("sf0.01")
    approx = W.host_unique_visitors_approx(spark, d)
    exact = (W.parsed_events(spark, d).groupBy("host", F.col("event_date").alias("day"))
             .agg(F.count_distinct("user_id").alias("exact")))
    rows = approx.join(exact, ["host", "day"]).collect()
    errs = [abs(r["visitors_estimate"] - r["exact"]) / r["exact"] if r["exact"] else r["visitors_estimate"]
            for r in rows]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def _arrival_chunks(scratch: str, table: str, order: str, n: int) -> str:
    """Split a table into ``n`` files in arrival order, in a folder the stream reads."""
    src = pq.read_table(os.path.join(SMALL, f"{table}.parquet")).sort_by(order)
    folder = os.path.join(scratch, f"{table}_arrivals")
    os.makedirs(folder)
    step = math.ceil(src.num_rows / n)
    for i in range(n):
        pq.write_table(src.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_datelist_stream_survives_restart_and_late_rows(spark, scratch):
    folder = _arrival_chunks(scratch, "web_events", "received_at", 4)
    moved = os.path.join(scratch, "held_back")
    os.makedirs(moved)
    os.rename(os.path.join(folder, "part-003.parquet"), os.path.join(moved, "part-003.parquet"))
    state = os.path.join(scratch, "stream_state")
    S.datelist_stream(spark, folder, state, active=W._known_users, keys=["user_id"], list_col="dates_active",
                      newest_first=True, max_files_per_trigger=1)
    os.rename(os.path.join(moved, "part-003.parquet"), os.path.join(folder, "part-003.parquet"))
    table = S.datelist_stream(spark, folder, state, active=W._known_users, keys=["user_id"],
                              list_col="dates_active", newest_first=True, max_files_per_trigger=1)
    final = spark.read.parquet(posixpath.join(table, f"snapshot_date={W.LAST_DAY}"))
    batch = A.datelists(W.user_days(spark, SMALL), keys=["user_id"], day_col="day", list_col="dates_active",
                        newest_first=True)
    assert same_rows(final.select("user_id", "dates_active"), batch)


def test_metric_array_stream_equals_batch_after_replay(spark, scratch):
    folder = _arrival_chunks(scratch, "web_events", "received_at", 3)
    state = os.path.join(scratch, "arrays")
    S.metric_array_stream(spark, folder, state, max_files_per_trigger=1)
    os.rename(os.path.join(state, "checkpoint"), os.path.join(scratch, "old_checkpoint"))
    store = S.metric_array_stream(spark, folder, state, max_files_per_trigger=1)
    got = store.read().select("user_id", F.col("month_start").cast("date").alias("month_start"), "metric_name",
                              "metric_array")
    assert same_rows(got, W.user_hit_arrays(spark, SMALL))


def test_players_stream_equals_batch(spark, scratch):
    folder = _arrival_chunks(scratch, "player_seasons", "season", 3)
    table = S.players_stream(spark, folder, os.path.join(scratch, "players_stream"), max_files_per_trigger=1)
    got = spark.read.parquet(posixpath.join(table, "current_season=2022")).select(
        "player_name", "season_stats", "scoring_class", "years_since_last_season", "is_active")
    want = P.player_snapshots(P.player_rows(spark, SMALL), 2022, last_only=True).select(
        "player_name", "season_stats", "scoring_class", "years_since_last_season", "is_active")
    assert same_rows(got, want)


def test_price_tee_writes_each_tick_once(spark, scratch):
    folder = _arrival_chunks(scratch, "price_ticks", "received_at", 3)
    ticks = S.price_tee(spark, folder, os.path.join(scratch, "tee"), max_files_per_trigger=1)
    out = spark.read.parquet(ticks)
    src = spark.read.schema(SCHEMAS["price_ticks"]).parquet(os.path.join(SMALL, "price_ticks.parquet"))
    assert out.count() == out.select("tick_id").distinct().count() == src.select("tick_id").distinct().count()
    lines = spark.read.text(os.path.join(scratch, "tee", "price_text"))
    assert sorted(r.value for r in lines.select("value").collect()) == sorted(f"{r.price:.2f}" for r in out.where(F.col("price").isNotNull()).collect())


def test_price_bars_take_late_ticks_restarts_and_replays(spark, scratch):
    folder = _arrival_chunks(scratch, "price_ticks", "tick_id", 3)
    held, state = os.path.join(scratch, "held"), os.path.join(scratch, "bars")
    os.rename(os.path.join(folder, "part-000.parquet"), held)
    S.price_bar_stream(spark, folder, state, max_files_per_trigger=1)
    os.rename(held, os.path.join(folder, "part-900.parquet"))
    table = S.price_bar_stream(spark, folder, state, max_files_per_trigger=1)
    want = S.price_bars(spark.read.schema(SCHEMAS["price_ticks"]).parquet(os.path.join(SMALL, "price_ticks.parquet")))
    assert same_rows(spark.read.parquet(table).drop("bar_date"), want)
    os.rename(os.path.join(state, "checkpoint"), os.path.join(scratch, "old_checkpoint"))
    S.price_bar_stream(spark, folder, state)
    assert same_rows(spark.read.parquet(table).drop("bar_date"), want)


def test_touches_keep_the_first_visit_and_take_the_last(spark, scratch):
    store = VersionedTable(spark, os.path.join(scratch, "touches"), "part", ["user_id"], keep=2)
    schema = "user_id long, event_ts timestamp_ntz, host string, referrer string"
    at = lambda day, hour: datetime(2023, 1, day, hour)
    days = [[(1, at(1, 9), "b", "r"), (1, at(1, 9), "b", None), (1, at(1, 12), "c", None)], [(1, at(2, 9), "d", "s"), (2, at(2, 9), "a", "q"), (None, at(2, 9), "a", "q")]]
    for day in (0, 1, 0, 1):
        V.apply_touches(store, spark.createDataFrame(days[day], schema))
        if day:
            assert {r["user_id"]: (r["first"]["host"], r["first"]["referrer"], r["last"]["host"]) for r in store.read().collect()} == {1: ("b", None, "d"), 2: ("a", "q", "a")}
    assert len([d for d in os.listdir(os.path.join(scratch, "touches", "part=users"))]) == 2


def test_sessions_split_only_after_the_gap(spark):
    at = lambda minute, second=0: datetime(2023, 1, 1, 23) + timedelta(minutes=minute, seconds=second)
    rows = [(1, at(0), "a", "x"), (1, at(30), "b", "z"), (1, at(60), "a", "y"), (1, at(60), "a", "w"), (1, at(90, 1), "a", "q"), (2, at(59), "a", "p")]
    found = sessions(spark.createDataFrame(rows, "u long, t timestamp_ntz, host string, url string"), user="u", time="t", place="host", page="url")
    assert sorted(map(tuple, found.collect())) == [(1, at(0), at(60), 4, 2, "x", "w"), (1, at(90, 1), at(90, 1), 1, 1, "q", "q"), (2, at(59), at(59), 1, 1, "p", "p")]


@pytest.mark.parametrize("edges", [[(1, 2, 1)], [(1, 2, 3), (2, 3, 1), (4, 3, 2), (5, 1, 7)], [(i, 0, 1) for i in range(1, 40)], []])
def test_pagerank_equals_the_solved_equations(spark, edges):
    n = 40
    weight = np.zeros((n, n))
    for a, b, w in edges:
        weight[a, b] = weight[b, a] = w
    total = weight.sum(axis=0)
    walk = np.where(total > 0, weight / np.where(total > 0, total, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * walk, np.full(n, 0.15 / n))
    got = dict(map(tuple, pagerank(spark.range(n), spark.createDataFrame(edges, "a long, b long, weight long")).collect()))
    assert np.allclose([got[i] for i in range(n)], want, rtol=0.01, atol=0) and math.isclose(sum(got.values()), 1, rel_tol=0.01)


def test_pagerank_makes_its_edges_once(spark):
    made = spark.sparkContext.accumulator(0)

    def weight(_):
        made.add(1)
        return 1

    edges = spark.range(1, 10).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b"), F.udf(weight, "long").asNondeterministic()("id").alias("weight"))
    assert pagerank(spark.range(10), edges).count() == 10
    assert made.value == 9


def test_plans_keep_visits_native(spark):
    for job in (V.web_sessions, V.web_anonymous_attribution, V.web_checkout_funnel):
        plan = job(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
        assert not any(bad in plan for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"))


@pytest.mark.parametrize("job", [B.fact_leaderboard, B.graph_pair_edges, W.users_activity_bitmask,
                                 W.column_entropy, X.text_entropy, P.scd2_streaks])
def test_plans_stay_native(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_growth_accounting_balances(spark):
    g = W.users_growth_accounting(spark, data_dir("sf0.01")).orderBy("day").collect()
    for r in g:
        assert r["n_active"] == r["n_new"] + r["n_retained"] + r["n_resurrected"]
    for a, b in zip(g, g[1:]):
        assert b["n_active"] - a["n_active"] == b["n_new"] + b["n_resurrected"] - b["n_churned"]


def test_network_graph_round_trip(spark):
    d = data_dir("sf0.01")
    g = B.network_graph_load(spark, d)
    v = g.where("kind = 'vertex'").select(F.col("subject_identifier").alias("id"), F.col("subject_type").alias("t"))
    e = g.where("kind = 'edge'")
    for side in ("subject", "object"):
        ends = e.select(F.col(f"{side}_identifier").alias("id"), F.col(f"{side}_type").alias("t"))
        assert ends.join(v, ["id", "t"], "left_anti").count() == 0
    counts = {r["type"]: r["n_vertices"] for r in B.graph_vertex_counts(spark, d).collect()}
    assert {r["subject_type"]: r["count"] for r in v.groupBy(F.col("t").alias("subject_type")).count().collect()} \
        == counts
    by_type = {r["edge_type"]: r["count"] for r in e.groupBy("edge_type").count().collect()}
    assert by_type["plays_in"] == B.graph_plays_in_edges(spark, d).count()
    assert by_type["plays_on"] == B.graph_plays_on_edges(spark, d).count()
    pairs = B.graph_pair_edges(spark, d)
    assert by_type["shares_team"] + by_type["plays_against"] == pairs.count()
    props = e.where("edge_type = 'plays_in'").select(
        F.from_json("properties", "start_position string, pts int, team_id long").alias("p")).select("p.*")
    assert props.count() == by_type["plays_in"]


def test_late_file_adds_to_its_day_and_reruns_change_nothing(spark, scratch):
    events = spark.read.schema(SCHEMAS["web_events"]).parquet(os.path.join(SMALL, "web_events.parquet"))
    clean, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    for _ in range(2):
        W.ingest(events, clean, quarantine, batch="first")
        counts = spark.read.parquet(clean).count(), spark.read.parquet(quarantine).count()
        assert sum(counts) == events.count()
    late = events.where(F.col("event_time").startswith("2023-01-15")).limit(1)
    for _ in range(2):
        W.ingest(late, clean, quarantine, batch="late")
        assert (spark.read.parquet(clean).count(), spark.read.parquet(quarantine).count()) == (counts[0] + 1, counts[1])
    W.ingest(events.where(~F.col("event_time").startswith("2023-01-15")), clean, quarantine, batch="first")
    assert spark.read.parquet(clean).where("event_date = '2023-01-15'").count() == 1
    with pytest.raises(TypeError):
        W.ingest(late, clean, quarantine)


def test_a_step_can_follow_a_backfill(spark, scratch):
    rows, table = P.player_rows(spark, SMALL), os.path.join(scratch, "players")
    write_snapshot(P.player_snapshots(rows, through=2020), table, "current_season", P.KEYS)
    P.load_players_season(spark, rows, table, 2021)
    want = P.player_snapshots(rows, through=2021, last_only=True)
    assert same_rows(spark.read.parquet(table).where("current_season = 2021").select(*want.columns), want)
    with pytest.raises(UnfinishedPeriod):
        P.load_players_season(spark, rows, table, 2023)


def test_datelist_day_needs_the_day_before(spark, scratch):
    events, table = W.events_by_day(spark, SMALL, "user_id"), os.path.join(scratch, "users")
    kw = dict(active=W._known_users, keys=["user_id"], list_col="dates_active", newest_first=True)
    W.load_datelists(spark, events, table, last="2023-01-03", **kw)
    before = sorted(map(str, spark.read.parquet(table).collect()))
    W.load_datelists(spark, events, table, days=["2023-01-02"], **kw)
    assert sorted(map(str, spark.read.parquet(table).collect())) == before
    os.remove(os.path.join(table, "snapshot_date=2023-01-02", "_SUCCESS"))
    with pytest.raises(UnfinishedPeriod):
        W.load_datelists(spark, events, table, days=["2023-01-03"], **kw)
    assert sorted(map(str, spark.read.parquet(table).collect())) == before
    assert os.listdir(scratch) == ["users"]


def test_steps_refuse_bad_keys(spark):
    for rows in ([("a", 1), ("a", 2)], [(None, 1)]):
        today = spark.createDataFrame(rows, "k string, hits long")
        with pytest.raises(Exception, match="NULL or repeated"):
            A.metric_array_step(None, today, keys=["k"], day="2023-01-03", metrics={"hits": "arr"}).collect()


def test_unfinished_version_is_not_read(spark, scratch):
    store = VersionedTable(spark, os.path.join(scratch, "t"), "part", ["k"])
    store.publish(spark.createDataFrame([(1,)], "k int"), "a")
    os.makedirs(os.path.join(scratch, "t", "part=a", "v=2"))
    assert [r.k for r in store.current("a").collect()] == [1]
    assert store.publish(spark.createDataFrame([(2,)], "k int"), "a") == 3
    assert [r.k for r in store.read().collect()] == [2]


def test_writers_refuse_bad_keys(spark, scratch):
    store = VersionedTable(spark, os.path.join(scratch, "t"), "part", ["k"])
    for rows in ([(1, 7), (1, 7)], [(None, 7)]):
        bad = spark.createDataFrame(rows, "k int, period int")
        with pytest.raises(KeyViolation):
            write_snapshot(bad, os.path.join(scratch, "s"), "period", ["k"], 7)
        with pytest.raises(KeyViolation):
            store.publish(bad.drop("period"), "a")
    assert store.current("a") is None and not os.path.exists(os.path.join(scratch, "s")) and os.listdir(scratch) == ["t"]


def test_snapshot_period_can_be_empty(spark, scratch):
    path, rows = os.path.join(scratch, "s"), spark.createDataFrame([(1, 7), (2, 7)], "k int, period int")
    write_snapshot(rows.where("k > 2"), path, "period", ["k"], 6)
    write_snapshot(rows, path, "period", ["k"], 7)
    assert read_partition(spark, path, "period", 6).count() == 0 and read_partition(spark, path, "period", 7).count() == 2
    write_snapshot(rows.where("k > 2"), path, "period", ["k"], 7)
    assert read_partition(spark, path, "period", 7).count() == 0


def test_datelist_stream_keeps_state_over_days_without_events(spark, scratch):
    source = os.path.join(scratch, "arrivals")
    schema = SCHEMAS["web_events"]
    for i, (user, day) in enumerate([(1, "2023-01-02"), (2, "2023-01-06"), (3, "2023-01-04")]):
        row = {f.name: None for f in schema.fields} | {"user_id": Decimal(user), "host": "a", "event_time": f"{day} 10:00:00.000000"}
        spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema).coalesce(1).write.mode("append").parquet(source)
        table = S.datelist_stream(spark, source, os.path.join(scratch, "state"), active=W._known_users, keys=["user_id"],
                                  list_col="dates_active", newest_first=True)
        assert spark.read.parquet(table).select("snapshot_date").distinct().count() == (1, 5, 5)[i]
    got = {(r["user_id"], str(r["snapshot_date"])): [str(d) for d in r["dates_active"]] for r in spark.read.parquet(table).collect()}
    assert got["1", "2023-01-06"] == ["2023-01-02"] and got["2", "2023-01-06"] == ["2023-01-06"]
    assert got["3", "2023-01-04"] == got["3", "2023-01-06"] == ["2023-01-04"] and ("3", "2023-01-03") not in got


def test_appended_histories_agree_between_steps_and_backfill(spark):
    rows = [("x", 1, ["a"], 9.0), ("x", 3, ["b", "c"], 5.0), ("y", 2, ["d"], 7.5)]
    items = spark.createDataFrame(rows, "id string, year int, films array<string>, _avg double")
    kw = dict(keys=["id"], cuts=[(8, "high")], default="low", name_col=None, history="append")
    want = cumulate_grouped_backfill(items, through=3, **kw)
    snap = None
    for year in (1, 2, 3):
        snap = cumulate_grouped_step(snap, items, period=year, **kw)
        assert same_rows(snap, want.where(F.col("current_year") == year))
    assert {r["id"]: r["films"] for r in snap.collect()} == {"x": ["a", "b", "c"], "y": ["d"]}


def test_backfill_attributes_can_take_the_largest_value(spark):
    rows = spark.createDataFrame([("x", 1, "b", 1.0), ("x", 2, "c", 1.0), ("x", 3, "a", 1.0)], "id string, season int, town string, pts double")
    kw = dict(keys=["id"], through=3, attrs=["town"], stats=["season"], score="pts", cuts=[(8, "high")], default="low")
    towns = {mode: [r["town"] for r in cumulate_backfill(rows, attrs_mode=mode, **kw).orderBy("current_season").collect()] for mode in ("latest", "max")}
    assert towns == {"latest": ["b", "c", "a"], "max": ["c", "c", "c"]}


def test_array_sums_take_any_length(spark):
    arrays = spark.createDataFrame([("g", [1] * 40), ("g", [None, 2]), ("g", None), ("e", []), ("n", None)], "g string, a array<long>")
    assert dict(map(tuple, A.sum_arrays(arrays, ["g"], "a").collect())) == {"g": [1, 3] + [1] * 38, "e": []}


def test_array_sums_refuse_longer_arrays(spark):
    arrays = spark.createDataFrame([("g", [1, 2]), ("g", [10, 20, 30])], "g string, a array<long>")
    assert A.sum_arrays(arrays, ["g"], "a").collect()[0]["summed_array"] == [11, 22, 30]
    with pytest.raises(Exception, match="more than 2 elements"):
        A.sum_arrays(arrays, ["g"], "a", max_len=2).collect()


@pytest.mark.parametrize("newest_first", [True, False])
def test_datelist_backfill_deals_out_snapshots_and_equals_the_steps(spark, monkeypatch, newest_first):
    monkeypatch.setattr(A, "SNAPSHOTS_PER_TASK", 20)
    days = spark.range(40).selectExpr("cast(id % 23 as string) as who", "date_add(date'2023-01-01', cast(id * 7 % 12 as int)) as day")
    kw = dict(keys=["who"], list_col="days", newest_first=newest_first)
    snap, steps = None, []
    for day in W.days_between("2023-01-01", "2023-01-12"):
        snap = A.datelist_step(snap, days.where(F.col("day") == day), day=day, **kw).localCheckpoint()
        steps.append(snap)
    rows = lambda *parts: sorted(str(row) for part in parts for row in part.select("who", "snapshot_date", "days").collect())
    whole = A.datelist_backfill(days, day_col="day", through="2023-01-12", **kw)
    assert whole.rdd.getNumPartitions() >= whole.count() / 20
    assert rows(whole) == rows(*steps)
    later = A.datelist_backfill(days, day_col="day", through="2023-01-12", prev=steps[4], since="2023-01-06", **kw)
    assert rows(later) == rows(*steps[5:])


def _write_visits(spark, folder: str) -> None:
    """Made-up events of three days and their devices, one of which has two browsers."""
    visits = [(1, 10, "a", "2023-01-01 09:00:00"), (1, 10, "b", "2023-01-03 09:00:00"), (2, 11, "a", "2023-01-02T08:00:00Z"), (2, 11, "a", "2023-01-02 08:00:00"),
              (3, 12, "c", "2023-01-03 07:00:00"), (None, 10, "a", "2023-01-02 10:00:00"), (4, 13, "a", "no time")]
    rows = [("/", None, Decimal(u) if u else None, Decimal(d), host, at, datetime(2023, 1, 4)) for u, d, host, at in visits]
    spark.createDataFrame(rows, SCHEMAS["web_events"]).write.parquet(os.path.join(folder, "web_events.parquet"))
    devices = [(Decimal(d), browser, None, None, None) for d, browser in [(10, "X"), (10, "X"), (10, "Y"), (11, "X"), (12, None)]]
    spark.createDataFrame(devices, SCHEMAS["devices"]).write.parquet(os.path.join(folder, "devices.parquet"))


def test_daily_datelists_join_the_state_without_an_exchange(spark, scratch, monkeypatch):
    _write_visits(spark, scratch)
    plans, write, load = [], W.write_snapshot, W.load_datelists
    monkeypatch.setattr(W, "write_snapshot", lambda df, *a, **kw: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, *a, **kw))[1])

    def three_days(spark, days, table, **kw):
        load(spark, days, table, last="2023-01-03", **kw)
        load(spark, days, table, days=["2023-01-02", "2023-01-03"], **kw)

    monkeypatch.setattr(W, "load_datelists", three_days)
    found = W.user_devices_datelist_load(spark, scratch).collect()
    assert all("Join" in plan and "Exchange" not in plan for plan in plans[1:3])
    assert sorted((r.user_id, r.browser_type, r.snapshot_date.day, [d.day for d in r.active_days]) for r in found) == [
        ("1", "X", 1, [1]), ("1", "X", 2, [1]), ("1", "X", 3, [1, 3]), ("1", "Y", 1, [1]), ("1", "Y", 2, [1]), ("1", "Y", 3, [1, 3]),
        ("2", "X", 2, [2]), ("2", "X", 3, [2])]
    assert not spark.catalog.listTables()


def test_daily_touches_join_the_state_without_an_exchange(spark, scratch, monkeypatch):
    _write_visits(spark, scratch)
    plans, publish = [], VersionedTable.publish
    monkeypatch.setattr(VersionedTable, "publish", lambda self, df, *a, **kw: (plans.append(df._jdf.queryExecution().executedPlan().toString()), publish(self, df, *a, **kw))[1])
    found = V.user_touch_upsert(spark, scratch).collect()
    assert len(plans) == 3 and all("Join" in plan and "Exchange" not in plan for plan in plans[1:])
    assert sorted((int(r.user_id), r.first_seen_at.day, r.first_host, r.last_seen_at.day, r.last_host) for r in found) == [
        (1, 1, "a", 3, "b"), (2, 2, "a", 2, "a"), (3, 3, "c", 3, "c")]
