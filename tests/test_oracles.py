"""Each job that SQL can state is compared with DuckDB SQL over the same tables."""

import pytest

from dimforge.plans import actors, players
from dimforge.plans import box_scores as B
from dimforge.plans import streams as S
from dimforge.plans import team_reports as T
from dimforge.plans import web_activity as W
from dimforge.plans import web_visits as V
from tests.conftest import data_dir
from tests.oracle import assert_same


BOX_CASES = [
    (B.game_details_dedup, B.DEDUP_SQL), (B.fact_game_details_load, B.FACT_SQL),
    (B.duplicate_keys, B.DUPLICATE_KEYS_SQL), (B.enum_domain, B.ENUM_SQL),
    (B.fact_comment_flags, B.COMMENT_FLAGS_SQL), (B.fact_clock_minutes, B.CLOCK_SQL),
    (B.fact_game_details_enrich, B.ENRICH_SQL), (B.fact_leaderboard, B.LEADERBOARD_SQL),
    (B.fact_flag_counts, B.FLAG_COUNTS_SQL), (B.graph_game_vertices, B.GAME_VERTICES_SQL),
    (B.graph_player_vertices, B.PLAYER_VERTICES_SQL), (B.graph_team_vertices, B.TEAM_VERTICES_SQL),
    (B.graph_vertex_counts, B.VERTEX_COUNTS_SQL), (B.graph_plays_in_edges, B.PLAYS_IN_SQL),
    (B.graph_pair_edges, B.PAIR_EDGES_SQL), (B.graph_plays_on_edges, B.PLAYS_ON_SQL),
    (B.graph_player_degree, B.PLAYER_DEGREE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", BOX_CASES, ids=[c[0].__name__ for c in BOX_CASES])
def test_box_scores_match_sql(spark, job, sql, scale):
    d = data_dir(scale)
    assert_same(job(spark, d), sql, d)


WEB_CASES = [
    (W.web_events_dedup, W.WEB_DEDUP_SQL), (W.web_events_ingest, W.INGEST_SQL), (W.period_scan, W.PERIOD_SCAN_SQL),
    (W.period_spine, W.PERIOD_SPINE_SQL), (W.users_activity_bitmask, W.USERS_BITMASK_SQL),
    (W.user_devices_datelist_int, W.DEVICES_INT_SQL), (W.user_devices_datelist_map, W.DEVICES_MAP_SQL),
    (W.daily_active_user_counts, W.DAILY_ACTIVE_SQL), (W.metric_array_sum, W.METRIC_SUM_SQL),
    (W.metric_array_daily, W.METRIC_DAILY_SQL), (W.host_share_kl_by_month, W.KL_BY_MONTH_SQL),
    (W.column_entropy, W.COLUMN_ENTROPY_SQL), (W.user_hit_arrays, W.USER_METRIC_SQL),
    (W.users_growth_accounting, W.GROWTH_SQL), (W.users_datelist_backfill, W.USERS_DATELIST_SQL),
    (W.hosts_datelist_backfill, W.HOSTS_DATELIST_SQL), (W.hosts_activity_bitmask, W.HOSTS_BITMASK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", WEB_CASES, ids=[c[0].__name__ for c in WEB_CASES])
def test_web_activity_matches_sql(spark, job, sql, scale):
    d = data_dir(scale)
    assert_same(job(spark, d), sql, d)


VISIT_CASES = [
    (V.web_sessions, V.SESSIONS_SQL), (V.user_retention_cohorts, V.COHORTS_SQL), (V.web_checkout_funnel, V.FUNNEL_SQL),
    (V.web_anonymous_attribution, V.ATTRIBUTION_SQL), (V.web_events_completeness, V.COMPLETENESS_SQL),
    (T.team_season_standings, T.STANDINGS_SQL), (T.fact_game_details_rollup, T.ROLLUP_SQL), (T.box_score_reconciliation, T.RECONCILIATION_SQL),
    (T.team_win_drivers, T.DRIVERS_SQL), (players.players_fixed_attributes_backfill, players.FIXED_ATTRIBUTES_SQL),
    (actors.film_cast_standing, actors.CAST_STANDING_SQL), (actors.actor_separation, actors.SEPARATION_SQL),
    (players.player_comparables, players.COMPARABLES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", VISIT_CASES, ids=[c[0].__name__ for c in VISIT_CASES])
def test_visits_and_reports_match_sql(spark, job, sql, scale):
    d = data_dir(scale)
    assert assert_same(job(spark, d), sql, d) > 0


LOAD_CASES = [
    (W.users_datelist_load, W.USERS_DATELIST_SQL), (W.hosts_datelist_load, W.HOSTS_DATELIST_SQL),
    (W.user_devices_datelist_load, W.USER_DEVICES_DATELIST_SQL),
    (W.user_metric_array_load, W.USER_METRIC_SQL), (W.host_activity_reduced_load, W.HOST_ACTIVITY_SQL),
    (V.user_touch_upsert, V.TOUCH_SQL), (S.stream_price_bars, S.PRICE_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", LOAD_CASES, ids=[c[0].__name__ for c in LOAD_CASES])
def test_daily_loads_match_sql(spark, job, sql):
    d = data_dir("sf0.001")
    assert_same(job(spark, d), sql, d)


def test_actors_load_matches_sql(spark):
    d = data_dir("sf0.001")
    assert_same(actors.actors_filmography_load(spark, d), actors.FILMOGRAPHY_SQL, d)
    assert_same(actors.actors_cumulative_load(spark, d), actors.SNAPSHOTS_SQL, d)
