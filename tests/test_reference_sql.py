"""Each job whose result plain SQL can state equals its reference SQL run by DuckDB over the raw feeds.

Rows are compared as multisets; doubles are compared to nine significant digits, since the two
engines may sum in a different order.
"""

import datetime
import math
import os

import duckdb
import pytest

from huddle import jobs

FEEDS = [
    "franchises", "schedules", "team_statistics", "rosters", "player_crosswalk", "draft_picks",
    "snap_counts", "weekly_stats", "injury_reports", "player_contracts", "combine_exports",
    "depth_charts", "tracking_stats", "advanced_stats", "play_charting",
]

CASES = [
    ("career_curves", jobs.career_curves, jobs.CAREER_CURVES_SQL),
    ("stage_combine_exports", jobs.stage_combine_exports, jobs.STAGED_COMBINE_SQL),
    ("stage_team_statistics", jobs.stage_team_statistics, jobs.STAGED_TEAM_STATISTICS_SQL),
    ("stage_feeds", jobs.stage_feeds, jobs.STAGED_FEED_COUNTS_SQL),
    ("write_season_partitions", jobs.write_season_partitions, jobs.SEASON_PARTITION_REWRITE_SQL),
    ("master_players", jobs.master_players, jobs.MASTER_PLAYERS_SQL),
    ("master_teams", jobs.master_teams, jobs.MASTER_TEAMS_SQL),
    ("master_games", jobs.master_games, jobs.MASTER_GAMES_SQL),
    ("publish_legacy_tables", jobs.publish_legacy_tables, jobs.LEGACY_PLAYERS_SQL),
    ("assign_position_groups", jobs.assign_position_groups, jobs.POSITION_GROUPS_SQL),
    ("name_match_keys", jobs.name_match_keys, jobs.NAME_KEYS_SQL),
    ("canonicalize_teams", jobs.canonicalize_teams, jobs.TEAM_CODES_SQL),
    ("resolve_weekly_stats", jobs.resolve_weekly_stats, jobs.WEEKLY_DIRECT_IDS_SQL),
    ("resolve_player_contracts", jobs.resolve_player_contracts, jobs.CONTRACT_DIRECT_IDS_SQL),
    ("group_zscore", jobs.group_zscore, jobs.FANTASY_POINTS_ZSCORE_SQL),
    ("group_percentile", jobs.group_percentile, jobs.APY_PERCENTILE_SQL),
    ("stack_stat_types", jobs.stack_stat_types, jobs.STACKED_STAT_TYPES_SQL),
    ("list_players", jobs.list_players, jobs.PROSPECTS_BY_POSITION_SCHOOL_TEAM_SQL),
    ("search_players", jobs.search_players, jobs.MASTER_NAME_SEARCH_SQL),
    ("find_prospects", jobs.find_prospects, jobs.PROSPECT_NAME_SEARCH_SQL),
    ("team_season_stats", jobs.team_season_stats, jobs.TEAM_SEASON_RECORDS_SQL),
    ("list_teams", jobs.list_teams, jobs.TEAM_CODES_LISTED_SQL),
    ("position_summary", jobs.position_summary, jobs.POSITION_FORTY_SUMMARY_SQL),
    ("profile_dataset", jobs.profile_dataset, jobs.ROSTER_PROFILE_SQL),
    ("drop_columns", jobs.drop_columns, jobs.ROSTERS_WITHOUT_IDS_SQL),
    ("fill_nulls_mean", jobs.fill_nulls_mean, jobs.CAR_AV_MEAN_FILLED_SQL),
    ("fill_nulls_median", jobs.fill_nulls_median, jobs.GUARANTEED_MEDIAN_FILLED_SQL),
    ("fill_nulls_mode", jobs.fill_nulls_mode, jobs.COLLEGE_MODE_FILLED_SQL),
    ("fill_nulls_value", jobs.fill_nulls_value, jobs.SNAP_POSITION_FILLED_SQL),
    ("rename_columns", jobs.rename_columns, jobs.WEEKLY_RENAMED_SQL),
    ("filter_rows", jobs.filter_rows, jobs.INJURY_REPORTS_FILTERED_SQL),
    ("upsert_by_key", jobs.upsert_by_key, jobs.MASTER_AFTER_UPSERT_SQL),
    ("graph_teams", jobs.graph_teams, jobs.TEAM_VERTICES_SQL),
    ("graph_players", jobs.graph_players, jobs.PLAYER_VERTICES_SQL),
    ("stage_charting_feeds", jobs.stage_charting_feeds, jobs.CHARTING_FEED_COUNTS_SQL),
    ("team_performance_summary", jobs.team_performance_summary, jobs.TEAM_PERFORMANCE_SQL),
]


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def _rows(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=_key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{folder}/{feed}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, source, name, job, sql):
    folder, con = source
    got = job(spark, folder)
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert set(got.columns) == set(exp_cols), name
    got_rows = [tuple(r[c] for c in exp_cols) for r in got.select(*exp_cols).collect()]
    assert len(got_rows) == len(exp_rows), name
    assert _rows(got_rows) == _rows(exp_rows), name
