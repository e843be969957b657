"""Edges, profiles and leaderboards against rows worked out by hand. All names and numbers are made up for the tests."""

import pytest
from huddle.plans import graph as graphs


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.fixture(scope="module")
def graph(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    master = table(
        [("A", "Al Ash", "WR", "LV", 2019, 2020, 70.0, 200.0, "North Ridge"), ("B", "Bo Elm", "QB", "LV", 2019, 2020, 72.0, 210.0, None)],
        "player_id string, player_name string, position string, team string, first_season int, last_season int, height double, weight double, college string",
    )
    games = table(
        [("g1", 2019, 1, "REG", "LV", "ARI", 20, 10, 10, "S"), ("g2", 2020, 19, "DIV", "ARI", "LV", None, None, None, "T"), (None, 2020, 2, "REG", "LV", "ARI", 1, 2, -1, "S")],
        "game_id string, season int, week int, game_type string, home_team string, away_team string, home_score int, away_score int, result int, stadium string",
    )
    seasons = table(
        [("LV", 2019, 7, 9, 0, 300, 310, -10, 0.4375, -0.625), (None, 2019, 1, 1, 0, 1, 1, 0, 0.5, 0.0)],
        "team string, season int, wins int, losses int, ties int, points_scored int, points_allowed int, score_differential int, win_pct double, point_diff_per_game double",
    )
    snaps = table(
        [("A", "g1", 30, 0, 2, 0.5), ("A", "g2", 40, 0, 0, 0.7), ("A", "g2", 40, 0, 0, 0.7), ("A", "gone", 9, 0, 0, 0.1), (None, "g1", 5, 0, 0, 0.1), ("Z", "g1", 5, 0, 0, 0.1)],
        "player_id string, game_id string, offense_snaps int, defense_snaps int, st_snaps int, offense_pct double",
    )
    injuries = table(
        [("A", 2019, "Out", "DNP", "Knee", 3), ("A", 2019, None, None, None, 4), ("B", 2021, "Note", None, "Hand", 1), ("Z", 2019, "Out", None, "Toe", 1)],
        "player_id string, season int, report_status string, practice_status string, report_primary_injury string, week int",
    )
    drafts = table(
        [("A", 2019, 2, 40, "LV", 12.0, 1.5, 90.0), ("B", 2018, 1, 3, "LV", None, None, None), ("Z", 2019, 1, 1, "LV", 1.0, 1.0, 1.0)],
        "player_id string, season int, round int, pick int, team string, car_av double, draft_value_score double, draft_value_percentile double",
    )
    return graphs.build_graph_tables(master, None, games, seasons, snaps, injuries, drafts, None)


def test_edges_of_games_and_seasons(graph):
    assert _rows(graph.edges["PLAYED_IN"], "team", "season", "wins") == [("LV", 2019, 7)]
    assert _rows(graph.edges["HOME_IN"], "team", "game_id", "score", "result") == [("ARI", "g2", None, None), ("LV", "g1", 20, 10)]
    assert _rows(graph.edges["AWAY_IN"], "team", "game_id", "score") == [("ARI", "g1", 10), ("LV", "g2", None)]
    assert _rows(graph.vertices["Team"], "abbreviation") == [("ARI",), ("LV",)]


def test_edges_of_known_players_only(graph):
    assert _rows(graph.edges["SNAPPED_IN"], "player_id", "game_id", "offense_snaps") == [("A", "g1", 30), ("A", "g2", 40)]
    assert _rows(graph.edges["INJURED_DURING"], "player_id", "season") == [("A", 2019), ("B", 2021)]
    assert _rows(graph.edges["SELECTED_IN_DRAFT"], "player_id", "season", "pick") == [("A", 2019, 40), ("B", 2018, 3)]
    assert _rows(graph.vertices["Season"], graph.vertices["Season"].columns[0]) == [(2019,), (2021,)]
