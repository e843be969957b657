import os
import random
from collections import deque

from huddle import jobs
from huddle.plans import graph as graphs
from huddle.plans.tables import Tables
from huddle.sources.lake import Landing


def _toy(spark):
    master = spark.createDataFrame(
        [("A", "Al", "WR", "LV", 2019, 2020, 70.0, 200.0, "North Ridge"),
         ("B", "Bo", "QB", "LV", 2019, 2020, 72.0, 210.0, "North Ridge"),
         ("C", "Cy", "TE", "ARI", 2019, 2020, 75.0, 250.0, None)],
        "player_id string, player_name string, position string, team string, first_season int, last_season int, "
        "height double, weight double, college string",
    )
    teams = spark.createDataFrame([("LV", "Vegas", "V", "AFC", "W", "c", "d", True, "LV")],
                                  "team_id string, team_name string, team_nick string, conference string, division string, "
                                  "primary_color string, secondary_color string, is_active boolean, canonical_abbr string")
    contracts = spark.createDataFrame(
        [("C", "LV", 2019, 1.0, 2.0, 3.0, 2), ("C", "LV", 2019, 9.0, 9.0, 9.0, 9), ("C", "LV", 2022, 1.0, 2.0, 3.0, 1),
         ("Z", "LV", 2020, 1.0, 1.0, 1.0, 1), ("A", "ARI", None, None, 1.0, None, 1)],
        "player_id string, team string, year_signed int, cap_hit double, apy double, guaranteed double, years int",
    )
    return graphs.build_graph_tables(master, teams, None, None, None, None, None, contracts)


def test_graph_build_rules(spark):
    g = _toy(spark)
    assert g.edges["CONTRACTED_BY"].count() == 3
    assert sorted(r.abbreviation for r in g.vertices["Team"].collect()) == ["ARI", "LV"]
    full = {r.abbreviation: r for r in g.vertices["Team"].collect()}
    assert full["LV"].full_name == "Vegas" and full["ARI"].full_name is None
    vs, es = graphs.unify(g)
    ids = {r.id for r in vs.collect()}
    assert len(ids) == vs.count()
    assert all(r.src in ids and r.dst in ids for r in es.collect())


def _bfs(edges, start):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
        adj.setdefault(d, set()).add(s)
    dist = {start: 0}
    q = deque([start])
    while q:
        x = q.popleft()
        for y in adj.get(x, ()):
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    return dist


def test_quarantine_and_known_snaps_make_up_the_feed(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    quarantined = jobs.filter_known_entities(spark, folder)
    landing = Landing(spark, folder)
    t = Tables(landing.read, landing.exists)
    snaps = t.snaps
    ids = t.master_players.select("player_id")
    games = t.master_games.select("game_id").distinct()
    known = snaps.join(ids, "player_id", "left_semi").join(games, "game_id", "left_semi")
    assert quarantined.count() + known.count() == snaps.count()
    unknown_player = snaps.where("player_id IS NULL").count() + snaps.join(ids, "player_id", "left_anti").where(
        "player_id IS NOT NULL"
    ).count()
    assert quarantined.where("reason = 'player'").count() == unknown_player
