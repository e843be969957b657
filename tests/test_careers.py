"""Career curves and injury spells on small hand-computed tables."""

from huddle.operators import careers


def test_spells_with_the_snaps_around_them(spark):
    status = "player_id string, season int, week int, game_type string, report_status string, report_primary_injury string"
    injuries = spark.createDataFrame(
        [("A", 2020, 3, "REG", "Out", "Knee"), ("A", 2020, 4, "REG", "Questionable", "Ankle"), ("A", 2020, 4, "REG", "Out", "Knee"),
         ("A", 2020, 5, "REG", "Probable", "Knee"), ("A", 2020, 6, "REG", "Doubtful", None), ("A", 2020, 7, "POST", "Out", "Hip"),
         ("B", 2019, 1, "REG", "Out", "Hip"), ("C", 2020, 1, "REG", "Out", "Hip"), (None, 2020, 1, "REG", "Out", "Hip")],
        status,
    )
    rows = [("A", 2020, w, "REG", s, 0, 1) for w, s in ((1, 10), (2, 20), (4, 4), (5, -1), (8, 30))]
    snaps = spark.createDataFrame(
        [*rows, rows[0], ("A", 2020, 7, "POST", 9, 9, 9), (None, 2020, 1, "REG", 5, 5, 5)],
        "player_id string, season int, week int, game_type string, offense_snaps int, defense_snaps int, st_snaps int",
    )
    assert sorted(map(tuple, careers.injury_spells(injuries, snaps).collect())) == [
        ("A", 2020, 3, 4, ["Ankle", "Knee"], 32, 5, 8), ("A", 2020, 6, 6, [], 5, 0, 8),
        ("B", 2019, 1, 1, ["Hip"], None, None, None), ("C", 2020, 1, 1, ["Hip"], 0, 0, None),
    ]
    assert careers.injury_spells(injuries.limit(0), snaps.limit(0)).count() == 0


def test_points_count_without_a_roster_row_next_season(spark):
    rosters = spark.createDataFrame(
        [("A", 2018, 2018, "rb"), ("A", 2018, 2018, "RB"), ("A", 2020, 2018, "RB"), ("B", 2018, 2018, "HB"), ("B", 2019, 2018, "FB"), (None, 2021, 2018, "RB")],
        "gsis_id string, season int, entry_year int, position string",
    )
    weekly = spark.createDataFrame(
        [("A", 2018, "REG", 4.0), ("A", 2018, "REG", 8.0), ("A", 2019, "REG", 9.0), ("A", 2019, "POST", 99.0), ("B", 2018, "REG", 1.0)],
        "player_id string, season int, season_type string, fantasy_points double",
    )
    assert sorted(map(tuple, careers.career_curves(rosters, weekly).collect())) == [("RB", 0, 2, 1, 0.5, 3.0), ("RB", 1, 1, 0, 0.0, None)]
    assert careers.career_curves(rosters.limit(0), weekly).count() == 0
