"""Feature tables: athletic, production, durability and draft-value scores relative to peers.

Each builder is a function of DataFrames to a DataFrame. Aggregation happens before any join,
peer statistics come from one grouped aggregate per table (see :mod:`huddle.operators.peers`),
and no Python runs in these plans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.text import athletic_group, canonical_team, durability_group, resolver_group
from huddle.functions.vocab import (
    ATHLETIC_GROUPS,
    DURABILITY_GROUPS,
    INJURY_STATUSES,
    REGULAR_SEASON,
    SEASON_GAMES,
)
from huddle.operators.peers import finite, group_percentile, group_zscores, ratio_to_group_mean

# Position groups come from fixed maps with the default UNK, so their count bounds the peer-statistic tables.
ATHLETIC_GROUP_COUNT = len(set(ATHLETIC_GROUPS.values()) | {"UNK"})
DURABILITY_GROUP_COUNT = len(set(DURABILITY_GROUPS.values()) | {"UNK"})

ATHLETIC_COLUMNS = [
    "player_id", "player_name", "position", "position_group", "school", "height_in", "weight_lbs",
    "forty_yard", "vertical_in", "broad_jump_in", "three_cone", "shuttle", "bench_reps", "draft_year",
    "draft_round", "draft_pick", "speed_score", "agility_score", "burst_score", "strength_score", "size_score",
]


def athletic_profiles(prospects: DataFrame) -> DataFrame:
    """Five athletic scores per combine prospect, relative to the prospect's position group.

    speed = 200 * weight / forty^4 (forty > 0); agility = (-z(three_cone) - z(shuttle)) / 2;
    burst = (z(vertical) + z(broad_jump)) / 2; strength = z(bench); size = height * weight over the
    group mean of that product. Composite scores are null when a term is null. Unresolved
    prospects (null player_id) are kept.
    """
    base = prospects.withColumn("position_group", athletic_group("position"))
    if "player_id" not in base.columns:
        base = base.withColumn("player_id", F.lit(None).cast("string"))
    base = base.withColumn(
        "speed_score",
        F.when(finite("forty_yard") > 0, F.lit(200.0) * finite("weight_lbs") / F.pow(finite("forty_yard"), 4)),
    )
    z = group_zscores(
        base,
        {"__z_cone": "three_cone", "__z_shuttle": "shuttle", "__z_vert": "vertical_in",
         "__z_broad": "broad_jump_in", "__z_bench": "bench_reps"},
        ["position_group"],
        max_groups=ATHLETIC_GROUP_COUNT,
    )
    z = (
        z.withColumn("agility_score", (-F.col("__z_cone") - F.col("__z_shuttle")) / 2)
        .withColumn("burst_score", (F.col("__z_vert") + F.col("__z_broad")) / 2)
        .withColumn("strength_score", F.col("__z_bench"))
    )
    sized = ratio_to_group_mean(
        z, finite("height_in") * finite("weight_lbs"), ["position_group"], "size_score", max_groups=ATHLETIC_GROUP_COUNT
    )
    return sized.select(*ATHLETIC_COLUMNS)


def _regular_season(df: DataFrame, *columns: str) -> DataFrame:
    """Keep regular-season rows, using the first of `columns` present; no filter when none is."""
    for c in columns:
        if c in df.columns:
            return df.where(F.col(c) == REGULAR_SEASON)
    return df


def season_snap_summary(snaps: DataFrame) -> DataFrame:
    """Regular-season snaps per (player_id, season, position): mean offense share, games with snaps."""
    reg = _regular_season(snaps, "game_type")
    return (
        reg.where(F.col("player_id").isNotNull() & F.col("position").isNotNull())
        .groupBy("player_id", "season", "position")
        .agg(
            F.avg(finite("offense_pct")).alias("snap_share"),
            F.count_if(F.col("offense_snaps") > 0).cast("bigint").alias("games_with_snaps"),
        )
    )


def season_stat_summary(weekly: DataFrame) -> DataFrame:
    """Regular-season weeks per (player_id, season): expected points, completion over expectation, targets."""
    reg = _regular_season(weekly, "season_type", "game_type")

    def epa(c: str):
        return F.coalesce(finite(c), F.lit(0.0)) if c in weekly.columns else F.lit(0.0)

    agg = (
        reg.where(F.col("player_id").isNotNull())
        .groupBy("player_id", "season")
        .agg(
            F.sum(epa("passing_epa") + epa("rushing_epa") + epa("receiving_epa")).alias("total_epa"),
            F.avg(finite("passing_cpoe")).alias("passing_cpoe"),
            F.avg(finite("target_share")).alias("target_share"),
            F.count(F.lit(1)).alias("games_played"),
        )
    )
    return agg.withColumn("epa_per_game", F.col("total_epa") / F.col("games_played"))


PRODUCTION_COLUMNS = [
    "player_id", "season", "position", "snap_share", "games_with_snaps", "total_epa", "passing_cpoe",
    "target_share", "games_played", "epa_per_game", "production_score",
]


def production_profiles(snaps: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per (player, season, position): snap share and expected points per game, and their mean z-score.

    Snap and weekly summaries are full-outer-joined on (player_id, season); weekly-only seasons get
    position 'UNK'. The production score is the mean of whichever of z(snap_share) and
    z(epa_per_game) exist, within (position, season).
    """
    s = season_snap_summary(snaps)
    w = season_stat_summary(weekly)
    joined = s.join(w, ["player_id", "season"], "full").withColumn(
        "position", F.coalesce(F.col("position"), F.lit("UNK"))
    )
    z = group_zscores(joined, {"__z_share": "snap_share", "__z_epa": "epa_per_game"}, ["position", "season"])
    a, b = F.col("__z_share"), F.col("__z_epa")
    present = a.isNotNull().cast("int") + b.isNotNull().cast("int")
    score = F.when(present > 0, (F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))) / present)
    return z.withColumn("production_score", score).select(
        F.col("player_id").cast("string"),
        F.col("season").cast("int"),
        "position",
        "snap_share",
        F.col("games_with_snaps").cast("bigint"),
        "total_epa",
        "passing_cpoe",
        "target_share",
        F.col("games_played").cast("bigint"),
        "epa_per_game",
        "production_score",
    )


DURABILITY_COLUMNS = [
    "player_id", "seasons_active", "total_injury_events", "games_played", "position",
    "injury_frequency", "games_played_rate", "position_group", "durability_score",
]


def durability_profiles(rosters: DataFrame, injuries: DataFrame, snaps: DataFrame) -> DataFrame:
    """Per rostered player: injury events per season and availability rate, combined within position group.

    games_played counts distinct regular-season week numbers with offensive snaps over the whole
    career; the rate divides by 17 games per active season and is capped at 1. The position is
    the first known snap position by (season, week). durability = (z(rate) - z(frequency)) / 2.
    """
    base = (
        rosters.where(F.col("gsis_id").isNotNull())
        .groupBy(F.col("gsis_id").cast("string").alias("player_id"))
        .agg(F.countDistinct("season").alias("seasons_active"))
    )
    inj = _regular_season(injuries, "game_type")
    if "report_status" in inj.columns:
        inj = inj.where(F.col("report_status").isin(*INJURY_STATUSES))
    events = inj.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("total_injury_events")
    )
    reg = _regular_season(snaps, "game_type").where(F.col("player_id").isNotNull())
    usage = reg.groupBy("player_id").agg(
        F.countDistinct(F.when(F.col("offense_snaps") > 0, F.col("week"))).alias("games_played"),
        F.min(
            F.when(F.col("position").isNotNull(), F.struct("season", "week", "position"))
        )["position"].alias("position"),
    )
    joined = base.join(events, "player_id", "left").join(usage, "player_id", "left")
    active = F.col("seasons_active")
    rate = F.coalesce(F.col("games_played"), F.lit(0)) / (F.lit(SEASON_GAMES) * active)
    prof = joined.select(
        "player_id",
        active.cast("bigint").alias("seasons_active"),
        F.coalesce(F.col("total_injury_events"), F.lit(0)).cast("bigint").alias("total_injury_events"),
        F.coalesce(F.col("games_played"), F.lit(0)).cast("bigint").alias("games_played"),
        "position",
        (F.coalesce(F.col("total_injury_events"), F.lit(0)) / active).alias("injury_frequency"),
        F.when(rate > 1, F.lit(1.0)).otherwise(rate).alias("games_played_rate"),
        durability_group("position").alias("position_group"),
    )
    z = group_zscores(
        prof, {"__z_freq": "injury_frequency", "__z_rate": "games_played_rate"}, ["position_group"],
        max_groups=DURABILITY_GROUP_COUNT,
    )
    return z.withColumn("durability_score", (F.col("__z_rate") - F.col("__z_freq")) / 2).select(*DURABILITY_COLUMNS)


DRAFT_COLUMNS = [
    ("player_id", "string"), ("player_name", "string"), ("season", "int"), ("team", "string"),
    ("round", "int"), ("pick", "int"), ("position", "string"), ("category", "string"),
    ("college", "string"), ("age", "int"), ("car_av", "double"), ("w_av", "double"), ("games", "int"),
    ("seasons_started", "int"), ("allpro", "int"), ("probowls", "int"),
]


def draft_value_history(picks: DataFrame) -> DataFrame:
    """Career value of every pick against all picks of the same round, pooled over all years.

    When car_av is missing in every row (or absent), w_av stands in for it throughout. Score and
    percentile are computed over the round's non-null values, zeros included, and shown only for
    picks with car_av > 0.
    """
    cols = set(picks.columns)
    use_wav = "car_av" not in cols or picks.agg(F.count("car_av")).first()[0] == 0
    value = F.col("w_av") if use_wav else F.col("car_av")
    base = picks.withColumn("__car_av", finite(value).cast("double"))
    if "pfr_player_name" in cols:
        base = base.withColumn("player_name", F.col("pfr_player_name"))
    out = []
    for name, typ in DRAFT_COLUMNS:
        if name == "car_av":
            out.append(F.col("__car_av").alias("car_av"))
        elif name in base.columns:
            out.append(F.col(name).cast(typ).alias(name))
        else:
            out.append(F.lit(None).cast(typ).alias(name))
    typed = base.select(*out)
    scored = group_zscores(typed, {"__score": "car_av"}, ["round"])
    scored = group_percentile(scored, "car_av", ["round"], "__pct")
    shown = F.col("car_av") > 0
    return scored.select(
        *[name for name, _ in DRAFT_COLUMNS],
        F.when(shown, F.col("__score")).alias("draft_value_score"),
        F.when(shown, F.col("__pct")).alias("draft_value_percentile"),
    )


def season_usage(snaps: DataFrame) -> DataFrame:
    """Snap sums and mean snap shares per resolved player and regular season; zeros count, nulls don't."""
    phases = ("offense", "defense", "st")
    played = F.greatest(*[F.coalesce(F.col(f"{p}_snaps"), F.lit(0)) for p in phases]) > 0
    return snaps.where(F.col("player_id").isNotNull() & (F.col("game_type") == "REG")).groupBy("player_id", "season").agg(
        F.array_sort(F.collect_set("position")).alias("positions"),
        F.count_if(played).alias("games"),
        *[F.sum(f"{p}_snaps").alias(f"{p}_snaps") for p in phases],
        *[F.avg(f"{p}_pct").alias(f"{p}_share") for p in phases],
    )


def season_efficiency(weekly: DataFrame, snaps: DataFrame, tracking: DataFrame, charted: DataFrame) -> DataFrame:
    """Play value, tracking and charted statistics per player and regular season.

    The four feeds are stacked and aggregated once, so they meet in one shuffle. Sums and means skip nulls
    and are null where no value exists; a player-season with snaps only has no row.
    """

    def rows(df: DataFrame, kind: str, player: str, *values, profiled: bool = True) -> DataFrame:
        return df.where((F.col(kind) == REGULAR_SEASON) & F.col(player).isNotNull()).select(
            F.col(player).cast("string").alias("player_id"), F.col("season").cast("int").alias("season"),
            F.lit(profiled).alias("profiled"), *values,
        )

    epa = [F.coalesce(F.col(f"{play}_epa"), F.lit(0.0)) for play in ("passing", "rushing", "receiving")]
    means = ["cpoe", "avg_separation", "rush_yards_over_expected", "yprr"]
    parts = [
        rows(weekly, "season_type", "player_id", (epa[0] + epa[1] + epa[2]).alias("epa")),
        rows(snaps, "game_type", "player_id", "offense_snaps", profiled=False),
        rows(tracking, "season_type", "player_gsis_id", *means[:3]),
        rows(charted, "game_type", "player_id", "yprr", "broken_tackles", "times_pressured"),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    seasons = stacked.groupBy("player_id", "season").agg(
        F.bool_or("profiled").alias("profiled"), F.sum("epa").alias("total_epa"), F.sum("offense_snaps").alias("offense_snaps"),
        *[F.avg(c).alias(c) for c in means], *[F.sum(c).alias(c) for c in ("broken_tackles", "times_pressured")],
    )
    return seasons.where("profiled").select(
        "player_id", "season", "total_epa", "offense_snaps",
        F.try_divide("total_epa", F.col("offense_snaps").cast("double")).alias("epa_per_snap"),
        *means, "broken_tackles", "times_pressured",
    )


def position_slots(depth_charts: DataFrame) -> DataFrame:
    """Depth-chart slots per player and regular season, with the weeks listed anywhere and the weeks as a starter."""
    starts = F.col("depth_team").rlike(r"^\s*1\s*$")
    listed = depth_charts.where(F.col("player_id").isNotNull() & (F.col("game_type") == REGULAR_SEASON))
    return listed.groupBy("player_id", "season").agg(
        F.sort_array(F.collect_set("depth_position")).alias("slots"),
        F.countDistinct("depth_position").alias("slot_count"),
        F.countDistinct("week").alias("weeks_listed"),
        F.countDistinct(F.when(starts, F.col("week"))).alias("weeks_starting"),
    )


def team_performance(schedules: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Regular-season record and points of every franchise and season, beside yards gained and allowed.

    Repeated schedule rows count once. Without finished games the record is null, without team statistics the
    yards are; of disagreeing statistics the greatest sum counts.
    """
    scored = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()

    def side(own: str, other: str):
        return F.struct(
            F.col(f"{own}_team").alias("team"), F.col(f"{own}_score").alias("scored"), F.col(f"{other}_score").alias("conceded")
        )

    results = schedules.where((F.col("game_type") == REGULAR_SEASON) & scored).distinct().select(
        "season", F.inline(F.array(side("home", "away"), side("away", "home")))
    )
    yards = team_stats.select("season", "team", *[
        (F.col(f"{unit}_total_yards_gained_pass") + F.col(f"{unit}_total_yards_gained_run")).alias(f"{unit}_yards")
        for unit in ("offense", "defense")
    ])
    margin = F.col("scored") - F.col("conceded")
    seasons = results.unionByName(yards, allowMissingColumns=True).groupBy(canonical_team("team").alias("team"), "season").agg(
        F.count("scored").alias("played"),
        *[F.count_if(won).alias(name) for name, won in (("wins", margin > 0), ("losses", margin < 0), ("ties", margin == 0))],
        F.sum("scored").alias("points_for"), F.sum("conceded").alias("points_against"),
        F.max("offense_yards").alias("offense_yards"), F.max("defense_yards").alias("defense_yards"),
    )
    games = F.when(F.col("played") > 0, F.col("played"))
    return seasons.select(
        "team", "season", games.alias("games"), *[F.when(games > 0, F.col(c)).alias(c) for c in ("wins", "losses", "ties")],
        "points_for", "points_against", ((F.col("wins") + 0.5 * F.col("ties")) / games).alias("win_pct"),
        ((F.col("points_for") - F.col("points_against")) / games).alias("point_diff_per_game"), "offense_yards", "defense_yards",
    )


def roster_composition(rosters: DataFrame) -> DataFrame:
    """Distinct players per team, season, position group and years since entry."""
    return rosters.where("gsis_id IS NOT NULL").groupBy(
        canonical_team("team").alias("team"), "season", resolver_group("position").alias("position_group"),
        (F.col("season") - F.col("entry_year")).cast("int").alias("years_experience"),
    ).agg(F.countDistinct("gsis_id").alias("players"))
