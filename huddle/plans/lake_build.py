"""The batch that fills the lake: stage raw inputs, build masters, resolve ids, compute features, publish.

Every step reads stored tables and writes a new version of its output that replaces the old one at once, so
the written tables double as lineage cuts: a later step never recomputes an earlier one, and a build
stopped at any point can be resumed from the staged zone (:func:`resume_lake_build`) with the
same final result as one uninterrupted run.

Each table carries an origin: a digest of what it was made from. :func:`refresh_lake` compares these with the
feeds as they are now and makes only those tables anew that a changed feed reaches.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from huddle.operators import features, masters
from huddle.plans.tables import RESOLVER_ARGS, Tables
from huddle.session import code_digest
from huddle.sources import feeds, fs, html_tables
from huddle.sources.lake import CURATED, STAGED, Lake, Landing

log = logging.getLogger(__name__)

STATUS_SCHEMA = StructType(
    [StructField("feed", StringType()), StructField("rows_written", LongType()), StructField("status", StringType())]
)
TABLE_COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
ZONE_COUNT_SCHEMA = StructType(
    [StructField("zone", StringType()), StructField("table_name", StringType()), StructField("row_count", LongType())]
)

REFRESH_SCHEMA = "table_name string, rebuilt boolean, row_count bigint"

# Resolved staged tables, in resolution order.
RESOLVED = ["snap_counts", "injury_reports", "draft_picks", "combine", "weekly_stats", "player_contracts"]
RESOLVED_CHARTING = ["depth_charts", "advanced_stats"]
FILES = {"combine": "combine_exports", "team_statistics": "team_statistics"}  # staged name -> landed name

Read = Callable[[str], DataFrame]


class Step(NamedTuple):
    """A curated table: the tables it is made from, and how. `ids:x` is staged table x with its player ids."""

    needs: tuple[str, ...]
    build: Callable[[Read], DataFrame]


def _prospects(read: Read) -> DataFrame:
    """Staged combine prospects without their ids."""
    combine = read("combine")
    return combine.select(*[c for c in combine.columns if c not in ("export_id", "player_id", "id_confidence")])


MASTERS = {
    "master_players": Step(("rosters",), lambda read: masters.master_players(read("rosters"))),
    "master_teams": Step(("franchises",), lambda read: masters.master_teams(read("franchises"))),
    "master_games": Step(("schedules",), lambda read: masters.master_games(read("schedules"))),
}
FEATURES = {
    "player_athletic_profiles": Step(("ids:combine",), lambda read: features.athletic_profiles(read("combine"))),
    "player_production_profiles": Step(
        ("ids:snap_counts", "ids:weekly_stats"), lambda read: features.production_profiles(read("snap_counts"), read("weekly_stats"))
    ),
    "player_durability_profiles": Step(
        ("rosters", "ids:injury_reports", "ids:snap_counts"),
        lambda read: features.durability_profiles(read("rosters"), read("injury_reports"), read("snap_counts")),
    ),
    "draft_value_history": Step(("ids:draft_picks",), lambda read: features.draft_value_history(read("draft_picks"))),
}
LEGACY = {
    "player_profiles": Step(("combine",), _prospects),
    "team_performance": Step(("team_statistics",), lambda read: read("team_statistics")),
}
SEASON_REPORTS = {
    "player_season_usage": Step(("ids:snap_counts",), lambda read: features.season_usage(read("snap_counts"))),
    "team_roster_composition": Step(("rosters",), lambda read: features.roster_composition(read("rosters"))),
    "team_performance_summary": Step(
        ("schedules", "team_statistics"), lambda read: features.team_performance(read("schedules"), read("team_statistics"))
    ),
    "advanced_production_profiles": Step(
        ("ids:weekly_stats", "ids:snap_counts", "tracking_stats", "ids:advanced_stats"),
        lambda read: features.season_efficiency(*map(read, ("weekly_stats", "snap_counts", "tracking_stats", "advanced_stats"))),
    ),
    "positional_flexibility": Step(("ids:depth_charts",), lambda read: features.position_slots(read("depth_charts"))),
}


def stage_feeds(
    landing: Landing, lake: Lake, start_year: int = 2010, end_year: int = 2024, names: Iterable[str] = feeds.FEED_BOUNDS
) -> DataFrame:
    """Stage each landed feed of `names` within its season bounds; one status row per feed.

    A feed that cannot be read or written is logged, reported as 'failed' with 0 rows, and the
    other feeds still run.
    """
    rows = []
    for feed in names:
        try:
            df = feeds.season_window(landing.read(feed), feed, start_year, end_year)
            written = lake.write(df, STAGED, feed)
            rows.append((feed, written.count(), "ok"))
        except Exception as exc:  # a bad feed must not stop the others
            log.warning("staging feed %s failed: %s", feed, exc)
            rows.append((feed, 0, "failed"))
    return lake.spark.createDataFrame(rows, STATUS_SCHEMA)


def stage_files(landing: Landing, lake: Lake) -> dict[str, int]:
    """Stage the two file inputs (combine exports and team statistics); failures propagate."""
    raw = Tables(landing.read, landing.exists)
    combine = lake.write(raw.combine, STAGED, "combine")
    team = lake.write(raw.team_stats, STAGED, "team_statistics")
    return {"combine": combine.count(), "team_statistics": team.count()}


def publish_legacy_tables(lake: Lake) -> dict[str, int]:
    """Copy staged combine (without ids) and team statistics to curated player_profiles and team_performance."""
    return {name: lake.write(step.build(lambda n: lake.read(STAGED, n)), CURATED, name).count() for name, step in LEGACY.items()}


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


class _Origins:
    """What the tables of a lake were made from.

    A staged table's origin has three parts: its rows (a new value whenever other rows are staged), the landed
    file, and its player ids. A curated table's is one digest over the tables that it needs.
    """

    def __init__(self, lake: Lake, threshold: int):
        self.lake = lake
        self.threshold = threshold

    def staged(self, name: str) -> list[str]:
        parts = (self.lake.origin(STAGED, name) or "").split("-")
        if len(parts) == 3:
            return parts
        return [_digest(self.lake.path(STAGED, name)), "", ""]  # staged by itself: these rows are known by their version

    def of(self, need: str) -> str | None:
        """Identity of a table as a later one needs it; None if it doesn't exist."""
        name = need.removeprefix("ids:")
        if name in MASTERS:
            return self.lake.origin(CURATED, name)
        if not self.lake.exists(STAGED, name):
            return None
        rows, _, ids = self.staged(name)
        return (ids or None) if need != name else rows

    def wanted(self, table: str, needs: Iterable[str]) -> str | None:
        """The origin that a table has when it is up to date; None if something it needs is missing."""
        found = [self.of(need) for need in needs]
        return None if None in found else _digest(table, code_digest(), *found)

    def wanted_ids(self, name: str) -> str | None:
        """The same for the player ids of a staged table. Without a crosswalk, that way of matching is skipped."""
        args = RESOLVER_ARGS[name]
        crosswalk = self.of("player_crosswalk") if "pfr_id_col" in args else None
        master, rows = self.of("master_players"), self.of(name)
        if master is None or rows is None:
            return None
        return _digest(name, code_digest(), rows, crosswalk, self.threshold, master if "name_col" in args else None)


def bring_up_to_date(
    lake: Lake, curated: dict[str, Step], resolved: list[str], threshold: int = 90, rebuild: bool = False
) -> list[tuple[str, bool, int]]:
    """Make every curated table whose origin is out of date, from staged tables only; with `rebuild`, all of them.

    Masters come first, then the player ids of the `resolved` staged tables, then the others. A table that needs
    a missing one is skipped. Returns table, whether it was made now, and its rows.
    """
    origins, done = _Origins(lake, threshold), []

    def read(name: str) -> DataFrame:
        return lake.read(STAGED, name)

    def make(steps: dict[str, Step]) -> None:
        for name, step in steps.items():
            wanted = origins.wanted(name, step.needs)
            if wanted is None:
                continue
            stale = rebuild or lake.origin(CURATED, name) != wanted
            table = lake.write(step.build(read), CURATED, name, origin=wanted) if stale else lake.read(CURATED, name)
            done.append((name, stale, table.count()))

    make(MASTERS)
    ids = {name: origins.wanted_ids(name) for name in resolved}
    stale = [name for name, wanted in ids.items() if wanted and (rebuild or origins.of(f"ids:{name}") != wanted)]
    if stale:
        resolver = Tables(read, lambda name: lake.exists(STAGED, name), threshold)
        resolver.__dict__["master_players"] = lake.read(CURATED, "master_players")
        for name, table in resolver.resolve_all({name: read(name) for name in stale}).items():
            rows, file, _ = origins.staged(name)
            lake.write(table, STAGED, name, origin=f"{rows}-{file}-{ids[name]}")
    make(curated)
    return done


def build_from_staged(lake: Lake, threshold: int = 90) -> list[tuple[str, int]]:
    """Masters, resolution, features and legacy tables, reading staged tables only.

    A step whose input is missing is skipped. Returns (curated table, rows) for every table written.
    """
    written = bring_up_to_date(lake, FEATURES | LEGACY, RESOLVED, threshold, rebuild=True)
    return [(name, rows) for name, _, rows in written]


def build_lake(
    landing: Landing, lake: Lake, start_year: int = 2010, end_year: int = 2024, threshold: int = 90
) -> DataFrame:
    """The whole batch; one row per curated table written with its row count."""
    stage_landing(landing, lake, start_year, end_year)
    return lake.spark.createDataFrame(build_from_staged(lake, threshold), TABLE_COUNT_SCHEMA)


def resume_lake_build(lake: Lake, threshold: int = 90) -> DataFrame:
    """Restart a stopped build from the staged zone: rebuild masters, resolution, features and legacy tables.

    Resolution is idempotent on already-resolved staged tables, and every table is replaced
    at once, so a rerun or a resume after any stop leaves the same curated tables as one
    uninterrupted build.
    """
    return lake.spark.createDataFrame(build_from_staged(lake, threshold), TABLE_COUNT_SCHEMA)


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows, repeats counted, in any order: by their number and two sums of row hashes."""
    if a.dtypes != b.dtypes:
        return False

    def sums(df: DataFrame):
        columns = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0")) for c in df.columns]
        hashes = (F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2))
        return df.agg(F.count("*"), *hashes).first()

    return sums(a) == sums(b)


def stage_changes(landing: Landing, lake: Lake, start_year: int = 2010, end_year: int = 2024) -> list[str]:
    """Stage the landed feeds whose rows differ from the staged ones, and name them.

    A feed whose files are as they were is not read. One that landed again with the same rows stays as staged.
    """
    def combine() -> DataFrame:
        return html_tables.stage_combine(landing.read("combine_exports"))

    def team_statistics() -> DataFrame:
        return feeds.stage_team_statistics(landing.read("team_statistics"))

    changed = []
    origins = _Origins(lake, 0)
    for name in [*FILES, *feeds.FEED_BOUNDS, *feeds.CHARTING_BOUNDS]:
        landed = FILES.get(name, name)
        if not landing.exists(landed):
            continue
        file = _digest(fs.fingerprint(lake.spark, [landing.path(landed)]), start_year, end_year, code_digest())
        known = lake.exists(STAGED, name)
        if known and origins.staged(name)[1] == file:
            continue
        if name in FILES:
            df = combine() if name == "combine" else team_statistics()
        else:
            df = feeds.season_window(landing.read(name), name, start_year, end_year)
        if known:
            rows, _, ids = origins.staged(name)
            before = lake.read(STAGED, name)
            if set(df.columns) <= set(before.columns) and _same_rows(before.select(*df.columns), df):
                lake.note_origin(STAGED, name, f"{rows}-{file}-{ids}")
                continue
        lake.write(df, STAGED, name, origin=f"{uuid.uuid4().hex[:16]}-{file}-")
        changed.append(name)
    return changed


def refresh_lake(landing: Landing, lake: Lake, start_year: int = 2010, end_year: int = 2024, threshold: int = 90) -> DataFrame:
    """Bring a lake up to date with the landed feeds: only tables that a changed feed reaches are made anew.

    An empty lake is built whole, charted feeds and season reports included. A refresh that stopped is completed by
    the next one. Returns one row per curated table: whether it was rebuilt, and its rows.
    """
    stage_changes(landing, lake, start_year, end_year)
    done = bring_up_to_date(lake, FEATURES | LEGACY | SEASON_REPORTS, RESOLVED + RESOLVED_CHARTING, threshold)
    return lake.spark.createDataFrame(done, REFRESH_SCHEMA)


def run_ingestion(landing: Landing, lake: Lake, start_year: int = 2010, end_year: int = 2024) -> DataFrame:
    """Stage the two files and all feeds and publish the legacy tables; nothing else is written."""
    files = stage_files(landing, lake)
    status = stage_feeds(landing, lake, start_year, end_year).collect()
    rows = [("staged", name, n) for name, n in files.items()]
    rows += [("staged", r["feed"], r["rows_written"]) for r in status if r["status"] == "ok"]
    rows += [("curated", name, n) for name, n in publish_legacy_tables(lake).items()]
    return lake.spark.createDataFrame(rows, ZONE_COUNT_SCHEMA)


def stage_landing(landing: Landing, lake: Lake, start_year: int = 2010, end_year: int = 2024) -> None:
    """Stage every raw input of a landing folder and record that it is done: from here on a build can be resumed."""
    stage_feeds(landing, lake, start_year, end_year)
    stage_files(landing, lake)
    lake.mark_complete("staging")
