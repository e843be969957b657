"""Derived tables of the lake, built lazily from a table reader.

The same derivations serve a one-off query over a landing folder (reader = raw feeds) and the
lake build (reader = staged zone). Every property is a lazy DataFrame; nothing runs until an
action or a write.
"""

from __future__ import annotations

from functools import cached_property
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from huddle.operators import features, masters, resolve
from huddle.sources import feeds, html_tables
from huddle.sources.lake import cut_lineage

# Resolver arguments per feed: direct id, crosswalk id, name and position columns.
RESOLVER_ARGS = {
    "snap_counts": dict(pfr_id_col="pfr_player_id", name_col="player", position_col="position"),
    "injury_reports": dict(gsis_id_col="gsis_id", name_col="full_name", position_col="position"),
    "draft_picks": dict(gsis_id_col="gsis_id", pfr_id_col="pfr_player_id", name_col="pfr_player_name",
                        position_col="position"),
    "combine": dict(name_col="player_name", position_col="position"),
    "weekly_stats": dict(gsis_id_col="player_id"),
    "player_contracts": dict(gsis_id_col="gsis_id"),
    "depth_charts": dict(gsis_id_col="gsis_id", name_col="full_name", position_col="position"),
    "advanced_stats": dict(pfr_id_col="pfr_player_id", name_col="pfr_player_name"),
}


class Tables:
    """Lazily derived lake tables over `read(name)` / `exists(name)`.

    Raw feed names: rosters, snap_counts, weekly_stats, injury_reports, draft_picks,
    player_contracts, player_crosswalk, schedules, franchises, combine_exports, team_statistics.
    """

    def __init__(self, read: Callable[[str], DataFrame], exists: Callable[[str], bool], threshold: int = 90):
        self.read = read
        self.exists = exists
        self.threshold = threshold

    # -- staging ---------------------------------------------------------------------------
    @cached_property
    def combine(self) -> DataFrame:
        """Staged combine prospects (from the HTML exports); kept, since resolution reads it twice."""
        return html_tables.stage_combine(self.read("combine_exports")).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def team_stats(self) -> DataFrame:
        return feeds.stage_team_statistics(self.read("team_statistics"))

    @cached_property
    def players(self) -> DataFrame:
        """Curated prospect table (staged combine without export_id or player ids)."""
        return self.combine.select(*[c for c in self.combine.columns if c not in ("export_id", "player_id", "id_confidence")])

    # -- masters ---------------------------------------------------------------------------
    @cached_property
    def master_players(self) -> DataFrame:
        """One row per player; kept, since every resolution pass and the graph read it."""
        return masters.master_players(self.read("rosters")).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def master_teams(self) -> DataFrame:
        return masters.master_teams(self.read("franchises"))

    @cached_property
    def master_games(self) -> DataFrame:
        return masters.master_games(self.read("schedules"))

    @cached_property
    def crosswalk(self) -> DataFrame | None:
        return self.read("player_crosswalk") if self.exists("player_crosswalk") else None

    # -- resolution ------------------------------------------------------------------------
    def source(self, feed: str) -> DataFrame:
        return self.combine if feed == "combine" else self.read(feed)

    def resolved(self, feed: str, df: DataFrame | None = None) -> DataFrame:
        src = df if df is not None else self.source(feed)
        return resolve.resolve_ids(
            src, self.master_players, self.crosswalk, threshold=self.threshold, **RESOLVER_ARGS[feed]
        )

    def resolve_all(self, sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Resolve several feeds with one name pass: the unresolved (name key, position group) pairs of
        all of them are decided together, so the master's name index is built and joined once.

        A decision depends on the name key and group alone, so the result equals resolving each feed
        on its own. This pays off where the resolved feeds are written right away (the lake build);
        lazily reused feeds are resolved one by one, each with its own smaller name pass.
        """
        works = {
            feed: resolve.direct_and_crosswalk(df, self.crosswalk, **RESOLVER_ARGS[feed]) for feed, df in sources.items()
        }
        pending = [p for p in (resolve.pending_names(w) for w in works.values()) if p is not None]
        decisions = None
        if pending:
            queries = pending[0]
            for more in pending[1:]:
                queries = queries.unionByName(more)
            # Stored, not cached: the caller may replace the feeds that a lost cache would be computed from.
            decisions = cut_lineage(resolve.name_decisions(
                queries.distinct(), resolve.master_name_index(self.master_players), self.threshold
            ))
        return {feed: resolve.attach_names(w, decisions) for feed, w in works.items()}

    @cached_property
    def snaps(self) -> DataFrame:
        return self.resolved("snap_counts")

    @cached_property
    def injuries(self) -> DataFrame:
        return self.resolved("injury_reports")

    @cached_property
    def picks(self) -> DataFrame:
        return self.resolved("draft_picks")

    @cached_property
    def prospects(self) -> DataFrame:
        return self.resolved("combine")

    @cached_property
    def weekly(self) -> DataFrame:
        return self.resolved("weekly_stats")

    @cached_property
    def contracts(self) -> DataFrame:
        return self.resolved("player_contracts")

    @cached_property
    def depth_charts(self) -> DataFrame:
        return self.resolved("depth_charts")

    @cached_property
    def charted(self) -> DataFrame:
        return self.resolved("advanced_stats")

    # -- features --------------------------------------------------------------------------
    @cached_property
    def athletic(self) -> DataFrame:
        return features.athletic_profiles(self.prospects)

    @cached_property
    def production(self) -> DataFrame:
        return features.production_profiles(self.snaps, self.weekly)

    @cached_property
    def durability(self) -> DataFrame:
        return features.durability_profiles(self.read("rosters"), self.injuries, self.snaps)

    @cached_property
    def draft_value(self) -> DataFrame:
        return features.draft_value_history(self.picks)
