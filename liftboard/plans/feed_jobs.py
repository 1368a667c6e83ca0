"""Jobs over the raw feed: its current view, corrections, and data-quality reports.

Each takes a Spark session and the folder holding ``player_weeks.parquet``
(and, where used, ``stat_corrections.parquet`` and ``game_schedule.parquet``).
Jobs that produce tables write them, to ``out`` or to a new folder under the
session's shared folder, and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from liftboard import schema as S
from liftboard.config import AnalysisConfig
from liftboard.functions import score_order
from liftboard.operators import feed as Fd
from liftboard.operators import identity as Id
from liftboard.operators import quality as Qa
from liftboard.operators import schedule as Sch
from liftboard.plans.analysis import analyze, passer_rows, receiver_rows
from liftboard.plans.leaderboard_jobs import analysis, weekly_scan
from liftboard.plans.stages import stored_analysis
from liftboard.session import lasting_dir, run_dir, table_path
from liftboard.sources import (
    read_csv,
    read_game_schedule,
    read_player_weeks,
    read_stat_corrections,
    typed_weekly,
    write_ordered_csv,
)


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_player_weeks(spark, table_path(folder, "player_weeks"))


def latest_player_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Copies collapsed and each player-week at its latest load."""
    return Fd.latest_player_weeks(_feed(spark, folder))


def corrected_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The latest view with the corrections feed merged in."""
    corrections = read_stat_corrections(spark, table_path(folder, "stat_corrections"))
    return Fd.apply_stat_corrections(latest_player_weeks(spark, folder), corrections)


def write_corrected_feed(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the merged table to ``out`` (replacing it) and return it read back."""
    corrected_feed(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def apply_stat_corrections(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge updates, inserts and voids into the current feed; write the merged table.

    Without ``out`` the table has a fixed place for each folder, which a rerun replaces.
    """
    return write_corrected_feed(spark, folder, out or lasting_dir(spark, "apply_stat_corrections", folder))


def unify_player_identities(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the feed with one name and one receiver position per player id, and return it.

    A leaderboard of the unified feed no longer splits stints by changed spellings;
    see ``unified_leaderboard``.
    """
    path = out or lasting_dir(spark, "unify_player_identities", folder)
    Id.unify_identities(_feed(spark, folder)).write.mode("overwrite").parquet(path)
    return read_player_weeks(spark, path)


def unified_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard over the feed with unified names and positions."""
    cfg = AnalysisConfig()
    unified = unify_player_identities(spark, folder, os.path.join(run_dir(spark, "unified_leaderboard"), "feed"))
    return analyze(typed_weekly(unified, cfg.seasons), cfg).board


def identify_unmatched_players(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the feed with ids for players that the provider could not match, and return it."""
    path = out or lasting_dir(spark, "identify_unmatched_players", folder)
    Id.identify_unmatched(_feed(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def corrected_season_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The season baseline over the corrected current feed."""
    weekly = typed_weekly(corrected_feed(spark, folder).drop("corrected_by"))
    return analyze(weekly, AnalysisConfig()).baseline


def corrected_leaderboard(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The leaderboard over the corrected current feed.

    Writes the merged table first, then its stages that read all rows, so that these
    are computed once, then the leaderboard CSV in score order.
    """
    base = out or run_dir(spark, "corrected_leaderboard")
    merged = os.path.join(base, "corrected_feed")
    write_corrected_feed(spark, folder, merged)
    board = stored_analysis(spark, merged).board
    path = os.path.join(base, "leaderboard")
    write_ordered_csv(board, path, score_order())
    return read_csv(spark, path, S.BOARD)


def restated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Player-weeks loaded at several different times."""
    return Fd.restated_rows(_feed(spark, folder))


def weekly_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-season NULL, NaN, placeholder, copy and restatement counts."""
    return Qa.weekly_quality_summary(_feed(spark, folder))


def quarantine_invalid_player_weeks(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write clean rows and quarantined rows (with reason) apart; return the quarantine."""
    base = out or run_dir(spark, "quarantine_invalid_player_weeks")
    clean, quarantined = Qa.split_by_quality(_feed(spark, folder))
    clean.write.mode("overwrite").parquet(os.path.join(base, "clean"))
    quarantined.write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    return spark.read.parquet(os.path.join(base, "quarantine"))


def display_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Player ids printed under several names."""
    return Qa.display_name_variants(_feed(spark, folder))


def receiver_position_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Receivers listed under several positions."""
    return Qa.receiver_position_drift(_feed(spark, folder))


def split_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Receiver-passer-seasons split into several stints by a name or position change."""
    return Qa.split_stints(analysis(spark, folder).stints)


def tied_primary_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Team-weeks where the most attempts are shared."""
    cfg = AnalysisConfig()
    return Qa.tied_primary_weeks(passer_rows(weekly_scan(spark, folder, cfg), cfg))


def receiver_weeks_without_passer(spark: SparkSession, folder: str) -> DataFrame:
    """Per season: receiver-weeks no passer is credited with."""
    a = analysis(spark, folder)
    return Qa.receiver_weeks_without_passer(a.receivers, a.primary)


def schedule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Team-weeks with stats but no game, and games with no stats."""
    schedule = read_game_schedule(spark, table_path(folder, "game_schedule"))
    return Sch.schedule_coverage(_feed(spark, folder), schedule)


def late_arriving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per week: rows loaded more than a week after kickoff."""
    schedule = read_game_schedule(spark, table_path(folder, "game_schedule"))
    return Sch.late_arriving_rows(_feed(spark, folder), schedule)


__all__ = [
    "apply_stat_corrections",
    "corrected_feed",
    "corrected_leaderboard",
    "corrected_season_baseline",
    "display_name_variants",
    "identify_unmatched_players",
    "late_arriving_rows",
    "latest_player_weeks",
    "quarantine_invalid_player_weeks",
    "receiver_position_drift",
    "receiver_rows",
    "receiver_weeks_without_passer",
    "restated_rows",
    "schedule_coverage",
    "split_stints",
    "tied_primary_weeks",
    "unified_leaderboard",
    "unify_player_identities",
    "weekly_quality_summary",
    "write_corrected_feed",
]
