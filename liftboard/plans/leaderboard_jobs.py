"""Jobs of the leaderboard analysis, one per output, each reading a data folder.

Every job takes a Spark session and the folder that holds the feed as
``player_weeks.parquet`` and returns a DataFrame; jobs whose product is a file
also write it (to ``out`` or to a new folder under the session's shared
folder) and return the rows read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftboard import schema as S
from liftboard.config import AnalysisConfig
from liftboard.functions import score_order
from liftboard.operators import cohort as C
from liftboard.operators import ranking as R
from liftboard.plans.analysis import Analysis
from liftboard.plans.stages import stored_analysis
from liftboard.session import run_dir, table_path
from liftboard.sources import read_csv, scan_weekly, write_csv, write_ordered_csv


def weekly_scan(spark: SparkSession, folder: str, cfg: AnalysisConfig | None = None) -> DataFrame:
    cfg = cfg or AnalysisConfig()
    return scan_weekly(spark, table_path(folder, "player_weeks"), cfg.seasons)


def analysis(spark: SparkSession, folder: str, cfg: AnalysisConfig | None = None) -> Analysis:
    """The analysis of the folder's feed, built on the stored stages."""
    return stored_analysis(spark, table_path(folder, "player_weeks"), cfg)


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out or run_dir(spark, job)


def typed_weekly_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The feed under the twelve-column analysis schema, NaN yards as NULL, seasons 2006-2024."""
    return weekly_scan(spark, folder)


def league_season_baseline(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-season league yards and touchdowns per receiver-week, written as CSV in season order."""
    path = _out(spark, out, "league_season_baseline")
    write_ordered_csv(analysis(spark, folder).baseline, path, ["season"])
    return read_csv(spark, path, S.BASELINE)


def primary_passers(spark: SparkSession, folder: str) -> DataFrame:
    """The quarterback with the most attempts in every team-week."""
    return analysis(spark, folder).primary


def attributed_receiver_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Receiver-weeks credited to their team-week's primary passer."""
    return analysis(spark, folder).attributed


def receiver_stints(spark: SparkSession, folder: str) -> DataFrame:
    """One row per receiver, season and primary passer, with per-game and era-adjusted rates."""
    return analysis(spark, folder).stints


def qualifying_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Stints with at least six games together."""
    return analysis(spark, folder).qualifying


def multi_passer_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying stints of receivers who qualified with two or more passers."""
    a = analysis(spark, folder)
    return C.keep_multi_qb_receivers(a.qualifying, a.config.min_qbs)


def receiver_career_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Season and passer of each cohort receiver's career-best and -worst stints."""
    a = analysis(spark, folder)
    return C.career_extremes(a.qualifying, a.config.min_qbs)


def flagged_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort stints flagged as career highs and lows."""
    return analysis(spark, folder).flagged_cohort


def passer_career_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Team-weeks each quarterback was the primary passer."""
    return analysis(spark, folder).starts


def receiver_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passers and qualifying stints of each cohort receiver."""
    a = analysis(spark, folder)
    return C.receiver_exposure(a.qualifying, a.config.min_qbs)


def receiver_pair_breakdown(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per passer-receiver pair, written as CSV in parallel."""
    path = _out(spark, out, "receiver_pair_breakdown")
    write_csv(analysis(spark, folder).pairs, path)
    return read_csv(spark, path, S.PAIRS)


def passer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per passer: receivers, highs, lows and expected counts."""
    return analysis(spark, folder).totals


def passer_scores_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every passer with at least one pair, before the receiver minimum."""
    return analysis(spark, folder).scores


def passer_lift_leaderboard(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The leaderboard, written as CSV in score order."""
    path = _out(spark, out, "passer_lift_leaderboard")
    write_ordered_csv(analysis(spark, folder).board, path, score_order())
    return read_csv(spark, path, S.BOARD)


def ranked_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard with each passer's rank in score order."""
    return R.rank_leaderboard(analysis(spark, folder).board)


def leaderboard_excerpt(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten and bottom five passers of the leaderboard."""
    return R.top_bottom(ranked_leaderboard(spark, folder))


def leaderboard_console_report(spark: SparkSession, folder: str) -> DataFrame:
    """One fixed-width text line per ranked passer."""
    return R.format_report(ranked_leaderboard(spark, folder))


