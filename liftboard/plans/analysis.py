"""The leaderboard analysis as one lazy plan.

``analyze`` wires the operators into the stages of the analysis. Every stage
is a lazy DataFrame over the same scan; nothing runs until an output is
written or collected, so Catalyst sees the whole plan: filters reach the
Parquet reader, only the twelve analysis columns are read, and identical
sub-plans share their exchanges.

Shuffles, in order: the team-week grouping of passers (small: quarterback
rows only), the join of receivers to their team's passers of the season, the stint
grouping, the per-receiver profile (two partial aggregations), the cohort
join, the pair grouping and the passer grouping. The season baseline is
broadcast; it has one row per season.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftboard import schema as S
from liftboard.config import AnalysisConfig
from liftboard.operators import attribution as A
from liftboard.operators import baseline as B
from liftboard.operators import cohort as C
from liftboard.operators import filters as Fl
from liftboard.operators import scoring as Sc


@dataclass(frozen=True)
class Analysis:
    """Lazy stages of one run under one parameter set."""

    config: AnalysisConfig
    weekly: DataFrame
    receivers: DataFrame
    passers: DataFrame
    baseline: DataFrame
    primary: DataFrame
    attributed: DataFrame
    stints: DataFrame
    qualifying: DataFrame
    cohort: DataFrame
    starts: DataFrame
    pairs: DataFrame
    totals: DataFrame
    scores: DataFrame
    board: DataFrame

    @property
    def flagged_cohort(self) -> DataFrame:
        return self.cohort.select(*S.COHORT_COLUMNS)


def select_weeks(weekly: DataFrame, cfg: AnalysisConfig) -> DataFrame:
    """Rows of the analysed season type and seasons, ahead of everything else."""
    reg = Fl.filter_regular_season(weekly, cfg.season_type)
    return Fl.filter_seasons(reg, cfg.first_season, cfg.last_season)


def receiver_rows(weekly: DataFrame, cfg: AnalysisConfig) -> DataFrame:
    """Receiver rows with missing yards and touchdowns as 0."""
    rec = Fl.filter_receivers(select_weeks(weekly, cfg), cfg.positions)
    return Fl.fill_missing_measures(rec, ["receiving_yards", "receiving_tds"])


def passer_rows(weekly: DataFrame, cfg: AnalysisConfig) -> DataFrame:
    """Passer rows with missing attempts as 0."""
    qb = Fl.filter_passers(select_weeks(weekly, cfg), cfg.passer_position)
    return Fl.fill_missing_measures(qb, ["attempts"])


def analyze(
    weekly: DataFrame,
    cfg: AnalysisConfig | None = None,
    baseline: DataFrame | None = None,
    primary: DataFrame | None = None,
    stints: DataFrame | None = None,
) -> Analysis:
    """Build every stage of the analysis from a twelve-column weekly DataFrame.

    Stages that are already there, such as stored ones, can be passed in.
    """
    cfg = cfg or AnalysisConfig()
    receivers = receiver_rows(weekly, cfg)
    passers = passer_rows(weekly, cfg)
    baseline = baseline or B.league_baseline(receivers)
    primary = primary or A.primary_qb(passers)
    attributed = A.attribute_to_primary(receivers, primary)
    stints = stints or A.receiver_stints(attributed, baseline)
    qualifying = Fl.filter_min_games(stints, cfg.min_games)
    cohort = C.build_cohort(qualifying, cfg.min_qbs)
    starts = A.career_starts(primary)
    kept = Sc.keep_qualified_qbs(cohort, starts, cfg.min_starts)
    pairs = Sc.build_pairs(kept)
    totals = Sc.qb_totals(pairs)
    scores = Sc.score_passers(totals, starts, cfg.yards_weight)
    board = Fl.filter_min_receivers(scores, cfg.min_receivers)
    return Analysis(
        config=cfg,
        weekly=weekly,
        receivers=receivers,
        passers=passers,
        baseline=baseline,
        primary=primary,
        attributed=attributed,
        stints=stints,
        qualifying=qualifying,
        cohort=cohort,
        starts=starts,
        pairs=pairs,
        totals=totals,
        scores=scores,
        board=board,
    )


def leaderboard(weekly: DataFrame, cfg: AnalysisConfig | None = None) -> DataFrame:
    """The 21-column leaderboard (unordered; see ``ranking`` for score order)."""
    return analyze(weekly, cfg).board
