"""Jobs for the statistical readings of the leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftboard.operators import eras as E
from liftboard.operators import fixed_effects as Fe
from liftboard.operators import inference as I
from liftboard.operators import significance as Si
from liftboard.operators import switches as Sw
from liftboard.plans.leaderboard_jobs import analysis


def bootstrap_score_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """95% percentile intervals of each leaderboard passer's net score, 200 replicates."""
    a = analysis(spark, folder)
    return I.bootstrap_intervals(a.board, a.pairs)


def passer_switch_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How receivers' rates move when they come to or leave a passer, against receivers who stay."""
    return Sw.switch_effects(analysis(spark, folder).qualifying)


def passer_era_splits(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard's scores for each half of its passers' careers."""
    a = analysis(spark, folder)
    return E.era_splits(a.cohort, a.primary, a.board, a.config.yards_weight)


def passer_receiver_fixed_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What each passer adds to receivers' era-adjusted rates, net of receiver and season effects."""
    return Fe.passer_fixed_effects(analysis(spark, folder).qualifying)


def passer_lift_significance(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each leaderboard passer's career highs and lows are by chance, corrected for testing all passers."""
    a = analysis(spark, folder)
    return Si.lift_significance(a.board, a.pairs)
