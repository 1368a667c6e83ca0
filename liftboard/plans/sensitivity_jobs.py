"""Sensitivity jobs: other blend weights, and every stored parameter set.

The stored parameter table (``run_settings``) is a handful of rows that does
not grow with the data; it is read to the driver, and its thresholds become part
of one plan that carries the parameter set as a key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.config import SWEEP_WEIGHTS, AnalysisConfig
from liftboard.operators import ranking as R
from liftboard.operators import sensitivity as Se
from liftboard.plans.leaderboard_jobs import analysis
from liftboard.plans.stages import stage_parameters
from liftboard.session import table_path
from liftboard.sources import read_run_settings


def blend_weight_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard rescored and reranked under yards weights 0.25 to 0.75."""
    return Se.blend_sweep(analysis(spark, folder).board, SWEEP_WEIGHTS)


def blend_rank_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Rank correlation of each weight's leaderboard with the even blend's."""
    return Se.rank_stability(blend_weight_sweep(spark, folder))


def stored_configs(spark: SparkSession, folder: str) -> list[tuple[str, AnalysisConfig]]:
    """The stored parameter sets, by name (a small fixed table)."""
    rows = read_run_settings(spark, table_path(folder, "run_settings")).collect()
    return [(r["setting_name"], AnalysisConfig.from_row(r)) for r in rows]


def setting_boards(spark: SparkSession, folder: str) -> tuple[list[str], DataFrame]:
    """The names of the stored parameter sets, and their leaderboards in one table.

    Sets with the same seasons, season type and positions share the stored stints and one plan.
    """
    configs, groups = stored_configs(spark, folder), {}
    for name, cfg in configs:
        groups.setdefault(stage_parameters(cfg), []).append((name, cfg))
    boards = []
    for group in groups.values():
        a = analysis(spark, folder, group[0][1])
        boards.append(Se.boards_by_setting(a.stints, a.starts, group))
    return [name for name, _ in configs], reduce(DataFrame.unionByName, boards)


def settings_pool_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Passers and pairs on the leaderboard under each stored parameter set."""
    names, boards = setting_boards(spark, folder)
    sizes = boards.groupBy("setting_name").agg(F.count(F.lit(1)).alias("qbs"), F.sum("qualifying_receivers").alias("pairs"))
    every = spark.createDataFrame([(n,) for n in names], "setting_name string")
    return every.join(sizes, "setting_name", "left").fillna(0, subset=["qbs", "pairs"])


def leaderboard_per_setting(spark: SparkSession, folder: str) -> DataFrame:
    """A ranked leaderboard per stored parameter set, ranks restarting per set."""
    return R.rank_leaderboard(setting_boards(spark, folder)[1], partition_by=("setting_name",))


def game_minimum_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How reliable the scores are, and how many passers have one, under minima of 1 to 12 games per stint."""
    a = analysis(spark, folder)
    return Se.minimum_reliability(a.stints, a.starts, a.config, range(1, 13))
