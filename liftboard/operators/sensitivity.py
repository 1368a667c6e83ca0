"""How the leaderboard moves when the blend weight or the thresholds change."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftboard.config import AnalysisConfig
from liftboard.functions import SCORE_DECIMALS
from liftboard.operators import cohort as C
from liftboard.operators import scoring as Sc
from liftboard.operators.ranking import rank_leaderboard

EVEN_BLEND = 0.5


def blend_sweep(board: DataFrame, weights: Iterable[float]) -> DataFrame:
    """Rescore and rerank the leaderboard under each yards weight.

    Each passer row is repeated once per weight with ``explode`` (a generator,
    not a join), and ranks start from 1 for each weight.
    """
    w = F.col("yards_weight")
    elev = w * F.col("elev_ypg_oe") + (F.lit(1.0) - w) * F.col("elev_tdpg_oe")
    depr = w * F.col("depr_ypg_oe") + (F.lit(1.0) - w) * F.col("depr_tdpg_oe")
    swept = board.select(
        F.explode(F.array(*[F.lit(float(x)) for x in weights])).alias("yards_weight"),
        "qb_id",
        "qb_name",
        "elev_ypg_oe",
        "elev_tdpg_oe",
        "depr_ypg_oe",
        "depr_tdpg_oe",
    ).select("yards_weight", "qb_id", "qb_name", (elev - depr).alias("net_blended"))
    ranked = rank_leaderboard(swept, partition_by=("yards_weight",))
    return ranked.select("yards_weight", "qb_id", "qb_name", "net_blended", "rank")


def rank_stability(sweep: DataFrame, reference_weight: float = EVEN_BLEND) -> DataFrame:
    """Spearman's rho of each weight's scores with the reference weight's, per weight.

    Average ranks: scores equal at 9 decimals share the mean of their
    positions. rho is the Pearson correlation of those ranks, rounded to 9
    decimals, and NULL when either side is constant (or has one passer).
    """
    tied = Window.partitionBy("yards_weight", F.round("net_blended", SCORE_DECIMALS))
    ranks = sweep.withColumn("_avg_rank", F.avg("rank").over(tied))
    ref = ranks.where(F.col("yards_weight") == reference_weight).select(
        "qb_id", "qb_name", F.col("_avg_rank").alias("_ref_rank")
    )
    x, y = F.col("_avg_rank"), F.col("_ref_rank")
    return (
        ranks.join(ref, ["qb_id", "qb_name"], "inner")
        .groupBy("yards_weight")
        .agg(
            F.round(
                F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)), SCORE_DECIMALS
            ).alias("rho")
        )
    )


def pairs_by_pool(stints: DataFrame, starts: DataFrame, pools: list[AnalysisConfig]) -> DataFrame:
    """The pairs under several sets of thresholds, told apart by ``pool``, the number of the set.

    Each stint is repeated for every set that it has enough games for, and one plan
    with the set among its keys does the rest.
    """
    qualifies = F.array(*(F.when(F.col("games_together") >= c.min_games, F.lit(k)) for k, c in enumerate(pools)))
    stints = stints.withColumn("pool", F.explode(F.array_compact(qualifies)))
    cohort = C.build_cohort(stints, threshold(pools, "min_qbs"), ("pool",))
    kept = cohort.join(starts, "qb_id").where(F.col("career_starts") >= threshold(pools, "min_starts"))
    return Sc.build_pairs(kept, ("pool",))


def threshold(pools: list[AnalysisConfig], name: str) -> Column:
    """The parameter ``name`` of the row's pool."""
    return F.get(F.array(*(F.lit(getattr(c, name)) for c in pools)), F.col("pool"))


def boards_by_setting(stints: DataFrame, starts: DataFrame, configs: list[tuple[str, AnalysisConfig]]) -> DataFrame:
    """setting_name and leaderboard of each named parameter set; sets that differ only in the weight share their pairs."""
    pools = list(dict.fromkeys(c.with_(yards_weight=EVEN_BLEND) for _, c in configs))
    totals = Sc.qb_totals(pairs_by_pool(stints, starts, pools), ("pool",))
    totals = totals.where(F.col("qualifying_receivers") >= threshold(pools, "min_receivers"))
    settings = [
        F.struct(F.lit(name).alias("setting_name"), F.lit(float(c.yards_weight)).alias("yards_weight"), F.lit(pools.index(c.with_(yards_weight=EVEN_BLEND))).alias("pool"))
        for name, c in configs
    ]
    of_pool = F.filter(F.array(*settings), lambda s: s["pool"] == F.col("pool"))
    totals = totals.withColumn("setting", F.explode(of_pool)).withColumns(
        {"setting_name": F.col("setting.setting_name"), "yards_weight": F.col("setting.yards_weight")}
    )
    return Sc.score_passers(totals, starts, F.col("yards_weight"), ("setting_name",))


def minimum_reliability(stints: DataFrame, starts: DataFrame, cfg: AnalysisConfig, minima: Iterable[int]) -> DataFrame:
    """Leaderboard size and split-half reliability of its scores under each minimum of games per stint.

    Each passer's pairs are dealt into two halves in turn, and both halves are scored.
    The reliability is the correlation of these scores over the leaderboard.
    """
    pools = [cfg.with_(min_games=m) for m in minima]
    pairs = pairs_by_pool(stints, starts, pools)
    passer = ["pool", "qb_id", "qb_name"]
    turn = F.row_number().over(Window.partitionBy(*passer).orderBy("player_id", "player_display_name", "position"))
    halves = Sc.qb_totals(pairs.withColumn("half", turn % 2), ("pool", "half"))
    scored = Sc.net_elevation(Sc.depression_oe(Sc.elevation_oe(halves, cfg.yards_weight), cfg.yards_weight))
    side = lambda k: F.max(F.when(F.col("half") == k, F.col("net_blended")))
    board = scored.groupBy(*passer).agg(F.sum("qualifying_receivers").alias("pairs"), side(1).alias("x"), side(0).alias("y"))
    board = board.where(F.col("pairs") >= cfg.min_receivers)
    x, y = F.col("x"), F.col("y")
    sizes = board.groupBy("pool").agg(
        F.count(F.lit(1)).alias("qbs"), F.sum("pairs").alias("pairs"), F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("reliability")
    )
    every = board.sparkSession.createDataFrame([(k, c.min_games) for k, c in enumerate(pools)], "pool int, min_games int")
    return every.join(sizes, "pool", "left").select("min_games", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("qbs", "pairs")), "reliability")
