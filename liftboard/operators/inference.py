"""Bootstrap intervals of the passers' net scores.

Receivers are resampled with replacement by the Poisson bootstrap: each receiver
gets, per replicate, an independent Poisson(1) count drawn from a hash of
(receiver, replicate, seed), so no shuffle or driver step is needed to draw the
sample and the draw is reproducible.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.functions import blend, ratio


def poisson_one(u: Column, max_k: int = 20) -> Column:
    """A Poisson(1) count from a uniform(0, 1) column, by inverting the CDF."""
    k = F.lit(0)
    cdf = 0.0
    for j in range(max_k):
        cdf += math.exp(-1.0) / math.factorial(j)
        k = k + F.when(u > F.lit(cdf), 1).otherwise(0)
    return k


def uniform_hash(*cols: Column | str, seed: int) -> Column:
    """A reproducible uniform(0, 1) value from a hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def bootstrap_scores(
    pairs: DataFrame, replicates: int = 200, seed: int = 20240901, yards_weight: float = 0.5
) -> DataFrame:
    """Net score of each passer in each bootstrap replicate of the receivers.

    A receiver drawn k times counts k times in all of its pairs. Columns:
    qb_id, qb_name, replicate, receivers, net_blended (NULL when the
    replicate leaves the passer no expected count).
    """
    rows = pairs.select(
        "qb_id",
        "qb_name",
        "player_id",
        "ypg_career_high",
        "tdpg_career_high",
        "ypg_career_low",
        "tdpg_career_low",
        "expected_share_seasons",
        F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"),
    )
    weighted = rows.withColumn(
        "_k", poisson_one(uniform_hash("player_id", "replicate", seed=seed)).cast("double")
    )
    k = F.col("_k")
    totals = weighted.groupBy("qb_id", "qb_name", "replicate").agg(
        F.sum(k).alias("receivers"),
        F.sum(k * F.col("ypg_career_high")).alias("hy"),
        F.sum(k * F.col("tdpg_career_high")).alias("ht"),
        F.sum(k * F.col("ypg_career_low")).alias("ly"),
        F.sum(k * F.col("tdpg_career_low")).alias("lt"),
        F.sum(k * F.col("expected_share_seasons")).alias("e"),
    )
    elev = blend(ratio("hy", "e"), ratio("ht", "e"), yards_weight)
    depr = blend(ratio("ly", "e"), ratio("lt", "e"), yards_weight)
    return totals.select(
        "qb_id", "qb_name", "replicate", "receivers", (elev - depr).alias("net_blended")
    )


def bootstrap_intervals(
    board: DataFrame,
    pairs: DataFrame,
    replicates: int = 200,
    level: float = 0.95,
    seed: int = 20240901,
    yards_weight: float = 0.5,
) -> DataFrame:
    """Percentile intervals of each leaderboard passer's net score.

    Columns: qb_id, qb_name, net_blended (the leaderboard's), replicates (with
    a score), boot_mean, boot_sd, ci_low, ci_high.
    """
    lo, hi = (1.0 - level) / 2.0, 1.0 - (1.0 - level) / 2.0
    reps = bootstrap_scores(pairs, replicates, seed, yards_weight).where(
        F.col("net_blended").isNotNull()
    )
    stats = reps.groupBy("qb_id", "qb_name").agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg("net_blended").alias("boot_mean"),
        F.stddev_samp("net_blended").alias("boot_sd"),
        F.percentile("net_blended", F.array(F.lit(lo), F.lit(hi))).alias("_q"),
    )
    return board.select("qb_id", "qb_name", "net_blended").join(
        stats, ["qb_id", "qb_name"], "left"
    ).select(
        "qb_id",
        "qb_name",
        "net_blended",
        F.coalesce("replicates", F.lit(0)).cast("long").alias("replicates"),
        "boot_mean",
        "boot_sd",
        F.col("_q")[0].alias("ci_low"),
        F.col("_q")[1].alias("ci_high"),
    )
