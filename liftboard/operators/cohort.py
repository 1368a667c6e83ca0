"""The natural experiment: receivers who qualified with several passers.

Everything a receiver needs (distinct passers, stint count, career highs and
lows) comes from one per-receiver aggregate, computed in two partial-aggregating
steps: first per (receiver, passer), then per receiver. A receiver id that holds
a large share of all stints (such as the provider's placeholder id) is first
spread over its passers and pre-aggregated on the map side, so no task ever
receives all of its stints. The aggregate is then joined back to the stints;
that join has one row per receiver on its small side, which adaptive
execution can split when one receiver is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard import schema as S
from liftboard.functions import arg_min, null_safe_match

# (metric column, short name) of the two rates the extremes are taken on.
METRICS = (("era_adj_ypg", "ypg"), ("era_adj_tdpg", "tdpg"))


def _extreme(metric: str, high: bool) -> Column:
    # Ties go to the earliest season, then the lowest passer id, for highs and
    # lows alike; stints with a NULL rate are skipped.
    m = F.col(metric)
    key = -m if high else m
    return arg_min([key.alias("m"), F.col("season"), F.col("qb_id")], when=m.isNotNull())


def receiver_profile(qualifying: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per receiver: distinct passers, stint count and the four extreme stints.

    The columns ``by`` keep several analyses apart. Columns: these, player_id, num_total_qbs, total_qualifying_seasons, and structs
    _best_ypg, _best_tdpg, _worst_ypg, _worst_tdpg of (m, season, qb_id).
    """
    names = [f"_{kind}_{short}" for kind in ("best", "worst") for _, short in METRICS]
    exprs = [
        _extreme(metric, kind == "best").alias(f"_{kind}_{short}")
        for kind in ("best", "worst")
        for metric, short in METRICS
    ]
    per_passer = (
        qualifying.where(F.col("player_id").isNotNull() & F.col("qb_id").isNotNull())
        .groupBy(*by, "player_id", "qb_id")
        .agg(F.count(F.lit(1)).alias("_stints"), *exprs)
    )
    return per_passer.groupBy(*by, "player_id").agg(
        F.count(F.lit(1)).alias("num_total_qbs"),
        F.sum("_stints").cast("long").alias("total_qualifying_seasons"),
        *[F.min(n).alias(n) for n in names],
    )


def extreme_columns(profile: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Spell the extreme structs out as season and passer columns."""
    cols = []
    for kind in ("best", "worst"):
        for _, short in METRICS:
            s = F.col(f"_{kind}_{short}")
            cols += [
                s.getField("season").alias(f"{kind}_{short}_season"),
                s.getField("qb_id").alias(f"{kind}_{short}_qb"),
            ]
    return profile.select(*by, "player_id", "num_total_qbs", "total_qualifying_seasons", *cols)


def multi_qb_receivers(profile: DataFrame, min_qbs: int | Column) -> DataFrame:
    """Receivers with at least ``min_qbs`` distinct passers among qualifying stints."""
    return profile.where(F.col("num_total_qbs") >= min_qbs)


def flag_extremes(cohort: DataFrame) -> DataFrame:
    """is_*: 1 when the stint's season and passer are the receiver's extreme, else 0.

    Only season and passer are compared, so both halves of a split stint can
    be flagged.
    """
    flags = {}
    for kind, flag in (("best", "high"), ("worst", "low")):
        for _, short in METRICS:
            hit = null_safe_match("season", f"{kind}_{short}_season") & null_safe_match(
                "qb_id", f"{kind}_{short}_qb"
            )
            flags[f"is_{short}_{flag}"] = hit.cast("int")
    return cohort.withColumns(flags)


def build_cohort(qualifying: DataFrame, min_qbs: int | Column, by: tuple[str, ...] = ()) -> DataFrame:
    """Qualifying stints of multi-passer receivers, with extremes, flags and exposure.

    Columns: those of ``by``, the 29 of the flagged cohort, then num_total_qbs and
    total_qualifying_seasons (the denominators of the expected shares).
    """
    receivers = extreme_columns(multi_qb_receivers(receiver_profile(qualifying, by), min_qbs), by)
    joined = qualifying.join(receivers, [*by, "player_id"], "inner")
    return flag_extremes(joined).select(
        *by, *S.COHORT_COLUMNS, "num_total_qbs", "total_qualifying_seasons"
    )


def keep_multi_qb_receivers(qualifying: DataFrame, min_qbs: int) -> DataFrame:
    """Qualifying stints of receivers with ``min_qbs``+ distinct passers (a semi join)."""
    receivers = multi_qb_receivers(receiver_profile(qualifying), min_qbs).select("player_id")
    return qualifying.join(receivers, "player_id", "left_semi").select(*S.STINT_COLUMNS)


def career_extremes(qualifying: DataFrame, min_qbs: int) -> DataFrame:
    """One row per cohort receiver: season and passer of each career high and low."""
    profile = multi_qb_receivers(receiver_profile(qualifying), min_qbs)
    return extreme_columns(profile).select("player_id", *S.EXTREME_COLUMNS)


def receiver_exposure(qualifying: DataFrame, min_qbs: int) -> DataFrame:
    """Per cohort receiver: distinct passers and qualifying stint rows."""
    profile = multi_qb_receivers(receiver_profile(qualifying), min_qbs)
    return profile.select("player_id", "num_total_qbs", "total_qualifying_seasons")
