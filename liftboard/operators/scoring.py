"""Pairs, passer totals and the elevation scores.

A passer's elevation is the number of receiver career highs it accounts for
over the number expected from its share of those receivers' stints;
depression is the same for career lows; the net score is their difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard import schema as S
from liftboard.functions import blend, fixed_point_sum, ratio


def qualified_qbs(starts: DataFrame, min_starts: int) -> DataFrame:
    """Ids of passers with at least ``min_starts`` team-weeks as primary."""
    return starts.where(F.col("career_starts") >= min_starts).select("qb_id")


def keep_qualified_qbs(cohort: DataFrame, starts: DataFrame, min_starts: int) -> DataFrame:
    """Cohort stints of passers with enough starts (a semi join).

    Runs after flagging: a high earned with a dropped passer is not handed to
    another one, so a receiver's remaining shares may sum to less than 1.
    """
    return cohort.join(qualified_qbs(starts, min_starts), "qb_id", "left_semi")


def build_pairs(cohort: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (passer id and name, receiver id, name and position), for each value of the columns ``by``.

    ``cohort`` carries each receiver's num_total_qbs and
    total_qualifying_seasons, counted before any starts filter; they depend
    only on the receiver, which is part of the pair key, so they ride through
    the grouping instead of costing another join.
    """
    rates = ["raw_ypg", "raw_tdpg", "era_adj_ypg", "era_adj_tdpg"]
    aggs = [
        F.max("is_ypg_high").cast("int").alias("ypg_career_high"),
        F.max("is_tdpg_high").cast("int").alias("tdpg_career_high"),
        F.max("is_ypg_low").cast("int").alias("ypg_career_low"),
        F.max("is_tdpg_low").cast("int").alias("tdpg_career_low"),
        F.count(F.lit(1)).alias("seasons_together"),
    ]
    aggs += [F.max(r).alias(f"best_{r}") for r in rates[:2]]
    aggs += [F.min(r).alias(f"worst_{r}") for r in rates[:2]]
    aggs += [F.max(r).alias(f"best_{r}") for r in rates[2:]]
    aggs += [F.min(r).alias(f"worst_{r}") for r in rates[2:]]
    aggs += [
        F.sum("games_together").cast("long").alias("total_games"),
        F.max("num_total_qbs").alias("num_total_qbs"),
        F.max("total_qualifying_seasons").alias("total_qualifying_seasons"),
    ]
    return expected_shares(cohort.groupBy(*by, *S.PAIR_KEYS).agg(*aggs)).select(*by, *S.PAIR_COLUMNS)


def expected_shares(pairs: DataFrame) -> DataFrame:
    """Equal share 1/N of a receiver's passers, and stint share of its stints."""
    return pairs.withColumns(
        {
            "expected_share_equal": ratio(F.lit(1.0), "num_total_qbs"),
            "expected_share_seasons": ratio("seasons_together", "total_qualifying_seasons"),
        }
    )


def qb_totals(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (qb_id, qb_name) and value of ``by``: pair rows, highs and lows, and expected counts.

    Shares are summed in fixed point, so totals do not depend on row order.
    """
    return (
        pairs.groupBy(*by, "qb_id", "qb_name")
        .agg(
            F.count(F.lit(1)).alias("qualifying_receivers"),
            F.sum("ypg_career_high").cast("long").alias("ypg_highs"),
            F.sum("tdpg_career_high").cast("long").alias("tdpg_highs"),
            F.sum("ypg_career_low").cast("long").alias("ypg_lows"),
            F.sum("tdpg_career_low").cast("long").alias("tdpg_lows"),
            fixed_point_sum("expected_share_equal").alias("expected_equal"),
            fixed_point_sum("expected_share_seasons").alias("expected_seasons"),
        )
        .select(*by, *S.TOTALS_COLUMNS)
    )


def elevation_oe(totals: DataFrame, yards_weight: float | Column = 0.5) -> DataFrame:
    """Career highs over expected, per metric, and their blend."""
    return totals.withColumns(
        {
            "elev_ypg_oe": ratio("ypg_highs", "expected_seasons"),
            "elev_tdpg_oe": ratio("tdpg_highs", "expected_seasons"),
        }
    ).withColumn("elev_blended", blend("elev_ypg_oe", "elev_tdpg_oe", yards_weight))


def depression_oe(totals: DataFrame, yards_weight: float | Column = 0.5) -> DataFrame:
    """Career lows over expected, per metric, and their blend."""
    return totals.withColumns(
        {
            "depr_ypg_oe": ratio("ypg_lows", "expected_seasons"),
            "depr_tdpg_oe": ratio("tdpg_lows", "expected_seasons"),
        }
    ).withColumn("depr_blended", blend("depr_ypg_oe", "depr_tdpg_oe", yards_weight))


def net_elevation(scored: DataFrame) -> DataFrame:
    """Elevation minus depression; the blended net is a difference of blends."""
    return scored.withColumns(
        {
            "net_ypg": F.col("elev_ypg_oe") - F.col("depr_ypg_oe"),
            "net_tdpg": F.col("elev_tdpg_oe") - F.col("depr_tdpg_oe"),
            "net_blended": F.col("elev_blended") - F.col("depr_blended"),
        }
    )


def raw_high_rates(scored: DataFrame) -> DataFrame:
    """Career highs per qualifying receiver; lows have no such rate."""
    return scored.withColumns(
        {
            "yards_rate": ratio("ypg_highs", "qualifying_receivers"),
            "td_rate": ratio("tdpg_highs", "qualifying_receivers"),
        }
    )


def attach_career_starts(scored: DataFrame, starts: DataFrame) -> DataFrame:
    return scored.join(starts, "qb_id", "left")


def score_passers(
    totals: DataFrame, starts: DataFrame, yards_weight: float | Column = 0.5, by: tuple[str, ...] = ()
) -> DataFrame:
    """All score columns for every passer with at least one pair (21 columns, after those of ``by``)."""
    scored = depression_oe(elevation_oe(totals, yards_weight), yards_weight)
    scored = raw_high_rates(net_elevation(scored))
    return attach_career_starts(scored, starts).select(*by, *S.BOARD_COLUMNS)
