"""League baseline: what the average receiver produced per game in a season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard import schema as S
from liftboard.functions import ratio


def league_baseline(receivers: DataFrame) -> DataFrame:
    """Per season: total yards and touchdowns over all receiver rows, and per player-week.

    ``receivers`` must already have missing yards and touchdowns filled with 0.
    Every row adds to the totals; only rows with a player id add to the count,
    so the rates are ratios of sums, not means. One row per season, so the
    result is small by construction (bounded by the number of seasons).
    """
    return (
        receivers.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(
            F.sum("receiving_yards").cast("double").alias("lg_total_rec_yards"),
            F.sum("receiving_tds").cast("long").alias("lg_total_rec_tds"),
            F.count("player_id").alias("lg_player_weeks"),
        )
        .withColumn("lg_ypg", ratio("lg_total_rec_yards", "lg_player_weeks"))
        .withColumn("lg_tdpg", ratio("lg_total_rec_tds", "lg_player_weeks"))
        .select(*S.BASELINE_COLUMNS)
    )
