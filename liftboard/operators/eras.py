"""The leaderboard's scores for each half of a passer's career."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftboard.operators import scoring as Sc

ERA_COLUMNS = [
    "qb_id", "qb_name", "half", "starts", "qualifying_receivers", "ypg_highs", "tdpg_highs", "ypg_lows", "tdpg_lows", "expected_seasons",
    "elev_ypg_oe", "elev_tdpg_oe", "elev_blended", "depr_ypg_oe", "depr_tdpg_oe", "depr_blended", "net_ypg", "net_tdpg", "net_blended",
]


def career_halves(primary: DataFrame) -> DataFrame:
    """qb_id, season, half and starts; a season is in half 1 while fewer than half of all starts lie before it."""
    seasons = primary.where("qb_id is not null").groupBy("qb_id", "season").agg(F.count(F.lit(1)).alias("starts"))
    career = Window.partitionBy("qb_id")
    before = F.coalesce(F.sum("starts").over(career.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    half = F.when(2 * before < F.sum("starts").over(career), 1).otherwise(2)
    return seasons.select("qb_id", "season", half.alias("half"), "starts")


def era_splits(cohort: DataFrame, primary: DataFrame, board: DataFrame, yards_weight: float = 0.5) -> DataFrame:
    """Scores of the leaderboard's passers from the stints of each half of their careers.

    Career highs and lows and the number of a receiver's stints stay those of whole
    careers, so that highs, lows and expected counts of the halves add up to the
    leaderboard's.
    """
    halves = career_halves(primary)
    stints = cohort.join(board.select("qb_id", "qb_name"), ["qb_id", "qb_name"], "left_semi")
    stints = stints.join(halves.drop("starts"), ["qb_id", "season"])
    totals = Sc.qb_totals(Sc.build_pairs(stints, ("half",)), ("half",))
    scored = Sc.net_elevation(Sc.depression_oe(Sc.elevation_oe(totals, yards_weight), yards_weight))
    starts = halves.groupBy("qb_id", "half").agg(F.sum("starts").alias("starts"))
    return scored.join(starts, ["qb_id", "half"]).select(*ERA_COLUMNS)
