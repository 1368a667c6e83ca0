"""What changes when a receiver changes passers, against receivers who kept theirs.

A difference in differences: the change of a receiver's era-adjusted rates from one
season to the next, minus the mean change of all who stayed with their passer
between the same two seasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard.config import PLACEHOLDER_ID

RATES = {"ypg": "era_adj_ypg", "tdpg": "era_adj_tdpg"}


def season_changes(qualifying: DataFrame) -> DataFrame:
    """season, from_qb, to_qb and the change of both rates, for every pair of a receiver's stints in consecutive seasons.

    Stints with a missing rate, and those under the placeholder id, which many people
    share, take no part.
    """
    stints = qualifying.dropna(subset=list(RATES.values())).where(
        (F.col("player_id") != PLACEHOLDER_ID) & (F.col("qb_id") != PLACEHOLDER_ID)
    )
    before = stints.select(
        "player_id", (F.col("season") + 1).alias("season"), F.col("qb_id").alias("from_qb"), *(F.col(r).alias(f"old_{k}") for k, r in RATES.items())
    )
    after = stints.select("player_id", "season", F.col("qb_id").alias("to_qb"), *(F.col(r).alias(f"new_{k}") for k, r in RATES.items()))
    return after.join(before, ["player_id", "season"]).select(
        "season", "from_qb", "to_qb", *((F.col(f"new_{k}") - F.col(f"old_{k}")).alias(k) for k in RATES)
    )


def switch_effects(qualifying: DataFrame) -> DataFrame:
    """Per passer: receivers who came and who left, and the mean net change of each.

    Moves between two seasons without anyone who stayed are left out.
    """
    changes = season_changes(qualifying)
    # One row for each season at most.
    stays = changes.where("from_qb = to_qb").groupBy("season").agg(*(F.avg(k).alias(f"stay_{k}") for k in RATES))
    moves = changes.where("from_qb != to_qb").join(F.broadcast(stays), "season")
    net = [(F.col(k) - F.col(f"stay_{k}")).alias(k) for k in RATES]
    sides = F.array(*(F.struct(F.col(f"{way}_qb").alias("qb_id"), F.lit(way == "to").alias("arrived")) for way in ("to", "from")))
    ends = moves.select(F.explode(sides).alias("end"), *net).select("end.*", *RATES)
    return ends.groupBy("qb_id").agg(
        *(
            column
            for name, mean, side in (("arrivals", "arrival", F.col("arrived")), ("departures", "departure", ~F.col("arrived")))
            for column in (F.count_if(side).alias(name), *(F.avg(F.when(side, F.col(k))).alias(f"{mean}_{k}_change") for k in RATES))
        )
    )
