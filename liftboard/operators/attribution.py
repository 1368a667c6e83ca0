"""Crediting receiver-weeks to passers and rolling them up into stints.

A team-week's primary passer is the quarterback with the most attempts; every
receiver of that team-week is credited to them. A stint is all of a receiver's
weeks in one season under one primary passer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard import schema as S
from liftboard.functions import arg_min, ratio, zero_if_null

TEAM_WEEK = ["season", "week", "recent_team"]


def primary_qb(passers: DataFrame) -> DataFrame:
    """The passer with the most attempts in each (season, week, team).

    Rows are ordered by attempts descending, then non-null id first, then id
    ascending (then name, so the choice is deterministic). ``qb_id`` is the
    first non-null id in that order and ``qb_name`` the first non-null name,
    which may come from another row when the top row has no name. A tie on
    attempts goes to the lowest id. ``passers`` must have missing attempts
    filled with 0.

    A grouped arg-min, not a window: it aggregates partially before the
    shuffle and needs no global sort.
    """
    neg_attempts = -F.col("attempts")
    pid, name = F.col("player_id"), F.col("player_display_name")
    best_id = arg_min([neg_attempts, pid], when=pid.isNotNull())
    best_name = arg_min([neg_attempts, pid.isNull(), pid, name], when=name.isNotNull())
    return (
        passers.dropna(subset=TEAM_WEEK)
        .groupBy(*TEAM_WEEK)
        .agg(best_id.alias("_id"), best_name.alias("_name"))
        .select(
            *TEAM_WEEK,
            F.col("_id").getField("player_id").alias("qb_id"),
            F.col("_name").getField("player_display_name").alias("qb_name"),
        )
    )


def career_starts(primary: DataFrame) -> DataFrame:
    """Team-weeks each quarterback was primary, across teams; names are ignored."""
    return (
        primary.where(F.col("qb_id").isNotNull())
        .groupBy("qb_id")
        .agg(F.count(F.lit(1)).alias("career_starts"))
    )


def attribute_to_primary(receivers: DataFrame, primary: DataFrame) -> DataFrame:
    """Credit each receiver row to its team-week's primary passer.

    Rows with a null key part, or of a team-week without a passer, drop out;
    repeats stay. The join is by team and season, with the season's passers by
    week as a map. It is a merge join at any size, so that all weeks of a receiver
    with a team come together, and stints are summed up before they are shuffled.
    """
    week = F.struct("week", F.struct("qb_id", "qb_name"))
    passers = primary.groupBy("season", "recent_team").agg(F.map_from_entries(F.collect_list(week)).alias("_passers"))
    credited = receivers.join(passers.hint("merge"), ["season", "recent_team"]).withColumn("_qb", F.try_element_at("_passers", "week"))
    return credited.where("_qb is not null").select(*S.WEEKLY_COLUMNS, "_qb.qb_id", "_qb.qb_name")


def build_stints(attributed: DataFrame) -> DataFrame:
    """One row per (season, passer, receiver, name, position): games and totals.

    Names and position are keys, so a changed name or position splits a
    stint; team is not a key. Every row is a game, repeats included.
    """
    return (
        attributed.dropna(subset=S.STINT_KEYS)
        .groupBy(*S.STINT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("games_together"),
            zero_if_null(F.sum("receiving_yards")).cast("double").alias("total_rec_yards"),
            zero_if_null(F.sum("receiving_tds")).cast("long").alias("total_rec_tds"),
            zero_if_null(F.sum("targets")).cast("long").alias("total_targets"),
            zero_if_null(F.sum("receptions")).cast("long").alias("total_receptions"),
        )
    )


def per_game_rates(stints: DataFrame) -> DataFrame:
    """raw_ypg and raw_tdpg: stint totals per game."""
    return stints.withColumns(
        {
            "raw_ypg": ratio("total_rec_yards", "games_together"),
            "raw_tdpg": ratio("total_rec_tds", "games_together"),
        }
    )


def attach_baseline(stints: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add the season's league rates.

    The baseline has one row per season, a size fixed by the season range, so
    it is broadcast and the stints are not shuffled for this join.
    """
    rates = baseline.select("season", "lg_ypg", "lg_tdpg")
    return stints.join(F.broadcast(rates), "season", "left")


def era_adjust(stints: DataFrame) -> DataFrame:
    """Per-game rates divided by the league rate; NULL when the league rate is 0 or NULL."""
    return stints.withColumns(
        {
            "era_adj_ypg": ratio("raw_ypg", "lg_ypg"),
            "era_adj_tdpg": ratio("raw_tdpg", "lg_tdpg"),
        }
    )


def receiver_stints(attributed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Stints with per-game and era-adjusted rates, in output column order."""
    stints = per_game_rates(build_stints(attributed))
    return era_adjust(attach_baseline(stints, baseline)).select(*S.STINT_COLUMNS)
