"""Data-quality reports of the feed: what splits stints, what drops out, what is unfit.

Set-valued outputs (names, positions, tied passers) are built from rows that
were first deduplicated per (key, value) with a partial aggregation, so each
group only ever holds distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard import schema as S
from liftboard.config import PLACEHOLDER_ID
from liftboard.functions import normalize_name
from liftboard.operators.attribution import TEAM_WEEK
from liftboard.operators.feed import CORRECTION_KEY, all_present, number_copies

# Valid values of the feed's coded columns (exact strings).
POSITIONS = ("QB", "RB", "WR", "TE", "FB", "K")
SEASON_TYPES = ("REG", "POST")
TEAM_CODE = r"^[A-Z]{4}\z"
YARD_COLUMNS = ("receiving_yards", "passing_yards", "rushing_yards")
COUNT_COLUMNS = (
    "completions", "attempts", "passing_tds", "interceptions", "carries", "receptions",
    "targets", "receiving_tds",
)
NULL_KEY_COLUMNS = ("season", "week", "season_type", "recent_team", "player_id", "position")


def display_name_variants(feed: DataFrame) -> DataFrame:
    """Player ids printed under two or more names, and how many remain after normalising.

    The normaliser (NFC, case folding, trimming, collapsing white space) runs
    once per distinct (id, name), not per row.
    """
    named = feed.where(F.col("player_id").isNotNull() & F.col("player_display_name").isNotNull())
    names = named.groupBy("player_id", "player_display_name").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        names.withColumn("_norm", normalize_name("player_display_name"))
        .groupBy("player_id")
        .agg(
            F.sort_array(F.collect_list("player_display_name")).alias("names"),
            F.count(F.lit(1)).alias("name_count"),
            F.count_distinct("_norm").alias("normalized_count"),
            F.sum("_rows").cast("long").alias("rows"),
        )
        .where(F.col("name_count") >= 2)
    )


def receiver_position_drift(
    feed: DataFrame, season_type: str = "REG", positions: tuple[str, ...] = ("WR", "TE")
) -> DataFrame:
    """Receivers listed under two or more positions (exact strings)."""
    rows = feed.where(
        (F.col("season_type") == season_type)
        & F.col("player_id").isNotNull()
        & F.col("position").isNotNull()
    )
    per_position = rows.groupBy("player_id", "position").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_position.groupBy("player_id")
        .agg(
            F.sort_array(F.collect_list("position")).alias("positions"),
            F.sum("_rows").cast("long").alias("rows"),
            F.max(F.col("position").isin(list(positions)).cast("int")).alias("_receiver"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where((F.col("_receiver") == 1) & (F.col("_n") >= 2))
        .select("player_id", "positions", "rows")
    )


def split_stints(stints: DataFrame, min_games: int = 6) -> DataFrame:
    """Receiver-passer-seasons that fall apart into several stints."""
    return (
        stints.groupBy("season", "qb_id", "player_id")
        .agg(
            F.count(F.lit(1)).alias("stint_rows"),
            F.sum("games_together").cast("long").alias("games"),
            F.array_sort(F.collect_set("player_display_name")).alias("names"),
            F.array_sort(F.collect_set("position")).alias("positions"),
            F.count(F.when(F.col("games_together") >= min_games, 1)).alias("qualifying_rows"),
        )
        .where(F.col("stint_rows") >= 2)
        .withColumn("would_qualify", F.col("games") >= min_games)
    )


def tied_primary_weeks(passers: DataFrame) -> DataFrame:
    """Team-weeks whose most attempts are reached by two or more distinct passer ids.

    ``passers`` must have missing attempts filled with 0.
    """
    keyed = passers.dropna(subset=TEAM_WEEK)
    top = keyed.groupBy(*TEAM_WEEK).agg(F.max("attempts").alias("attempts"))
    at_top = (
        keyed.where(F.col("player_id").isNotNull())
        .groupBy(*TEAM_WEEK, "player_id")
        .agg(F.max("attempts").alias("attempts"))
        .join(top, TEAM_WEEK + ["attempts"], "inner")
    )
    return (
        at_top.groupBy(*TEAM_WEEK, "attempts")
        .agg(F.sort_array(F.collect_list("player_id")).alias("tied_passers"))
        .where(F.size("tied_passers") >= 2)
        .select(
            *TEAM_WEEK, "tied_passers", "attempts", F.col("tied_passers")[0].alias("chosen")
        )
    )


def receiver_weeks_without_passer(receivers: DataFrame, primary: DataFrame) -> DataFrame:
    """Per season: receiver rows, those no passer is credited with, and those without an id."""
    team_weeks = primary.select(*TEAM_WEEK).withColumn("_credited", F.lit(1))
    return (
        receivers.join(team_weeks, TEAM_WEEK, "left")
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("receiver_rows"),
            F.count(F.when(F.col("_credited").isNull(), 1)).alias("unattributed_rows"),
            F.count(F.when(F.col("player_id").isNull(), 1)).alias("null_id_rows"),
        )
    )


def quality_reason():
    """The first rule a feed row breaks, or NULL when it breaks none."""
    null_key = ~all_present(list(NULL_KEY_COLUMNS))
    bad_team = ~F.coalesce(F.col("recent_team").rlike(TEAM_CODE), F.lit(False))
    bad_position = ~F.col("position").isin(list(POSITIONS))
    bad_type = ~F.col("season_type").isin(list(SEASON_TYPES))
    nan = F.lit(False)
    for c in YARD_COLUMNS:
        nan = nan | F.coalesce(F.isnan(c), F.lit(False))
    negative = F.lit(False)
    for c in COUNT_COLUMNS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return (
        F.when(null_key, "null_key")
        .when(bad_team, "bad_team")
        .when(bad_position, "bad_position")
        .when(bad_type, "bad_season_type")
        .when(nan, "nan_measure")
        .when(negative, "negative_count")
    )


def split_by_quality(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``); together they are the input."""
    tagged = feed.select(*S.PLAYER_WEEKS_COLUMNS).withColumn("reason", quality_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return clean, quarantined


def weekly_quality_summary(feed: DataFrame) -> DataFrame:
    """Per season: rows, NULL and NaN counts, placeholder ids, repeated copies, restated keys.

    The rows of a player-week are brought together once, which shows copies and
    restatements alike; what is left to add up is one row for each player-week.
    """
    counts = {
        "rows": F.lit(True),
        "null_player_id": F.col("player_id").isNull(),
        "null_team": F.col("recent_team").isNull(),
        "null_name": F.col("player_display_name").isNull(),
        "null_position": F.col("position").isNull(),
        "nan_yards": F.isnan("receiving_yards"),
        "placeholder_rows": F.col("player_id") == PLACEHOLDER_ID,
        "repeated_copies": F.col("_copy") > 1,
    }
    restated = all_present(CORRECTION_KEY) & (F.min("ingested_at") < F.max("ingested_at"))
    player_weeks = number_copies(feed).groupBy(*CORRECTION_KEY).agg(
        *(F.count_if(rule).alias(name) for name, rule in counts.items()), F.when(restated, 1).otherwise(0).alias("restated_keys")
    )
    return player_weeks.groupBy("season").agg(*(F.sum(name).cast("long").alias(name) for name in [*counts, "restated_keys"]))
