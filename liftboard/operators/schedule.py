"""Reconciling the feed with the game schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEDULE_WEEK = ["season", "season_type", "week"]
TEAM_WEEK_KEY = SCHEDULE_WEEK + ["team"]

# A row is late when loaded more than this long after kickoff.
LATE_AFTER_MICROS = 7 * 24 * 3600 * 1_000_000
MICROS_PER_HOUR = 3600.0 * 1_000_000


def schedule_team_weeks(schedule: DataFrame) -> DataFrame:
    """Each game as two team-weeks, one per side: season, season_type, week, team, kickoff."""
    home = schedule.select(*SCHEDULE_WEEK, F.col("home_team").alias("team"), "kickoff")
    away = schedule.select(*SCHEDULE_WEEK, F.col("away_team").alias("team"), "kickoff")
    return home.unionByName(away)


def schedule_coverage(feed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Team-weeks on one side only: stats with no game, or a game with no stats.

    Two anti joins on the team-week, not a full outer join, so each side is
    shuffled once on the same key.
    """
    fed = (
        feed.where(F.col("recent_team").isNotNull())
        .groupBy(*SCHEDULE_WEEK, F.col("recent_team").alias("team"))
        .agg(F.count(F.lit(1)).alias("feed_rows"))
    )
    scheduled = schedule_team_weeks(schedule).select(*TEAM_WEEK_KEY).distinct()
    feed_only = fed.join(scheduled, TEAM_WEEK_KEY, "left_anti").withColumn(
        "side", F.lit("feed_only")
    )
    schedule_only = (
        scheduled.join(fed, TEAM_WEEK_KEY, "left_anti")
        .withColumn("side", F.lit("schedule_only"))
        .withColumn("feed_rows", F.lit(0).cast("long"))
    )
    cols = TEAM_WEEK_KEY + ["side", "feed_rows"]
    return feed_only.select(*cols).unionByName(schedule_only.select(*cols))


def late_arriving_rows(feed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per week: feed rows matched to a game, those loaded over a week after kickoff, max delay."""
    games = schedule_team_weeks(schedule).where(F.col("kickoff").isNotNull())
    matched = feed.select(*SCHEDULE_WEEK, F.col("recent_team").alias("team"), "ingested_at").join(
        games, TEAM_WEEK_KEY, "inner"
    )
    delay = F.expr("timestampdiff(MICROSECOND, kickoff, ingested_at)")
    return (
        matched.withColumn("_delay", delay)
        .groupBy(*SCHEDULE_WEEK)
        .agg(
            F.count(F.lit(1)).alias("matched_rows"),
            F.count(F.when(F.col("_delay") > LATE_AFTER_MICROS, 1)).alias("late_rows"),
            (F.max("_delay").cast("double") / F.lit(MICROS_PER_HOUR)).alias("max_delay_hours"),
        )
    )
