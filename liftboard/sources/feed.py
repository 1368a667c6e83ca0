"""Scans of the weekly feed and its side tables.

Every read passes a declared schema, so column drift fails at the scan. Only
``receiving_yards`` is delivered with NaN; the analysis scan turns it into
NULL so that NaN can neither win a ``max`` nor pass through ``coalesce``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard import schema as S


def nan_to_null(c: Column | str) -> Column:
    """NULL where a double is NaN, the value otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def read_table(spark: SparkSession, path: str, struct, fmt: str = "parquet") -> DataFrame:
    """Read a table under a declared schema."""
    return spark.read.format(fmt).schema(struct).load(path)


def read_player_weeks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The feed as delivered: all 20 columns, values untouched (NaN stays NaN)."""
    return read_table(spark, path, S.PLAYER_WEEKS, fmt)


def read_stat_corrections(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, S.STAT_CORRECTIONS, fmt)


def read_game_schedule(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, S.GAME_SCHEDULE, fmt)


def read_run_settings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, S.RUN_SETTINGS, fmt)


def typed_weekly(feed: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Project a feed DataFrame to the twelve analysis columns, NaN yards as NULL.

    Repeated and restated rows stay. ``seasons``, when given, keeps only those
    seasons; on a season-partitioned store the filter prunes partitions.
    """
    out = feed
    if seasons is not None:
        out = out.where(F.col("season").isin(list(seasons)))
    return out.select(
        *[
            nan_to_null(name).alias(name) if name == "receiving_yards" else F.col(name)
            for name in S.WEEKLY_COLUMNS
        ]
    )


def scan_weekly(
    spark: SparkSession,
    path: str,
    seasons: Iterable[int] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the weekly feed under the twelve-column analysis schema.

    Only the twelve columns reach the reader (column pruning), and the season
    list becomes a pushed-down filter.
    """
    return typed_weekly(read_player_weeks(spark, path, fmt), seasons)
