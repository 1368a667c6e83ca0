"""Row filters and zero fills of the analysis.

Filters are plain ``where`` clauses over scan columns, so Catalyst pushes them
into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_seasons(weekly: DataFrame, first_season: int, last_season: int) -> DataFrame:
    """Keep seasons first_season..last_season inclusive."""
    return weekly.where(F.col("season").between(first_season, last_season))


def filter_regular_season(weekly: DataFrame, season_type: str = "REG") -> DataFrame:
    """Keep rows of one season type (exact string)."""
    return weekly.where(F.col("season_type") == season_type)


def filter_receivers(weekly: DataFrame, positions: Iterable[str]) -> DataFrame:
    """Keep rows whose position is exactly one of ``positions``."""
    return weekly.where(F.col("position").isin(list(positions)))


def filter_passers(weekly: DataFrame, passer_position: str = "QB") -> DataFrame:
    """Keep passer rows; a player listed at another position never becomes primary."""
    return weekly.where(F.col("position") == passer_position)


def fill_missing_measures(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Missing measures count as 0; the row itself still counts as a game."""
    return df.fillna(0, subset=list(cols))


def filter_min_games(stints: DataFrame, min_games: int) -> DataFrame:
    """Stints with at least ``min_games`` games together."""
    return stints.where(F.col("games_together") >= min_games)


def filter_min_receivers(board: DataFrame, min_receivers: int) -> DataFrame:
    """Passers with at least ``min_receivers`` pair rows."""
    return board.where(F.col("qualifying_receivers") >= min_receivers)
