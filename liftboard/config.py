"""Parameters of one leaderboard analysis.

Every threshold is inclusive. ``AnalysisConfig()`` holds the defaults of the
published method; ``AnalysisConfig.from_row`` builds one from a row of a stored
parameter table (``run_settings``).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any


@dataclass(frozen=True)
class AnalysisConfig:
    """Frozen parameter set of the leaderboard.

    first_season, last_season: seasons analysed, inclusive.
    season_type: the only season type kept (exact string).
    positions: receiver positions (exact strings).
    passer_position: position of the players who can be primary passers.
    min_games: games a receiver needs with one passer in a season for the stint to count.
    min_qbs: distinct passers a receiver needs among counting stints to enter the cohort.
    min_starts: team-weeks as primary passer a quarterback needs for its pairs to count.
    min_receivers: pair rows a quarterback needs to be on the leaderboard.
    yards_weight: weight of the yards metric in the blend; touchdowns get the rest.
    """

    first_season: int = 2006
    last_season: int = 2024
    season_type: str = "REG"
    positions: tuple[str, ...] = ("WR", "TE")
    passer_position: str = "QB"
    min_games: int = 6
    min_qbs: int = 2
    min_starts: int = 50
    min_receivers: int = 10
    yards_weight: float = 0.5

    @property
    def seasons(self) -> list[int]:
        return list(range(self.first_season, self.last_season + 1))

    def with_(self, **changes: Any) -> "AnalysisConfig":
        return replace(self, **changes)

    @classmethod
    def from_row(cls, row: Any) -> "AnalysisConfig":
        """Build a config from a stored parameter row (a ``Row`` or a mapping)."""
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            first_season=int(d["first_season"]),
            last_season=int(d["last_season"]),
            season_type=str(d["season_type"]),
            positions=tuple(d["positions"]),
            min_games=int(d["min_games"]),
            min_qbs=int(d["min_qbs"]),
            min_starts=int(d["min_starts"]),
            min_receivers=int(d["min_receivers"]),
            yards_weight=float(d["yards_weight"]),
        )


# Yards weights of the blend-sensitivity sweep, the even blend included.
SWEEP_WEIGHTS = (0.25, 0.4, 0.5, 0.6, 0.75)

# Id the stats provider gives to every player it could not match.
PLACEHOLDER_ID = "00-0000000"
