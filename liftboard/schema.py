"""Declared schemas of the weekly feed, its side tables and the analysis outputs.

Reads always pass one of these schemas, so a file whose columns drift fails at
the scan instead of deep in a job.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
}


def _struct(spec: str) -> T.StructType:
    """StructType from 'name TYPE, ...' with the few types the tables use; all nullable."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# The feed as delivered: one row per player per team-game-week per load.
PLAYER_WEEKS = _struct(
    "season INT, week INT, season_type STRING, recent_team STRING, opponent_team STRING, "
    "player_id STRING, player_display_name STRING, position STRING, "
    "completions BIGINT, attempts BIGINT, passing_yards DOUBLE, passing_tds BIGINT, "
    "interceptions BIGINT, carries BIGINT, rushing_yards DOUBLE, receptions BIGINT, "
    "targets BIGINT, receiving_yards DOUBLE, receiving_tds BIGINT, ingested_at TIMESTAMP_NTZ"
)

# The twelve columns the leaderboard analysis reads.
WEEKLY = _struct(
    "season INT, week INT, season_type STRING, recent_team STRING, player_id STRING, "
    "player_display_name STRING, position STRING, attempts BIGINT, receiving_yards DOUBLE, "
    "receiving_tds BIGINT, targets BIGINT, receptions BIGINT"
)

STAT_CORRECTIONS = _struct(
    "correction_id BIGINT, season INT, week INT, season_type STRING, recent_team STRING, "
    "player_id STRING, player_display_name STRING, position STRING, action STRING, "
    "attempts BIGINT, receptions BIGINT, targets BIGINT, receiving_yards DOUBLE, "
    "receiving_tds BIGINT, corrected_at TIMESTAMP_NTZ, note STRING"
)

GAME_SCHEDULE = _struct(
    "game_id STRING, season INT, season_type STRING, week INT, kickoff TIMESTAMP_NTZ, "
    "home_team STRING, away_team STRING, home_score INT, away_score INT, neutral_site BOOLEAN"
)

RUN_SETTINGS = _struct(
    "setting_name STRING, min_games INT, min_starts INT, min_receivers INT, min_qbs INT, "
    "yards_weight DOUBLE, positions ARRAY<STRING>, season_type STRING, first_season INT, "
    "last_season INT"
)

# Column orders of the outputs.
BASELINE_COLUMNS = [
    "season", "lg_total_rec_yards", "lg_total_rec_tds", "lg_player_weeks", "lg_ypg", "lg_tdpg",
]

PRIMARY_COLUMNS = ["season", "week", "recent_team", "qb_id", "qb_name"]

STINT_KEYS = ["season", "qb_id", "qb_name", "player_id", "player_display_name", "position"]

STINT_COLUMNS = STINT_KEYS + [
    "games_together", "total_rec_yards", "total_rec_tds", "total_targets", "total_receptions",
    "raw_ypg", "raw_tdpg", "lg_ypg", "lg_tdpg", "era_adj_ypg", "era_adj_tdpg",
]

EXTREME_COLUMNS = [
    "best_ypg_season", "best_ypg_qb", "best_tdpg_season", "best_tdpg_qb",
    "worst_ypg_season", "worst_ypg_qb", "worst_tdpg_season", "worst_tdpg_qb",
]

FLAG_COLUMNS = ["is_ypg_high", "is_tdpg_high", "is_ypg_low", "is_tdpg_low"]

COHORT_COLUMNS = STINT_COLUMNS + EXTREME_COLUMNS + FLAG_COLUMNS

PAIR_KEYS = ["qb_id", "qb_name", "player_id", "player_display_name", "position"]

PAIR_COLUMNS = PAIR_KEYS + [
    "ypg_career_high", "tdpg_career_high", "ypg_career_low", "tdpg_career_low",
    "seasons_together", "best_raw_ypg", "best_raw_tdpg", "worst_raw_ypg", "worst_raw_tdpg",
    "best_era_adj_ypg", "best_era_adj_tdpg", "worst_era_adj_ypg", "worst_era_adj_tdpg",
    "total_games", "num_total_qbs", "total_qualifying_seasons",
    "expected_share_equal", "expected_share_seasons",
]

TOTALS_COLUMNS = [
    "qb_id", "qb_name", "qualifying_receivers", "ypg_highs", "tdpg_highs", "ypg_lows",
    "tdpg_lows", "expected_equal", "expected_seasons",
]

BOARD_COLUMNS = TOTALS_COLUMNS + [
    "elev_ypg_oe", "elev_tdpg_oe", "elev_blended", "depr_ypg_oe", "depr_tdpg_oe", "depr_blended",
    "net_ypg", "net_tdpg", "net_blended", "yards_rate", "td_rate", "career_starts",
]

PLAYER_WEEKS_COLUMNS = PLAYER_WEEKS.fieldNames()
WEEKLY_COLUMNS = WEEKLY.fieldNames()

# Declared schemas of the CSV outputs, used to read them back.
BASELINE = _struct(
    "season INT, lg_total_rec_yards DOUBLE, lg_total_rec_tds BIGINT, lg_player_weeks BIGINT, "
    "lg_ypg DOUBLE, lg_tdpg DOUBLE"
)

PAIRS = _struct(
    "qb_id STRING, qb_name STRING, player_id STRING, player_display_name STRING, position STRING, "
    "ypg_career_high INT, tdpg_career_high INT, ypg_career_low INT, tdpg_career_low INT, "
    "seasons_together BIGINT, best_raw_ypg DOUBLE, best_raw_tdpg DOUBLE, worst_raw_ypg DOUBLE, "
    "worst_raw_tdpg DOUBLE, best_era_adj_ypg DOUBLE, best_era_adj_tdpg DOUBLE, "
    "worst_era_adj_ypg DOUBLE, worst_era_adj_tdpg DOUBLE, total_games BIGINT, "
    "num_total_qbs BIGINT, total_qualifying_seasons BIGINT, expected_share_equal DOUBLE, "
    "expected_share_seasons DOUBLE"
)

BOARD = _struct(
    "qb_id STRING, qb_name STRING, qualifying_receivers BIGINT, ypg_highs BIGINT, "
    "tdpg_highs BIGINT, ypg_lows BIGINT, tdpg_lows BIGINT, expected_equal DOUBLE, "
    "expected_seasons DOUBLE, elev_ypg_oe DOUBLE, elev_tdpg_oe DOUBLE, elev_blended DOUBLE, "
    "depr_ypg_oe DOUBLE, depr_tdpg_oe DOUBLE, depr_blended DOUBLE, net_ypg DOUBLE, "
    "net_tdpg DOUBLE, net_blended DOUBLE, yards_rate DOUBLE, td_rate DOUBLE, career_starts BIGINT"
)
