"""Scans of the weekly feed and side tables, and the CSV sinks."""

from liftboard.sources.feed import (
    nan_to_null,
    read_game_schedule,
    read_player_weeks,
    read_run_settings,
    read_stat_corrections,
    read_table,
    scan_weekly,
    typed_weekly,
)
from liftboard.sources.sinks import read_csv, write_csv, write_ordered_csv

__all__ = [
    "nan_to_null",
    "read_csv",
    "read_game_schedule",
    "read_player_weeks",
    "read_run_settings",
    "read_stat_corrections",
    "read_table",
    "scan_weekly",
    "typed_weekly",
    "write_csv",
    "write_ordered_csv",
]
