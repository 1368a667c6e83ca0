"""liftboard: which leads make their partners better, measured on Spark.

Reads a weekly player panel, credits each receiver-week to the team's primary
passer, normalises rates by the season's league average, finds every
receiver's career-best and career-worst stint, and ranks passers by the career
highs minus lows they account for against the number their share of stints
predicts.
"""

from liftboard.config import AnalysisConfig

__all__ = ["AnalysisConfig"]
__version__ = "0.1.0"
