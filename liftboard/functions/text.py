"""Text helpers for display names and the printed report."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def normalize_name_text(s: str | None) -> str | None:
    """NFC-normalise, case-fold, trim and collapse runs of white space to one space."""
    if s is None:
        return None
    s = unicodedata.normalize("NFC", s).casefold()
    return _SPACES.sub(" ", s.strip())


def _name_normalizer():
    # Built in a closure so the function ships to Python workers by value and
    # needs no import of this package there.
    spaces = re.compile(r"\s+")
    nfc = unicodedata.normalize

    def normalize(names: pd.Series) -> pd.Series:
        return names.map(lambda s: spaces.sub(" ", nfc("NFC", s).casefold().strip()), na_action="ignore")

    return F.pandas_udf(normalize, T.StringType())


# Vectorised ``normalize_name_text`` as a column function; Spark has no
# built-in Unicode normaliser.
normalize_name = _name_normalizer()


# Fixed-width layout of a report line: rank, name, net, elevation, depression,
# receivers, starts.
REPORT_FORMAT = "%-5d %-25s %+6.2f %6.2f %6.2f %6d %7d"


def report_line(
    rank: Column | str,
    name: Column | str,
    net: Column | str,
    elev: Column | str,
    depr: Column | str,
    receivers: Column | str,
    starts: Column | str,
) -> Column:
    """One fixed-width report line.

    Spark's formatter rounds half away from zero on the shortest decimal form
    of a double, so 0.125 prints as 0.13; a NULL string prints as 'null'.
    """
    return F.format_string(REPORT_FORMAT, rank, name, net, elev, depr, receivers, starts)
