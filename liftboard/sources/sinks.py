"""CSV outputs of the analysis.

Strings come back exactly as they were: outer spaces, quotes, commas and line
breaks are kept, and an empty string differs from a missing one. All outputs are
written in parallel; those with an order have it within and across part files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

_FORMAT = {"header": True, "escape": '"', "nullValue": "\\N"}
_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_ordered_csv(df: DataFrame, path: str, order: Sequence[Column | str]) -> None:
    """Write ``df`` as headed CSV part files that follow ``order`` by name, replacing ``path``."""
    write_csv(df.orderBy(*order), path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV part files, replacing ``path``."""
    df.write.mode("overwrite").options(**_FORMAT, **_SPACES).csv(path)


def read_csv(spark, path: str, struct) -> DataFrame:
    """Read back a headed CSV output under its declared schema."""
    return spark.read.schema(struct).options(**_FORMAT, **_SPACES, multiLine=True).csv(path)
