"""Keeps the other columns of a table of documents out of an operator's way."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_texts_only(documents: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``operator`` keeps of ``documents``, with all columns as they were.

    The operator sees doc_id, text and one column that holds all others, which it has
    to pass on. So no column can have a name that it uses itself.
    """
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    packed = documents.select("doc_id", "text", F.struct(*others or [F.lit(0).alias("none")]).alias("other columns"))
    return operator(packed).select(*(F.col(c) if c in ("doc_id", "text") else F.col("other columns")[c].alias(c) for c in documents.columns))
