"""Ordering, ranking and excerpts of a leaderboard.

Rows are sorted by range into partitions and numbered within each; the rows of
the partitions before are then added. Only these counts, a few for each
partition, meet in one task.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftboard.functions import report_line, score_order
from liftboard.session import run_dir


def rank_leaderboard(
    board: DataFrame, score: str = "net_blended", partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Prepend ``rank``: 1, 2, ... in score order, never shared.

    ``partition_by`` ranks several leaderboards at once (one per weight or
    parameter set), each from 1. The sorted rows are stored, because the limits of
    the ranges may differ when they are drawn again.
    """
    order = [*map(F.col, partition_by), *score_order(score)]
    # The upper bits of the id are the partition, the lower 33 count its rows.
    placed = board.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    path = os.path.join(run_dir(board.sparkSession, "ranking"), "sorted")
    placed.withColumn("_part", F.shiftright("_place", 33)).write.parquet(path)
    placed = board.sparkSession.read.parquet(path)

    keys = [*partition_by, "_part"]
    parts = placed.groupBy(*keys).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*partition_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    parts = parts.select(*(F.col(k).alias(f"_of_{k}") for k in keys), "_first", "_before")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    ranked = placed.join(F.broadcast(parts), same).withColumn("rank", F.col("_before") + F.col("_place") - F.col("_first") + 1)
    rest = [c for c in board.columns if c not in partition_by]
    return ranked.select(*partition_by, "rank", *rest)


def top_bottom(ranked: DataFrame, top: int = 10, bottom: int = 5) -> DataFrame:
    """Ranks 1..top and the last ``bottom`` ranks; a row in both ends appears once."""
    # Ranks have no gaps, so the last one is the number of rows.
    return (
        ranked.join(F.broadcast(ranked.agg(F.max("rank").alias("_n"))))
        .where((F.col("rank") <= top) | (F.col("rank") > F.col("_n") - bottom))
        .select(
            "rank", "qb_id", "qb_name", "net_blended", "elev_blended", "depr_blended",
            "qualifying_receivers",
        )
    )


def format_report(ranked: DataFrame) -> DataFrame:
    """One fixed-width text line per ranked passer."""
    return ranked.select(
        "rank",
        report_line(
            "rank", "qb_name", "net_blended", "elev_blended", "depr_blended",
            "qualifying_receivers", "career_starts",
        ).alias("line"),
    )
