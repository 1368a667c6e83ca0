"""Jobs that write durable outputs: the season-partitioned store and the full run.

Outputs are replaced with Spark's overwrite modes, never appended to, so a
rerun (also one after a stop part way) leaves exactly one run's rows behind.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard import schema as S
from liftboard.config import AnalysisConfig
from liftboard.functions import score_order
from liftboard.plans.stages import stored_analysis
from liftboard.session import lasting_dir, table_path
from liftboard.sources import (
    nan_to_null,
    read_csv,
    read_player_weeks,
    write_csv,
    write_ordered_csv,
)


def typed_feed(feed: DataFrame) -> DataFrame:
    """All 20 feed columns with NaN receiving yards as NULL."""
    return feed.withColumn("receiving_yards", nan_to_null("receiving_yards")).select(
        *S.PLAYER_WEEKS_COLUMNS
    )


def write_season_store(feed: DataFrame, path: str) -> None:
    """Write the typed feed into ``path``, one partition per season.

    Dynamic partition overwrite replaces only the seasons present in
    ``feed``; other seasons already in the store stay as they are. Rows are
    dealt out by season, and large seasons are split over several tasks.
    """
    (
        typed_feed(feed)
        .hint("rebalance", "season")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season")
        .parquet(path)
    )


def read_season_store(spark: SparkSession, path: str) -> DataFrame:
    """The store under its declared schema; a season filter prunes partitions."""
    return read_player_weeks(spark, path).select(*S.PLAYER_WEEKS_COLUMNS)


def season_partitioned_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the typed feed partitioned by season; return rows written per season.

    Without ``out`` the store lives at a fixed place per source folder under
    the shared folder, so reruns replace the same partitions.
    """
    source = table_path(folder, "player_weeks")
    path = out or lasting_dir(spark, "season_partitioned_store", source)
    feed = read_player_weeks(spark, source)
    write_season_store(feed, path)
    # Seasons of earlier runs that the feed no longer has stay in the store, but are not part of this one.
    return (
        read_season_store(spark, path)
        .join(F.broadcast(feed.select("season").distinct()), "season", "left_semi")
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def full_analysis_run(
    spark: SparkSession, folder: str, out: str | None = None, cfg: AnalysisConfig | None = None
) -> DataFrame:
    """One run from the feed to the leaderboard, pair and baseline CSVs.

    All three are computed from the stored stages of the feed. Each output folder is
    replaced whole. Returns the data rows written per output.
    """
    cfg = cfg or AnalysisConfig()
    base = out or lasting_dir(spark, "full_analysis_run", table_path(folder, "player_weeks"))
    a = stored_analysis(spark, table_path(folder, "player_weeks"), cfg)
    paths = {name: os.path.join(base, name) for name in ("leaderboard", "pairs", "baseline")}
    write_ordered_csv(a.board, paths["leaderboard"], score_order())
    write_csv(a.pairs, paths["pairs"])
    write_ordered_csv(a.baseline, paths["baseline"], ["season"])
    schemas = {"leaderboard": S.BOARD, "pairs": S.PAIRS, "baseline": S.BASELINE}
    counts = [
        read_csv(spark, paths[name], schemas[name]).agg(
            F.lit(name).alias("output"), F.count(F.lit(1)).alias("row_count")
        )
        for name in ("leaderboard", "pairs", "baseline")
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
