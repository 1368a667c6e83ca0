"""Refresh the published leaderboard as loads stream in.

A season's primary passers and stints depend on no other season. Every micro-batch
logs its rows by season, works these two stages out anew for the seasons that it
touches, and builds the leaderboard on the stored stages of all seasons. The log
keeps each batch in a folder of its own, so a repeated batch lands once. Stages and
leaderboard are replaced whole (see ``versions``), so readers always find the
leaderboard of all loads up to some batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftboard import schema as S
from liftboard.config import AnalysisConfig
from liftboard.plans.analysis import analyze, select_weeks
from liftboard.sources import typed_weekly
from liftboard.streaming.feed import feed_stream, progress_dir, run
from liftboard.streaming.versions import VersionedTable


def read_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.schema(S.WEEKLY).parquet(log).select(*S.WEEKLY_COLUMNS)


class LeaderboardTables:
    """The log of all loads, the stages by season, and the published leaderboard, below one folder."""

    def __init__(self, folder: str, published: str, cfg: AnalysisConfig):
        self.folder, self.cfg, self.log = folder, cfg, os.path.join(folder, "loads")
        self.published = VersionedTable(published, S.BOARD)
        self.stages: dict[str, VersionedTable] = {}

    def stage(self, name: str, schema: StructType) -> VersionedTable:
        if name not in self.stages:
            self.stages[name] = VersionedTable(os.path.join(self.folder, name), schema, ["season"])
        return self.stages[name]

    def refresh(self, batch: DataFrame, batch_id: int) -> None:
        """Log one batch, redo the stages of its seasons, and publish the leaderboard of all loads so far."""
        spark, cfg = batch.sparkSession, self.cfg
        weekly = select_weeks(typed_weekly(batch), cfg)
        weekly.write.mode("overwrite").partitionBy("season").parquet(os.path.join(self.log, f"batch={batch_id}"))
        seasons = [r.season for r in weekly.select("season").distinct().collect()]
        if seasons:
            fresh = analyze(read_log(spark, self.log).where(F.col("season").isin(seasons)), cfg)
        else:
            fresh = analyze(spark.createDataFrame([], S.WEEKLY), cfg)
        stored = {}
        for name in ("primary", "stints"):
            table = self.stage(name, getattr(fresh, name).schema)
            table.replace(getattr(fresh, name), {f"season={s}" for s in seasons}, batch_id)
            stored[name] = table.read(spark)
        self.published.replace(analyze(fresh.weekly, cfg, **stored).board, {""}, batch_id)


def read_published(spark: SparkSession, published: str) -> DataFrame:
    return VersionedTable(published, S.BOARD).read(spark)


def start_leaderboard(
    spark: SparkSession,
    source: str,
    log: str,
    published: str,
    checkpoint: str,
    cfg: AnalysisConfig | None = None,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Stream loads from ``source``; republish the leaderboard after each batch."""
    tables = LeaderboardTables(log, published, cfg or AnalysisConfig())
    writer = feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(tables.refresh)
    return run(writer, checkpoint, once)


def stream_leaderboard_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the refresh stream over the folder's feed files; return the published board."""
    source = os.path.join(folder, "player_weeks*.parquet")
    base = progress_dir(spark, "stream_leaderboard_refresh", folder, source, out)
    published = os.path.join(base, "leaderboard")
    start_leaderboard(
        spark,
        source,
        os.path.join(base, "log"),
        published,
        os.path.join(base, "checkpoint"),
    )
    return read_published(spark, published)
