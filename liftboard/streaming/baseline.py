"""Keep the per-season league baseline up to date as loads stream in.

A streaming aggregation keeps each season's running totals in the checkpointed
state store; there is no watermark, because a season's rows may arrive months
late and every row must count. The state holds one row per season, so it stays
small. Each micro-batch emits only the seasons it changed ("update" mode), and
those seasons' partitions of the output table are overwritten; replaying a
batch rewrites the same values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard import schema as S
from liftboard.config import AnalysisConfig
from liftboard.functions import ratio
from liftboard.plans.analysis import receiver_rows
from liftboard.sources import typed_weekly
from liftboard.streaming.feed import feed_stream, progress_dir, run


def running_totals(stream: DataFrame, cfg: AnalysisConfig) -> DataFrame:
    """Per-season running totals of receiver rows of a feed stream."""
    receivers = receiver_rows(typed_weekly(stream), cfg)
    return receivers.groupBy("season").agg(
        F.sum("receiving_yards").cast("double").alias("lg_total_rec_yards"),
        F.sum("receiving_tds").cast("long").alias("lg_total_rec_tds"),
        F.count("player_id").alias("lg_player_weeks"),
    )


def write_changed_seasons(batch: DataFrame, table: str) -> None:
    """Overwrite the output partitions of the seasons in ``batch``."""
    (
        batch.withColumn("lg_ypg", ratio("lg_total_rec_yards", "lg_player_weeks"))
        .withColumn("lg_tdpg", ratio("lg_total_rec_tds", "lg_player_weeks"))
        .select(*S.BASELINE_COLUMNS)
        .repartition("season")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season")
        .parquet(table)
    )


def read_baseline_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(S.BASELINE).parquet(table).select(*S.BASELINE_COLUMNS)


def start_baseline(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    cfg: AnalysisConfig | None = None,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Stream loads from ``source`` into the per-season baseline ``table``."""
    totals = running_totals(feed_stream(spark, source, max_files_per_trigger), cfg or AnalysisConfig())
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, _id: write_changed_seasons(df, table))
    )
    return run(writer, checkpoint, once)


def stream_season_baseline(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the baseline stream over the folder's feed files; return the output table."""
    source = os.path.join(folder, "player_weeks*.parquet")
    base = progress_dir(spark, "stream_season_baseline", folder, source, out)
    table = os.path.join(base, "table")
    start_baseline(spark, source, table, os.path.join(base, "checkpoint"))
    return read_baseline_table(spark, table)
