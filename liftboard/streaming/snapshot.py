"""Keep the current player-week table up to date as loads stream in.

Each micro-batch merges its rows with the stored ones of the same seasons and
weeks, and replaces those weeks (see ``versions``). The merge is idempotent and
order-free: late rows land in old weeks correctly.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard import schema as S
from liftboard.operators.feed import latest_player_weeks
from liftboard.streaming.feed import feed_stream, progress_dir, run
from liftboard.streaming.versions import VersionedTable

# So many parts of weeks for each task even out their sizes.
PARTS_PER_TASK = 4


def snapshot_table(table: str) -> VersionedTable:
    return VersionedTable(table, S.PLAYER_WEEKS, ["season", "week"])


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The rows of each week's current version."""
    return snapshot_table(table).read(spark)


def upsert_batch(batch: DataFrame, batch_id: int, table: VersionedTable) -> None:
    """Merge one batch of loads into the weeks that it touches.

    The rows are shuffled once, for the merge and for the files of each week alike. With
    fewer weeks than tasks, a week is dealt out to several.
    """
    spark, batch = batch.sparkSession, batch.select(*S.PLAYER_WEEKS_COLUMNS)
    touched = table.places(batch)
    parts = math.ceil(PARTS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")) / max(1, len(touched)))
    rows = table.read(spark, touched).unionByName(batch)
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("recent_team", "player_id"), F.lit(parts)))
    table.replace(latest_player_weeks(rows, [*table.keys, "_part"]), touched, batch_id)


def start_snapshot(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Stream loads from ``source`` into the maintained ``table``."""
    stream, maintained = feed_stream(spark, source, max_files_per_trigger), snapshot_table(table)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, maintained))
    return run(writer, checkpoint, once)


def stream_player_weeks_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the snapshot stream over the folder's feed files; return the maintained table."""
    source = os.path.join(folder, "player_weeks*.parquet")
    base = progress_dir(spark, "stream_player_weeks_snapshot", folder, source, out)
    table = os.path.join(base, "table")
    start_snapshot(spark, source, table, os.path.join(base, "checkpoint"))
    return read_snapshot(spark, table)

