"""Streams of feed loads and how the streaming jobs run.

Loads land as Parquet files matching a path or glob (for example
``<folder>/player_weeks*.parquet``). Each job keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off, and its sink is
idempotent per micro-batch, so a batch replayed after a failure leaves the
output as a single run of it would.

Spark reads no path twice, so a file that is written anew under its old name
would be missed. Progress is therefore taken up only while every file that was
read is still the same.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftboard import schema as S
from liftboard.session import lasting_dir
from liftboard.sources.files import exists, files_now

FILES = "path string, size long, modified long"


def feed_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed as a stream of loads under its declared schema."""
    reader = spark.readStream.schema(S.PLAYER_WEEKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run(writer, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start a stream writer with its checkpoint.

    ``once`` processes everything available now in as many batches as the
    source limits allow, then stops; otherwise the query keeps running.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def files_read(spark: SparkSession, bases: str) -> dict[str, set[tuple]]:
    """Files that were read into each of the folders ``bases`` (a path or glob), by the folder's name.

    They come from the lists written before each run and from the checkpoint, which
    also has files that arrived during a run, but no sizes.
    """
    lists, log = os.path.join(bases, "files"), os.path.join(bases, "checkpoint", "sources", "0")
    name = F.regexp_extract("_metadata.file_path", "([^/]+)/(files|checkpoint/sources/0)/[^/]+$", 1)
    rows = []
    if exists(spark, lists):
        rows += spark.read.schema(FILES).parquet(lists).select(name, "path", "size", "modified").collect()
    if exists(spark, log, "text"):
        entries = spark.read.text(log).select(name.alias("name"), F.from_json("value", "path string, timestamp long").alias("e"))
        rows += entries.where("e.path is not null").select("name", "e.path", F.lit(None), "e.timestamp").collect()
    read: dict[str, set[tuple]] = {}
    for base, *file in rows:
        read.setdefault(base, set()).add(tuple(file))
    return read


def progress_dir(spark: SparkSession, job: str, folder: str, source: str, out: str | None = None) -> str:
    """The folder for the progress and output of ``job``: an earlier one if all files read into it are unchanged, else a new one.

    A folder ``out`` is used as it is; if files read into it have changed, that is an error.
    """
    lasting = lasting_dir(spark, job, folder)
    now, read = files_now(spark, source), files_read(spark, out or os.path.join(lasting, "*"))
    same = now | {(path, None, modified) for path, _, modified in now}
    kept = [name for name, files in read.items() if files <= same]
    if out and len(kept) < len(read):
        raise ValueError(f"files of {source} have changed since they were read into {out}; choose a new folder")
    name = max(kept, key=lambda k: len(read[k]), default=uuid.uuid4().hex)
    base = out or os.path.join(lasting, name)
    if new := now - read.get(name, set()):
        spark.createDataFrame(sorted(new), FILES).coalesce(1).write.mode("append").parquet(os.path.join(base, "files"))
    return base
