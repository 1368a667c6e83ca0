"""What Spark can see of stored files: whether a table exists, and which files it has."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def files_now(spark: SparkSession, source: str) -> set[tuple]:
    """Path, size and modification time of all files of ``source``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source).select("_metadata.*")
    return {tuple(r) for r in files.select("file_path", "file_size", F.unix_millis("file_modification_time")).collect()}


def exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a table has been written at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException as error:
        # Any other failure is no sign of a missing table, and must not lead to overwriting one.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
