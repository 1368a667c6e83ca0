"""Session helpers: the shared work folder and a local session for tests and tools."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``). When it is unset, a local
    session gets a fresh local folder; on a cluster that is an error, because
    executors would write to their own disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="liftboard-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "liftboard", job, uuid.uuid4().hex)


def lasting_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of all runs of ``job`` on ``source``, so that a later run, also of a new session, finds the last one's output.

    Spark gives each session its own folder below ``spark.checkpoint.dir``; this one lies beside them.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:16]
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return os.path.join(base, "liftboard", job, digest)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "liftboard") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
