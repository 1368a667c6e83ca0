"""How likely a passer's career highs and lows are by chance alone."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftboard.session import run_dir

# Output prefix of each tested count, and the pair flag that it sums up.
TESTS = {"ypg_high": "ypg_career_high", "tdpg_high": "tdpg_career_high", "ypg_low": "ypg_career_low", "tdpg_low": "tdpg_career_low"}


def at_least(chances: np.ndarray) -> np.ndarray:
    """The probabilities that at least 0, 1, ... of independent events with these ``chances`` happen."""
    exactly = np.zeros(len(chances) + 1)
    exactly[0] = 1.0
    for k, p in enumerate(chances, 1):
        exactly[1 : k + 1] = exactly[1 : k + 1] * (1 - p) + exactly[:k] * p
        exactly[0] *= 1 - p
    # Summed from the small end, so that tiny tails keep their digits; nothing is likelier than certain.
    tails = np.minimum(np.cumsum(exactly[::-1])[::-1], 1.0)
    tails[0] = 1.0
    return tails


def _tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tails = [at_least(np.asarray(c.values)) for c in batch.column("chances")]
        columns = [pa.array([t[n] for t, n in zip(tails, batch.column(name).to_pylist())], pa.float64()) for name in TESTS]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("qb_id", "qb_name", "net_blended")), *columns], names=["qb_id", "qb_name", "net_blended", *TESTS])


def correct_for_many(rows: DataFrame, by: str, p: str) -> DataFrame:
    """``rows`` with q: the smallest p * n / r over all rows of the same ``by`` with an equal or higher p.

    n counts these rows, r those with an equal or lower p. Rows are sorted by range into
    partitions, which are stored; only their sizes and minima meet in one task.
    """
    spark, path = rows.sparkSession, os.path.join(run_dir(rows.sparkSession, "significance"), "sorted")
    rows.repartitionByRange(by, p).withColumn("part", F.spark_partition_id()).write.parquet(path)
    rows, group = spark.read.parquet(path), [by, "part"]
    ascending = Window.partitionBy(*group).orderBy(p)
    parts = Window.partitionBy(by).orderBy("part")

    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.withColumns({"n": F.sum("size").over(Window.partitionBy(by)), "before": F.sum("size").over(parts) - F.col("size")})
    r = F.col("before") + F.count(F.lit(1)).over(ascending.rangeBetween(Window.unboundedPreceding, 0))
    # n / r comes first: it is never below 1, so no q can be rounded to less than its p.
    rows = rows.join(sizes.drop("size"), group).withColumn("ratio", F.col(p) * (F.col("n") / r))
    later = rows.groupBy(*group).agg(F.min("ratio").alias("least"))
    later = later.withColumn("later", F.min("least").over(parts.rowsBetween(1, Window.unboundedFollowing))).drop("least")
    own = F.min("ratio").over(ascending.rangeBetween(0, Window.unboundedFollowing))
    return rows.join(later, group).withColumn("q", F.least(own, "later")).drop("part", "n", "before", "ratio", "later")


def lift_significance(board: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per leaderboard passer, the probability of as many career highs and lows or more (p), also corrected for all passers (q).

    By chance, a receiver's career high falls to a passer with the passer's share of
    the receiver's stints, and the same holds for lows.
    """
    passer = ["qb_id", "qb_name"]
    counts = [F.sum(flag).cast("int").alias(name) for name, flag in TESTS.items()]
    chances = F.sort_array(F.collect_list("expected_share_seasons")).alias("chances")
    rows = board.select(*passer, "net_blended").join(pairs.groupBy(*passer).agg(chances, *counts), passer)
    found = rows.mapInArrow(_tails, "qb_id string, qb_name string, net_blended double, " + ", ".join(f"{t} double" for t in TESTS))
    tests = F.explode(F.array(*(F.struct(F.lit(t).alias("test"), F.col(t).alias("p")) for t in TESTS)))
    found = correct_for_many(found.select(*passer, "net_blended", tests.alias("t")).select(*passer, "net_blended", "t.*"), "test", "p")
    value = lambda t, c: F.max(F.when(F.col("test") == t, F.col(c))).alias(f"{t}_{c}")
    return found.groupBy(*passer, "net_blended").agg(*(value(t, c) for t in TESTS for c in ("p", "q")))
