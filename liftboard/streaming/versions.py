"""Tables whose partitions are replaced whole, batch by batch, under readers.

Each batch writes its partitions as a version of their own, and then one small file
that names the current version of every partition. That file is written last, so a
stop at any moment leaves the previous versions in force, and the batch is repeated
on restart. A read turns the current versions into a filter on partitions, and
touches no other file.

A version is removed a batch after it was replaced, which leaves readers time to
finish, and only by the run that wrote it. What a stopped run leaves behind stays.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from liftboard.sources.files import exists

VERSION = "table_version"
# A batch id, and the name of each partition that counts after it.
STATE = "batch long, partition string"


class VersionedTable:
    """A table at ``path``, partitioned by the few values of the integer columns ``keys``, or not at all."""

    def __init__(self, path: str, schema: StructType, keys: Iterable[str] = ()):
        self.path, self.schema, self.keys = path, schema, list(keys)
        self.own: set[str] = set()
        self.replaced: list[str] = []

    def state(self, spark: SparkSession) -> tuple[int, set[str]]:
        """The last batch that counts, and the names of the current partitions, such as version/season=2010/week=3."""
        path = os.path.join(self.path, "state")
        if not exists(spark, path):
            return -1, set()
        states = spark.read.schema(STATE).parquet(path)
        last = states.agg(F.max("batch")).first()[0]
        return last, {r.partition for r in states.where(F.col("batch") == last).collect() if r.partition}

    def _place(self, partition: str) -> str:
        return partition.partition("/")[2]

    def read(self, spark: SparkSession, places: set[str] | None = None) -> DataFrame:
        """The current rows, of all partitions or of those at ``places`` (such as season=2010/week=3)."""
        current = [p for p in self.state(spark)[1] if places is None or self._place(p) in places]
        if not current:
            return spark.createDataFrame([], self.schema)
        schema = StructType([*self.schema.fields, StructField(VERSION, StringType())])
        rows = spark.read.schema(schema).parquet(os.path.join(self.path, "rows"))
        return rows.where(F.concat_ws("/", VERSION, *self._names()).isin(current)).select(*self.schema.fieldNames())

    def _names(self):
        return [F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("null"))) for k in self.keys]

    def places(self, rows: DataFrame) -> set[str]:
        """Where ``rows`` belong: one name for each of their partitions."""
        if not self.keys:
            return {""}
        # Names are made for each partition, not for each row.
        return {r[0] for r in rows.select(*self.keys).distinct().select(F.concat_ws("/", *self._names())).collect()}

    def replace(self, rows: DataFrame, places: set[str], batch_id: int) -> None:
        """Put ``rows`` in the place of all that stands at ``places``, unless batch ``batch_id`` has done so before."""
        spark, version = rows.sparkSession, uuid.uuid4().hex
        last, current = self.state(spark)
        if last >= batch_id:
            return
        rows.write.partitionBy(*self.keys).parquet(os.path.join(self.path, "rows", f"{VERSION}={version}"))
        new = {f"{version}/{place}" if place else version for place in places}
        gone = {p for p in current if self._place(p) in places}
        self.publish(spark, batch_id, current - gone | new)
        self._clean_up(spark, gone, last)
        self.own |= new | {f"batch={batch_id}"}

    def publish(self, spark: SparkSession, batch_id: int, partitions: set[str]) -> None:
        """Make ``partitions`` the current ones. There are a few for each season, so they fit into one file."""
        rows = spark.createDataFrame([(p,) for p in sorted(partitions)] or [("",)], "partition string")
        rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.path, "state", f"batch={batch_id}"))

    def _clean_up(self, spark: SparkSession, gone: set[str], last: int) -> None:
        hadoop = spark._jvm.org.apache.hadoop.fs.Path
        for path in self.replaced:
            folder = hadoop(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.replaced = [os.path.join(self.path, "rows", f"{VERSION}={p}") for p in gone & self.own]
        state = f"batch={last}"
        if state in self.own:
            self.replaced.append(os.path.join(self.path, "state", state))
