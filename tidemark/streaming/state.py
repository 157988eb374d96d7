"""Tables that hold the state of a stream, in parts, so that a micro-batch reads only its own.

A part is a folder: a bucket of a key's hash, or a stretch of offsets. Rows are only ever appended.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.lake import Lake

BUCKETS = 32
OFFSETS_PER_PART = 100_000


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def offsets_of(offset: str) -> Column:
    """Messages of one micro-batch lie close together in each partition, so they touch few parts."""
    return F.floor(F.col(offset) / OFFSETS_PER_PART).cast("int")


class StateTable:
    """One state table below a lake's root; ``part`` gives the folder of a row."""

    def __init__(self, lake: Lake, rel: str, schema: str, part: Column):
        self.lake, self.rel, self.schema, self.part = lake, rel, schema, part

    def _stored(self) -> DataFrame:
        """The whole table, with its schema given so that no file is opened just to find it out."""
        schema = f"{self.schema}, part int"
        try:
            return self.lake.spark.read.schema(schema).parquet(self.lake.path(self.rel))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.lake.spark.createDataFrame([], schema)

    def rows(self) -> DataFrame:
        return self._stored().drop("part")

    def beside(self, batch: DataFrame) -> DataFrame:
        """The stored rows of the parts that ``batch`` touches; no other folder is read."""
        touched = [r[0] for r in batch.select(self.part).distinct().collect()]
        return self._stored().where(F.col("part").isin(touched)).drop("part")

    def append(self, rows: DataFrame) -> None:
        (rows.withColumn("part", self.part).hint("rebalance", "part")
         .write.mode("append").partitionBy("part").parquet(self.lake.path(self.rel)))
