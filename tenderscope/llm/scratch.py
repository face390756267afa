"""Written cuts of long plans, in the shared folder the session names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenderscope.session import new_run_dir


class Scratch:
    """A fresh folder for one run; tables written here survive lost executors."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.folder = new_run_dir(spark, name)

    def save(self, frame: DataFrame, name: str, gathered: bool = False) -> DataFrame:
        """Write the frame once and return the written table.

        With `gathered`, for tables much smaller than what they were made from, at most two
        files for each core of the cluster are written instead of one for each partition.
        """
        path = f"{self.folder}/{name}"
        if gathered:
            frame = frame.coalesce(2 * self.spark.sparkContext.defaultParallelism)
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)
