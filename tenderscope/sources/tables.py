"""Sinks: Parquet datasets and path-based tables, written by the executors.

Tables are directories of Parquet files addressed by path, so they work on any
shared file system or object store the cluster can reach. Only counts and
metadata return to the Spark driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_dataset(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, mode: str = "overwrite") -> int:
    """Writes `df` as Parquet and returns the number of rows written.

    The count is observed while the data is written, so the data is not read twice.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def table_row_count(spark: SparkSession, path: str) -> int:
    """Row count of a stored table, answered from Parquet footers where possible."""
    return int(spark.read.parquet(path).agg(F.count(F.lit(1))).first()[0])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on the file system the session writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def with_load_timestamp(df: DataFrame, column: str = "LOAD_TIMESTAMP") -> DataFrame:
    """Adds the load time, one value for the whole load."""
    return df.withColumn(column, F.current_timestamp())
