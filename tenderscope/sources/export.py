"""Readers for the raw award export, its delta export and the load history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderscope import schema as S
from tenderscope.functions import missing_token_to_null, nan_to_null


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def null_missing_values(df: DataFrame, tokens: Iterable[str] = S.MISSING_TOKENS) -> DataFrame:
    """Missing-value tokens in string columns and NaN in floating columns become null."""
    tokens = list(tokens)
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(missing_token_to_null(F.col(f.name), tokens).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_stored_export(spark: SparkSession, path: str) -> DataFrame:
    """The raw export exactly as stored, read with its declared schema."""
    return spark.read.schema(S.RAW_SCHEMA).parquet(path)


def read_raw_export(spark: SparkSession, path: str) -> DataFrame:
    """The raw export with its declared schema, missing-value tokens and NaN turned into nulls.

    One row per exported row; ROW_NO carries the export order.
    """
    return null_missing_values(read_stored_export(spark, path))


def number_in_file_order(rows: DataFrame, name: str) -> DataFrame:
    """Adds the 1-based place of each row in the files that `rows` reads, file by file by name.

    `rows` must come straight from a file reader. A task reads each stretch of a file from
    start to end, so only the stretches are counted and put in order, never the rows. They are
    few, so they are sent to the rows.
    """
    placed = rows.withColumns({"_file": F.col("_metadata.file_path"), "_from": F.col("_metadata.file_block_start"), "_id": F.monotonically_increasing_id()})
    stretches = placed.groupBy("_file", "_from").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file", "_from").rowsBetween(Window.unboundedPreceding, -1))
    stretches = stretches.withColumn("_before", F.coalesce(before, F.lit(0))).drop("_n")
    place = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return placed.join(F.broadcast(stretches), ["_file", "_from"]).select(place.cast("bigint").alias(name), *[F.col(f"`{c}`") for c in rows.columns])


def write_csv_export(rows: DataFrame, path: str, rows_per_file: int = 500_000, order_col: str = "ROW_NO", compression: str = "gzip") -> None:
    """Writes rows as CSV files with a header, in export order but without its column.

    Every value is quoted and quotes inside are doubled, so that any text survives. Files are
    compressed unless `compression` is "none"; as quoted line breaks keep a file in one task
    anyway, that costs no parallel reading. A task sorts about half of `rows_per_file` rows, so
    that its memory does not grow with the export.
    """
    options = {"header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxRecordsPerFile": rows_per_file, "compression": compression}
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, 2 * rows.count() // rows_per_file + 1)
    rows.repartitionByRange(tasks, order_col).sortWithinPartitions(order_col).drop(order_col).write.options(**options).csv(path)


def read_csv_export(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The raw export from CSV with a header, typed like the Parquet export.

    Every field is read as text (CSV schemas bind by position, so a partial schema
    would be wrong), then known columns are cast with `try_cast`; a malformed
    number becomes null. Quoted fields may hold commas, doubled quotes and line
    breaks when `multiline` is on (such a file is read by one task per file, so
    convert it to Parquet once). Columns the export does not declare pass through as text.
    A file without ROW_NO gets it from the order of its rows.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline).option("inferSchema", False).csv(path)
    if "ROW_NO" not in raw.columns:
        raw = number_in_file_order(raw, "ROW_NO")
    declared = {n: t for n, t in S.RAW_COLUMNS}
    cols = []
    for name, kind in raw.dtypes:
        if kind != "string":  # the row number just given
            cols.append(F.col(name))
            continue
        text = missing_token_to_null(F.col(f"`{name}`"))
        t = declared.get(name)
        if t is None or isinstance(t, T.StringType):
            cols.append(text.alias(name))
        else:
            cols.append(text.try_cast(t).alias(name))
    typed = raw.select(*cols)
    return null_missing_values(typed)


def read_award_updates(spark: SparkSession, path: str) -> DataFrame:
    """The delta export as stored: one row per exported award version."""
    return spark.read.schema(S.UPDATE_SCHEMA).parquet(path)


def read_load_log(spark: SparkSession, path: str) -> DataFrame:
    """The history of earlier warehouse loads."""
    return spark.read.schema(S.LOAD_LOG_SCHEMA).parquet(path)


def export_head(df: DataFrame, n: int = 1000, order_col: str = "ROW_NO") -> DataFrame:
    """The n rows that come first in export order (a prefix, not a random sample)."""
    return df.orderBy(F.col(order_col).asc_nulls_last()).limit(n)


def union_extracts(*frames: DataFrame) -> DataFrame:
    """Stacks extracts by column name, keeping duplicates; a column missing from one is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
