"""Tables with names: written to a fresh folder, then put in place of the earlier version.

A failed or stopped write leaves the earlier version in place, and queries that still read it
go on undisturbed, since its files stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tenderscope.sources.tables import write_dataset


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_table(frame: DataFrame, name: str, folder: str) -> int:
    """Writes `frame` below `folder`, makes `name` (schema.table) stand for it and returns its rows.

    A schema that does not exist is created with `folder` as its location. Only the catalog's
    entry for an earlier version is dropped, never its files.
    """
    spark = frame.sparkSession
    schema, table = name.split(".")
    path = f"{folder.rstrip('/')}/{table}/{uuid.uuid4().hex[:12]}"
    rows = write_dataset(frame, path)
    if not spark.catalog.databaseExists(schema):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quoted(schema)} LOCATION '{folder}'")
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return rows


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a named table."""
    return spark.table(_quoted(name))
