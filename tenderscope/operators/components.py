"""Groups of everything that a chain of links joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame, folder: str) -> DataFrame:
    """(node, first): for each node of `links` (two columns) the smallest node it is joined to.

    In each round a node takes the smallest name known to its neighbours, then the name that
    this one goes by itself, so names travel further each time. Rounds are written below
    `folder` and end when no name changes. Links that repeat or lead from a node to itself do
    no harm; those with a null end are ignored.
    """
    spark = links.sparkSession
    pairs = links.toDF("a", "b").where("a is not null and b is not null")
    both = pairs.union(pairs.select("b", "a"))
    both.distinct().write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("first")).write.parquet(f"{folder}/round-0")
    names, number = spark.read.parquet(f"{folder}/round-0"), 0
    while True:
        number += 1
        heard = both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("first").alias("heard"))
        told = names.join(heard, names["node"] == heard["a"]).select("node", F.col("first").alias("before"), F.least("first", "heard").alias("first"))
        own = names.select(F.col("node").alias("first"), F.col("first").alias("further"))
        moved = told.join(own, "first").select("node", F.least("first", "further").alias("first"), "before")
        moved.write.parquet(f"{folder}/round-{number}")
        names = spark.read.parquet(f"{folder}/round-{number}")
        if names.where("first != before").isEmpty():
            return names.select("node", "first")
        names = names.select("node", "first")
