"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.llm.scratch import Scratch


def _star_round(edges: DataFrame) -> DataFrame:
    """Point larger neighbours, then smaller ones, at the smallest node of each neighbourhood."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(low, "a").select(F.greatest("b", "m").alias("b"), "m", "a")
    return small.select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*").where("a != b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node is either a centre or has exactly one."""
    roles = edges.select("a", F.lit(1).alias("out"), F.lit(0).alias("in")).union(edges.select("b", F.lit(0), F.lit(1)))
    return roles.groupBy("a").agg(F.sum("out").alias("out"), F.max("in").alias("in")).where("out > 1 or out + in > 1").isEmpty()


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """(node, component): the smallest node reachable from each node that has an edge.

    `edges` has two integer columns. Each round contracts neighbourhoods into stars with
    grouped minima and joins (no neighbourhood is gathered in one task) and writes the
    result, until every node but the centres points at exactly one centre. The number of
    rounds grows with the logarithm of the size.
    """
    current = edges.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, k = scratch.save(current, f"{name}-0", gathered=True), 0
    while not _all_stars(current):
        k += 1
        current = scratch.save(_star_round(current), f"{name}-{k}", gathered=True)
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(current.select("b", "b").distinct())
