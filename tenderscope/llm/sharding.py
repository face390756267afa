"""Shards of equal row counts that each have the whole corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.llm.scratch import Scratch

# Slices of an order; each is numbered on its own.
SLICES = 4096


def _numbered(rows: DataFrame, name: str, group: list[str], slice_of: Column, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Number rows from 0 within each group (or overall), slice by slice.

    Also returns the row count of each group and slice.
    """
    rows = rows.withColumn("_slice", slice_of)
    sizes = rows.groupBy(*group, "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sizes.select(*group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order)) - 1
    out = rows.withColumn(name, number).join(earlier, [*group, "_slice"]).withColumn(name, F.col(name) + F.col("_before"))
    return out.drop("_slice", "_before"), sizes


def shard_by_mixture(rows: DataFrame, n_shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """Deal rows into `n_shards` shards whose counts are at most one apart.

    Rows of each source are shuffled by a seeded hash and ranked; all rows are then sorted
    by their rank as a fraction of their source, and the order is cut into equal stretches.
    So every shard holds every source in the proportion of the whole. Ranks start at a
    fraction drawn for each source, so that many small sources spread over the whole order
    instead of meeting at the same few fractions.

    Returns the input's columns with shard and slot (gapless from 0 in each shard). A null
    source counts as a source of its own. Repeated rows are dealt like any others. Columns
    of the input named shard or slot are replaced.

    Both orders are numbered in slices of a hash or a fraction, so neither a large source
    nor the whole table passes through one task.
    """
    scratch = Scratch(rows.sparkSession, "shards")
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    keyed = rows.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))).withColumn("_hash", F.xxhash64(F.lit(seed), *columns))
    ranked, sizes = _numbered(keyed, "_rank", ["_source"], F.shiftrightunsigned("_hash", 52), ["_hash"])
    totals = sizes.groupBy("_source").agg(F.sum("_n").alias("_all"))
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_source"), 11) / F.lit(float(1 << 53))
    mixed = ranked.join(totals, "_source").withColumn("_at", (F.col("_rank") + start) / F.col("_all"))
    mixed = scratch.save(mixed.drop("_rank", "_all"), "ranked", gathered=True)
    n = mixed.count()
    placed, _ = _numbered(mixed, "_place", [], F.floor(F.col("_at") * SLICES).cast("int"), ["_at", "_source", "_hash"])
    shard = F.expr(f"cast(_place * {n_shards} div {max(n, 1)} as int)")
    return placed.withColumn("shard", shard).withColumn("slot", F.expr(f"_place - (shard * {max(n, 1)}L + {n_shards - 1}) div {n_shards}")).select(*columns, "shard", "slot")
