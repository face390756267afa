"""Generic relational helpers: shares, top-k, null-safe joins and unpivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.functions import safe_percent


def grand_total(df: DataFrame, measure: str, out: str) -> DataFrame:
    """A one-row frame holding the sum of `measure`."""
    return df.agg(F.sum(measure).alias(out))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row frame to every row.

    The one-row side is broadcast: its size is fixed at one row whatever the input.
    Joining on a constant key keeps this an equi-join.
    """
    left = df.withColumn("_one", F.lit(1))
    right = F.broadcast(one_row.withColumn("_one", F.lit(1)))
    return left.join(right, "_one", "left").drop("_one")


def share_of_total(df: DataFrame, measure: str, out: str, digits: int | None = 2) -> DataFrame:
    """Adds `out` = 100 * measure / sum(measure) over all rows, null when the total is 0 or null.

    The grand total is a one-row aggregate joined back by broadcast, so the rows are
    never moved into a single partition.
    """
    total = grand_total(df, measure, "_grand_total")
    return attach_one_row(df, total).withColumn(out, safe_percent(F.col(measure), F.col("_grand_total"), digits)).drop(
        "_grand_total"
    )


def share_within(df: DataFrame, measure: str, by: Sequence[str], out: str, total_out: str | None = None, digits: int | None = 2) -> DataFrame:
    """Adds `out` = 100 * measure / sum(measure) within the group `by`.

    Meant for aggregated inputs (one row per group member), where each group is small.
    """
    total = F.sum(measure).over(Window.partitionBy(*by))
    df = df.withColumn("_group_total", total)
    df = df.withColumn(out, safe_percent(F.col(measure), F.col("_group_total"), digits))
    if total_out:
        return df.withColumnRenamed("_group_total", total_out)
    return df.drop("_group_total")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in the given order (a distributed top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group, ranked 1..k.

    Filtering on `row_number() <= k` lets Spark keep only k rows per group in each
    task before the shuffle, so a group with very many rows never reaches one task whole.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def mark_members(df: DataFrame, members: DataFrame, column: str, flag: str) -> DataFrame:
    """Adds `flag`: whether the whole number in `column` is one of those in `members`, which has it too.

    Members reach the rows as bits, one word for each 64 neighbouring numbers. That is small
    enough to broadcast, so the rows themselves are neither shuffled nor sorted. A missing
    number is no member.
    """
    word = F.shiftright(F.col(column).cast("bigint"), 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(column).bitwiseAND(63).cast("int"))
    words = members.where(F.col(column).isNotNull()).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    found = df.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    return found.select(*df.columns, F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)).alias(flag))


def unpivot_columns(df: DataFrame, columns: Sequence[str], name_col: str = "column", value_col: str = "value", cast: str | None = None) -> DataFrame:
    """One row per input row and listed column: (column name, value), values cast to one type."""
    pairs = [F.struct(F.lit(c).alias(name_col), (F.col(c).cast(cast) if cast else F.col(c)).alias(value_col)) for c in columns]
    return df.select(F.inline(F.array(*pairs)))
