"""Columns of a table that one or two others determine."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that pairs of columns are first tried on; one clash there settles a pair for good.
TRIED_ROWS = 20_000
# Rows that a task groups by all sets of columns at once, which takes memory for each row and set.
TASK_ROWS = 100_000


def _distinct_values(rows: DataFrame, columns: list[str]) -> dict[str, int]:
    """The number of distinct hashes in each column."""
    values = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(columns)])
    found = rows.select(F.inline(values)).distinct().groupBy("column").count()
    return {columns[r["column"]]: r["count"] for r in found.collect()}


def _determined(rows: DataFrame, columns: list[str], sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], tuple[int, set[str]]]:
    """For each set of columns its number of groups and the columns that are alike within each.

    One pass over `rows`, which hold a 64-bit hash for each column's value. Each row is
    reduced within its task to the least and greatest hash of a group, so large groups do not
    gather anywhere.
    """
    if not sets:
        return {}
    keys = F.array(*[F.struct(F.lit(i).alias("set"), F.xxhash64(*s).alias("key")) for i, s in enumerate(sets)])
    spread = rows.select(*columns, F.explode(keys).alias("of"))
    groups = spread.groupBy("of").agg(*[(F.min(c) == F.max(c)).alias(c) for c in columns])
    found = groups.groupBy("of.set").agg(F.count(F.lit(1)).alias("_groups"), *[F.min(c).alias(c) for c in columns])
    return {sets[r["set"]]: (r["_groups"], {c for c in columns if r[c]}) for r in found.collect()}


def _in_small_tasks(hashes: DataFrame, path: str) -> DataFrame:
    """Writes the rows and reads them so that tasks do not grow with the table, only their number.

    The frame belongs to a session of its own, as both settings are for these rows alone.
    """
    hashes.write.option("maxRecordsPerFile", TASK_ROWS).parquet(path)
    spark = hashes.sparkSession
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    rows = own.read.parquet(path)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // TASK_ROWS)
    own.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return rows


def column_dependencies(table: DataFrame, folder: str) -> DataFrame:
    """Minimal sets of one or two columns that determine another: determinant_1, determinant_2
    (null for one column), dependent, n_groups (distinct values of the set) and n_notices (rows).

    Null is a value like any other; values are compared by 64-bit hashes. Single columns that
    repeat values are tested in one pass, pairs in another. Left out of the second are pairs with a column that
    determines the other one, columns with one value, and pairs that clash on the first rows
    tried; of columns that determine each other one is tested for all.
    """
    spark = table.sparkSession
    columns = table.columns
    rows = _in_small_tasks(table.select(*[F.xxhash64(F.col(c).isNull(), F.col(c)).alias(c) for c in columns]), f"{folder}/hashes")
    n = rows.count()
    counts = _distinct_values(rows, columns)
    varied = [c for c in columns if counts.get(c, 0) > 1]
    # A column without repeated values determines all others, which needs no look at them.
    single = {c: (n, set(varied)) for c in varied if counts[c] == n}
    single |= {s[0]: found for s, found in _determined(rows, varied, [(c,) for c in varied if c not in single]).items()}
    implied = {c: single[c][1] & set(varied) - {c} for c in varied}
    found = [(c, None, d, single[c][0], n) for c in varied for d in implied[c]]

    alike = {c: [d for d in varied if d == c or (d in implied[c] and c in implied[d])] for c in varied}
    leading = [c for c in varied if alike[c][0] == c]
    open_ = {(a, b): set(varied) - {a, b} - implied[a] - implied[b] for a, b in combinations(leading, 2) if a not in implied[b] and b not in implied[a]}
    tried = rows.where(F.pmod(F.xxhash64(*columns), F.lit(max(1, n // TRIED_ROWS))) == 0)
    for pair, (_, same) in _determined(tried, varied, list(open_)).items():
        open_[pair] &= same
    pairs = [p for p, dependents in open_.items() if dependents]
    for (a, b), (groups, same) in _determined(rows, varied, pairs).items():
        for x in alike[a]:
            for y in alike[b]:
                found += [(*sorted((x, y)), d, groups, n) for d in open_[a, b] & same]
    return spark.createDataFrame(found, "determinant_1 string, determinant_2 string, dependent string, n_groups bigint, n_notices bigint")
