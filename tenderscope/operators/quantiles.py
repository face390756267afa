"""Exact grouped quantiles that never hold a whole group in one task.

Spark's `percentile`/`median` keep every distinct value of a group in one
aggregation buffer, so a group holding a third of all rows would have to fit in
one task. This operator computes the same interpolated quantiles from counts:

1. Count rows per distinct value of each group, so that a value on very many rows
   becomes one row. Map each to a fine, order-preserving bucket (about 16k buckets
   per power of two) and add the counts up per (group, bucket). The number of buckets
   a group can occupy depends on the spread of its values, not on its row count.
2. A running sum over the bucket counts of each group gives every bucket's rank
   range; the buckets holding the wanted ranks are kept (at most two per
   quantile per group). This table is small, so Spark can broadcast it at run
   time when its measured size allows.
3. Only the counted values in those buckets are kept and ranked exactly, and the two
   ranks that straddle each quantile are interpolated linearly, as `percentile` does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITIVE_BASE = 1 << 40
_INFINITE = 1 << 62
BUCKETS_PER_OCTAVE = 1 << 14


def value_bucket(v: Column, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """A bigint that never decreases as `v` grows: finer than a power of two, sign-aware.

    `log` is semi-monotonic and the scaling is by a power of two, so equal values
    share a bucket and larger values never fall into a smaller bucket.
    """
    magnitude = F.floor(F.log2(F.abs(v)) * F.lit(float(per_octave)))
    return (
        F.when(v == 0, F.lit(0).cast("bigint"))
        .when(v == float("inf"), F.lit(_INFINITE))
        .when(v == float("-inf"), F.lit(-_INFINITE))
        .when(v > 0, F.lit(_POSITIVE_BASE) + magnitude)
        .otherwise(-(F.lit(_POSITIVE_BASE) + magnitude))
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    per_octave: int = BUCKETS_PER_OCTAVE,
    count: str | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles of `value` per group of `keys`.

    Returns one row per group that has at least one non-null, non-NaN value, with
    the key columns and one double column per entry of `fractions`
    (name -> fraction in [0, 1]). Position p * (n - 1) between the two closest
    ranks is interpolated as Spark's `percentile` and DuckDB's `quantile_cont` do.
    Null keys form their own group. An empty `keys` gives one global row. With `count`, each
    row stands for that many values.
    """
    keys = list(keys)
    for name, p in fractions.items():
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"fraction {name}={p} is outside [0, 1]")

    vals = (
        df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v"), (F.col(count) if count else F.lit(1)).alias("_n"))
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*keys, "_v")
        .agg(F.sum("_n").alias("_c"))
        .withColumn("_b", value_bucket(F.col("_v"), per_octave))
    )

    per_bucket = vals.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    group = Window.partitionBy(*keys)
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumn("_end", F.sum("_bc").over(running)).withColumn("_n", F.sum("_bc").over(group))
    per_bucket = per_bucket.withColumn("_start", F.col("_end") - F.col("_bc"))

    def position(p: float) -> Column:
        return F.lit(float(p)) * (F.col("_n") - F.lit(1)).cast("double")

    # Wanted ranks (0-based): floor and ceil of p * (n - 1) for every fraction.
    wanted = []
    for p in fractions.values():
        wanted += [F.floor(position(p)), F.ceil(position(p))]
    holds = [(F.col("_start") <= r) & (r < F.col("_end")) for r in wanted]
    any_hold = holds[0]
    for h in holds[1:]:
        any_hold = any_hold | h
    tkeys = [f"_k{i}" for i in range(len(keys))]
    targets = per_bucket.where(any_hold).select(
        *[F.col(k).alias(t) for k, t in zip(keys, tkeys)], F.col("_b").alias("_tb"), "_start", "_n"
    )

    cond = [vals[k].eqNullSafe(targets[t]) for k, t in zip(keys, tkeys)] + [vals["_b"] == targets["_tb"]]
    counted = vals.join(targets, cond).select(*[vals[k] for k in keys], vals["_b"], vals["_v"], vals["_c"], targets["_start"], targets["_n"])
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_hi", F.col("_start") + F.sum("_c").over(in_bucket)).withColumn("_lo", F.col("_hi") - F.col("_c"))

    aggs = [F.max("_n").alias("_n")]
    for i, p in enumerate(fractions.values()):
        lo_rank, hi_rank = F.floor(position(p)), F.ceil(position(p))
        aggs.append(F.max(F.when((F.col("_lo") <= lo_rank) & (lo_rank < F.col("_hi")), F.col("_v"))).alias(f"_lv{i}"))
        aggs.append(F.max(F.when((F.col("_lo") <= hi_rank) & (hi_rank < F.col("_hi")), F.col("_v"))).alias(f"_hv{i}"))
    picked = ranked.groupBy(*keys).agg(*aggs)

    out = []
    for i, (name, p) in enumerate(fractions.items()):
        pos = position(p)
        lower, higher = F.floor(pos), F.ceil(pos)
        lv, hv = F.col(f"_lv{i}"), F.col(f"_hv{i}")
        interpolated = (higher.cast("double") - pos) * lv + (pos - lower.cast("double")) * hv
        out.append(F.when((lower == higher) | (lv == hv), lv).otherwise(interpolated).alias(name))
    return picked.select(*[F.col(k) for k in keys], *out)


def with_exact_quantiles(
    agg: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    count: str | None = None,
) -> DataFrame:
    """Adds quantile columns to an aggregate already grouped by `keys`.

    Groups without values get null quantiles. Keys are matched null-safely. With `count`,
    each row of `df` stands for that many values.
    """
    q = exact_quantiles(df, keys, value, fractions, count=count)
    if not keys:
        return _attach_global(agg, q)
    renamed = q.select(*[F.col(k).alias(f"_q{i}") for i, k in enumerate(keys)], *fractions)
    cond = [agg[k].eqNullSafe(renamed[f"_q{i}"]) for i, k in enumerate(keys)]
    return agg.join(renamed, cond, "left").drop(*[f"_q{i}" for i in range(len(keys))])


def _attach_global(agg: DataFrame, q: DataFrame) -> DataFrame:
    """Attaches a one-row (or empty) global result to every row of `agg` by a constant key."""
    left = agg.withColumn("_one", F.lit(1))
    right = F.broadcast(q.withColumn("_one", F.lit(1)))
    return left.join(right, "_one", "left").drop("_one")
