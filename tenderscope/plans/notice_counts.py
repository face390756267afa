"""Distinct notices at any grain, from sketches that are stored once and can be added to."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope import functions as TF

GRAIN_COLUMNS = ["year", "iso_country_code", "top_type", "cpv_division"]
# Two to this power of registers: a standard error of 0.65 %, so that 5 % is over seven of them.
SKETCH_BITS = 14


def notice_sketches(raw: DataFrame) -> DataFrame:
    """A sketch of the notice ids for each combination of the grain columns, null being a value."""
    keyed = raw.select(F.col("YEAR").alias("year"), F.col("ISO_COUNTRY_CODE").alias("iso_country_code"), F.col("TOP_TYPE").alias("top_type"), TF.cpv_division("CPV").alias("cpv_division"), "ID_NOTICE_CAN")
    return keyed.groupBy(*GRAIN_COLUMNS).agg(F.hll_sketch_agg("ID_NOTICE_CAN", F.lit(SKETCH_BITS)).alias("notices"))


def add_sketches(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Sketches of two sets of rows as one; rows in both count once."""
    return stored.unionByName(more).groupBy(*GRAIN_COLUMNS).agg(F.hll_union_agg("notices").alias("notices"))


def distinct_notices(sketches: DataFrame, columns: list[str] = GRAIN_COLUMNS) -> DataFrame:
    """Estimated distinct notices for every subset of `columns` and each combination in it.

    `grain` names the subset's columns; others are null. A row without a value in a column
    counts only at grains without that column.
    """
    grains = [g for size in range(len(columns) + 1) for g in combinations(columns, size)]
    rows = []
    for grain in grains:
        present = F.lit(True)
        for c in grain:
            present &= F.col(c).isNotNull()
        values = [(F.col(c) if c in grain else F.lit(None).cast(sketches.schema[c].dataType)).alias(c) for c in columns]
        rows.append(F.when(present, F.struct(F.lit(",".join(grain)).alias("grain"), *values)))
    spread = sketches.select("notices", F.explode(F.filter(F.array(*rows), lambda r: r.isNotNull())).alias("at"))
    counted = spread.groupBy("at").agg(F.hll_sketch_estimate(F.hll_union_agg("notices")).alias("contracts"))
    return counted.select("at.*", "contracts")
