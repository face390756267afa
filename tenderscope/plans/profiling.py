"""Profiling and exploration of the raw export.

Each profile is one Spark job over the whole table that returns a small
DataFrame. Inputs are raw rows as read by `read_raw_export`: uncleaned, cancelled
rows included, dated by publication year. Per-column profiles compute all
columns in one aggregate pass rather than one pass per column.

Profiles with quantiles or most frequent values first count each value. They take `keep`, a
function that stores a frame and returns the stored one, so that the counts, which are read
several times, cost one scan of the export.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderscope import functions as TF
from tenderscope import schema as S
from tenderscope.operators.quantiles import exact_quantiles, with_exact_quantiles
from tenderscope.operators.relational import attach_one_row, share_within, top_k, top_k_per_group, unpivot_columns


Keep = Callable[[DataFrame], DataFrame]


def _as_it_is(frame: DataFrame) -> DataFrame:
    return frame


def _mean() -> Column:
    """The mean of counted values; null without any."""
    return F.sum(F.col("value") * F.col("n")) / F.sum(F.when(F.col("value").isNotNull(), F.col("n")))


def _dtype(t: T.DataType) -> str:
    return t.simpleString()


def schema_profile(raw: DataFrame) -> DataFrame:
    """Each column's 1-based position, exact name and short SQL type, with the table's row count."""
    rows = [
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column"), F.lit(_dtype(f.dataType)).alias("dtype"))
        for i, f in enumerate(raw.schema.fields, start=1)
    ]
    counted = raw.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(F.array(*rows)), "n_rows")


def missingness_report(raw: DataFrame) -> DataFrame:
    """Null count and percentage (2 dp) of every column, highest first."""
    fields = raw.schema.fields
    counted = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(f"`{f.name}`").isNull(), 1)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(F.lit(f.name).alias("column"), F.col(f"_m{i}").alias("missing_count"), F.lit(_dtype(f.dataType)).alias("dtype"))
        for i, f in enumerate(fields)
    ]
    out = counted.select(F.inline(F.array(*rows)), "_rows")
    pct = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(TF.safe_percent("missing_count", "_rows", 2))
    return out.select("column", "missing_count", pct.alias("missing_pct"), "dtype").orderBy(
        F.col("missing_pct").desc(), F.col("column").asc()
    )


def missingness_tiers(report: DataFrame, high: float = 70.0) -> DataFrame:
    """high (at least `high` percent missing), medium (above 0) or complete, with tier sizes."""
    tier = F.when(F.col("missing_pct") >= high, "high").when(F.col("missing_pct") > 0, "medium").otherwise("complete")
    tiered = report.select("column", "missing_pct", tier.alias("tier"))
    tiered = tiered.withColumn("_one", F.lit(1))
    return share_within(tiered, "_one", ["tier"], "_unused", total_out="columns_in_tier", digits=None).select(
        "column", "missing_pct", "tier", F.col("columns_in_tier").cast("bigint").alias("columns_in_tier")
    )


def numeric_profile(raw: DataFrame, columns: Sequence[str] = S.VALUE_COLUMNS, keep: Keep = _as_it_is) -> DataFrame:
    """Coverage, exact median, mean and maximum of value columns; zero, negative and huge values included."""
    counts = keep(unpivot_columns(raw, columns, cast="double").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    found = F.sum(F.when(F.col("value").isNotNull(), F.col("n")))
    stats = counts.groupBy("column").agg(F.sum("n").alias("_rows"), found.alias("non_null"), _mean().alias("mean"), F.max("value").alias("max"))
    # Columns of an empty export are reported too.
    names = raw.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    stats = names.join(stats, "column", "left").withColumn("non_null", F.coalesce("non_null", F.lit(0)).cast("bigint"))
    stats = stats.withColumn("coverage_pct", F.coalesce(F.lit(100.0) * F.col("non_null") / F.col("_rows"), F.lit(0.0)))
    out = with_exact_quantiles(stats, counts, ["column"], "value", {"median": 0.5}, count="n")
    return out.select("column", "non_null", "coverage_pct", "median", "mean", "max")


def categorical_profile(raw: DataFrame, columns: Sequence[str] = S.CATEGORY_COLUMNS, k: int = 5, keep: Keep = _as_it_is) -> DataFrame:
    """Distinct count and the k most frequent values of category columns.

    Values are compared as exact text; the percentage is over all rows, nulls included.
    """
    counts = keep(unpivot_columns(raw, columns, cast="string").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows")))
    totals = counts.groupBy("column").agg(F.count("value").alias("n_unique"), F.sum("n_rows").alias("_rows"))
    top = top_k_per_group(counts.where("value is not null"), ["column"], [F.col("n_rows").desc(), F.col("value").asc()], k)
    return top.join(totals, "column").select(
        "column",
        "n_unique",
        F.col("rank").cast("int").alias("rank"),
        "value",
        "n_rows",
        (F.lit(100.0) * F.col("n_rows") / F.col("_rows")).alias("pct"),
    )


def column_examples(raw: DataFrame, examples: Sequence[tuple[str, int]] = (("DT_DISPATCH", 5), ("DT_AWARD", 5), ("CPV", 10)), order_col: str = "ROW_NO") -> DataFrame:
    """The first non-null raw values of chosen columns in export order, as text."""
    parts = []
    for column, n in examples:
        first = (
            raw.where(F.col(column).isNotNull())
            .select(F.col(order_col).alias("_pos"), F.col(column).cast("string").alias("value"))
            .orderBy("_pos")
            .limit(n)
        )
        parts.append(first.select(F.lit(column).alias("column"), "_pos", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return top_k_per_group(out, ["column"], [F.col("_pos").asc()], max(n for _, n in examples), "position").select(
        "column", F.col("position").cast("int").alias("position"), "value"
    )


def column_cardinality(raw: DataFrame, columns: Sequence[str] = ("CPV", "WIN_NAME")) -> DataFrame:
    """Distinct non-null values, null count and null share (2 dp) of chosen columns."""
    columns = list(columns)
    counted = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_distinct(c).alias(f"_u{i}") for i, c in enumerate(columns)],
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    rows = [
        F.struct(F.lit(c).alias("column"), F.col(f"_u{i}").alias("n_unique"), F.col(f"_m{i}").alias("missing_count"))
        for i, c in enumerate(columns)
    ]
    out = counted.select(F.inline(F.array(*rows)), "_rows")
    pct = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(TF.safe_percent("missing_count", "_rows", 2))
    return out.select("column", "n_unique", "missing_count", pct.alias("missing_pct"))


def top_values(raw: DataFrame, columns: Sequence[str] = ("WIN_COUNTRY_CODE", "WIN_NAME"), k: int = 10) -> DataFrame:
    """The k most frequent stored values of each column (not split, not trimmed)."""
    pairs = unpivot_columns(raw, columns, cast="string").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    top = top_k_per_group(counts, ["column"], [F.col("n_rows").desc(), F.col("value").asc()], k)
    return top.select("column", F.col("rank").cast("int").alias("rank"), "value", "n_rows")


def key_duplication(raw: DataFrame) -> DataFrame:
    """Rows, distinct notices, distinct awards and rows per notice (2 dp)."""
    out = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("ID_NOTICE_CAN").alias("unique_notices"),
        F.count_distinct("ID_AWARD").alias("unique_awards"),
    )
    ratio = F.when(F.col("unique_notices") != 0, TF.round_half_up(F.col("total_rows") / F.col("unique_notices"), 2))
    return out.withColumn("avg_rows_per_notice", ratio)


def rows_by_year(raw: DataFrame) -> DataFrame:
    """Row count per publication year, in year order."""
    return (
        raw.where(F.col("YEAR").isNotNull())
        .groupBy(F.col("YEAR").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy("year")
    )


def notices_by_year(raw: DataFrame) -> DataFrame:
    """Distinct notices, rows with a notice id and rows per notice (2 dp), per publication year."""
    out = (
        raw.where(F.col("YEAR").isNotNull())
        .groupBy(F.col("YEAR").alias("year"))
        .agg(F.count_distinct("ID_NOTICE_CAN").alias("unique_contracts"), F.count("ID_NOTICE_CAN").alias("total_rows"))
    )
    ratio = F.when(F.col("unique_contracts") != 0, TF.round_half_up(F.col("total_rows") / F.col("unique_contracts"), 2))
    return out.withColumn("avg_rows_per_contract", ratio).orderBy("year")


def procedure_share_by_year(raw: DataFrame) -> DataFrame:
    """Distinct notices per publication year and exact procedure code, as a share (2 dp) of the year."""
    counts = (
        raw.where(F.col("YEAR").isNotNull() & F.col("TOP_TYPE").isNotNull())
        .groupBy(F.col("YEAR").alias("year"), F.col("TOP_TYPE").alias("top_type"))
        .agg(F.count_distinct("ID_NOTICE_CAN").alias("contracts"))
    )
    out = share_within(counts, "contracts", ["year"], "pct", total_out="total_year", digits=2)
    return out.select("year", "top_type", "contracts", F.col("total_year").cast("bigint").alias("total_year"), "pct")


def procedure_share_pivot(shares: DataFrame) -> DataFrame:
    """Year-by-procedure matrix of the shares; one column per code found, 0 where a year lacks it.

    Spark finds and sorts the distinct codes before pivoting (bounded by its pivot limit).
    """
    pivoted = shares.groupBy("year").pivot("top_type").agg(F.first(F.struct("pct")))
    codes = pivoted.columns[1:]
    # Codes may differ only in case ('OPE', 'ope'), so cells are addressed by position.
    pivoted = pivoted.toDF("year", *[f"_cell{i}" for i in range(len(codes))])
    cells = [F.when(F.col(f"_cell{i}").isNull(), F.lit(0.0)).otherwise(F.col(f"_cell{i}.pct")).alias(c) for i, c in enumerate(codes)]
    return pivoted.orderBy("year").select("year", *cells)


def _positive(column: str) -> Column:
    return F.when(F.col(column) > 0, F.col(column))


def value_distribution(raw: DataFrame, column: str = "VALUE_EURO_FIN_2", keep: Keep = _as_it_is) -> DataFrame:
    """Statistics of positive values (once per row), coverage over all rows; exact median and p99."""
    # All rows without a positive value share one count, under null.
    counts = keep(raw.groupBy(_positive(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    stats = counts.agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_values"),
        F.sum("n").alias("_rows"),
        F.min("value").alias("min"),
        _mean().alias("mean"),
        F.max("value").alias("max"),
    )
    stats = stats.withColumn("coverage_pct", F.when(F.col("_rows") > 0, F.lit(100.0) * F.col("n_values") / F.col("_rows")).otherwise(F.lit(0.0)))
    out = with_exact_quantiles(stats, counts, [], "value", {"median": 0.5, "p99": 0.99}, count="n")
    return out.select("n_values", "coverage_pct", "min", "median", "mean", "p99", "max")


def approx_value_profile(raw: DataFrame, column: str = "VALUE_EURO_FIN_2", accuracy: int = 10000) -> DataFrame:
    """As `value_distribution`, with median and p99 from a mergeable quantile sketch.

    The sketch's memory is bounded by `accuracy`; its rank error is at most
    n / accuracy. Counts, min, mean and max stay exact.
    """
    v = F.col(column)
    pos = F.when(v > 0, v)
    stats = raw.agg(
        F.count(pos).alias("n_values"),
        F.count(F.lit(1)).alias("_rows"),
        F.min(pos).alias("min"),
        F.percentile_approx(pos, [0.5, 0.99], accuracy).alias("_q"),
        F.avg(pos).alias("mean"),
        F.max(pos).alias("max"),
    )
    return stats.select(
        "n_values",
        F.when(F.col("_rows") > 0, F.lit(100.0) * F.col("n_values") / F.col("_rows")).otherwise(F.lit(0.0)).alias("coverage_pct"),
        "min",
        F.col("_q")[0].alias("median"),
        "mean",
        F.col("_q")[1].alias("p99"),
        "max",
    )


def approx_cardinality_profile(raw: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Exact non-null counts and estimated distinct counts of every column in one pass.

    Each column has one sketch of fixed size, merged across tasks. With 2**14 registers the
    standard error is 0.65 %, so estimates stay well within 5 %; a column with no values gives
    exactly 0.
    """
    fields = raw.schema.fields
    counted = raw.agg(
        *[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)],
        *[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(f"`{f.name}`").cast("string"), F.lit(sketch_bits))).alias(f"_u{i}") for i, f in enumerate(fields)],
    )
    rows = [F.struct(F.lit(f.name).alias("column"), F.col(f"_n{i}").alias("non_null"), F.col(f"_u{i}").alias("approx_n_unique")) for i, f in enumerate(fields)]
    return counted.select(F.inline(F.array(*rows)))


def value_by_year(raw: DataFrame, column: str = "VALUE_EURO_FIN_2", keep: Keep = _as_it_is) -> DataFrame:
    """Exact median, mean and total (and total in billions, 2 dp) of positive values per publication year."""
    valued = raw.where((F.col(column) > 0) & F.col("YEAR").isNotNull())
    counts = keep(valued.groupBy(F.col("YEAR").alias("year"), F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    agg = counts.groupBy("year").agg(_mean().alias("mean_value"), F.sum(F.col("value") * F.col("n")).alias("total_value"))
    out = with_exact_quantiles(agg, counts, ["year"], "value", {"median_value": 0.5}, count="n")
    return out.select(
        "year", "median_value", "mean_value", "total_value", TF.scale_and_round("total_value", 1e9, 2).alias("total_value_bn")
    ).orderBy("year")


def value_change_by_year(by_year: DataFrame) -> DataFrame:
    """Change of the median value from one year to the next, in percent (2 dp)."""
    prev = by_year.select((F.col("year") + 1).alias("year"), F.col("median_value").alias("prev_median_value"))
    joined = by_year.select("year", "median_value").join(prev, "year")
    change = TF.safe_percent(F.col("median_value") - F.col("prev_median_value"), "prev_median_value", 2)
    return joined.select("year", "median_value", "prev_median_value", change.alias("median_change_pct")).orderBy("year")


def top_countries_by_volume(raw: DataFrame, k: int = 15) -> DataFrame:
    """Top k buyer countries by distinct notices, with their summed raw notice value in billions."""
    out = (
        raw.where(F.col("ISO_COUNTRY_CODE").isNotNull())
        .groupBy(F.col("ISO_COUNTRY_CODE").alias("iso_country_code"))
        .agg(
            F.count_distinct("ID_NOTICE_CAN").alias("unique_contracts"),
            (F.coalesce(F.sum("VALUE_EURO_FIN_2"), F.lit(0.0)) / F.lit(1e9)).alias("total_value_bn"),
        )
    )
    return top_k(out, [F.col("unique_contracts").desc(), F.col("iso_country_code").asc()], k)


def top_cpv_divisions(raw: DataFrame, k: int = 15) -> DataFrame:
    """Top k CPV divisions by distinct notices, with display names and labels."""
    out = (
        raw.where(F.col("CPV").isNotNull())
        .groupBy(TF.cpv_division("CPV").alias("cpv_division"))
        .agg(F.count_distinct("ID_NOTICE_CAN").alias("unique_contracts"))
    )
    top = top_k(out, [F.col("unique_contracts").desc(), F.col("cpv_division").asc()], k)
    named = top.withColumn("category_name", TF.cpv_display_name("cpv_division"))
    return named.select(
        "cpv_division", "unique_contracts", "category_name", TF.cpv_display_label("cpv_division", "category_name").alias("label")
    )


def vendor_name_variants(raw: DataFrame) -> DataFrame:
    """Vendor keys written in several ways: distinct raw spellings and rows per key.

    Rows are first counted per exact spelling, so the key is computed once per
    distinct spelling rather than once per row.
    """
    spellings = raw.where(F.col("WIN_NAME").isNotNull()).groupBy("WIN_NAME").agg(F.count(F.lit(1)).alias("_rows"))
    keyed = spellings.withColumn("vendor_key", TF.vendor_key("WIN_NAME"))
    return keyed.groupBy("vendor_key").agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("_rows").cast("bigint").alias("n_rows"))


def trim_value_outliers(raw: DataFrame, column: str = "VALUE_EURO_FIN_2", fraction: float = 0.99, key: str = "ROW_NO", keep: Keep = _as_it_is) -> DataFrame:
    """Rows whose positive value is at most the exact `fraction` quantile of positive values.

    Rows with other values are removed (unlike capping, which keeps them).
    """
    positive = raw.where(F.col(column) > 0).select(key, column)
    counts = keep(positive.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))
    q = exact_quantiles(counts, [], "value", {"_cut": fraction}, count="n")
    return attach_one_row(positive, q).where(F.col(column) <= F.col("_cut")).select(key, column)
