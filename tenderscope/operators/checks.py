"""Data-quality checks.

Each check set returns rows of (check, column, severity, failures, passed) from
a single aggregate pass; `enforce` raises when an error-level check fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderscope import schema as S

CHECK_SCHEMA = "check string, column string, severity string, failures bigint, passed boolean"


class CheckFailed(RuntimeError):
    """An error-level data-quality check did not pass."""


def _check_rows(df: DataFrame, specs: list[tuple[str, str, str, Column]]) -> DataFrame:
    """One aggregate pass computing each check's failure count, unpivoted to one row per check."""
    if not specs:
        return df.sparkSession.createDataFrame([], CHECK_SCHEMA)
    counted = df.agg(*[expr.cast("bigint").alias(f"_f{i}") for i, (_, _, _, expr) in enumerate(specs)])
    rows = [
        F.struct(
            F.lit(check).alias("check"),
            F.lit(column).alias("column"),
            F.lit(severity).alias("severity"),
            F.col(f"_f{i}").alias("failures"),
        )
        for i, (check, column, severity, _) in enumerate(specs)
    ]
    return counted.select(F.inline(F.array(*rows))).withColumn("passed", F.col("failures") == 0)


def cleaned_checks(
    df: DataFrame,
    required: Sequence[str] = S.REQUIRED_COLUMNS,
    year_col: str = "year",
    value_col: str = "value_euro_fin_2",
    first_year: int = S.FIRST_YEAR,
    last_year: int = S.LAST_YEAR,
) -> DataFrame:
    """Checks cleaned rows before they are written.

    required_column: 1 failure when a required column is absent. year_range:
    non-null publication years outside the range. non_negative: notice values
    below zero (null passes). A check on an absent column counts 1 failure.
    """
    present = set(df.columns)
    specs: list[tuple[str, str, str, Column]] = [
        ("required_column", c, "error", F.lit(0 if c in present else 1)) for c in required
    ]
    if year_col in present:
        y = F.col(year_col)
        specs.append(("year_range", year_col, "error", F.count(F.when(~y.between(first_year, last_year), 1))))
    else:
        specs.append(("year_range", year_col, "error", F.lit(1)))
    if value_col in present:
        specs.append(("non_negative", value_col, "error", F.count(F.when(F.col(value_col) < 0, 1))))
    else:
        specs.append(("non_negative", value_col, "error", F.lit(1)))
    return _check_rows(df, specs)


def not_null_checks(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """'not_null' checks: (column, severity) pairs; failures count null rows."""
    specs = [("not_null", c, sev, F.count(F.when(F.col(c).isNull(), 1))) for c, sev in columns]
    return _check_rows(df, specs)


# Landing-table columns that must be present on every row, with the check's severity.
SOURCE_NOT_NULL = [
    ("ID_NOTICE_CAN", "error"),
    ("YEAR", "error"),
    ("ISO_COUNTRY_CODE", "error"),
    ("TOP_TYPE", "warn"),
]


def source_checks(landing: DataFrame, columns: Sequence[tuple[str, str]] = SOURCE_NOT_NULL) -> DataFrame:
    """Not-null tests on the landing table's key columns; a missing procedure code only warns."""
    return not_null_checks(landing, columns)


def row_count_check(expected: int, actual: int, table: str) -> None:
    """Raises when a table does not hold the number of rows that was written to it."""
    if expected != actual:
        raise CheckFailed(f"{table}: {actual} rows found, {expected} written")


def enforce(checks: DataFrame) -> DataFrame:
    """Raises `CheckFailed` if any error-level check failed; returns the checks otherwise.

    Only the small check table reaches the Spark driver.
    """
    failed = [r for r in checks.where((F.col("severity") == "error") & ~F.col("passed")).collect()]
    if failed:
        detail = ", ".join(f"{r['check']}({r['column']})={r['failures']}" for r in failed)
        raise CheckFailed(f"error-level checks failed: {detail}")
    return checks
