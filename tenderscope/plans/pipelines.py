"""End-to-end jobs: clean the export, load the landing table, refresh the marts, apply updates.

Each job takes the locations it reads and writes as arguments. Work runs on the
executors; only counts, check results and one-row metadata reach the Spark driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderscope import functions as TF
from tenderscope import schema as S
from tenderscope.operators import checks as C
from tenderscope.operators.cleaning import (
    drop_sparse_columns,
    engineer_features,
    filter_cancelled,
    first_live_rows,
    flag_first_award,
    lower_case_names,
    repair_values,
    upper_case_names,
)
from tenderscope.operators.relational import mark_members
from tenderscope.plans import models as M
from tenderscope.plans import reports as R
from tenderscope.sources import tables
from tenderscope.sources.export import number_in_file_order, read_csv_export, read_load_log, write_csv_export

LOG = logging.getLogger(__name__)


# ---------------------------------------------------------------------------
# Cleaning


def clean_contracts(raw: DataFrame, cap: float = S.VALUE_CAP, pad_cpv: bool = False) -> DataFrame:
    """Cleaned, typed award rows with derived features and a first-row flag per notice."""
    repaired = repaired_rows(raw, cap, pad_cpv)
    return flag_first_award(repaired, "id_notice_can", "row_no")


def repaired_rows(raw: DataFrame, cap: float = S.VALUE_CAP, pad_cpv: bool = False) -> DataFrame:
    """Cleaned, typed award rows with derived features, without the first-row flag."""
    live = filter_cancelled(drop_sparse_columns(raw))
    return engineer_features(repair_values(lower_case_names(live), cap), pad_cpv=pad_cpv)


@dataclass
class CleaningResult:
    """What a cleaning run wrote and what it removed and flagged."""

    path: str
    checks: DataFrame
    raw_rows: int
    cancelled_rows: int
    rows_kept: int
    notices_flagged: int


def run_cleaning(
    spark: SparkSession,
    raw: DataFrame,
    output_path: str,
    cap: float = S.VALUE_CAP,
    partition_by: list[str] | None = None,
) -> CleaningResult:
    """Cleans raw rows, validates them and overwrites the cleaned Parquet dataset.

    The checks need only the publication year and the notice value, so they run
    as a narrow scan before anything is written; a failed error-level check raises
    `CheckFailed` and nothing is written. The removed and flagged counts come from
    one narrow aggregate, which stays exact when tasks or stages are re-run after
    an executor is lost. `partition_by` (for example `["award_year"]`) lays the
    dataset out in folders that later filters on those columns skip.
    """
    # The cleaned rows are these repaired rows plus the flag, so checking them
    # reads only the columns the checks name.
    checks = spark.createDataFrame(C.cleaned_checks(repaired_rows(raw, cap, False)).collect(), C.CHECK_SCHEMA)
    C.enforce(checks)
    summary = cleaning_summary(raw).first()
    writer = clean_contracts(raw, cap).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(output_path)
    return CleaningResult(
        output_path,
        checks,
        int(summary["raw_rows"]),
        int(summary["cancelled_rows"]),
        int(summary["rows_kept"]),
        int(summary["notices_flagged"]),
    )


def cleaning_summary(raw: DataFrame) -> DataFrame:
    """Raw rows, cancelled rows dropped, rows kept and notices flagged, in one aggregate pass.

    Notices flagged are the distinct non-null notice ids among kept rows, plus one
    when a kept row has no id (all such rows form one notice).
    """
    live = ~F.col("CANCELLED").eqNullSafe(1)
    out = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("CANCELLED") == 1, 1)).alias("cancelled_rows"),
        F.count_distinct(F.when(live, F.col("ID_NOTICE_CAN"))).alias("_ids"),
        F.max(F.when(live & F.col("ID_NOTICE_CAN").isNull(), 1).otherwise(0)).alias("_null_id"),
    )
    return out.select(
        "raw_rows",
        "cancelled_rows",
        (F.col("raw_rows") - F.col("cancelled_rows")).alias("rows_kept"),
        (F.col("_ids") + F.col("_null_id")).cast("bigint").alias("notices_flagged"),
    )


def export_encoding(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows in warehouse export form: upper-case names, Y/N flags, ISO date text, no NaN."""
    cols = []
    for f in cleaned.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = TF.boolean_to_yn(c)
        elif isinstance(f.dataType, T.DateType):
            c = TF.date_to_iso(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = TF.nan_to_null(c)
        cols.append(c.alias(f.name.upper()))
    return cleaned.select(*cols)


def csv_round_trip(raw: DataFrame, run_path: str, rows_per_file: int = 500_000) -> DataFrame:
    """Writes the export as CSV without row numbers, reads it back and compares every row.

    Rows are compared by 128 bits of hashes over all their values, so that only those travel.
    Rows that differ are stored whole under `run_path` and stop the job. Returns the rows
    read, with their place in the files as FILE_POSITION.
    """
    spark = raw.sparkSession
    write_csv_export(raw, f"{run_path}/csv", rows_per_file)
    read_csv_export(spark, f"{run_path}/csv").withColumnRenamed("ROW_NO", "FILE_POSITION").write.parquet(f"{run_path}/read")
    back = spark.read.parquet(f"{run_path}/read")

    values = [c for c in raw.columns if c != "ROW_NO"]
    # Hashes pass over nulls, so each value comes with whether it is one.
    hashes = F.struct(*[F.xxhash64(*[x for c in order for x in (F.col(c).isNull(), F.col(c))]).alias(name) for name, order in (("a", values), ("b", values[::-1]))])
    raw.select("ROW_NO", hashes.alias("written")).orderBy("ROW_NO").write.parquet(f"{run_path}/source")
    source = number_in_file_order(spark.read.parquet(f"{run_path}/source"), "FILE_POSITION")
    pairs = source.join(back.select("FILE_POSITION", hashes.alias("found")), "FILE_POSITION", "full")
    changed = tables.write_dataset(pairs.where(~F.col("written").eqNullSafe(F.col("found"))).select("FILE_POSITION", "ROW_NO"), f"{run_path}/changed")
    if changed:
        whole = [df.select(key, F.struct(*values).alias(name)) for df, key, name in ((raw, "ROW_NO", "written"), (back, "FILE_POSITION", "found"))]
        differing = spark.read.parquet(f"{run_path}/changed").join(whole[0], "ROW_NO", "left").join(whole[1], "FILE_POSITION", "left")
        differing.select("FILE_POSITION", "written", "found").write.parquet(f"{run_path}/differing")
    C.row_count_check(0, changed, "rows changed by CSV")
    return back.select("FILE_POSITION", *values)


# ---------------------------------------------------------------------------
# Loading


def landing_rows(cleaned: DataFrame) -> DataFrame:
    """The landing-table form of cleaned rows: upper-case names, real types, NaN as null, load time."""
    typed = cleaned.select(
        *[
            TF.nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in cleaned.schema.fields
        ]
    )
    return tables.with_load_timestamp(upper_case_names(typed))


def load_contracts(
    spark: SparkSession,
    cleaned_path: str,
    landing_path: str,
    log_path: str,
    log_history_path: str | None = None,
    table_name: str = S.LANDING_TABLE_NAME,
) -> DataFrame:
    """Replaces the landing table with the cleaned rows, reconciles its row count and logs the load.

    Returns the one row appended to the load log. The log at `log_path` starts
    as a copy of `log_history_path` (earlier loads); a copy that was stopped half way is made again. LOAD_ID is
    one more than the largest id already logged. A rerun replaces the landing
    table and appends exactly one more log row.
    """
    cleaned = spark.read.parquet(cleaned_path)
    written = tables.write_dataset(landing_rows(cleaned), landing_path, mode="overwrite")
    stored = tables.table_row_count(spark, landing_path)
    C.row_count_check(written, stored, table_name)

    if not tables.path_exists(spark, f"{log_path}/_SUCCESS"):
        history = read_load_log(spark, log_history_path) if log_history_path else spark.createDataFrame([], S.LOAD_LOG_SCHEMA)
        history.write.mode("overwrite").parquet(log_path)
    next_id = int(read_load_log(spark, log_path).agg(F.coalesce(F.max("LOAD_ID"), F.lit(0)) + 1).first()[0])
    entry = spark.range(1).select(
        F.lit(next_id).cast("bigint").alias("LOAD_ID"),
        F.lit(table_name).alias("TABLE_NAME"),
        F.lit(stored).cast("bigint").alias("ROWS_LOADED"),
        F.current_timestamp().alias("LOADED_AT"),
        F.lit(cleaned_path).alias("SOURCE_FILE"),
    )
    entry.write.mode("append").parquet(log_path)
    return read_load_log(spark, log_path).where(F.col("LOAD_ID") == next_id)


def check_landing(landing: DataFrame, report_path: str) -> DataFrame:
    """Tests the landing table's key columns, stores the results and stops the job if one failed.

    All results are stored before `CheckFailed` is raised. A failed warning only shows there.
    """
    tables.write_dataset(C.source_checks(landing), report_path)
    return C.enforce(landing.sparkSession.read.parquet(report_path))


def split_failing_rows(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows that pass the error-level tests, and the others with an array of failures.

    A row fails 'not_null' on a missing notice id, year or buyer country and 'year_range' on
    a publication year outside the covered ones.
    """
    required = [c for c, severity in C.SOURCE_NOT_NULL if severity == "error"]
    tests = [("not_null", c, F.col(c.lower()).isNull()) for c in required]
    tests.append(("year_range", "YEAR", ~F.col("year").between(S.FIRST_YEAR, S.LAST_YEAR)))
    found = F.array(*[F.when(failed, F.struct(F.lit(check).alias("check"), F.lit(column).alias("column"))) for check, column, failed in tests])
    tested = cleaned.withColumn("failures", F.filter(found, lambda x: x.isNotNull()))
    return tested.where(F.size("failures") == 0).drop("failures"), tested.where(F.size("failures") > 0)


def load_with_quarantine(spark: SparkSession, raw: DataFrame, run_path: str, landing_path: str, quarantine_path: str, log_path: str, log_history_path: str | None = None) -> DataFrame:
    """Loads the cleaned rows that pass the error-level tests and sets the others aside.

    The first row of each notice is flagged among the loaded rows. The test results,
    warnings included, are stored under `run_path` before the landing table is replaced; an
    error that is left stops the load there. Returns one row per failed test of a row.
    """
    good, bad = split_failing_rows(repaired_rows(raw))
    tables.write_dataset(bad, quarantine_path)
    tables.write_dataset(flag_first_award(good, "id_notice_can", "row_no"), f"{run_path}/passing")
    checks = check_landing(landing_rows(spark.read.parquet(f"{run_path}/passing")), f"{run_path}/checks")
    for r in checks.where("not passed").collect():
        LOG.warning("%s: %d loaded rows fail %s", r["column"], r["failures"], r["check"])
    load_contracts(spark, f"{run_path}/passing", landing_path, log_path, log_history_path)
    failed = spark.read.parquet(quarantine_path).select("row_no", "id_notice_can", F.inline("failures"))
    return failed.select("row_no", "check", "column", "id_notice_can")


def last_load(log: DataFrame) -> DataFrame:
    """Per table (names compared without case, returned upper-case): number of loads and the latest load.

    The latest load is the one with the latest LOADED_AT, ties broken by the larger LOAD_ID.
    """
    named = log.withColumn("table_name", F.upper(F.col("TABLE_NAME")))
    latest = F.max_by(F.struct("LOAD_ID", "LOADED_AT", "ROWS_LOADED"), F.struct("LOADED_AT", "LOAD_ID"))
    out = named.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_loads"), latest.alias("_last"))
    return out.select(
        "table_name",
        "n_loads",
        F.col("_last.LOAD_ID").alias("last_load_id"),
        F.col("_last.LOADED_AT").alias("last_loaded_at"),
        F.col("_last.ROWS_LOADED").alias("rows_loaded"),
    )


# ---------------------------------------------------------------------------
# Models and marts


def notices(raw: DataFrame) -> DataFrame:
    """Raw rows through cleaning and staging to one row per notice."""
    return M.notices_from_cleaned(repaired_rows(first_live_rows(raw), S.VALUE_CAP, False))


def enriched_notices(raw: DataFrame) -> DataFrame:
    """Raw rows through cleaning, staging, the notice grain and enrichment."""
    return M.enrich_contracts(notices(raw))


def country_spend_from_raw(raw: DataFrame, k: int = 15) -> DataFrame:
    """From raw rows to the top-k country spending report in one plan."""
    return R.spend_by_country(M.mart_spending_overview(enriched_notices(raw)), k)


# ---------------------------------------------------------------------------
# Delta exports


def latest_versions(updates: DataFrame, key: str = "ID_AWARD", ts: str = "EXPORTED_AT") -> DataFrame:
    """One row per key: its version with the latest export time.

    Versions with equal key and time are identical copies, so any one of them wins.
    Ranking with a `row_number() = 1` filter lets Spark keep one row per key in each
    task before the shuffle, so a key with many versions never reaches one task whole.
    """
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    return updates.where(F.col(key).isNotNull()).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_award_updates(base: DataFrame, updates: DataFrame, key: str = "ID_AWARD", ts: str = "EXPORTED_AT", order_col: str = "ROW_NO") -> DataFrame:
    """Upserts the delta export into the export by award id, keeping each award's latest version.

    A winning version replaces every base row with its award id by one row holding
    the winner's values, its export time and the smallest position of the replaced
    rows; an award id new to the base is added without a position. Other rows,
    including rows without an award id, keep their values and get no export time.
    If the base already carries export times (an earlier merge), a base version
    that is at least as new as the update is kept. Applying the same updates twice
    gives the same table.
    """
    if ts not in base.columns:
        base = base.withColumn(ts, F.lit(None).cast("timestamp"))
    columns = base.columns
    winners = latest_versions(updates, key, ts)

    # Only awards of the delta are grouped; the rest of the export passes by.
    identified = base.where(F.col(key).isNotNull())
    existing = (
        identified.join(winners.select(key), key, "left_semi")
        .groupBy(key)
        .agg(F.min(order_col).alias("_first_pos"), F.max(ts).alias("_base_ts"))
    )
    candidates = winners.join(existing, key, "left")
    # An update applies unless the base already holds a version at least as new.
    applies = F.col("_base_ts").isNull() | (F.col(ts) > F.col("_base_ts"))
    applied = candidates.where(applies).withColumn(order_col, F.col("_first_pos")).select(*columns)
    untouched = mark_members(base, applied.select(key), key, "_replaced").where(~F.col("_replaced")).select(*columns)
    return untouched.unionByName(applied)
