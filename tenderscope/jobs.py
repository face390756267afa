"""Runnable jobs: each takes a session and the folder holding the source tables and returns a DataFrame.

The folder holds `award_rows.parquet` (the raw export), `award_updates.parquet`
(the later delta export) and `load_log.parquet` (earlier loads). Jobs that write
tables (cleaned data, landing table, marts, stream state) write them under a
fresh folder in the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderscope import session as SS
from tenderscope.operators import cleaning as CL
from tenderscope.operators import checks as C
from tenderscope.plans import dependencies as DP
from tenderscope.plans import history as H
from tenderscope.plans import mart_store as MS
from tenderscope.plans import models as M
from tenderscope.plans import notice_counts as NC
from tenderscope.plans import pipelines as P
from tenderscope.plans import profiling as PR
from tenderscope.plans import publishing as PB
from tenderscope.plans import reports as R
from tenderscope.plans import vendors as V
from tenderscope.sources import export as X
from tenderscope.streaming import updates as U


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return X.read_raw_export(spark, X.table_path(root, "award_rows"))


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    """The enriched notice layer, written once per run so every mart and report branch reads it
    instead of recomputing the notice grain from the raw export."""
    path = f"{SS.new_run_dir(spark, 'layers')}/enriched_notices"
    P.enriched_notices(_raw(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return M.stage_contracts(P.clean_contracts(_raw(spark, root)))


def _kept(spark: SparkSession):
    """A function that writes a frame once and returns the written one."""

    def keep(frame: DataFrame) -> DataFrame:
        path = f"{SS.new_run_dir(spark, 'counts')}/counts"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    return keep


# Marts with exact medians read their notices more than once; the others need one pass.
READ_TWICE = {"mart_spending_overview", "mart_monthly_trends"}


def _mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Builds one mart from the raw export, writes it as a table and returns the written table."""
    path = f"{SS.new_run_dir(spark, 'marts')}/{name}"
    notices = _enriched(spark, root) if name in READ_TWICE else P.enriched_notices(_raw(spark, root))
    M.MARTS[name](notices).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reading and cleaning ------------------------------------------------------


def read_raw_export(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root)


def export_head(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    return X.export_head(_raw(spark, root), n)


def csv_export_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Writes the export as CSV and returns what is read back, once no row differs."""
    return P.csv_round_trip(_raw(spark, root), SS.new_run_dir(spark, "csv"))


def union_extracts(spark: SparkSession, root: str) -> DataFrame:
    rows = X.read_stored_export(spark, X.table_path(root, "award_rows"))
    updates = X.read_award_updates(spark, X.table_path(root, "award_updates"))
    return X.union_extracts(rows, updates)


def flag_first_award(spark: SparkSession, root: str) -> DataFrame:
    live = CL.filter_cancelled(_raw(spark, root)).select("ROW_NO", "ID_NOTICE_CAN")
    return CL.flag_first_award(live, "ID_NOTICE_CAN", "ROW_NO")


def clean_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Runs the cleaning job (checks, then an overwrite of the cleaned dataset) and returns the written rows."""
    out = f"{SS.new_run_dir(spark, 'cleaned')}/contract_awards"
    result = P.run_cleaning(spark, _raw(spark, root), out)
    return spark.read.parquet(result.path)


def engineer_features(spark: SparkSession, root: str) -> DataFrame:
    return P.repaired_rows(_raw(spark, root)).select("row_no", *CL.FEATURE_COLUMNS)


def cleaned_checks(spark: SparkSession, root: str) -> DataFrame:
    return C.cleaned_checks(P.repaired_rows(_raw(spark, root)))


def cleaning_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.cleaning_summary(_raw(spark, root))


def export_encoding(spark: SparkSession, root: str) -> DataFrame:
    return P.export_encoding(P.clean_contracts(_raw(spark, root)))


# Loading -------------------------------------------------------------------


def load_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Cleans the export, loads it into a fresh landing table and returns the new load-log row."""
    run = SS.new_run_dir(spark, "load")
    cleaned = P.run_cleaning(spark, _raw(spark, root), f"{run}/contract_awards")
    return P.load_contracts(
        spark,
        cleaned.path,
        landing_path=f"{run}/ted_contracts",
        log_path=f"{run}/load_log",
        log_history_path=X.table_path(root, "load_log"),
    )


def load_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Loads the rows that pass all error-level tests and returns the failures of those set aside."""
    run = SS.new_run_dir(spark, "quarantine")
    return P.load_with_quarantine(spark, _raw(spark, root), run, f"{run}/ted_contracts", f"{run}/quarantine", f"{run}/load_log", X.table_path(root, "load_log"))


def source_checks(spark: SparkSession, root: str) -> DataFrame:
    landing = P.landing_rows(P.repaired_rows(_raw(spark, root)))
    return C.source_checks(landing)


def last_load(spark: SparkSession, root: str) -> DataFrame:
    return P.last_load(X.read_load_log(spark, X.table_path(root, "load_log")))


def merge_award_updates(spark: SparkSession, root: str) -> DataFrame:
    """Merges the delta export into the export, writes the merged landing table and returns it."""
    rows = X.read_stored_export(spark, X.table_path(root, "award_rows"))
    updates = X.read_award_updates(spark, X.table_path(root, "award_updates"))
    path = f"{SS.new_run_dir(spark, 'merged')}/ted_contracts"
    P.merge_award_updates(rows, updates).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def award_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the version history of every award and returns it."""
    path = f"{SS.new_run_dir(spark, 'history')}/award_history"
    H.award_history(_raw(spark, root), X.read_award_updates(spark, X.table_path(root, "award_updates"))).write.parquet(path)
    return spark.read.parquet(path)


def stream_award_updates(spark: SparkSession, root: str) -> DataFrame:
    """Streams the delta export into a fresh landing table and returns the table once the stream is read."""
    run = SS.new_run_dir(spark, "stream")
    U.init_landing(spark, X.read_stored_export(spark, X.table_path(root, "award_rows")), f"{run}/landing")
    # A pattern, because a stream reads a folder or a pattern but no path of a single file.
    table = X.table_path(root, "award_updates")
    q = U.start_update_stream(spark, f"{table[:-1]}[{table[-1]}]", f"{run}/landing", f"{run}/checkpoint")
    q.awaitTermination()
    return U.read_landing(spark, f"{run}/landing")


# Models and marts ----------------------------------------------------------


def stage_contracts(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root)


def notice_grain(spark: SparkSession, root: str) -> DataFrame:
    return P.notices(_raw(spark, root))


def enrich_contracts(spark: SparkSession, root: str) -> DataFrame:
    return P.enriched_notices(_raw(spark, root))


def mart_spending_overview(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "mart_spending_overview")


def mart_monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "mart_monthly_trends")


def mart_procedure_trends(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "mart_procedure_trends")


def mart_sme_participation(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "mart_sme_participation")


def mart_vendor_concentration(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "mart_vendor_concentration")


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the five named mart tables by those of the export."""
    return PB.refresh_marts(_raw(spark, root), SS.new_run_dir(spark, "marts"))


def restate_marts(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the five named mart tables by those with the delta export merged in and returns how spending changed."""
    run = SS.new_run_dir(spark, "restated")
    merged = H.merged_notices(merge_award_updates(spark, root))
    merged.write.parquet(f"{run}/notices")
    after = spark.read.parquet(f"{run}/notices")
    PB.publish_marts(after, run)
    return H.spending_change(P.enriched_notices(_raw(spark, root)), after)


def update_marts(spark: SparkSession, root: str) -> DataFrame:
    """Builds and stores the marts, applies the delta export to them and returns the spending rows that changed."""
    store = MS.MartStore(spark, SS.new_run_dir(spark, "mart-store"))
    store.create(X.read_stored_export(spark, X.table_path(root, "award_rows")))
    changed = store.apply(X.read_award_updates(spark, X.table_path(root, "award_updates")))
    return changed.select(*M.SPENDING_KEYS, "change", "total_contracts", "total_value_eur", "median_value_eur", "avg_offers", "sme_contracts")


# Reports -------------------------------------------------------------------


def country_spend_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return P.country_spend_from_raw(_raw(spark, root))


def spend_by_country(spark: SparkSession, root: str) -> DataFrame:
    return R.spend_by_country(_mart(spark, root, "mart_spending_overview"))


def sme_rate_by_year(spark: SparkSession, root: str) -> DataFrame:
    return R.sme_rate_by_year(_mart(spark, root, "mart_sme_participation"))


def procedure_mix_by_year(spark: SparkSession, root: str) -> DataFrame:
    return R.procedure_mix_by_year(_mart(spark, root, "mart_procedure_trends"))


def top_vendors(spark: SparkSession, root: str) -> DataFrame:
    return R.top_vendors(_mart(spark, root, "mart_vendor_concentration"))


def top_vendors_normalized(spark: SparkSession, root: str) -> DataFrame:
    return R.top_vendors_normalized(_mart(spark, root, "mart_vendor_concentration"))


def top_vendor_share(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return R.top_vendor_share(_mart(spark, root, "mart_vendor_concentration"), n)


def vendor_hhi_by_year(spark: SparkSession, root: str) -> DataFrame:
    return R.vendor_hhi_by_year(_mart(spark, root, "mart_vendor_concentration"))


def award_lag_days(spark: SparkSession, root: str) -> DataFrame:
    return R.award_lag_days(P.notices(_raw(spark, root)))


def buyer_repeat_vendors(spark: SparkSession, root: str) -> DataFrame:
    return R.buyer_repeat_vendors(P.enriched_notices(_raw(spark, root)))


def procedure_share_change(spark: SparkSession, root: str) -> DataFrame:
    return R.procedure_share_change(R.procedure_mix_by_year(_mart(spark, root, "mart_procedure_trends")))


def single_bidder_share(spark: SparkSession, root: str) -> DataFrame:
    return R.single_bidder_share(_mart(spark, root, "mart_procedure_trends"))


def award_level_vendor_spend(spark: SparkSession, root: str) -> DataFrame:
    return R.award_level_vendor_spend(M.stage_contracts(P.repaired_rows(_raw(spark, root))))


def reports_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Writes the export as CSV without row numbers and runs everything from that CSV to the reports."""
    run = SS.new_run_dir(spark, "from-csv")
    X.write_csv_export(X.read_stored_export(spark, X.table_path(root, "award_rows")), f"{run}/csv")
    return PB.reports_from_csv(spark, f"{run}/csv", run)


def similar_vendors(spark: SparkSession, root: str) -> DataFrame:
    path = f"{SS.new_run_dir(spark, 'vendors')}/keys"
    V.vendor_key_counts(_raw(spark, root)).write.parquet(path)
    return V.similar_vendors(spark.read.parquet(path))


def vendor_groups(spark: SparkSession, root: str) -> DataFrame:
    """Spending of vendors after those with nearly alike names are merged."""
    return V.vendor_groups(_enriched(spark, root), similar_vendors(spark, root), SS.new_run_dir(spark, "vendor-groups"))


def procedure_shift_test(spark: SparkSession, root: str) -> DataFrame:
    return R.procedure_shift_test(_mart(spark, root, "mart_procedure_trends"))


# The first day of each month from January to August 2024, when the delta was exported.
KNOWN_ON = tuple(date(2024, month, 1) for month in range(1, 9))


def spend_as_known(spark: SparkSession, root: str, dates: tuple[date, ...] = KNOWN_ON) -> DataFrame:
    rows = X.read_stored_export(spark, X.table_path(root, "award_rows"))
    return H.spend_as_known(rows, X.read_award_updates(spark, X.table_path(root, "award_updates")), list(dates))


# Profiles ------------------------------------------------------------------


def schema_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.schema_profile(_raw(spark, root))


def missingness_report(spark: SparkSession, root: str) -> DataFrame:
    return PR.missingness_report(_raw(spark, root))


def missingness_tiers(spark: SparkSession, root: str) -> DataFrame:
    return PR.missingness_tiers(PR.missingness_report(_raw(spark, root)))


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.numeric_profile(_raw(spark, root), keep=_kept(spark))


def categorical_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.categorical_profile(_raw(spark, root), keep=_kept(spark))


def column_examples(spark: SparkSession, root: str) -> DataFrame:
    return PR.column_examples(_raw(spark, root))


def column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return PR.column_cardinality(_raw(spark, root))


def top_values(spark: SparkSession, root: str) -> DataFrame:
    return PR.top_values(_raw(spark, root))


def notice_row_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return H.notice_row_conflicts(_staged(spark, root))


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    return DP.column_dependencies(_enriched(spark, root), SS.new_run_dir(spark, "dependencies"))


def distinct_notices_cube(spark: SparkSession, root: str) -> DataFrame:
    """Stores sketches of the notices and answers every grain from them."""
    path = f"{SS.new_run_dir(spark, 'notice-counts')}/sketches"
    NC.notice_sketches(_raw(spark, root)).write.parquet(path)
    return NC.distinct_notices(spark.read.parquet(path))


def key_duplication(spark: SparkSession, root: str) -> DataFrame:
    return PR.key_duplication(_raw(spark, root))


def rows_by_year(spark: SparkSession, root: str) -> DataFrame:
    return PR.rows_by_year(_raw(spark, root))


def notices_by_year(spark: SparkSession, root: str) -> DataFrame:
    return PR.notices_by_year(_raw(spark, root))


def procedure_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    return PR.procedure_share_by_year(_raw(spark, root))


def procedure_share_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The matrix in a session of its own that tells columns apart by case, as codes may differ only in that."""
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return PR.procedure_share_pivot(PR.procedure_share_by_year(_raw(exact, root)))


def value_distribution(spark: SparkSession, root: str) -> DataFrame:
    return PR.value_distribution(_raw(spark, root), keep=_kept(spark))


def approx_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.approx_value_profile(_raw(spark, root))


def approx_cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.approx_cardinality_profile(_raw(spark, root))


def value_by_year(spark: SparkSession, root: str) -> DataFrame:
    return PR.value_by_year(_raw(spark, root), keep=_kept(spark))


def value_change_by_year(spark: SparkSession, root: str) -> DataFrame:
    return PR.value_change_by_year(PR.value_by_year(_raw(spark, root), keep=_kept(spark)))


def top_countries_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return PR.top_countries_by_volume(_raw(spark, root))


def top_cpv_divisions(spark: SparkSession, root: str) -> DataFrame:
    return PR.top_cpv_divisions(_raw(spark, root))


def vendor_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return PR.vendor_name_variants(_raw(spark, root))


def trim_value_outliers(spark: SparkSession, root: str) -> DataFrame:
    return PR.trim_value_outliers(_raw(spark, root), keep=_kept(spark))
