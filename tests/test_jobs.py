"""Checks that fail on bad input, the load and its log, the merge of updates and the update stream."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import compare_rows, data_dir
from pyspark.sql import functions as F
from rows import notice_rows, raw_frame

from tenderscope import schema as S
from tenderscope.operators import checks as C
from tenderscope.plans import pipelines as P
from tenderscope.sources import export as X
from tenderscope.sources import tables
from tenderscope.streaming import updates as U


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="tenderscope-job-")


def _checks(df):
    return {(r["check"], r["column"]): (r["failures"], r["passed"]) for r in df.collect()}


def test_cleaned_checks_pass_on_good_rows(spark):
    cleaned = P.clean_contracts(raw_frame(spark, notice_rows(1, 1, 3)))
    assert all(passed for _, passed in _checks(C.cleaned_checks(cleaned)).values())


def test_cleaned_checks_fail_on_bad_rows(spark):
    cleaned = P.clean_contracts(raw_frame(spark, notice_rows(1, 1, YEAR=2024) + notice_rows(5, 2)))
    bad = cleaned.withColumn("value_euro_fin_2", F.lit(-1.0)).drop("dt_award")
    got = _checks(C.cleaned_checks(bad))
    assert got[("year_range", "year")] == (1, False)
    assert got[("non_negative", "value_euro_fin_2")] == (2, False)
    assert got[("required_column", "dt_award")] == (1, False)
    with pytest.raises(C.CheckFailed):
        C.enforce(C.cleaned_checks(bad))


def test_cleaning_writes_nothing_when_a_check_fails(spark):
    out = os.path.join(_scratch(), "cleaned")
    with pytest.raises(C.CheckFailed):
        P.run_cleaning(spark, raw_frame(spark, notice_rows(1, 1, YEAR=2031)), out)
    assert not os.path.exists(out)


def test_source_checks_warn_on_missing_procedure_only(spark):
    landing = P.landing_rows(P.clean_contracts(raw_frame(spark, notice_rows(1, 1, TOP_TYPE=None))))
    got = {r["column"]: r for r in C.source_checks(landing).collect()}
    assert got["TOP_TYPE"]["severity"] == "warn" and not got["TOP_TYPE"]["passed"]
    C.enforce(C.source_checks(landing))
    missing_country = P.landing_rows(P.clean_contracts(raw_frame(spark, notice_rows(1, 1, ISO_COUNTRY_CODE=None))))
    with pytest.raises(C.CheckFailed):
        C.enforce(C.source_checks(missing_country))


def test_row_count_check():
    C.row_count_check(5, 5, "T")
    with pytest.raises(C.CheckFailed):
        C.row_count_check(5, 4, "T")


def test_load_replaces_table_and_appends_one_log_row_per_run(spark):
    root = data_dir("sf0.01")
    run = _scratch()
    cleaned = P.run_cleaning(spark, X.read_raw_export(spark, X.table_path(root, "award_rows")), f"{run}/cleaned")
    assert cleaned.raw_rows - cleaned.cancelled_rows == cleaned.rows_kept
    history = X.table_path(root, "load_log")
    first = P.load_contracts(spark, cleaned.path, f"{run}/landing", f"{run}/log", history).collect()
    second = P.load_contracts(spark, cleaned.path, f"{run}/landing", f"{run}/log", history).collect()
    top = X.read_load_log(spark, history).agg(F.max("LOAD_ID")).first()[0]
    assert [r["LOAD_ID"] for r in first + second] == [top + 1, top + 2]
    assert first[0]["ROWS_LOADED"] == second[0]["ROWS_LOADED"] == cleaned.rows_kept
    assert tables.table_row_count(spark, f"{run}/landing") == cleaned.rows_kept
    log = X.read_load_log(spark, f"{run}/log")
    assert log.count() == X.read_load_log(spark, history).count() + 2
    landing = spark.read.parquet(f"{run}/landing")
    assert "LOAD_TIMESTAMP" in landing.columns and "IS_SME" in landing.columns
    assert dict(landing.dtypes)["IS_SME"] == "boolean"


def _merged_reference(spark, root):
    rows = X.read_stored_export(spark, X.table_path(root, "award_rows"))
    updates = X.read_award_updates(spark, X.table_path(root, "award_updates"))
    return P.merge_award_updates(rows, updates)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_laws(spark, scale):
    root = data_dir(scale)
    rows = X.read_stored_export(spark, X.table_path(root, "award_rows"))
    updates = X.read_award_updates(spark, X.table_path(root, "award_updates"))
    merged = P.merge_award_updates(rows, updates)
    ids = updates.select("ID_AWARD").distinct()
    replaced = rows.join(ids, "ID_AWARD", "left_semi").count()
    assert merged.count() == rows.count() - replaced + ids.count()
    per_id = merged.join(ids, "ID_AWARD", "left_semi").groupBy("ID_AWARD").count()
    assert per_id.where("count > 1").count() == 0
    again = P.merge_award_updates(merged, updates)
    cols = merged.columns
    assert not compare_rows(cols, [tuple(r) for r in again.collect()], cols, [tuple(r) for r in merged.collect()])


def test_stream_resumes_without_loss_or_double_application(spark):
    root = data_dir("sf0.01")
    updates = X.read_award_updates(spark, X.table_path(root, "award_updates"))
    run = _scratch()
    source, landing, checkpoint = f"{run}/incoming", f"{run}/landing", f"{run}/checkpoint"
    parts = updates.withColumn("_part", F.pmod(F.hash("ID_AWARD", "EXPORTED_AT"), F.lit(4)))

    def deliver(part):
        parts.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(source)

    U.init_landing(spark, X.read_stored_export(spark, X.table_path(root, "award_rows")), landing)
    # Files arrive in no particular order; the job stops after the first two.
    deliver(3)
    deliver(1)
    U.start_update_stream(spark, source, landing, checkpoint).awaitTermination()
    deliver(0)
    deliver(2)
    U.start_update_stream(spark, source, landing, checkpoint).awaitTermination()
    U.start_update_stream(spark, source, landing, checkpoint).awaitTermination()
    result = U.read_landing(spark, landing)
    want = _merged_reference(spark, root)
    cols = want.columns
    assert result.columns == cols
    assert not compare_rows(cols, [tuple(r) for r in result.collect()], cols, [tuple(r) for r in want.collect()])


def test_replayed_batch_has_no_effect(spark):
    root = data_dir("sf0.01")
    updates = X.read_award_updates(spark, X.table_path(root, "award_updates"))
    run = _scratch()
    U.init_landing(spark, X.read_stored_export(spark, X.table_path(root, "award_rows")), run)
    U.upsert_batch(updates, 0, run)
    once = U.read_landing(spark, run).collect()
    U.upsert_batch(updates, 0, run)
    U.upsert_batch(updates.orderBy(F.rand(7)), 1, run)
    twice = U.read_landing(spark, run).collect()
    cols = U.read_landing(spark, run).columns
    assert not compare_rows(cols, [tuple(r) for r in once], cols, [tuple(r) for r in twice])
    assert cols == S.MERGED_SCHEMA.fieldNames()


def test_cleaned_dataset_can_be_partitioned_by_award_year(spark):
    out = os.path.join(_scratch(), "cleaned")
    raw = raw_frame(spark, notice_rows(1, 1, 2) + notice_rows(5, 2, DT_AWARD="01/02/19") + notice_rows(9, 3, DT_AWARD=None))
    result = P.run_cleaning(spark, raw, out, partition_by=["award_year"])
    assert result.rows_kept == 4 and result.notices_flagged == 3
    folders = sorted(d for d in os.listdir(out) if d.startswith("award_year="))
    assert folders == ["award_year=2019", "award_year=2021", "award_year=__HIVE_DEFAULT_PARTITION__"]
    assert spark.read.parquet(out).where("award_year = 2021").count() == 2
