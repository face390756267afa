"""Physical-plan properties that matter on large inputs."""

from __future__ import annotations

import pytest
from compare import data_dir
from pyspark.sql import functions as F
from rows import notice_rows, raw_frame

from tenderscope.operators.cleaning import first_live_rows
from tenderscope.plans import history as H
from tenderscope.plans import mart_store as MS
from tenderscope.plans import models as M
from tenderscope.plans import pipelines as P
from tenderscope.plans import profiling as PR
from tenderscope.sources import export as X
from tenderscope.streaming import updates as U


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _raw(spark):
    return X.read_raw_export(spark, X.table_path(data_dir("sf0.01"), "award_rows"))


def test_marts_run_without_python_and_without_percentile_buffers(spark):
    enriched = P.enriched_notices(_raw(spark))
    for build in M.MARTS.values():
        plan = _plan(build(enriched))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "percentile" not in plan.lower()


def test_scan_is_pruned_and_filtered(spark):
    plan = _plan(PR.rows_by_year(_raw(spark)))
    assert "ReadSchema: struct<YEAR:int>" in plan
    assert "IsNotNull(YEAR)" in plan


def test_no_window_over_notice_rows(spark):
    # The first-row flag and the notice grain come from partial aggregates, not from a
    # window that would send all rows of one notice to one task.
    for df in (P.clean_contracts(_raw(spark)), P.notices(_raw(spark))):
        plan = _plan(df)
        assert "Window" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark):
    plan = _plan(PR.top_values(_raw(spark)))
    assert "WindowGroupLimit" in plan


@pytest.fixture
def large(spark):
    """Plans as for large tables: nothing is broadcast unless the code asks for it."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield spark
    spark.conf.set(name, before)


def test_whole_rows_are_not_shuffled_to_flag_them(large):
    assert "SortMergeJoin" not in _plan(P.clean_contracts(_raw(large)))


def test_whole_rows_are_not_shuffled_to_merge_updates(large):
    updates = X.read_award_updates(large, X.table_path(data_dir("sf0.01"), "award_updates"))
    assert "LeftAnti" not in _plan(P.merge_award_updates(_raw(large), updates))


def test_rows_of_updated_notices_are_found_where_they_are_read(large):
    rows = raw_frame(large, notice_rows(1, 7, n=2) + notice_rows(3, 8) + notice_rows(4, None))
    for notices, places in (([7], [1, 2]), ([8, None], [3, 4]), ([], [])):
        found = MS._in_notices(rows, large.createDataFrame([(n,) for n in notices], "ID_NOTICE_CAN bigint"))
        assert "SortMergeJoin" not in _plan(found)
        assert sorted(r["ROW_NO"] for r in found.collect()) == places


def test_csv_rows_are_numbered_where_they_are_read(large, tmp_path):
    X.write_csv_export(raw_frame(large, notice_rows(1, 7, n=3)), f"{tmp_path}/csv")
    assert "SortMergeJoin" not in _plan(X.read_csv_export(large, f"{tmp_path}/csv"))


def test_a_task_sorts_no_more_csv_rows_than_a_file_holds(spark, tmp_path):
    X.write_csv_export(raw_frame(spark, notice_rows(1, 7, n=90)), f"{tmp_path}/csv", rows_per_file=6)
    files = [f.name for f in (tmp_path / "csv").glob("part-*")]
    assert len(files) >= 15 and all("-c000." in name for name in files)


def test_rows_are_not_sorted_whole_to_compare_them(spark):
    assert "SortAggregate" not in _plan(H.notice_row_conflicts(M.stage_contracts(P.clean_contracts(_raw(spark)))))


def test_only_first_rows_are_cleaned_and_grouped(spark):
    rows = notice_rows(1, 7, n=3) + notice_rows(4, None, n=2) + notice_rows(6, 8, CANCELLED=1) + notice_rows(7, 8, n=2) + [dict(ID_NOTICE_CAN=7)]
    assert sorted(r["ROW_NO"] or 0 for r in first_live_rows(raw_frame(spark, rows)).collect()) == [0, 1, 4, 7]
    merged = _raw(spark).withColumn("EXPORTED_AT", F.lit(None).cast("timestamp"))
    for notices in (P.notices(_raw(spark)), H.merged_notices(merged)):
        assert "bit_or(" in _plan(notices).split("SortAggregate")[-1]


def _updates(spark):
    return X.read_award_updates(spark, X.table_path(data_dir("sf0.01"), "award_updates"))


def _streamed(spark, folder):
    U.init_landing(spark, raw_frame(spark, notice_rows(1, 7, n=3)), f"{folder}-landing")
    return U.read_landing(spark, f"{folder}-landing")


# Frames that hold all rows of the export whole, each with what their plan may not do with them.
WHOLE_ROWS = {
    "reports from CSV": (lambda s, at: P.landing_rows(P.clean_contracts(X.read_csv_export(s, at))), "SortMergeJoin"),
    "quarantine": (lambda s, at: P.flag_first_award(P.split_failing_rows(P.repaired_rows(_raw(s)))[0], "id_notice_can", "row_no"), "SortMergeJoin"),
    "cleaned rows": (lambda s, at: P.clean_contracts(_raw(s), pad_cpv=True), "SortMergeJoin"),
    "landing table": (lambda s, at: P.landing_rows(P.clean_contracts(_raw(s))), "SortMergeJoin"),
    "restated notices": (lambda s, at: H.merged_notices(P.merge_award_updates(_raw(s), _updates(s))), "LeftAnti"),
    "conflicts": (lambda s, at: H.notice_row_conflicts(M.stage_contracts(P.clean_contracts(_raw(s)))), "SortMergeJoin"),
    "streamed landing table": (_streamed, "LeftAnti"),
    "staged rows": (lambda s, at: M.stage_contracts(P.clean_contracts(_raw(s))), "SortMergeJoin"),
}


@pytest.mark.parametrize("name", WHOLE_ROWS)
def test_whole_rows_stay_where_they_are_read(large, tmp_path, name):
    build, banned = WHOLE_ROWS[name]
    X.write_csv_export(raw_frame(large, notice_rows(1, 7, n=3)), f"{tmp_path}/csv")
    assert banned not in _plan(build(large, f"{tmp_path}/csv"))
