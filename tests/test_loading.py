"""Loads, landing checks and update streams over tables stored as folders of part files."""

from __future__ import annotations

import pytest
from compare import data_dir
from rows import notice_rows, raw_frame

from tenderscope import jobs
from tenderscope import schema as S
from tenderscope.operators.checks import CheckFailed
from tenderscope.plans import pipelines as P


def _digest(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_update_stream_reads_tables_of_part_files(spark, tmp_path):
    source = data_dir("sf0.001")
    for table in ("award_rows", "award_updates"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    streamed = jobs.stream_award_updates(spark, str(tmp_path))
    assert streamed.where("EXPORTED_AT is not null").count() > 0
    assert _digest(streamed) == _digest(jobs.merge_award_updates(spark, str(tmp_path)))


def test_procedure_shares_of_codes_that_differ_in_case(spark, tmp_path):
    rows = notice_rows(1, 1, TOP_TYPE="OPE") + notice_rows(2, 2, TOP_TYPE="ope") + notice_rows(3, 3, TOP_TYPE="OPE ") + notice_rows(4, 4, TOP_TYPE="OPE")
    raw_frame(spark, rows).write.parquet(f"{tmp_path}/award_rows.parquet")
    shares = jobs.procedure_share_pivot(spark, str(tmp_path))
    shares.write.parquet(f"{tmp_path}/shares")
    assert dict(zip(shares.columns, shares.first())) == {"year": 2021, "OPE": 50.0, "OPE ": 25.0, "ope": 25.0}


def test_load_log_after_a_stopped_copy(spark, tmp_path):
    history = spark.createDataFrame([(4, "T", 1, None, None), (9, "T", 2, None, None)], S.LOAD_LOG_SCHEMA.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "))
    history.write.parquet(f"{tmp_path}/history")
    P.clean_contracts(raw_frame(spark, notice_rows(1, 1))).write.parquet(f"{tmp_path}/cleaned")
    (tmp_path / "log" / "_temporary").mkdir(parents=True)  # what a stopped write leaves
    load = lambda: P.load_contracts(spark, f"{tmp_path}/cleaned", f"{tmp_path}/landing", f"{tmp_path}/log", f"{tmp_path}/history").first()["LOAD_ID"]
    assert (load(), load()) == (10, 11)
    assert sorted(r["LOAD_ID"] for r in spark.read.parquet(f"{tmp_path}/log").collect()) == [4, 9, 10, 11]


def test_landing_check_stops_on_errors_only(spark, tmp_path):
    landing = lambda **values: P.landing_rows(P.clean_contracts(raw_frame(spark, notice_rows(1, 1, **values))))
    warned = P.check_landing(landing(TOP_TYPE=None), f"{tmp_path}/warned").where("not passed").collect()
    assert [(r["column"], r["severity"]) for r in warned] == [("TOP_TYPE", "warn")]
    with pytest.raises(CheckFailed):
        P.check_landing(landing(ISO_COUNTRY_CODE=None), f"{tmp_path}/failed")
    assert spark.read.parquet(f"{tmp_path}/failed").count() == 4
