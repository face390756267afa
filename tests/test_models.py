"""Notice grain, marts and reports on small hand-built exports, and invariants on the 0.01 data."""

from __future__ import annotations

import pytest
from compare import compare_rows, data_dir
from rows import notice_rows, raw_frame

from tenderscope import jobs
from tenderscope.operators.cleaning import flag_first_award
from tenderscope.operators.relational import mark_members
from tenderscope.plans import models as M
from tenderscope.plans import pipelines as P


def test_first_live_row_is_flagged(spark):
    raw = raw_frame(spark, [
        dict(ROW_NO=1, ID_NOTICE_CAN=7, CANCELLED=1),
        dict(ROW_NO=2, ID_NOTICE_CAN=7, CANCELLED=0),
        dict(ROW_NO=3, ID_NOTICE_CAN=7, CANCELLED=None),
        dict(ROW_NO=9, ID_NOTICE_CAN=None),
        dict(ROW_NO=4, ID_NOTICE_CAN=None),
    ])
    flags = {r["row_no"]: r["is_first_award"] for r in P.clean_contracts(raw).collect()}
    assert flags == {2: True, 3: False, 4: True, 9: False}


def test_flag_ignores_partitioning_and_hot_notices(spark):
    rows = [(i, 1 if i % 3 else i % 50) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "ROW_NO long, ID long")
    a = {r[0] for r in flag_first_award(df, "ID", "ROW_NO").where("is_first_award").collect()}
    b = {r[0] for r in flag_first_award(df.repartition(7, "ROW_NO"), "ID", "ROW_NO").where("is_first_award").collect()}
    want = {min(r for r, i in rows if i == key) for key in {i for _, i in rows}}
    assert a == b == want


def test_notice_takes_first_row_even_without_award_date(spark):
    raw = raw_frame(spark, notice_rows(1, 10, DT_AWARD=None) + notice_rows(2, 10, DT_AWARD="01/03/21") + notice_rows(3, 11))
    notices = {r["notice_id"]: r for r in P.notices(raw).collect()}
    assert notices[10]["award_date"] is None
    spending = M.mart_spending_overview(P.enriched_notices(raw)).collect()
    assert sum(r["total_contracts"] for r in spending) == 1


def test_notice_paths_agree(spark):
    raw = raw_frame(spark, notice_rows(5, 1, 3) + notice_rows(1, 2, 2, VALUE_EURO_FIN_2=5.0) + notice_rows(20, None, 2)
                    + notice_rows(30, 1, 1, CANCELLED=1))
    via_flag = M.notice_grain(M.stage_contracts(P.clean_contracts(raw)))
    direct = P.notices(raw)
    assert sorted(map(tuple, via_flag.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


@pytest.fixture(scope="module")
def enriched01(spark):
    return P.enriched_notices(jobs.read_raw_export(spark, data_dir("sf0.01"))).cache()


def test_marts_do_not_depend_on_partitioning(spark, enriched01):
    a = M.mart_spending_overview(enriched01).collect()
    b = M.mart_spending_overview(enriched01.repartition(13)).collect()
    cols = M.mart_spending_overview(enriched01).columns
    # Sums of doubles may differ in the last bits with the order of addition.
    assert not compare_rows(cols, [tuple(r) for r in a], cols, [tuple(r) for r in b], rel=1e-12)


def test_members_are_found_among_sparse_negative_and_missing_numbers(spark):
    numbers = [-65, -64, -1, 0, 1, 63, 64, 127, 2**62, -(2**63), 2**63 - 1, None]
    members = [-64, 0, 63, 2**62, -(2**63), None]
    df, those = (spark.createDataFrame([(x,) for x in xs], "n bigint") for xs in (numbers, members))
    found = {r["n"] for r in mark_members(df, those, "n", "is_member").where("is_member").collect()}
    assert found == set(members) - {None}
