"""Award versions, conflicting notice rows, restated spending and quarantined rows. All rows are made up."""

from __future__ import annotations

from datetime import datetime

import pytest

from rows import notice_rows, raw_frame
from tenderscope import schema as S
from tenderscope.plans import history as H
from tenderscope.plans import models as M
from tenderscope.plans import pipelines as P
from tenderscope.sources.export import null_missing_values


def _day(n):
    return datetime(2024, 1, n)


def _updates(spark, rows):
    names = [f.name for f in S.UPDATE_SCHEMA]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], S.UPDATE_SCHEMA)


def test_award_history_keeps_changes_and_changes_back(spark):
    raw = raw_frame(spark, [dict(ROW_NO=2, ID_AWARD=7, CANCELLED=1), dict(ROW_NO=1, ID_AWARD=7, CANCELLED=0, B_CONTRACTOR_SME="NA"), dict(ROW_NO=3, CANCELLED=0)])
    states = [(4, 0), (3, 1), (2, 0), (3, 1)]  # out of order, one of them twice
    updates = _updates(spark, [dict(ID_AWARD=7, EXPORTED_AT=_day(d), CANCELLED=c) for d, c in states] + [dict(ID_AWARD=9, EXPORTED_AT=_day(5))])
    found = H.award_history(null_missing_values(raw), updates).orderBy("ID_AWARD", "version").collect()
    assert [(r["ID_AWARD"], r["version"], r["CANCELLED"], r["valid_from"], r["valid_to"], r["is_current"]) for r in found] == [
        (7, 1, 0, None, _day(3), False),
        (7, 2, 1, _day(3), _day(4), False),
        (7, 3, 0, _day(4), None, True),
        (9, 1, None, _day(5), None, True),
    ]


def test_conflicts_and_missing_first_values(spark):
    rows = notice_rows(1, 10, n=3) + notice_rows(4, 11, n=2)
    rows[0]["ISO_COUNTRY_CODE"] = None
    rows[4]["ISO_COUNTRY_CODE"] = "FR"
    staged = M.stage_contracts(P.clean_contracts(raw_frame(spark, rows)))
    found = {r["column"]: tuple(r)[1:] for r in H.notice_row_conflicts(staged).collect()}
    assert set(found) == set(M.NOTICE_COLUMNS) - {"notice_id"}
    assert found["buyer_country"] == (2, 1, 1, 50.0)
    assert found["award_year"] == (2, 0, 0, 0.0)


def test_late_cancellation_moves_spending_to_the_next_row(spark):
    rows = notice_rows(1, 10) + notice_rows(2, 10, ISO_COUNTRY_CODE="FR", VALUE_EURO_FIN_2=5.5)
    rows[1]["ID_AWARD"] = 1001
    raw = raw_frame(spark, rows)
    update = {k: v for k, v in rows[0].items() if k != "ROW_NO"} | dict(CANCELLED=1, EXPORTED_AT=_day(1))
    merged = H.merged_notices(P.merge_award_updates(raw, _updates(spark, [update, update])))
    found = {r["buyer_country"]: tuple(r)[2:] for r in H.spending_change(P.enriched_notices(raw), merged).collect()}
    assert found == {"DE": (1, 0, 1_000_000.0, None, -1_000_000.0), "FR": (0, 1, None, 5.5, 5.5)}


@pytest.mark.parametrize("runs", [2])
def test_failing_rows_are_set_aside(spark, tmp_path, runs):
    rows = notice_rows(1, 10, n=2) + notice_rows(3, None, YEAR=2050) + notice_rows(4, 11, TOP_TYPE=None)
    rows[0]["ISO_COUNTRY_CODE"] = None
    places = [str(tmp_path / x) for x in ("run", "landing", "quarantine", "log")]
    for _ in range(runs):
        found = P.load_with_quarantine(spark, raw_frame(spark, rows), *places)
    assert {tuple(r) for r in found.collect()} == {(1, "not_null", "ISO_COUNTRY_CODE", 10), (3, "not_null", "ID_NOTICE_CAN", None), (3, "year_range", "YEAR", None)}
    landed = {r["ROW_NO"]: r["IS_FIRST_AWARD"] for r in spark.read.parquet(places[1]).collect()}
    assert landed == {2: True, 4: True}
    assert spark.read.parquet(places[3]).count() == runs
