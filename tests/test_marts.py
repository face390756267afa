"""Marts and reports on a few made-up notices, against rows worked out by hand."""

from __future__ import annotations

import pytest
from rows import notice_rows, raw_frame

from tenderscope.plans import models as M
from tenderscope.plans import pipelines as P


@pytest.fixture(scope="module")
def notices(spark):
    """Three German notices of March 2021 (one of two rows) and a French one of 2020."""
    rows = notice_rows(1, 10, 2, VALUE_EURO_FIN_2=1_000_000.0, WIN_NAME="Alpha", NUMBER_OFFERS=1)
    rows += notice_rows(3, 11, VALUE_EURO_FIN_2=3_000_000.0, WIN_NAME="Beta", B_CONTRACTOR_SME="N", NUMBER_OFFERS=4)
    rows += notice_rows(4, 12, VALUE_EURO_FIN_2=None, WIN_NAME="Alpha", B_CONTRACTOR_SME=None, NUMBER_OFFERS=None, B_FRA_AGREEMENT="Y")
    rows += notice_rows(5, 13, VALUE_EURO_FIN_2=4_000_000.0, WIN_NAME="ALPHA", ISO_COUNTRY_CODE="FR", YEAR=2020, DT_AWARD="02/01/20", TOP_TYPE="AWP")
    return P.enriched_notices(raw_frame(spark, rows)).cache()


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_spending_overview(notices):
    mart = _by(M.mart_spending_overview(notices), "buyer_country", "award_year")
    assert set(mart) == {("DE", 2021), ("FR", 2020)}
    de = mart["DE", 2021]
    assert (de["total_contracts"], de["total_value_eur"], de["avg_value_eur"], de["median_value_eur"]) == (3, 4e6, 2e6, 2e6)
    assert (de["avg_offers"], de["sme_contracts"], de["non_sme_contracts"], de["framework_contracts"]) == (2.5, 1, 1, 1)


def test_monthly_trends(notices):
    mart = _by(M.mart_monthly_trends(notices), "award_year", "award_month", "award_quarter")
    assert {k: (r["total_contracts"], r["total_value_eur"], r["median_value_eur"]) for k, r in mart.items()} == {(2021, 3, 1): (3, 4e6, 2e6), (2020, 1, 1): (1, 4e6, 4e6)}


def test_procedure_trends(notices):
    mart = _by(M.mart_procedure_trends(notices), "procedure_type", "procedure_category")
    assert {k: (r["total_contracts"], r["single_bidder_contracts"]) for k, r in mart.items()} == {("OPE", "open"): (3, 1), ("AWP", "direct"): (1, 0)}


def test_sme_participation(notices):
    de = _by(M.mart_sme_participation(notices), "buyer_country")["DE",]
    assert (de["sme_contracts"], de["non_sme_contracts"], de["unknown_sme_contracts"], de["sme_rate_pct"]) == (1, 1, 1, 33.33)
    assert (de["sme_value_eur"], de["non_sme_value_eur"], de["total_value_eur"]) == (1e6, 3e6, 4e6)
