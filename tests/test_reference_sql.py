"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the 0.01 scale data and on the small 'odd' copy, which adds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from compare import compare_rows, data_dir, duck_connection, duck_rows

from tenderscope import jobs
from tenderscope.plans.reference_sql import QUERIES, reference_query

ORDERED = {
    "missingness_report",
    "rows_by_year",
    "notices_by_year",
    "value_by_year",
    "value_change_by_year",
    "top_countries_by_volume",
    "top_cpv_divisions",
}

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def duck(scale):
    con = duck_connection(data_dir(scale))
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, scale, duck, name):
    df = getattr(jobs, name)(spark, data_dir(scale))
    rows = [tuple(r) for r in df.collect()]
    ref_cols, ref_rows = duck_rows(duck, reference_query(name))
    problems = compare_rows(df.columns, rows, ref_cols, ref_rows, ordered=name in ORDERED)
    assert not problems, "\n".join(problems)
