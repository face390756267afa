"""Exact grouped quantiles against a brute-force computation on small made-up samples."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tenderscope.operators.quantiles import exact_quantiles


def brute_quantile(values: list[float], p: float) -> float:
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or v[lo] == v[hi]:
        return v[lo]
    return (hi - pos) * v[lo] + (pos - lo) * v[hi]


def _check(spark, rows, fractions):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", fractions).collect()}
    groups: dict = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        for name, p in fractions.items():
            want = brute_quantile(vals, p)
            have = got[g][name]
            assert math.isclose(have, want, rel_tol=1e-12, abs_tol=1e-12), (g, name, have, want)


def test_edge_values(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("b", -5.0), ("b", 0.0), ("b", 0.0), ("b", 7.5),
            (None, 10.0), (None, 1e13), ("c", 42.0), ("d", None), ("e", float("nan")), ("e", 3.0),
            ("f", 100000.0), ("f", 100000.0), ("f", 100000.00000001), ("f", 99999.99999999)]
    _check(spark, rows, {"median": 0.5, "p99": 0.99, "p0": 0.0, "p100": 1.0, "p25": 0.25})


def test_one_hot_group_with_repeats(spark):
    rows = [("hot", float(i % 97)) for i in range(3000)] + [("cold", 1.0), ("cold", 9.0)]
    _check(spark, rows, {"median": 0.5, "p99": 0.99})


def test_global_quantiles(spark):
    df = spark.createDataFrame([(float(x),) for x in [5, 1, 4, 2, 3, 3]], "v double")
    row = exact_quantiles(df, [], "v", {"m": 0.5, "p": 0.99}).collect()
    assert len(row) == 1
    assert row[0]["m"] == 3.0 and math.isclose(row[0]["p"], brute_quantile([5, 1, 4, 2, 3, 3], 0.99))


values = st.one_of(
    st.floats(min_value=-1e13, max_value=1e13, allow_nan=False, allow_infinity=False),
    st.sampled_from([0.0, 1.0, 1e6, 103891989.0, -1.0]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), values), min_size=1, max_size=60))
def test_matches_brute_force(spark, rows):
    _check(spark, rows, {"median": 0.5, "p99": 0.99, "p10": 0.1})
