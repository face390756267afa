"""Chi-square probabilities, dependencies between columns and stored notice counts."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from rows import notice_rows, raw_frame

from tenderscope import functions as TF
from tenderscope.plans import dependencies as D
from tenderscope.plans import notice_counts as N

# Critical values as printed in statistical tables: degrees of freedom, value, probability.
CRITICAL = [(1, 3.841, 0.05), (1, 6.635, 0.01), (2, 5.991, 0.05), (2, 9.210, 0.01), (3, 7.815, 0.05), (5, 15.086, 0.01), (8, 15.507, 0.05), (10, 18.307, 0.05), (10, 3.940, 0.95), (30, 50.892, 0.01), (100, 124.342, 0.05)]


def test_chi_square_tail_equals_printed_tables(spark):
    frame = spark.createDataFrame([*CRITICAL, (2, 0.0, 1.0), (4, 1e7, 0.0)], "k int, x double, p double")
    for r in frame.withColumn("found", TF.chi_square_tail(F.col("x"), F.col("k"))).collect():
        assert r["found"] == pytest.approx(r["p"], abs=5e-5), r
    assert frame.select(TF.chi_square_tail(F.col("x"), F.lit(0))).first()[0] is None


def test_dependencies_equal_brute_force(spark, tmp_path):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        a, b = rng.randrange(6), rng.choice([None, "", "x", "y"])
        rows.append((i, a, a % 3, b, f"{a % 3}{b}", rng.randrange(3), a * 2.5, "same", None))
    names = ["id", "a", "a3", "b", "ab", "free", "a_again", "constant", "empty"]
    table = spark.createDataFrame(rows, "id long, a int, a3 int, b string, ab string, free int, a_again double, constant string, empty string")
    count = lambda *c: len({tuple(r[i] for i in c) for r in rows})
    expected, places = set(), range(len(names))
    holds = lambda s, d: d in s or count(*s) == count(*s, d)
    for d in places:
        if count(d) == 1:
            continue
        single = [(x,) for x in places if x != d and count(x) > 1 and holds((x,), d)]
        pairs = [p for p in combinations(places, 2) if d not in p and min(count(x) for x in p) > 1 and holds(p, d) and not any((x,) in single for x in p)]
        expected |= {(*sorted(names[x] for x in s), *[None] * (2 - len(s)), names[d], count(*s), 400) for s in single + pairs}
    assert {tuple(r) for r in D.column_dependencies(table, str(tmp_path)).collect()} == expected
    assert ("a3", "b", "ab", 12, 400) in expected


def test_notice_counts_at_every_grain(spark):
    rows = [r for i in range(6000) for r in notice_rows(2 * i, i, 2, YEAR=2018 + i % 3, ISO_COUNTRY_CODE=["DE", "FR", None][i % 3])]
    rows[1]["YEAR"] = 2020  # one notice in two years
    rows += notice_rows(99999, None, YEAR=2023)
    half = len(rows) // 2
    sketches = N.add_sketches(N.notice_sketches(raw_frame(spark, rows[:half])), N.notice_sketches(raw_frame(spark, rows[half - 50 :])))
    found = {(r["grain"], r["year"], r["iso_country_code"]): r["contracts"] for r in N.distinct_notices(sketches).where("top_type is null and cpv_division is null").collect()}
    assert len({g for g, _, _ in found}) == 4
    assert found["", None, None] == pytest.approx(6000, rel=0.05)
    assert found["year", 2018, None] == pytest.approx(2000, rel=0.05)
    assert found["year,iso_country_code", 2019, "FR"] == pytest.approx(2000, rel=0.05)
    assert found["year", 2023, None] == 0 and ("year,iso_country_code", 2020, None) not in found
    assert found["year,iso_country_code", 2020, "DE"] == 1


def test_tasks_do_not_grow_with_the_table_whose_columns_are_compared(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(D, "TASK_ROWS", 10)
    # One column without repeated values, one that it determines, and one that two others determine.
    table = spark.range(200).selectExpr("id", "id % 7 as a", "id % 5 as b", "(id % 7) * 10 + id % 5 as both").coalesce(1)
    rows = D._in_small_tasks(table, str(tmp_path / "small"))
    assert rows.rdd.getNumPartitions() >= 20 and rows.count() == 200
    found = {tuple(r) for r in D.column_dependencies(table, str(tmp_path)).collect()}
    assert found == {("id", None, x, 200, 200) for x in ("a", "b", "both")} | {("both", None, x, 35, 200) for x in "ab"} | {("a", "b", "both", 35, 200)}
