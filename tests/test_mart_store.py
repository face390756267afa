"""Marts updated from delta exports alone, and spending as known on earlier dates."""

from __future__ import annotations

from datetime import date, datetime

from compare import compare_rows, data_dir
from pyspark.sql import functions as F
from rows import notice_rows, raw_frame

from tenderscope import schema as S
from tenderscope.plans import history as H
from tenderscope.plans import mart_store as MS
from tenderscope.plans import models as M
from tenderscope.plans import pipelines as P
from tenderscope.sources import export as X


def _updates(spark, rows):
    names = [f.name for f in S.UPDATE_SCHEMA]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], S.UPDATE_SCHEMA)


def _differences(store, notices):
    found = {}
    for name, build in M.MARTS.items():
        expected, mart = build(notices), store.mart(name)
        found[name] = compare_rows(mart.columns, [tuple(r) for r in mart.collect()], expected.columns, [tuple(r) for r in expected.collect()])
    return {name: problems for name, problems in found.items() if problems}


def test_updates_in_portions_equal_a_rebuild(spark, tmp_path):
    scale = "odd"
    raw = X.read_stored_export(spark, X.table_path(data_dir(scale), "award_rows"))
    updates = X.read_award_updates(spark, X.table_path(data_dir(scale), "award_updates"))
    store = MS.MartStore(spark, str(tmp_path))
    store.create(raw)
    assert _differences(store, P.enriched_notices(X.null_missing_values(raw))) == {}
    late = F.col("EXPORTED_AT") >= F.lit(datetime(2024, 3, 1))
    for portion in (updates.where(late), updates.where(~late)):
        store.apply(portion)
    assert _differences(store, H.merged_notices(P.merge_award_updates(raw, updates))) == {}
    assert store.apply(updates).count() == 0


def test_changed_added_and_removed_rows(spark, tmp_path):
    rows = notice_rows(1, 1) + notice_rows(2, 2, ISO_COUNTRY_CODE="FR") + notice_rows(3, 3, ISO_COUNTRY_CODE="ES") + notice_rows(4, None, ISO_COUNTRY_CODE="IT")
    version = lambda row, day, **values: {k: v for k, v in row.items() if k != "ROW_NO"} | values | {"EXPORTED_AT": datetime(2024, 1, day)}
    store = MS.MartStore(spark, str(tmp_path))
    store.create(raw_frame(spark, rows))
    delta = [version(rows[0], 2, VALUE_EURO_FIN_2=5.0), version(rows[0], 1, VALUE_EURO_FIN_2=7.0), version(rows[1], 1, CANCELLED=1), version(rows[2], 1), version(rows[3], 1, ID_AWARD=77, ID_NOTICE_CAN=8, ISO_COUNTRY_CODE="PT")]
    found = {r["buyer_country"]: (r["change"], r["total_contracts"], r["median_value_eur"]) for r in store.apply(_updates(spark, delta)).collect()}
    assert found == {"DE": ("changed", 1, 5.0), "FR": ("removed", None, None), "PT": ("added", 1, 1_000_000.0)}


def test_spend_as_known_equals_a_merge_for_each_date(spark):
    folder = data_dir("odd")
    raw = X.read_stored_export(spark, X.table_path(folder, "award_rows"))
    updates = X.read_award_updates(spark, X.table_path(folder, "award_updates"))
    dates = [date(2024, 5, 1), date(2023, 12, 1), date(2024, 2, 1), date(2024, 5, 1)]
    found = H.spend_as_known(raw, updates.unionByName(updates), dates).collect()
    assert {r["known_on"] for r in found} == set(dates)
    for day in set(dates):
        merged = H.merged_notices(P.merge_award_updates(raw, updates.where(F.col("EXPORTED_AT") < F.lit(datetime(day.year, day.month, day.day)))))
        spend = M.mart_spending_overview(merged).groupBy("buyer_country", "award_year").agg(F.sum("total_contracts"), F.sum("total_value_eur"))
        own = [tuple(r)[1:] for r in found if r["known_on"] == day]
        assert compare_rows(["c", "y", "n", "v"], own, ["c", "y", "n", "v"], [tuple(r) for r in spend.collect()]) == []
