"""Edge cases of the column expressions, worked out by hand from the cleaning rules."""

from __future__ import annotations

import datetime as dt

import pytest

from tenderscope import functions as TF


def _apply(spark, values, fn, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_parse_dmy_date(spark):
    values = ["22/12/17", "1/2/20", "01/02/68", "01/02/69", "31/02/20", "22/12/2017", None, "29/02/68", "29/02/72",
              "29/02/00", " 1/2/20", "2020-04-07", "n.d.", "", "0/5/20", "1/13/20", "001/02/20"]
    got = _apply(spark, values, TF.parse_dmy_date, "string")
    want = [dt.date(2017, 12, 22), dt.date(2020, 2, 1), dt.date(2068, 2, 1), dt.date(1969, 2, 1), None, None, None,
            dt.date(2068, 2, 29), dt.date(1972, 2, 29), dt.date(2000, 2, 29), None, None, None, None, None, None, None]
    assert got == want


def test_clean_value_nulls_non_positive_and_caps(spark):
    got = _apply(spark, [-1.0, 0.0, float("nan"), None, 0.01, 103_891_989.0, 1e13], TF.clean_value, "double")
    assert got == [None, None, None, None, 0.01, 103_891_989.0, 103_891_989.0]


def test_first_country_token(spark):
    got = _apply(spark, ["PT---PT", " DE ---FR", "---PT", " DE\t", "FR", None, " ES　"], TF.first_country_token, "string")
    assert got == ["PT", "DE", "", "DE", "FR", None, "ES"]


def test_cpv_division_and_category(spark):
    df = spark.createDataFrame([(72300000,), (3300000,), (15000000,), (None,)], "cpv bigint")
    rows = df.select(TF.cpv_division("cpv").alias("d")).select("d", TF.cpv_category_name("d")).collect()
    assert [tuple(r) for r in rows] == [("72", "IT Services"), ("33", "Medical Equipment"), ("15", "Other"), (None, "Other")]
    padded = df.select(TF.cpv_division("cpv", pad=True)).collect()
    assert [r[0] for r in padded] == ["72", "03", "15", None]


def test_covid_period(spark):
    got = _apply(spark, [2019, 2020, 2021, 2022, 2017, 2024, None], TF.covid_period, "int")
    assert got == ["pre_covid", "covid", "covid", "post_covid", "unknown", "unknown", "unknown"]


def test_value_band(spark):
    got = _apply(spark, [49_999.99, 50_000.0, 500_000.0, 5_000_000.0, None], TF.value_band, "double")
    assert got == ["low", "mid", "high", "very_high", "unknown"]


def test_yn_to_boolean(spark):
    assert _apply(spark, ["Y", "N", "y", "Y---N", None, " Y"], TF.yn_to_boolean, "string") == [True, False, None, None, None, None]


def test_competition_level(spark):
    got = _apply(spark, [1, 0, 2, 5, 6, 10, 11, None], TF.competition_level, "int")
    assert got == ["single_bidder", "low", "low", "low", "medium", "medium", "high", "unknown"]


def test_procedure_category(spark):
    got = _apply(spark, ["OPE", "NIC", "AWP", "COD", "INP", "XYZ", None, "OPE ", "ope"], TF.procedure_category, "string")
    assert got == ["open", "restricted", "direct", "negotiated", "negotiated", "other", "other", "other", "other"]


def test_boolean_and_date_encoding(spark):
    assert _apply(spark, [True, False, None], TF.boolean_to_yn, "boolean") == ["Y", "N", None]
    assert _apply(spark, [dt.date(2021, 3, 5), None], TF.date_to_iso, "date") == ["2021-03-05", None]


def test_round_half_up_and_safe_percent(spark):
    df = spark.createDataFrame([(1.005, 1.0, 0.0), (2.5, 1.0, 8.0)], "x double, a double, b double")
    rows = df.select(TF.round_half_up("x", 2), TF.round_half_up("x", 0), TF.safe_percent("a", "b", 2)).collect()
    assert [tuple(r) for r in rows] == [(1.01, 1.0, None), (2.5, 3.0, 12.5)]


def test_nan_and_missing_tokens(spark):
    assert _apply(spark, [float("nan"), 1.0, None], TF.nan_to_null, "double") == [None, 1.0, None]
    got = _apply(spark, ["NA", "n/a", "", " NA", "na", "null", "Null", "x"], TF.missing_token_to_null, "string")
    assert got == [None, None, None, " NA", "na", None, "Null", "x"]
