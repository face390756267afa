"""Named tables, and the way from a CSV export to reports read from marts by name."""

from __future__ import annotations

from compare import compare_rows, data_dir
from rows import notice_rows, raw_frame

from tenderscope import jobs
from tenderscope.plans import publishing as PB
from tenderscope.sources import tables
from tenderscope.sources.catalog import publish_table, read_table
from tenderscope.sources.export import write_csv_export


def test_publishing_replaces_a_table_and_leaves_readers_alone(spark, tmp_path):
    assert publish_table(spark.range(5), "published.numbers", str(tmp_path)) == 5
    earlier = read_table(spark, "published.numbers")
    assert publish_table(spark.range(3).selectExpr("id", "id * 2 AS twice"), "published.numbers", str(tmp_path)) == 3
    assert read_table(spark, "published.numbers").columns == ["id", "twice"]
    assert (read_table(spark, "published.numbers").count(), earlier.count()) == (3, 5)


def test_appending_returns_the_rows_added(spark, tmp_path):
    path = str(tmp_path / "landing")
    assert tables.write_dataset(spark.range(4), path) == 4
    assert tables.write_dataset(spark.range(2), path, mode="append") == 2
    assert tables.table_row_count(spark, path) == 6


def test_reports_from_csv_equal_the_reports(spark):
    folder = data_dir("odd")
    found = jobs.reports_from_csv(spark, folder).collect()
    assert {r["report"] for r in found} == {"spend_by_country", "sme_rate_by_year", "procedure_mix_by_year", "top_vendors"}
    for name, keys, value, pct in (
        ("spend_by_country", ["buyer_country"], "total_spend_bn_eur", "pct_of_total_spend"),
        ("sme_rate_by_year", ["award_year", "covid_period"], None, "sme_rate_pct"),
        ("procedure_mix_by_year", ["award_year", "procedure_category"], None, "pct_of_year"),
        ("top_vendors", ["vendor_name", "vendor_country"], "total_value_mn_eur", "pct_of_total_spend"),
    ):
        text = lambda v: None if v is None else str(v)
        expected = [(i, *[text(r[k]) for k in (*keys, None)[:2] if k] + [None] * (2 - len(keys)), r["total_contracts"], value and r[value], r[pct]) for i, r in enumerate(getattr(jobs, name)(spark, folder).collect(), 1)]
        own = sorted(tuple(r)[1:] for r in found if r["report"] == name)
        names = ["position", "group_1", "group_2", "total_contracts", "total_value", "pct"]
        assert compare_rows(names, own, names, expected, ordered=True) == []


def test_a_second_export_replaces_the_marts(spark, tmp_path):
    """Two small made-up exports, one after the other, in several files."""
    for run, (country, notices) in enumerate((("DE", 3), ("FR", 2))):
        rows = [r for i in range(notices) for r in notice_rows(10 * i + 1, i, 2, ISO_COUNTRY_CODE=country, WIN_NAME='A, "B"\nC ')]
        write_csv_export(raw_frame(spark, rows), f"{tmp_path}/csv-{run}", rows_per_file=2)
        found = PB.reports_from_csv(spark, f"{tmp_path}/csv-{run}", f"{tmp_path}/run-{run}", "second_export").collect()
        assert [(r["group_1"], r["total_contracts"]) for r in found if r["report"] == "spend_by_country"] == [(country, notices)]
        assert [r["group_1"] for r in found if r["report"] == "top_vendors"] == ['A, "B"\nC ']
        assert read_table(spark, "second_export.ted_contracts").count() == 2 * notices


def test_refreshing_twice_gives_the_same_marts(spark):
    folder = data_dir("sf0.001")
    digest = lambda: sorted(map(str, read_table(spark, f"{PB.SCHEMA}.mart_procedure_trends").collect()))
    first = jobs.refresh_marts(spark, folder).collect()
    rows = digest()
    assert jobs.refresh_marts(spark, folder).collect() == first
    assert digest() == rows and dict((r["mart"], r["n_rows"]) for r in first)["mart_procedure_trends"] == len(rows)
    jobs.restate_marts(spark, folder)
    assert digest() != rows
