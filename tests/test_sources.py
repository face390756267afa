"""Readers: the CSV form of the export, the head in export order and the union of extracts."""

from __future__ import annotations

import os
import tempfile

from compare import data_dir
from rows import raw_frame

from tenderscope import jobs
from tenderscope.plans.pipelines import clean_contracts, csv_round_trip
from tenderscope.sources import export as X


def test_csv_export_keeps_quoted_text_and_nulls_tokens(spark):
    folder = tempfile.mkdtemp(prefix="tenderscope-csv-")
    path = os.path.join(folder, "export.csv")
    # A made-up two-row export: a quoted title with a comma, a doubled quote and a
    # line break; missing-value tokens; a malformed number; an undeclared column.
    text = (
        "ROW_NO,ID_NOTICE_CAN,YEAR,TITLE,VALUE_EURO_FIN_2,WIN_NAME,CPV,EXTRA_COL\n"
        '1,10,2021,"Roads, bridges and ""tunnels""\nphase 2",1500.5,NA,45000000,x\n'
        "2,,2022,Plain title,abc,Vendor,N/A,\n"
    )
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    df = X.read_csv_export(spark, path)
    rows = {r["ROW_NO"]: r for r in df.collect()}
    assert dict(df.dtypes)["ROW_NO"] == "bigint" and dict(df.dtypes)["VALUE_EURO_FIN_2"] == "double"
    assert rows[1]["TITLE"] == 'Roads, bridges and "tunnels"\nphase 2'
    assert rows[1]["WIN_NAME"] is None and rows[1]["VALUE_EURO_FIN_2"] == 1500.5 and rows[1]["CPV"] == 45000000
    assert rows[2]["ID_NOTICE_CAN"] is None and rows[2]["VALUE_EURO_FIN_2"] is None and rows[2]["CPV"] is None
    assert rows[1]["EXTRA_COL"] == "x" and rows[2]["EXTRA_COL"] is None


def test_head_is_a_prefix_in_export_order(spark):
    root = data_dir("sf0.01")
    head = [r["ROW_NO"] for r in jobs.export_head(spark, root).collect()]
    every = sorted(r["ROW_NO"] for r in X.read_raw_export(spark, X.table_path(root, "award_rows")).select("ROW_NO").collect())
    assert sorted(head) == every[:1000]


def test_union_keeps_every_row(spark):
    root = data_dir("odd")
    rows = X.read_stored_export(spark, X.table_path(root, "award_rows")).count()
    updates = X.read_award_updates(spark, X.table_path(root, "award_updates")).count()
    union = jobs.union_extracts(spark, root)
    assert union.count() == rows + updates
    assert union.columns[0] == "ROW_NO" and union.columns[-1] == "EXPORTED_AT"


def test_csv_keeps_every_value_and_the_row_order(spark, tmp_path):
    titles = ['a,"b"', " outer ", "two\nlines", "cr\r\nlf", "back\\slash", 'end\\"', "é", None, "same", "same", "#x", "'"]
    rows = [dict(ROW_NO=10 * (99 - i), TITLE=t, VALUE_EURO=0.1 + i, ID_NOTICE_CAN=5) for i, t in enumerate(titles)]
    back = csv_round_trip(raw_frame(spark, rows).repartition(3), str(tmp_path / "run"), rows_per_file=2)
    assert [r["TITLE"] for r in back.orderBy("FILE_POSITION").collect()] == titles[::-1]
    assert [r["FILE_POSITION"] for r in back.orderBy("FILE_POSITION").collect()] == list(range(1, len(titles) + 1))
    first = clean_contracts(X.read_csv_export(spark, str(tmp_path / "run/csv"))).where("is_first_award").collect()
    assert [r["row_no"] for r in first] == [1]
