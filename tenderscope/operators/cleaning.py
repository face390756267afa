"""Cleaning operators: from raw export rows to typed award rows with derived features.

Each step is a `DataFrame -> DataFrame` function, so the whole cleaning is one
lazy plan: scan, filter, project, one shuffle to flag notices' first rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope import functions as TF
from tenderscope import schema as S
from tenderscope.operators.relational import mark_members


def filter_cancelled(df: DataFrame, column: str = "CANCELLED") -> DataFrame:
    """Removes rows whose cancellation flag is exactly 1; null counts as not cancelled."""
    return df.where(~F.col(column).eqNullSafe(1))


def drop_sparse_columns(df: DataFrame, columns: Iterable[str] = S.SPARSE_COLUMNS) -> DataFrame:
    """Drops the listed mostly-empty columns; names not present are ignored (any case)."""
    wanted = {c.lower() for c in columns}
    return df.drop(*[c for c in df.columns if c.lower() in wanted])


def lower_case_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def upper_case_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.upper() for c in df.columns])


def repair_values(df: DataFrame, cap: float = S.VALUE_CAP) -> DataFrame:
    """Parses the two date columns, cleans the two final values and the vendor country.

    Expects lower-case raw names. Dates are `d/m/yy` (otherwise null); values are
    null unless above zero, then capped; the vendor country keeps its first token.
    """
    return df.withColumns(
        {
            "dt_dispatch": TF.parse_dmy_date("dt_dispatch"),
            "dt_award": TF.parse_dmy_date("dt_award"),
            "value_euro_fin_2": TF.clean_value("value_euro_fin_2", cap),
            "award_value_euro_fin_1": TF.clean_value("award_value_euro_fin_1", cap),
            "win_country_code": TF.first_country_token("win_country_code"),
        }
    )


FEATURE_COLUMNS = [
    "award_year",
    "award_quarter",
    "award_month",
    "cpv_division",
    "covid_period",
    "value_band",
    "is_sme",
    "is_framework",
    "competition_level",
]


def engineer_features(df: DataFrame, pad_cpv: bool = False) -> DataFrame:
    """Adds award date parts, CPV division, COVID period, value band, SME and framework
    flags and competition level to repaired, lower-case award rows."""
    return df.withColumns(
        {
            "award_year": TF.award_year("dt_award"),
            "award_quarter": TF.award_quarter("dt_award"),
            "award_month": TF.award_month("dt_award"),
            "cpv_division": TF.cpv_division("cpv", pad=pad_cpv),
            "covid_period": TF.covid_period("year"),
            "value_band": TF.value_band("value_euro_fin_2"),
            "is_sme": TF.yn_to_boolean("b_contractor_sme"),
            "is_framework": TF.yn_to_boolean("b_fra_agreement"),
            "competition_level": TF.competition_level("number_offers"),
        }
    )


def flag_first_award(df: DataFrame, id_col: str, order_col: str, flag: str = "is_first_award") -> DataFrame:
    """Marks, for each value of `id_col`, the row with the smallest `order_col`; keeps every row.

    All null ids form one group. `order_col` must be unique (the export position).

    The smallest position per id comes from a partially aggregated `min`, and the
    rows find their own position among those where they are. Neither step routes a
    notice's rows to one task, so a notice holding a large share of all rows
    costs no more than any other, and only ids and positions are shuffled.
    """
    firsts = df.groupBy(id_col).agg(F.min(order_col).alias(order_col))
    return mark_members(df, firsts, order_col, flag)


def first_live_rows(rows: DataFrame) -> DataFrame:
    """The first live exported row of each notice, and all live rows without a place in the export.

    Grouping whole rows sorts them in every task and cleaning them costs most, so what needs
    only a notice's first row starts from these. Rows that share a place may all stay.
    """
    live = flag_first_award(filter_cancelled(rows), "ID_NOTICE_CAN", "ROW_NO", "_first")
    return live.where("_first or ROW_NO is null").drop("_first")


def first_row_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per value of `key` (nulls form one group): the row with the smallest `order_col`.

    A `min` over a struct led by `order_col` is partially aggregated in every task
    before the shuffle, so each task sends one row per key it holds and a key with
    very many rows never reaches one task whole. `order_col` must be unique.
    """
    others = [c for c in df.columns if c != order_col]
    picked = df.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(order_col, *others)).alias("_first"))
    return picked.select(*[F.col(f"_first.{c}").alias(c) for c in df.columns])
