"""Builders of small raw-export frames for tests. All names and values are made up."""

from __future__ import annotations

from tenderscope import schema as S

RAW_NAMES = [n for n, _ in S.RAW_COLUMNS]


def raw_row(**values) -> tuple:
    """One raw export row; unspecified columns are null."""
    unknown = set(values) - set(RAW_NAMES)
    if unknown:
        raise KeyError(unknown)
    return tuple(values.get(n) for n in RAW_NAMES)


def raw_frame(spark, rows: list[dict]):
    return spark.createDataFrame([raw_row(**r) for r in rows], S.RAW_SCHEMA)


def notice_rows(row_no: int, notice: int | None, n: int = 1, **common) -> list[dict]:
    """n consecutive rows of one notice sharing the given notice-level values."""
    base = {
        "ID_NOTICE_CAN": notice,
        "YEAR": 2021,
        "ISO_COUNTRY_CODE": "DE",
        "TYPE_OF_CONTRACT": "S",
        "TOP_TYPE": "OPE",
        "CPV": 72300000,
        "VALUE_EURO_FIN_2": 1_000_000.0,
        "DT_AWARD": "15/03/21",
        "WIN_NAME": "Example Vendor",
        "WIN_COUNTRY_CODE": "DE",
        "B_CONTRACTOR_SME": "Y",
        "B_FRA_AGREEMENT": "N",
        "CANCELLED": 0,
        "NUMBER_OFFERS": 3,
    }
    base.update(common)
    return [dict(base, ROW_NO=row_no + i, ID_AWARD=(notice or 0) * 100 + i) for i in range(n)]
