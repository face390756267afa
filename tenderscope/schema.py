"""Column lists, declared types and the fixed business constants of the award data.

Everything here is data: operators take these as defaults and accept others as
arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The raw award export, one row per awarded lot or award, in export column order.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("ROW_NO", T.LongType()),
    ("ID_NOTICE_CAN", T.LongType()),
    ("TED_NOTICE_URL", T.StringType()),
    ("YEAR", T.IntegerType()),
    ("DT_DISPATCH", T.StringType()),
    ("CAE_NAME", T.StringType()),
    ("CAE_TOWN", T.StringType()),
    ("CAE_TYPE", T.StringType()),
    ("ISO_COUNTRY_CODE", T.StringType()),
    ("ISO_COUNTRY_CODE_ALL", T.StringType()),
    ("EU_INST_CODE", T.StringType()),
    ("TYPE_OF_CONTRACT", T.StringType()),
    ("TOP_TYPE", T.StringType()),
    ("B_ACCELERATED", T.StringType()),
    ("B_FRA_AGREEMENT", T.StringType()),
    ("FRA_ESTIMATED", T.DoubleType()),
    ("CPV", T.LongType()),
    ("LOTS_NUMBER", T.IntegerType()),
    ("TITLE", T.StringType()),
    ("VALUE_EURO", T.DoubleType()),
    ("VALUE_EURO_FIN_1", T.DoubleType()),
    ("VALUE_EURO_FIN_2", T.DoubleType()),
    ("B_EU_FUNDS", T.StringType()),
    ("CRIT_CODE", T.StringType()),
    ("CRIT_PRICE_WEIGHT", T.StringType()),
    ("CANCELLED", T.IntegerType()),
    ("INFO_ON_NON_AWARD", T.StringType()),
    ("ID_AWARD", T.LongType()),
    ("ID_LOT_AWARDED", T.StringType()),
    ("NUMBER_OFFERS", T.IntegerType()),
    ("NUMBER_TENDERS_OTHER_EU", T.IntegerType()),
    ("NUMBER_TENDERS_NON_EU", T.IntegerType()),
    ("AWARD_EST_VALUE_EURO", T.DoubleType()),
    ("AWARD_VALUE_EURO", T.DoubleType()),
    ("AWARD_VALUE_EURO_FIN_1", T.DoubleType()),
    ("DT_AWARD", T.StringType()),
    ("WIN_NAME", T.StringType()),
    ("WIN_NATIONALID", T.StringType()),
    ("WIN_TOWN", T.StringType()),
    ("WIN_COUNTRY_CODE", T.StringType()),
    ("B_CONTRACTOR_SME", T.StringType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

# The delta export: every raw column but ROW_NO, plus the export time first.
UPDATE_SCHEMA = T.StructType(
    [T.StructField("EXPORTED_AT", T.TimestampType(), True)]
    + [T.StructField(n, t, True) for n, t in RAW_COLUMNS if n != "ROW_NO"]
)

# The merged landing table: the raw columns plus the export time of the version kept.
MERGED_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields) + [T.StructField("EXPORTED_AT", T.TimestampType(), True)]
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("LOAD_ID", T.LongType(), True),
        T.StructField("TABLE_NAME", T.StringType(), True),
        T.StructField("ROWS_LOADED", T.LongType(), True),
        T.StructField("LOADED_AT", T.TimestampType(), True),
        T.StructField("SOURCE_FILE", T.StringType(), True),
    ]
)

# Text the export uses for a missing value; a string column holding exactly one of
# these is read as null (case counts, surrounding spaces are kept).
MISSING_TOKENS: list[str] = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Columns dropped by cleaning because they are mostly empty in the export.
SPARSE_COLUMNS: list[str] = [
    "ISO_COUNTRY_CODE_ALL",
    "EU_INST_CODE",
    "B_ACCELERATED",
    "INFO_ON_NON_AWARD",
    "FRA_ESTIMATED",
    "NUMBER_TENDERS_NON_EU",
    "NUMBER_TENDERS_OTHER_EU",
    "WIN_NATIONALID",
]

# Frozen 99th percentile of positive notice values; cleaned values are capped at it.
VALUE_CAP = 103_891_989.0

# Publication years covered by the export, also the range the marts keep.
FIRST_YEAR = 2018
LAST_YEAR = 2023

# Publication year -> COVID period.
COVID_PERIODS: list[tuple[str, list[int]]] = [
    ("pre_covid", [2018, 2019]),
    ("covid", [2020, 2021]),
    ("post_covid", [2022, 2023]),
]

# Value bands: upper bounds (exclusive) of low, mid and high; anything above is very_high.
VALUE_BANDS: list[tuple[str, float]] = [
    ("low", 50_000.0),
    ("mid", 500_000.0),
    ("high", 5_000_000.0),
]

# Procedure code -> procedure category, by exact code text.
PROCEDURE_CATEGORIES: list[tuple[str, list[str]]] = [
    ("open", ["OPE"]),
    ("restricted", ["RES", "NIC", "NIP"]),
    ("direct", ["NOC", "NOP", "AWP"]),
    ("negotiated", ["COD", "INP"]),
]


# CPV division -> category name used by the marts.
CPV_CATEGORY_NAMES: dict[str, str] = {
    "32": "Electronics",
    "33": "Medical Equipment",
    "34": "Transport Equipment",
    "44": "Construction Materials",
    "45": "Construction",
    "48": "Software",
    "50": "Repair & Maintenance",
    "55": "Hospitality Services",
    "60": "Transport Services",
    "64": "Postal Services",
    "71": "Architectural Services",
    "72": "IT Services",
    "79": "Business Services",
    "85": "Health Services",
    "90": "Waste Services",
}

# CPV division -> display label used by the exploration reports.
CPV_DISPLAY_NAMES: dict[str, str] = {
    "32": "Radio & TV equipment",
    "33": "Medical equipment",
    "34": "Transport equipment",
    "44": "Construction structures",
    "45": "Construction works",
    "48": "Software packages",
    "50": "Repair & maintenance",
    "55": "Hotel & restaurant services",
    "60": "Transport services",
    "64": "Postal services",
    "71": "Architectural services",
    "72": "IT services",
    "79": "Business services",
    "85": "Health services",
    "90": "Sewage & waste services",
}

OTHER_CATEGORY = "Other"

# The six value columns profiled for coverage and spread.
VALUE_COLUMNS: list[str] = [
    "VALUE_EURO",
    "VALUE_EURO_FIN_1",
    "VALUE_EURO_FIN_2",
    "AWARD_VALUE_EURO",
    "AWARD_VALUE_EURO_FIN_1",
    "AWARD_EST_VALUE_EURO",
]

# The eight category columns profiled for their most frequent values.
CATEGORY_COLUMNS: list[str] = [
    "YEAR",
    "TOP_TYPE",
    "TYPE_OF_CONTRACT",
    "ISO_COUNTRY_CODE",
    "CAE_TYPE",
    "B_FRA_AGREEMENT",
    "B_CONTRACTOR_SME",
    "CRIT_CODE",
]

# Raw column -> business name used from the staging layer on.
STAGE_RENAMES: list[tuple[str, str]] = [
    ("id_notice_can", "notice_id"),
    ("ted_notice_url", "notice_url"),
    ("id_award", "award_id"),
    ("id_lot_awarded", "lot_id"),
    ("year", "pub_year"),
    ("dt_dispatch", "dispatch_date"),
    ("dt_award", "award_date"),
    ("award_year", "award_year"),
    ("award_quarter", "award_quarter"),
    ("award_month", "award_month"),
    ("iso_country_code", "buyer_country"),
    ("cae_name", "buyer_name"),
    ("cae_type", "buyer_type"),
    ("cae_town", "buyer_town"),
    ("type_of_contract", "contract_type"),
    ("top_type", "procedure_type"),
    ("cpv", "cpv_code"),
    ("cpv_division", "cpv_division"),
    ("value_euro_fin_2", "contract_value_eur"),
    ("award_value_euro_fin_1", "award_value_eur"),
    ("is_sme", "is_sme"),
    ("is_framework", "is_framework"),
    ("b_eu_funds", "is_eu_funded"),
    ("cancelled", "is_cancelled"),
    ("competition_level", "competition_level"),
    ("number_offers", "number_of_offers"),
    ("covid_period", "covid_period"),
    ("value_band", "value_band"),
    ("crit_code", "award_criteria"),
    ("win_name", "vendor_name"),
    ("win_country_code", "vendor_country"),
    ("win_town", "vendor_town"),
    ("is_first_award", "is_first_award"),
]

# Staged columns that describe one award rather than the notice; the notice grain drops them.
AWARD_ONLY_COLUMNS: list[str] = [
    "award_id",
    "lot_id",
    "award_value_eur",
    "vendor_town",
    "is_cancelled",
    "is_first_award",
]

# Columns the cleaned rows must carry before they are written.
REQUIRED_COLUMNS: list[str] = [
    "id_notice_can",
    "year",
    "iso_country_code",
    "top_type",
    "value_euro_fin_2",
    "dt_award",
]

LANDING_TABLE_NAME = "TED_CONTRACTS"
