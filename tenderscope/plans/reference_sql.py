"""Reference SQL for the jobs, written independently of the Spark code for cross-checking.

Each constant is one SELECT in DuckDB's dialect over the source tables
`award_rows`, `award_updates` and `load_log` (or over earlier steps, which
`reference_query` prepends as common table expressions). The SQL spells each
rule out in the plainest form (windows over whole partitions, exact `median`),
so agreement with the distributed Spark plans is a meaningful test.
"""

from __future__ import annotations

import re

from tenderscope import schema as S

_NA = ", ".join("'" + t.replace("'", "''") + "'" for t in S.MISSING_TOKENS)


def _r(x: str, d: int) -> str:
    """Round half away from zero on the shortest decimal form, as the Spark jobs do."""
    return f"round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,10)), {d})::DOUBLE"


def _pct(part: str, whole: str, d: int | None = 2) -> str:
    raw = f"CASE WHEN ({whole}) <> 0 THEN 100.0::DOUBLE * ({part}) / ({whole}) END"
    return raw if d is None else _r(raw, d)


def _raw_select(table: str, columns: list[tuple[str, object]]) -> str:
    parts = []
    for name, t in columns:
        tn = t.simpleString() if hasattr(t, "simpleString") else str(t)
        if tn == "string":
            parts.append(f'CASE WHEN "{name}" IN ({_NA}) THEN NULL ELSE "{name}" END AS "{name}"')
        elif tn == "double":
            parts.append(f'CASE WHEN isnan("{name}") THEN NULL ELSE "{name}" END AS "{name}"')
        else:
            parts.append(f'"{name}"')
    return f"SELECT {', '.join(parts)} FROM {table}"


# Raw rows: missing-value tokens and NaN become null.
RAW_ROWS_SQL = _raw_select("award_rows", S.RAW_COLUMNS)

_DMY = r"'(\d{1,2})/(\d{1,2})/(\d{2})'"


def _date(c: str) -> str:
    yy = f"CAST(regexp_extract({c}, {_DMY}, 3) AS INTEGER)"
    y = f"CASE WHEN {yy} <= 68 THEN 2000 + {yy} ELSE 1900 + {yy} END"
    m = f"regexp_extract({c}, {_DMY}, 2)"
    d = f"regexp_extract({c}, {_DMY}, 1)"
    return f"CASE WHEN regexp_full_match({c}, {_DMY}) THEN CAST(try_strptime(CAST({y} AS VARCHAR) || '-' || {m} || '-' || {d}, '%Y-%m-%d') AS DATE) END"


def _clean_value(c: str) -> str:
    return f"CASE WHEN {c} > 0 THEN least({c}, {S.VALUE_CAP}) END"


def _band(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'unknown' WHEN {c} < 50000 THEN 'low' WHEN {c} < 500000 THEN 'mid' "
        f"WHEN {c} < 5000000 THEN 'high' ELSE 'very_high' END"
    )


# Live rows, repaired, in lower case; the sparse columns are left out.
REPAIRED_ROWS_SQL = f"""
SELECT ROW_NO AS row_no, ID_NOTICE_CAN AS id_notice_can, TED_NOTICE_URL AS ted_notice_url, "YEAR" AS "year",
  {_date('DT_DISPATCH')} AS dt_dispatch, CAE_NAME AS cae_name, CAE_TOWN AS cae_town, CAE_TYPE AS cae_type,
  ISO_COUNTRY_CODE AS iso_country_code, TYPE_OF_CONTRACT AS type_of_contract, TOP_TYPE AS top_type,
  B_FRA_AGREEMENT AS b_fra_agreement, CPV AS cpv, LOTS_NUMBER AS lots_number, TITLE AS title,
  VALUE_EURO AS value_euro, VALUE_EURO_FIN_1 AS value_euro_fin_1, {_clean_value('VALUE_EURO_FIN_2')} AS value_euro_fin_2,
  B_EU_FUNDS AS b_eu_funds, CRIT_CODE AS crit_code, CRIT_PRICE_WEIGHT AS crit_price_weight, CANCELLED AS cancelled,
  ID_AWARD AS id_award, ID_LOT_AWARDED AS id_lot_awarded, NUMBER_OFFERS AS number_offers,
  AWARD_EST_VALUE_EURO AS award_est_value_euro, AWARD_VALUE_EURO AS award_value_euro,
  {_clean_value('AWARD_VALUE_EURO_FIN_1')} AS award_value_euro_fin_1, {_date('DT_AWARD')} AS dt_award,
  WIN_NAME AS win_name, WIN_TOWN AS win_town,
  regexp_replace(split_part(WIN_COUNTRY_CODE, '---', 1), '^\\s+|\\s+$', '', 'g') AS win_country_code,
  B_CONTRACTOR_SME AS b_contractor_sme
FROM raw_rows
WHERE CANCELLED IS DISTINCT FROM 1
"""

# Cleaned rows: repaired rows with features and the first-row flag of each notice.
CLEANED_ROWS_SQL = f"""
SELECT *,
  CAST(year(dt_award) AS INTEGER) AS award_year,
  CAST(quarter(dt_award) AS INTEGER) AS award_quarter,
  CAST(month(dt_award) AS INTEGER) AS award_month,
  substr(CAST(cpv AS VARCHAR), 1, 2) AS cpv_division,
  CASE WHEN "year" IN (2018, 2019) THEN 'pre_covid' WHEN "year" IN (2020, 2021) THEN 'covid'
       WHEN "year" IN (2022, 2023) THEN 'post_covid' ELSE 'unknown' END AS covid_period,
  {_band('value_euro_fin_2')} AS value_band,
  CASE b_contractor_sme WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_sme,
  CASE b_fra_agreement WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_framework,
  CASE WHEN number_offers IS NULL THEN 'unknown' WHEN number_offers = 1 THEN 'single_bidder'
       WHEN number_offers <= 5 THEN 'low' WHEN number_offers <= 10 THEN 'medium' ELSE 'high' END AS competition_level,
  row_no = min(row_no) OVER (PARTITION BY id_notice_can) AS is_first_award
FROM repaired_rows
"""

STAGED_CONTRACTS_SQL = """
SELECT id_notice_can AS notice_id, ted_notice_url AS notice_url, id_award AS award_id, id_lot_awarded AS lot_id,
  "year" AS pub_year, dt_dispatch AS dispatch_date, dt_award AS award_date, award_year, award_quarter, award_month,
  iso_country_code AS buyer_country, cae_name AS buyer_name, cae_type AS buyer_type, cae_town AS buyer_town,
  type_of_contract AS contract_type, top_type AS procedure_type, cpv AS cpv_code, cpv_division,
  value_euro_fin_2 AS contract_value_eur, award_value_euro_fin_1 AS award_value_eur, is_sme, is_framework,
  b_eu_funds AS is_eu_funded, cancelled AS is_cancelled, competition_level, number_offers AS number_of_offers,
  covid_period, value_band, crit_code AS award_criteria, win_name AS vendor_name, win_country_code AS vendor_country,
  win_town AS vendor_town, is_first_award
FROM cleaned_rows
WHERE cancelled IS DISTINCT FROM 1
"""

NOTICES_SQL = """
SELECT notice_id, notice_url, pub_year, dispatch_date, award_date, award_year, award_quarter, award_month,
  buyer_country, buyer_name, buyer_type, buyer_town, contract_type, procedure_type, cpv_code, cpv_division,
  contract_value_eur, is_sme, is_framework, is_eu_funded, competition_level, number_of_offers, covid_period,
  value_band, award_criteria, vendor_name, vendor_country
FROM staged_contracts
WHERE is_first_award AND is_cancelled IS DISTINCT FROM 1
"""

_CPV_DISPLAY_CASE = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in S.CPV_DISPLAY_NAMES.items())


# Vendor key: NFC, white-space runs made one space, outer space removed, upper case.
_WS = r"'[\s\p{Z}\x{1c}-\x{1f}\x{85}]+'"


def _vendor_key(c: str) -> str:
    return f"upper(trim(regexp_replace(nfc_normalize({c}), {_WS}, ' ', 'g')))"


AWARD_LAG_DAYS_SQL = """
SELECT buyer_country, pub_year, count(*) AS n_notices, median(lag) AS median_lag_days, avg(lag) AS mean_lag_days,
  count(CASE WHEN lag < 0 THEN 1 END) AS award_after_dispatch, count(CASE WHEN lag > 365 THEN 1 END) AS over_one_year
FROM (
  SELECT buyer_country, pub_year, CAST(datediff('day', award_date, dispatch_date) AS INTEGER) AS lag
  FROM notices WHERE award_date IS NOT NULL AND dispatch_date IS NOT NULL
)
GROUP BY 1, 2
"""


AWARD_LEVEL_VENDOR_SPEND_SQL = """
SELECT vendor_name, vendor_country, award_year, count(*) AS n_awards, count(DISTINCT notice_id) AS n_notices,
  sum(award_value_eur) AS award_value_eur
FROM staged_contracts
WHERE award_year BETWEEN 2018 AND 2023 AND vendor_name IS NOT NULL
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Cleaning, checks and loading

FLAG_FIRST_AWARD_SQL = """
SELECT ROW_NO, ID_NOTICE_CAN, ROW_NO = min(ROW_NO) OVER (PARTITION BY ID_NOTICE_CAN) AS is_first_award
FROM raw_rows WHERE CANCELLED IS DISTINCT FROM 1
"""

CLEAN_CONTRACTS_SQL = "SELECT * FROM cleaned_rows"

ENGINEER_FEATURES_SQL = """
SELECT row_no, award_year, award_quarter, award_month, cpv_division, covid_period, value_band, is_sme,
  is_framework, competition_level
FROM cleaned_rows
"""

CLEANED_CHECKS_SQL = """
SELECT 'required_column' AS "check", c AS "column", 'error' AS severity, CAST(0 AS BIGINT) AS failures, true AS passed
FROM (VALUES ('id_notice_can'), ('year'), ('iso_country_code'), ('top_type'), ('value_euro_fin_2'), ('dt_award')) t(c)
UNION ALL
SELECT 'year_range', 'year', 'error', count(CASE WHEN "year" NOT BETWEEN 2018 AND 2023 THEN 1 END),
  count(CASE WHEN "year" NOT BETWEEN 2018 AND 2023 THEN 1 END) = 0
FROM cleaned_rows
UNION ALL
SELECT 'non_negative', 'value_euro_fin_2', 'error', count(CASE WHEN value_euro_fin_2 < 0 THEN 1 END),
  count(CASE WHEN value_euro_fin_2 < 0 THEN 1 END) = 0
FROM cleaned_rows
"""

SOURCE_CHECKS_SQL = """
SELECT 'not_null' AS "check", 'ID_NOTICE_CAN' AS "column", 'error' AS severity,
  count(*) FILTER (WHERE id_notice_can IS NULL) AS failures, count(*) FILTER (WHERE id_notice_can IS NULL) = 0 AS passed
FROM cleaned_rows
UNION ALL
SELECT 'not_null', 'YEAR', 'error', count(*) FILTER (WHERE "year" IS NULL), count(*) FILTER (WHERE "year" IS NULL) = 0
FROM cleaned_rows
UNION ALL
SELECT 'not_null', 'ISO_COUNTRY_CODE', 'error', count(*) FILTER (WHERE iso_country_code IS NULL),
  count(*) FILTER (WHERE iso_country_code IS NULL) = 0
FROM cleaned_rows
UNION ALL
SELECT 'not_null', 'TOP_TYPE', 'warn', count(*) FILTER (WHERE top_type IS NULL), count(*) FILTER (WHERE top_type IS NULL) = 0
FROM cleaned_rows
"""

CLEANING_SUMMARY_SQL = """
SELECT count(*) AS raw_rows,
  count(CASE WHEN CANCELLED = 1 THEN 1 END) AS cancelled_rows,
  count(*) - count(CASE WHEN CANCELLED = 1 THEN 1 END) AS rows_kept,
  (SELECT count(*) FROM cleaned_rows WHERE is_first_award) AS notices_flagged
FROM raw_rows
"""

EXPORT_ENCODING_SQL = """
SELECT row_no AS ROW_NO, id_notice_can AS ID_NOTICE_CAN, ted_notice_url AS TED_NOTICE_URL, "year" AS "YEAR",
  strftime(dt_dispatch, '%Y-%m-%d') AS DT_DISPATCH, cae_name AS CAE_NAME, cae_town AS CAE_TOWN, cae_type AS CAE_TYPE,
  iso_country_code AS ISO_COUNTRY_CODE, type_of_contract AS TYPE_OF_CONTRACT, top_type AS TOP_TYPE,
  b_fra_agreement AS B_FRA_AGREEMENT, cpv AS CPV, lots_number AS LOTS_NUMBER, title AS TITLE, value_euro AS VALUE_EURO,
  value_euro_fin_1 AS VALUE_EURO_FIN_1, value_euro_fin_2 AS VALUE_EURO_FIN_2, b_eu_funds AS B_EU_FUNDS,
  crit_code AS CRIT_CODE, crit_price_weight AS CRIT_PRICE_WEIGHT, cancelled AS CANCELLED, id_award AS ID_AWARD,
  id_lot_awarded AS ID_LOT_AWARDED, number_offers AS NUMBER_OFFERS, award_est_value_euro AS AWARD_EST_VALUE_EURO,
  award_value_euro AS AWARD_VALUE_EURO, award_value_euro_fin_1 AS AWARD_VALUE_EURO_FIN_1,
  strftime(dt_award, '%Y-%m-%d') AS DT_AWARD, win_name AS WIN_NAME, win_town AS WIN_TOWN,
  win_country_code AS WIN_COUNTRY_CODE, b_contractor_sme AS B_CONTRACTOR_SME, award_year AS AWARD_YEAR,
  award_quarter AS AWARD_QUARTER, award_month AS AWARD_MONTH, cpv_division AS CPV_DIVISION,
  covid_period AS COVID_PERIOD, value_band AS VALUE_BAND,
  CASE WHEN is_sme THEN 'Y' WHEN NOT is_sme THEN 'N' END AS IS_SME,
  CASE WHEN is_framework THEN 'Y' WHEN NOT is_framework THEN 'N' END AS IS_FRAMEWORK,
  competition_level AS COMPETITION_LEVEL,
  CASE WHEN is_first_award THEN 'Y' ELSE 'N' END AS IS_FIRST_AWARD
FROM cleaned_rows
"""

LAST_LOAD_SQL = """
SELECT upper(TABLE_NAME) AS table_name, count(*) AS n_loads,
  arg_max(LOAD_ID, (LOADED_AT, LOAD_ID)) AS last_load_id,
  arg_max(LOADED_AT, (LOADED_AT, LOAD_ID)) AS last_loaded_at,
  arg_max(ROWS_LOADED, (LOADED_AT, LOAD_ID)) AS rows_loaded
FROM load_log
GROUP BY upper(TABLE_NAME)
"""

_RAW_NAMES = ", ".join(f'"{n}"' for n, _ in S.RAW_COLUMNS)
_UPDATE_NAMES = ", ".join(f'"{n}"' for n, _ in S.RAW_COLUMNS if n != "ROW_NO")

MERGE_AWARD_UPDATES_SQL = f"""
SELECT {_RAW_NAMES}, CAST(NULL AS TIMESTAMPTZ) AS EXPORTED_AT
FROM award_rows
WHERE ID_AWARD IS NULL OR ID_AWARD NOT IN (SELECT ID_AWARD FROM award_updates)
UNION ALL
SELECT (SELECT min(r.ROW_NO) FROM award_rows r WHERE r.ID_AWARD = u.ID_AWARD) AS ROW_NO, {_UPDATE_NAMES}, EXPORTED_AT
FROM (
  SELECT *, row_number() OVER (PARTITION BY ID_AWARD ORDER BY EXPORTED_AT DESC) AS rn FROM award_updates
) u
WHERE rn = 1
"""

STREAM_AWARD_UPDATES_SQL = MERGE_AWARD_UPDATES_SQL

UNION_EXTRACTS_SQL = f"""
SELECT {_RAW_NAMES}, CAST(NULL AS TIMESTAMPTZ) AS EXPORTED_AT FROM award_rows
UNION ALL
SELECT CAST(NULL AS BIGINT) AS ROW_NO, {_UPDATE_NAMES}, EXPORTED_AT FROM award_updates
"""

READ_RAW_EXPORT_SQL = "SELECT * FROM raw_rows"

EXPORT_HEAD_SQL = "SELECT * FROM raw_rows ORDER BY ROW_NO LIMIT 1000"

STAGE_CONTRACTS_SQL = "SELECT * FROM staged_contracts"
NOTICE_GRAIN_SQL = "SELECT * FROM notices"


# ---------------------------------------------------------------------------
# Profiles

SCHEMA_PROFILE_SQL = (
    "SELECT CAST(p AS INTEGER) AS position, c AS \"column\", t AS dtype, (SELECT count(*) FROM award_rows) AS n_rows FROM (VALUES "
    + ", ".join(f"({i}, '{n}', '{t.simpleString()}')" for i, (n, t) in enumerate(S.RAW_COLUMNS, start=1))
    + ") v(p, c, t)"
)

MISSINGNESS_REPORT_SQL = (
    "SELECT \"column\", missing_count, CASE WHEN n = 0 THEN 0.0 ELSE "
    + _r("100.0::DOUBLE * missing_count / n", 2)
    + " END AS missing_pct, dtype FROM ("
    + " UNION ALL ".join(
        f"SELECT '{n}' AS \"column\", count(*) FILTER (WHERE \"{n}\" IS NULL) AS missing_count, count(*) AS n, '{t.simpleString()}' AS dtype FROM raw_rows"
        for n, t in S.RAW_COLUMNS
    )
    + ") ORDER BY missing_pct DESC, \"column\""
)

MISSINGNESS_TIERS_SQL = """
SELECT "column", missing_pct, tier, count(*) OVER (PARTITION BY tier) AS columns_in_tier FROM (
  SELECT "column", missing_pct,
    CASE WHEN missing_pct >= 70 THEN 'high' WHEN missing_pct > 0 THEN 'medium' ELSE 'complete' END AS tier
  FROM missingness_report
)
"""

NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(\"{c}\") AS non_null, "
    f"CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(\"{c}\") / count(*) ELSE 0.0 END AS coverage_pct, "
    f"median(\"{c}\") AS median, avg(\"{c}\") AS mean, max(\"{c}\") AS max FROM raw_rows"
    for c in S.VALUE_COLUMNS
)

CATEGORICAL_PROFILE_SQL = (
    "SELECT \"column\", n_unique, CAST(rnk AS INTEGER) AS rank, value, n_rows, 100.0::DOUBLE * n_rows / total AS pct FROM ("
    " SELECT \"column\", value, n_rows, count(*) OVER (PARTITION BY \"column\") AS n_unique,"
    " row_number() OVER (PARTITION BY \"column\" ORDER BY n_rows DESC, value) AS rnk, (SELECT count(*) FROM raw_rows) AS total FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST(\"{c}\" AS VARCHAR) AS value, count(*) AS n_rows FROM raw_rows WHERE \"{c}\" IS NOT NULL GROUP BY 2"
        for c in S.CATEGORY_COLUMNS
    )
    + ")) WHERE rnk <= 5"
)

COLUMN_EXAMPLES_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS \"column\", CAST(row_number() OVER (ORDER BY ROW_NO) AS INTEGER) AS position, "
    f"CAST(\"{c}\" AS VARCHAR) AS value FROM raw_rows WHERE \"{c}\" IS NOT NULL) WHERE position <= {n}"
    for c, n in (("DT_DISPATCH", 5), ("DT_AWARD", 5), ("CPV", 10))
)

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT \"{c}\") AS n_unique, count(*) FILTER (WHERE \"{c}\" IS NULL) AS missing_count, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE {_r(f'100.0::DOUBLE * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*)', 2)} END AS missing_pct FROM raw_rows"
    for c in ("CPV", "WIN_NAME")
)

TOP_VALUES_SQL = (
    "SELECT \"column\", CAST(rnk AS INTEGER) AS rank, value, n_rows FROM ("
    " SELECT *, row_number() OVER (PARTITION BY \"column\" ORDER BY n_rows DESC, value) AS rnk FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", \"{c}\" AS value, count(*) AS n_rows FROM raw_rows WHERE \"{c}\" IS NOT NULL GROUP BY 2"
        for c in ("WIN_COUNTRY_CODE", "WIN_NAME")
    )
    + ")) WHERE rnk <= 10"
)

KEY_DUPLICATION_SQL = f"""
SELECT count(*) AS total_rows, count(DISTINCT ID_NOTICE_CAN) AS unique_notices, count(DISTINCT ID_AWARD) AS unique_awards,
  CASE WHEN count(DISTINCT ID_NOTICE_CAN) <> 0 THEN {_r('count(*)::DOUBLE / count(DISTINCT ID_NOTICE_CAN)', 2)} END AS avg_rows_per_notice
FROM raw_rows
"""

ROWS_BY_YEAR_SQL = 'SELECT "YEAR" AS "year", count(*) AS n_rows FROM raw_rows WHERE "YEAR" IS NOT NULL GROUP BY 1 ORDER BY 1'

NOTICES_BY_YEAR_SQL = f"""
SELECT "YEAR" AS "year", count(DISTINCT ID_NOTICE_CAN) AS unique_contracts, count(ID_NOTICE_CAN) AS total_rows,
  CASE WHEN count(DISTINCT ID_NOTICE_CAN) <> 0 THEN {_r('count(ID_NOTICE_CAN)::DOUBLE / count(DISTINCT ID_NOTICE_CAN)', 2)} END AS avg_rows_per_contract
FROM raw_rows WHERE "YEAR" IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PROCEDURE_SHARE_BY_YEAR_SQL = f"""
SELECT "year", top_type, contracts, CAST(total_year AS BIGINT) AS total_year, {_pct('contracts', 'total_year')} AS pct FROM (
  SELECT "YEAR" AS "year", TOP_TYPE AS top_type, count(DISTINCT ID_NOTICE_CAN) AS contracts,
    sum(count(DISTINCT ID_NOTICE_CAN)) OVER (PARTITION BY "YEAR") AS total_year
  FROM raw_rows WHERE "YEAR" IS NOT NULL AND TOP_TYPE IS NOT NULL GROUP BY 1, 2
)
"""

VALUE_DISTRIBUTION_SQL = """
SELECT count(v) AS n_values, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(v) / count(*) ELSE 0.0 END AS coverage_pct,
  min(v) AS min, median(v) AS median, avg(v) AS mean, quantile_cont(v, 0.99) AS p99, max(v) AS max
FROM (SELECT CASE WHEN VALUE_EURO_FIN_2 > 0 THEN VALUE_EURO_FIN_2 END AS v FROM raw_rows)
"""

VALUE_BY_YEAR_SQL = f"""
SELECT "YEAR" AS "year", median(VALUE_EURO_FIN_2) AS median_value, avg(VALUE_EURO_FIN_2) AS mean_value,
  sum(VALUE_EURO_FIN_2) AS total_value, {_r('sum(VALUE_EURO_FIN_2) / 1e9', 2)} AS total_value_bn
FROM raw_rows WHERE VALUE_EURO_FIN_2 > 0 AND "YEAR" IS NOT NULL GROUP BY 1 ORDER BY 1
"""

VALUE_CHANGE_BY_YEAR_SQL = f"""
SELECT c."year", c.median_value, p.median_value AS prev_median_value,
  {_pct('c.median_value - p.median_value', 'p.median_value')} AS median_change_pct
FROM value_by_year c JOIN value_by_year p ON c."year" = p."year" + 1
ORDER BY 1
"""

TOP_COUNTRIES_BY_VOLUME_SQL = """
SELECT ISO_COUNTRY_CODE AS iso_country_code, count(DISTINCT ID_NOTICE_CAN) AS unique_contracts,
  coalesce(sum(VALUE_EURO_FIN_2), 0.0) / 1e9 AS total_value_bn
FROM raw_rows WHERE ISO_COUNTRY_CODE IS NOT NULL GROUP BY 1
ORDER BY unique_contracts DESC, iso_country_code LIMIT 15
"""

TOP_CPV_DIVISIONS_SQL = f"""
SELECT cpv_division, unique_contracts, category_name, cpv_division || ' — ' || category_name AS label FROM (
  SELECT substr(CAST(CPV AS VARCHAR), 1, 2) AS cpv_division, count(DISTINCT ID_NOTICE_CAN) AS unique_contracts,
    CASE substr(CAST(CPV AS VARCHAR), 1, 2) {_CPV_DISPLAY_CASE} ELSE 'Other' END AS category_name
  FROM raw_rows WHERE CPV IS NOT NULL GROUP BY 1, 3
)
ORDER BY unique_contracts DESC, cpv_division LIMIT 15
"""

VENDOR_NAME_VARIANTS_SQL = f"""
SELECT {_vendor_key('WIN_NAME')} AS vendor_key, count(DISTINCT WIN_NAME) AS n_spellings, count(*) AS n_rows
FROM raw_rows WHERE WIN_NAME IS NOT NULL GROUP BY 1
"""

TRIM_VALUE_OUTLIERS_SQL = """
SELECT ROW_NO, VALUE_EURO_FIN_2 FROM raw_rows
WHERE VALUE_EURO_FIN_2 > 0
  AND VALUE_EURO_FIN_2 <= (SELECT quantile_cont(VALUE_EURO_FIN_2, 0.99) FROM raw_rows WHERE VALUE_EURO_FIN_2 > 0)
"""

# ---------------------------------------------------------------------------
# Composition

# Named intermediate relations, in dependency order.
_STEPS: list[tuple[str, str]] = [
    ("raw_rows", RAW_ROWS_SQL),
    ("repaired_rows", REPAIRED_ROWS_SQL),
    ("cleaned_rows", CLEANED_ROWS_SQL),
    ("staged_contracts", STAGED_CONTRACTS_SQL),
    ("notices", NOTICES_SQL),
    ("missingness_report", MISSINGNESS_REPORT_SQL),
    ("value_by_year", VALUE_BY_YEAR_SQL),
]

# The final SELECT of each job that has reference SQL.
QUERIES: dict[str, str] = {
    "read_raw_export": READ_RAW_EXPORT_SQL,
    "export_head": EXPORT_HEAD_SQL,
    "union_extracts": UNION_EXTRACTS_SQL,
    "flag_first_award": FLAG_FIRST_AWARD_SQL,
    "clean_contracts": CLEAN_CONTRACTS_SQL,
    "engineer_features": ENGINEER_FEATURES_SQL,
    "cleaned_checks": CLEANED_CHECKS_SQL,
    "source_checks": SOURCE_CHECKS_SQL,
    "cleaning_summary": CLEANING_SUMMARY_SQL,
    "export_encoding": EXPORT_ENCODING_SQL,
    "last_load": LAST_LOAD_SQL,
    "merge_award_updates": MERGE_AWARD_UPDATES_SQL,
    "stream_award_updates": STREAM_AWARD_UPDATES_SQL,
    "stage_contracts": STAGE_CONTRACTS_SQL,
    "notice_grain": NOTICE_GRAIN_SQL,
    "award_lag_days": AWARD_LAG_DAYS_SQL,
    "award_level_vendor_spend": AWARD_LEVEL_VENDOR_SPEND_SQL,
    "schema_profile": SCHEMA_PROFILE_SQL,
    "missingness_report": "SELECT * FROM missingness_report",
    "missingness_tiers": MISSINGNESS_TIERS_SQL,
    "numeric_profile": NUMERIC_PROFILE_SQL,
    "categorical_profile": CATEGORICAL_PROFILE_SQL,
    "column_examples": COLUMN_EXAMPLES_SQL,
    "column_cardinality": COLUMN_CARDINALITY_SQL,
    "top_values": TOP_VALUES_SQL,
    "key_duplication": KEY_DUPLICATION_SQL,
    "rows_by_year": ROWS_BY_YEAR_SQL,
    "notices_by_year": NOTICES_BY_YEAR_SQL,
    "procedure_share_by_year": PROCEDURE_SHARE_BY_YEAR_SQL,
    "value_distribution": VALUE_DISTRIBUTION_SQL,
    "value_by_year": "SELECT * FROM value_by_year",
    "value_change_by_year": VALUE_CHANGE_BY_YEAR_SQL,
    "top_countries_by_volume": TOP_COUNTRIES_BY_VOLUME_SQL,
    "top_cpv_divisions": TOP_CPV_DIVISIONS_SQL,
    "vendor_name_variants": VENDOR_NAME_VARIANTS_SQL,
    "trim_value_outliers": TRIM_VALUE_OUTLIERS_SQL,
}


def reference_query(name: str) -> str:
    """The full DuckDB statement for a job: its final SELECT with the steps it reads as CTEs.

    Only steps whose names appear in the statement (directly or through another
    step) are included.
    """
    final = QUERIES[name]
    needed: list[tuple[str, str]] = []
    text = final
    for step, sql in reversed(_STEPS):
        if _mentions(text, step) or any(_mentions(s, step) for _, s in needed):
            needed.insert(0, (step, sql))
    if not needed:
        return final.strip()
    ctes = ",\n".join(f"{step} AS (\n{sql.strip()}\n)" for step, sql in needed)
    return f"WITH {ctes}\n{final.strip()}"


def _mentions(sql: str, name: str) -> bool:
    return re.search(rf"\b{re.escape(name)}\b", sql) is not None
