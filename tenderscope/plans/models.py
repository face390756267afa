"""The modelled layers: staged award rows, one row per notice, enriched notices and the five marts.

    cleaned rows -> stage_contracts -> notice_grain -> enrich_contracts -+-> spending overview
                                                                         +-> monthly trends
                                                                         +-> procedure trends
                                                                         +-> SME participation
                                                                         +-> vendor concentration

Every mart reads the enriched notices whose award year lies in the covered range.
Marts are plain grouped aggregates; medians come from `exact_quantiles`, which is
safe when one group holds a large share of all notices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope import functions as TF
from tenderscope import schema as S
from tenderscope.operators.cleaning import filter_cancelled, first_row_per_key
from tenderscope.operators.quantiles import with_exact_quantiles

STAGED_COLUMNS = [new for _, new in S.STAGE_RENAMES]
NOTICE_COLUMNS = [c for c in STAGED_COLUMNS if c not in S.AWARD_ONLY_COLUMNS]
ENRICHED_COLUMNS = NOTICE_COLUMNS + [
    "value_band_derived",
    "procedure_category",
    "is_sme_bool",
    "is_framework_bool",
    "cpv_category_name",
]


def stage_contracts(cleaned: DataFrame) -> DataFrame:
    """Live cleaned award rows under business column names; columns that `cleaned` lacks are left out."""
    staged = cleaned.select(*[F.col(old).alias(new) for old, new in S.STAGE_RENAMES if old in cleaned.columns])
    return filter_cancelled(staged, "is_cancelled")


def notice_grain(staged: DataFrame) -> DataFrame:
    """One row per notice, taken whole from its first live row; award-level columns dropped."""
    first = filter_cancelled(staged.where(F.col("is_first_award")), "is_cancelled")
    return first.select(*NOTICE_COLUMNS)


def notices_from_cleaned(cleaned: DataFrame, id_col: str = "id_notice_can", order_col: str = "row_no", columns: Sequence[str] = tuple(NOTICE_COLUMNS)) -> DataFrame:
    """The notice grain straight from live cleaned rows (no first-row flag needed).

    Equal to `notice_grain(stage_contracts(rows))`: the notice's row with the
    smallest export position supplies every column. Picking it is one partially
    aggregated shuffle instead of flagging every row and filtering. `columns` names the
    notice columns to return.
    """
    live = filter_cancelled(cleaned, "cancelled")
    firsts = first_row_per_key(live.select(*[old for old, new in S.STAGE_RENAMES if new in columns], order_col), id_col, order_col)
    return firsts.select(*[F.col(old).alias(new) for old, new in S.STAGE_RENAMES if new in columns])


def enrich_contracts(notices: DataFrame) -> DataFrame:
    """Adds the value band (again, from the value), procedure category, boolean flags and CPV category.

    Columns that `notices` lacks and that these do not need are left out.
    """
    enriched = notices.withColumns(
        {
            "value_band_derived": TF.value_band("contract_value_eur"),
            "procedure_category": TF.procedure_category("procedure_type"),
            "is_sme_bool": F.col("is_sme"),
            "is_framework_bool": F.col("is_framework"),
            "cpv_category_name": TF.cpv_category_name("cpv_division"),
        }
    )
    return enriched.select(*[c for c in ENRICHED_COLUMNS if c in enriched.columns])


def in_award_window(df: DataFrame, first_year: int = S.FIRST_YEAR, last_year: int = S.LAST_YEAR) -> DataFrame:
    """Notices awarded within the covered years; a missing award year drops the notice."""
    return df.where(F.col("award_year").between(first_year, last_year))


def _value_aggs() -> list:
    v = F.col("contract_value_eur")
    return [
        F.count("notice_id").alias("total_contracts"),
        F.sum(v).alias("total_value_eur"),
        F.avg(v).alias("avg_value_eur"),
    ]


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


SPENDING_KEYS = ["buyer_country", "award_year", "covid_period", "contract_type", "procedure_category", "cpv_category_name"]


def mart_spending_overview(enriched: DataFrame) -> DataFrame:
    """Spend by buyer country, award year, period, contract type, procedure and CPV category."""
    base = in_award_window(enriched).where(F.col("buyer_country").isNotNull())
    agg = base.groupBy(*SPENDING_KEYS).agg(
        *_value_aggs(),
        F.avg("number_of_offers").alias("avg_offers"),
        _count_if(F.col("is_sme_bool")).alias("sme_contracts"),
        _count_if(~F.col("is_sme_bool")).alias("non_sme_contracts"),
        _count_if(F.col("is_framework_bool")).alias("framework_contracts"),
    )
    out = with_exact_quantiles(agg, base, SPENDING_KEYS, "contract_value_eur", {"median_value_eur": 0.5})
    return out.select(
        *SPENDING_KEYS,
        "total_contracts",
        "total_value_eur",
        "avg_value_eur",
        "median_value_eur",
        "avg_offers",
        "sme_contracts",
        "non_sme_contracts",
        "framework_contracts",
    )


MONTHLY_KEYS = ["award_year", "award_month", "award_quarter", "covid_period", "buyer_country", "procedure_category", "contract_type"]


def mart_monthly_trends(enriched: DataFrame) -> DataFrame:
    """Monthly notice volume and value; months without notices have no row."""
    base = in_award_window(enriched).where(F.col("award_month").isNotNull())
    agg = base.groupBy(*MONTHLY_KEYS).agg(
        *_value_aggs(),
        F.avg("number_of_offers").alias("avg_offers"),
        _count_if(F.col("is_sme_bool")).alias("sme_contracts"),
    )
    out = with_exact_quantiles(agg, base, MONTHLY_KEYS, "contract_value_eur", {"median_value_eur": 0.5})
    return out.select(
        *MONTHLY_KEYS,
        "total_contracts",
        "total_value_eur",
        "avg_value_eur",
        "median_value_eur",
        "avg_offers",
        "sme_contracts",
    )


PROCEDURE_KEYS = ["award_year", "covid_period", "buyer_country", "procedure_type", "procedure_category"]


def mart_procedure_trends(enriched: DataFrame) -> DataFrame:
    """Procedure mix and competition: notices, values, offers and single-bidder notices."""
    base = in_award_window(enriched)
    return base.groupBy(*PROCEDURE_KEYS).agg(
        *_value_aggs(),
        F.avg("number_of_offers").alias("avg_offers"),
        _count_if(F.col("number_of_offers") == 1).alias("single_bidder_contracts"),
    )


SME_KEYS = ["buyer_country", "award_year", "covid_period", "cpv_category_name", "procedure_category"]


def mart_sme_participation(enriched: DataFrame) -> DataFrame:
    """Notices won by SMEs, non-SMEs and unknown status; the rate is over all notices."""
    base = in_award_window(enriched).where(F.col("buyer_country").isNotNull())
    sme = F.col("is_sme_bool")
    v = F.col("contract_value_eur")
    agg = base.groupBy(*SME_KEYS).agg(
        F.count("notice_id").alias("total_contracts"),
        _count_if(sme).alias("sme_contracts"),
        _count_if(~sme).alias("non_sme_contracts"),
        _count_if(sme.isNull()).alias("unknown_sme_contracts"),
        F.sum(F.when(sme, v)).alias("sme_value_eur"),
        F.sum(F.when(~sme, v)).alias("non_sme_value_eur"),
        F.sum(v).alias("total_value_eur"),
    )
    return agg.withColumn("sme_rate_pct", TF.safe_percent("sme_contracts", "total_contracts", 2))


VENDOR_KEYS = ["vendor_name", "vendor_country", "award_year", "covid_period", "cpv_category_name", "procedure_category"]


def mart_vendor_concentration(enriched: DataFrame) -> DataFrame:
    """Notice counts and values credited to the vendor of each notice's first row."""
    base = in_award_window(enriched).where(F.col("vendor_name").isNotNull())
    return base.groupBy(*VENDOR_KEYS).agg(
        *_value_aggs(),
        F.max(F.when(F.col("is_sme_bool"), 1).otherwise(0)).cast("int").alias("is_sme"),
    )


MARTS = {
    "mart_spending_overview": mart_spending_overview,
    "mart_monthly_trends": mart_monthly_trends,
    "mart_procedure_trends": mart_procedure_trends,
    "mart_sme_participation": mart_sme_participation,
    "mart_vendor_concentration": mart_vendor_concentration,
}
