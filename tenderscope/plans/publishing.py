"""Marts as named tables, and the four reports read from them by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderscope.plans import models as M
from tenderscope.plans import pipelines as P
from tenderscope.plans import reports as R
from tenderscope.sources.catalog import publish_table, read_table
from tenderscope.sources.export import read_csv_export

SCHEMA = "tenderscope"


def publish_marts(notices: DataFrame, folder: str, schema: str = SCHEMA) -> DataFrame:
    """Replaces the five marts by those of the given enriched notices.

    Returns a row per mart with the rows written and the sum of its contracts.
    """
    spark = notices.sparkSession
    written = []
    for name, build in M.MARTS.items():
        rows = publish_table(build(notices), f"{schema}.{name}", folder)
        total = read_table(spark, f"{schema}.{name}").agg(F.sum("total_contracts")).first()[0]
        written.append((name, rows, int(total or 0)))
    return spark.createDataFrame(written, "mart string, n_rows bigint, total_contracts bigint")


def refresh_marts(raw: DataFrame, folder: str, schema: str = SCHEMA, view_prefix: str = "") -> DataFrame:
    """Rebuilds the layers and replaces the five marts, from the raw export.

    The staged, notice and enriched layers are published as temporary views; the enriched
    notices are written once, as all marts read them. Returns what `publish_marts` does.
    """
    P.enriched_notices(raw).write.mode("overwrite").parquet(f"{folder}/notices")
    notices = raw.sparkSession.read.parquet(f"{folder}/notices")
    M.stage_contracts(P.clean_contracts(raw)).createOrReplaceTempView(f"{view_prefix}stg_contracts")
    notices.select(*M.NOTICE_COLUMNS).createOrReplaceTempView(f"{view_prefix}int_notices")
    notices.createOrReplaceTempView(f"{view_prefix}int_enriched_notices")
    return publish_marts(notices, folder, schema)


def mart_reports(spark: SparkSession, schema: str = SCHEMA) -> DataFrame:
    """The country, SME, procedure and vendor reports in one table, read from the marts by name.

    One row per report row with its place in the report's order, its key columns as text, the
    contracts, the value in the report's unit (null where it has none) and its percentage.
    """
    mart = lambda name: read_table(spark, f"{schema}.{name}")
    nothing = F.lit(None)

    def rows(name: str, report: DataFrame, order: list[Column], keys: tuple, value: Column, pct: str) -> DataFrame:
        # Reports hold a few hundred rows at most, so one task may number them.
        place = F.row_number().over(Window.orderBy(*order))
        return report.select(
            F.lit(name).alias("report"),
            place.alias("position"),
            *[(F.col(k) if k else nothing).cast("string").alias(f"group_{i}") for i, k in enumerate(keys, 1)],
            "total_contracts",
            value.cast("double").alias("total_value"),
            F.col(pct).alias("pct"),
        )

    spend, sold = F.col("total_spend_bn_eur"), F.col("total_value_mn_eur")
    country = rows("spend_by_country", R.spend_by_country(mart("mart_spending_overview")), [spend.desc_nulls_last(), F.col("buyer_country")], ("buyer_country", None), spend, "pct_of_total_spend")
    sme = rows("sme_rate_by_year", R.sme_rate_by_year(mart("mart_sme_participation")), [F.col("award_year"), F.col("covid_period")], ("award_year", "covid_period"), nothing, "sme_rate_pct")
    mix = rows("procedure_mix_by_year", R.procedure_mix_by_year(mart("mart_procedure_trends")), [F.col("award_year"), F.col("total_contracts").desc(), F.col("procedure_category")], ("award_year", "procedure_category"), nothing, "pct_of_year")
    vendors = rows("top_vendors", R.top_vendors(mart("mart_vendor_concentration")), [sold.desc_nulls_last(), F.col("vendor_name").asc_nulls_last(), F.col("vendor_country").asc_nulls_last()], ("vendor_name", "vendor_country"), sold, "pct_of_total_spend")
    return country.unionByName(sme).unionByName(mix).unionByName(vendors)


def reports_from_csv(spark: SparkSession, csv_path: str, folder: str, schema: str = SCHEMA) -> DataFrame:
    """From an export in CSV without row numbers to the four reports.

    The CSV is read once and kept as Parquet; the order of its rows takes the place of row
    numbers. The cleaned rows replace the landing table `ted_contracts`, and the marts are
    rebuilt from it. All tables are named ones in `schema`, with their files in `folder`.
    """
    read_csv_export(spark, csv_path).write.mode("overwrite").parquet(f"{folder}/export")
    cleaned = P.clean_contracts(spark.read.parquet(f"{folder}/export"))
    publish_table(P.landing_rows(cleaned), f"{schema}.ted_contracts", folder)
    landed = read_table(spark, f"{schema}.ted_contracts")
    notices = M.enrich_contracts(M.notice_grain(M.stage_contracts(landed.toDF(*[c.lower() for c in landed.columns]))))
    notices.write.mode("overwrite").parquet(f"{folder}/notices")
    publish_marts(spark.read.parquet(f"{folder}/notices"), folder, schema)
    return mart_reports(spark, schema)


