"""What changes over time: award versions, restated marts, and rows that a first-row rule hides."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope import functions as TF
from tenderscope.operators.cleaning import first_live_rows, first_row_per_key
from tenderscope.plans import models as M
from tenderscope.plans import pipelines as P
from tenderscope.sources.export import null_missing_values

TRACKED = ["AWARD_VALUE_EURO_FIN_1", "CANCELLED", "NUMBER_OFFERS", "B_CONTRACTOR_SME"]


def award_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each award, with the time from and to which it held.

    An award starts as its first row of the export and goes on with its rows of the delta
    export by export time. A state that differs from the one before it in value,
    cancellation, offers or SME status opens a version. Rows without an award id are left
    out; copies of a delta row count once. The first version of an exported award has no
    start time, the last of any award no end time.
    """
    first = first_row_per_key(raw.where("ID_AWARD is not null").select("ROW_NO", "ID_AWARD", *TRACKED), "ID_AWARD", "ROW_NO")
    later = null_missing_values(updates.where("ID_AWARD is not null").select("ID_AWARD", *TRACKED, "EXPORTED_AT"))
    states = first.drop("ROW_NO").withColumn("EXPORTED_AT", F.lit(None).cast("timestamp")).unionByName(later.dropDuplicates(["ID_AWARD", "EXPORTED_AT"]))

    in_time = Window.partitionBy("ID_AWARD").orderBy(F.col("EXPORTED_AT").asc_nulls_first())
    state = F.struct(*TRACKED)
    opened = states.withColumn("_opens", ~state.eqNullSafe(F.lag(state).over(in_time))).where("_opens")
    return opened.select(
        "ID_AWARD",
        F.row_number().over(in_time).alias("version"),
        *TRACKED,
        F.col("EXPORTED_AT").alias("valid_from"),
        F.lead("EXPORTED_AT").over(in_time).alias("valid_to"),
        F.lead(F.lit(1)).over(in_time).isNull().alias("is_current"),
    )


def notice_row_conflicts(staged: DataFrame) -> DataFrame:
    """Per column of the notice grain: notices whose rows disagree, and notices whose first row
    lacks a value that another row has.

    One partially aggregated pass reduces each notice to its least and greatest value and to
    whether its first row has one. Texts count by 64-bit hashes: values of fixed size are grouped
    where they are, while texts would make every task sort its rows whole.
    """
    columns = [c for c in M.NOTICE_COLUMNS if c != "notice_id"]
    text = {c for c, kind in staged.dtypes if kind == "string"}
    value = {c: F.when(F.col(c).isNotNull(), F.xxhash64(c)) if c in text else F.col(c) for c in columns}
    per_notice = staged.where("notice_id is not null").groupBy("notice_id").agg(
        *[F.min(value[c]).alias(f"_lo_{c}") for c in columns],
        *[F.max(value[c]).alias(f"_hi_{c}") for c in columns],
        *[F.max(F.col("is_first_award") & F.col(c).isNotNull()).alias(f"_first_{c}") for c in columns],
    )
    counts = [F.count(F.when(F.col(f"_lo_{c}") != F.col(f"_hi_{c}"), 1)).alias(f"_differ_{c}") for c in columns]
    missing = [F.count(F.when(~F.col(f"_first_{c}") & F.col(f"_lo_{c}").isNotNull(), 1)).alias(f"_missing_{c}") for c in columns]
    totals = per_notice.agg(F.count(F.lit(1)).alias("n_notices"), *counts, *missing)
    rows = [F.struct(F.lit(c).alias("column"), "n_notices", F.col(f"_differ_{c}").alias("n_conflicting"), F.col(f"_missing_{c}").alias("n_first_missing")) for c in columns]
    return totals.select(F.inline(F.array(*rows))).withColumn("conflicting_pct", TF.safe_percent("n_conflicting", "n_notices", 2))


def merged_notices(merged: DataFrame) -> DataFrame:
    """Enriched notices of the export merged with later versions.

    Rows of the export come first in their order, then new awards by export time and id, so
    a late cancellation makes the notice's next live row its first.
    """
    order = F.struct(F.col("row_no").isNull(), "row_no", "exported_at", "id_award")
    rows = P.repaired_rows(null_missing_values(first_live_rows(merged))).withColumn("export_order", order)
    return M.enrich_contracts(M.notices_from_cleaned(rows, order_col="export_order"))


def spending_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Contracts and spend per buyer country and award year in two sets of enriched notices."""

    def spend(notices: DataFrame, name: str) -> DataFrame:
        counted = M.in_award_window(notices).where("buyer_country is not null").groupBy("buyer_country", "award_year")
        return counted.agg(F.count("notice_id").alias(f"contracts_{name}"), F.sum("contract_value_eur").alias(f"value_{name}_eur"))

    both = spend(before, "before").join(spend(after, "after"), ["buyer_country", "award_year"], "full")
    value = lambda name: F.coalesce(f"value_{name}_eur", F.lit(0.0))
    return both.select(
        "buyer_country",
        "award_year",
        *[F.coalesce(f"contracts_{x}", F.lit(0)).cast("bigint").alias(f"contracts_{x}") for x in ("before", "after")],
        "value_before_eur",
        "value_after_eur",
        TF.round_half_up(value("after") - value("before"), 2).alias("value_change_eur"),
    )


def _versions_by_date(raw: DataFrame, updates: DataFrame, moments: list[int]) -> DataFrame:
    """All rows that hold on any of the moments, with the first and the one after the last (as indexes).

    `moments` are in ascending order, in microseconds since 1970. A version counts from the
    first moment after its export, so an award has at most one row for each moment.
    """
    n = len(moments)
    since = F.size(F.filter(F.array(*[F.lit(m) for m in moments]), lambda m: m <= F.unix_micros("EXPORTED_AT")))
    columns = [c for c in updates.columns if c != "ID_AWARD"]
    latest = updates.where("ID_AWARD is not null").withColumn("_since", since).where(F.col("_since") < n)
    latest = latest.groupBy("ID_AWARD", "_since").agg(F.max_by(F.struct(*columns), F.col("EXPORTED_AT")).alias("_row"))
    until = F.lead("_since", 1, n).over(Window.partitionBy("ID_AWARD").orderBy("_since"))
    versions = latest.withColumn("_until", until).select("ID_AWARD", "_since", "_until", "_row.*")

    replaced = versions.groupBy("ID_AWARD").agg(F.min("_since").alias("_until"))
    identified = raw.where("ID_AWARD is not null")
    places = identified.join(replaced, "ID_AWARD", "left_semi").groupBy("ID_AWARD").agg(F.min("ROW_NO").alias("ROW_NO"))
    exported = identified.join(replaced, "ID_AWARD", "left").withColumn("_until", F.coalesce("_until", F.lit(n)))
    # Rows without an award id would meet in one task of the join, so they go round it.
    exported = exported.unionByName(raw.where("ID_AWARD is null").withColumn("_until", F.lit(n)))
    exported = exported.withColumns({"_since": F.lit(0), "EXPORTED_AT": F.lit(None).cast("timestamp")})
    return exported.where("_until > 0").unionByName(versions.join(places, "ID_AWARD", "left"))


def spend_as_known(raw: DataFrame, updates: DataFrame, dates: list[date]) -> DataFrame:
    """Contracts and spend per buyer country and award year as known at the start (UTC) of each date.

    The delta's versions exported by then are merged in, later ones are not. All dates are
    answered in one pass: a notice keeps one row for each stretch of dates over which its rows
    hold, and only notices that the delta touches are looked at date by date.
    """
    dates = sorted(set(dates))
    if not dates:
        raise ValueError("no dates given")
    moments = [int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp()) * 1_000_000 for d in dates]
    rows = P.repaired_rows(null_missing_values(_versions_by_date(raw, updates, moments)))
    order = F.struct(F.col("row_no").isNull(), "row_no", "exported_at", "id_award")
    needed = {"award_year": "award_year", "buyer_country": "iso_country_code", "value": "value_euro_fin_2"}
    first = F.min(F.struct(order.alias("order"), *[F.col(c).alias(name) for name, c in needed.items()]))
    stretches = rows.groupBy("id_notice_can", "_since", "_until").agg(first.alias("first"))
    notices = stretches.groupBy("id_notice_can").agg(F.collect_list(F.struct("_since", "_until", "first")).alias("_held"))

    n, always = len(dates), -1
    unchanged = (F.size("_held") == 1) & (F.col("_held")[0]["_since"] == 0) & (F.col("_held")[0]["_until"] == n)
    on = F.explode(F.when(unchanged, F.array(F.lit(always))).otherwise(F.sequence(F.lit(0), F.lit(n - 1))))
    dated = notices.withColumn("_on", on)
    holds = lambda x: (F.col("_on") == always) | ((x["_since"] <= F.col("_on")) & (F.col("_on") < x["_until"]))
    dated = dated.select("id_notice_can", "_on", F.array_min(F.transform(F.filter("_held", holds), lambda x: x["first"])).alias("first"))
    counted = M.in_award_window(dated.select("id_notice_can", "_on", "first.*")).where("buyer_country is not null")
    spend = counted.groupBy("_on", "buyer_country", "award_year").agg(F.count("id_notice_can").alias("contracts"), F.sum("value").alias("value"))

    known_on = F.array(*[F.lit(d) for d in dates])
    each = F.when(F.col("_on") == always, known_on).otherwise(F.array(F.get(known_on, F.col("_on"))))
    return spend.withColumn("known_on", F.explode(each)).groupBy("known_on", "buyer_country", "award_year").agg(F.sum("contracts").alias("total_contracts"), F.sum("value").alias("total_value_eur"))
