"""Marts that are brought up to date from delta exports alone.

Beside the five marts the store keeps sums and counts for each of their rows, how often each
value occurs (for medians), and the latest version of each award that a delta replaced. A
delta then only needs the notices it touches: what they counted for before is taken out of
the sums, and what they count for now is put in.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope import functions as TF
from tenderscope.operators.cleaning import first_live_rows
from tenderscope.operators.quantiles import exact_quantiles
from tenderscope.operators.relational import attach_one_row, mark_members
from tenderscope.plans import models as M
from tenderscope.plans import pipelines as P
from tenderscope.sources.export import null_missing_values
from tenderscope.sources.tables import path_exists

# Sums are kept as decimals, so that taking a value out again leaves no rounding error.
MONEY = "decimal(38,18)"


def _measures() -> dict[str, Column]:
    """What a notice adds to the sums of its mart rows."""
    value, offers, sme = F.col("contract_value_eur"), F.col("number_of_offers"), F.col("is_sme_bool")
    one = lambda condition: F.when(condition, 1).otherwise(0).cast("bigint")
    money = lambda condition: F.coalesce(F.when(condition, value), F.lit(0)).cast(MONEY)
    return {
        "notices": F.lit(1).cast("bigint"),
        "contracts": one(F.col("notice_id").isNotNull()),
        "valued": one(value.isNotNull()),
        "value": money(F.lit(True)),
        "offered": one(offers.isNotNull()),
        "offers": F.coalesce(offers, F.lit(0)).cast("bigint"),
        "single": one(offers == 1),
        "sme": one(sme),
        "non_sme": one(~sme),
        "framework": one(F.col("is_framework_bool")),
        "sme_valued": one(sme & value.isNotNull()),
        "sme_value": money(sme),
        "non_sme_valued": one(~sme & value.isNotNull()),
        "non_sme_value": money(~sme),
    }


def _sum(value: str, counted: str) -> Column:
    return F.when(F.col(counted) > 0, F.col(value).cast("double"))


def _finished(name: str) -> dict[str, Column]:
    """A mart's measures from the kept sums, in the mart's column order."""
    total = _sum("value", "valued")
    average = total / F.col("valued")
    offers = F.when(F.col("offered") > 0, F.col("offers") / F.col("offered"))
    common = {"total_contracts": F.col("contracts"), "total_value_eur": total, "avg_value_eur": average}
    median = {"median_value_eur": F.col("median")}
    if name == "mart_spending_overview":
        return common | median | {"avg_offers": offers, "sme_contracts": F.col("sme"), "non_sme_contracts": F.col("non_sme"), "framework_contracts": F.col("framework")}
    if name == "mart_monthly_trends":
        return common | median | {"avg_offers": offers, "sme_contracts": F.col("sme")}
    if name == "mart_procedure_trends":
        return common | {"avg_offers": offers, "single_bidder_contracts": F.col("single")}
    if name == "mart_vendor_concentration":
        return common | {"is_sme": F.when(F.col("sme") > 0, 1).otherwise(0)}
    return {
        "total_contracts": F.col("contracts"),
        "sme_contracts": F.col("sme"),
        "non_sme_contracts": F.col("non_sme"),
        "unknown_sme_contracts": F.col("notices") - F.col("sme") - F.col("non_sme"),
        "sme_value_eur": _sum("sme_value", "sme_valued"),
        "non_sme_value_eur": _sum("non_sme_value", "non_sme_valued"),
        "total_value_eur": total,
        "sme_rate_pct": TF.safe_percent("sme", "contracts", 2),
    }


# Keys of each mart, and the column that a notice must have to be in it.
KEYS = {
    "mart_spending_overview": (M.SPENDING_KEYS, "buyer_country"),
    "mart_monthly_trends": (M.MONTHLY_KEYS, "award_month"),
    "mart_procedure_trends": (M.PROCEDURE_KEYS, "award_year"),
    "mart_sme_participation": (M.SME_KEYS, "buyer_country"),
    "mart_vendor_concentration": (M.VENDOR_KEYS, "vendor_name"),
}
WITH_MEDIAN = ("mart_spending_overview", "mart_monthly_trends")

# The columns of a notice that the marts are made from.
NOTICE_COLUMNS = [
    "notice_id", "award_year", "award_quarter", "award_month", "covid_period", "buyer_country", "contract_type", "procedure_type",
    "cpv_division", "contract_value_eur", "number_of_offers", "is_sme", "is_framework", "vendor_name", "vendor_country",
]

# The columns of an award row that cleaning needs to give those.
STORED_COLUMNS = [
    "ROW_NO", "ID_AWARD", "ID_NOTICE_CAN", "CANCELLED", "YEAR", "DT_DISPATCH", "DT_AWARD", "ISO_COUNTRY_CODE", "TYPE_OF_CONTRACT", "TOP_TYPE", "CPV",
    "VALUE_EURO_FIN_2", "AWARD_VALUE_EURO_FIN_1", "NUMBER_OFFERS", "B_CONTRACTOR_SME", "B_FRA_AGREEMENT", "WIN_NAME", "WIN_COUNTRY_CODE",
]


class MartStore:
    """The marts in one folder, as numbered states of which the last complete one counts.

    A stopped update leaves the earlier state in place and is made again from there. One
    update runs at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _path(self, state: int, name: str) -> str:
        return f"{self.folder}/state-{state}/{name}"

    def _read(self, state: int, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(state, name))

    def _save(self, frame: DataFrame, state: int, name: str) -> DataFrame:
        frame.write.mode("overwrite").parquet(self._path(state, name))
        return self.spark.read.schema(frame.schema).parquet(self._path(state, name))

    def state(self) -> int:
        """The number of the last complete state."""
        number = 0
        while path_exists(self.spark, f"{self._path(number + 1, 'complete')}/_SUCCESS"):
            number += 1
        return number

    def mart(self, name: str) -> DataFrame:
        return self._read(self.state(), name)

    def create(self, raw: DataFrame) -> None:
        """Builds the first state from the raw export as stored, and keeps what later updates need of its rows."""
        raw = raw.select(*STORED_COLUMNS)
        raw.write.mode("overwrite").parquet(f"{self.folder}/export")
        export = self.spark.read.schema(raw.schema).parquet(f"{self.folder}/export")
        versions = export.withColumn("EXPORTED_AT", F.lit(None).cast("timestamp")).where("false")
        self._save(versions, 0, "versions")
        notices = self._save(_notices(export.withColumn("EXPORTED_AT", F.lit(None).cast("timestamp"))).withColumn("sign", F.lit(1)), 0, "notices")
        for name in KEYS:
            self._update(name, notices, None, 0)

    def apply(self, updates: DataFrame) -> DataFrame:
        """Applies a delta export and returns the spending mart's rows that it changed.

        Versions that are no newer than what the store holds of an award have no effect, so
        deltas may overlap, repeat and come in any order.
        """
        old = self.state()
        new = old + 1
        export, known = self.spark.read.parquet(f"{self.folder}/export"), self._read(old, "versions")

        held = known.select("ID_AWARD", F.col("EXPORTED_AT").alias("_held"), F.col("ROW_NO").alias("_place"))
        newer = P.latest_versions(updates.select(*[c for c in STORED_COLUMNS if c != "ROW_NO"], "EXPORTED_AT")).join(held, "ID_AWARD", "left").where("_held is null or EXPORTED_AT > _held")
        newer = self._save(newer, new, "newer")
        replaced = self._save(export.join(newer.select("ID_AWARD"), "ID_AWARD", "left_semi").select("ID_AWARD", "ROW_NO", "ID_NOTICE_CAN"), new, "replaced")
        # A version stands where the first of the rows that it replaced stood.
        places = replaced.groupBy("ID_AWARD").agg(F.min("ROW_NO").alias("ROW_NO"))
        placed = newer.drop("_held", "_place").join(places, "ID_AWARD", "left").select(*known.columns)
        kept = known.join(newer.select("ID_AWARD"), "ID_AWARD", "left_anti")
        versions = self._save(kept.unionByName(placed), new, "versions")

        outdated = known.join(newer.select("ID_AWARD"), "ID_AWARD", "left_semi")
        touched = replaced.select("ID_NOTICE_CAN").union(placed.select("ID_NOTICE_CAN")).union(outdated.select("ID_NOTICE_CAN")).distinct()
        touched = self._save(touched, new, "touched")
        of_touched = lambda rows: _in_notices(rows, touched)
        rows = self._save(of_touched(export), new, "rows")
        without = lambda awards: mark_members(rows, awards, "ID_AWARD", "_replaced").where("not _replaced").select(*rows.columns)
        before = without(known).unionByName(of_touched(known), allowMissingColumns=True)
        after = without(versions).unionByName(of_touched(versions), allowMissingColumns=True)
        moved = _notices(before).withColumn("sign", F.lit(-1)).unionByName(_notices(after).withColumn("sign", F.lit(1)))
        notices = self._save(moved, new, "notices")
        for name in KEYS:
            self._update(name, notices, old, new)
        self._save(self.spark.range(1), new, "complete")
        return changed_rows(self._read(old, "mart_spending_overview"), self._read(new, "mart_spending_overview"))

    def _update(self, name: str, notices: DataFrame, old: int | None, new: int) -> None:
        """Adds signed notices to a mart's sums and value counts, and writes the mart."""
        keys, required = KEYS[name]
        base = M.in_award_window(notices).where(F.col(required).isNotNull())
        measures = _measures()
        moved = base.groupBy(*keys).agg(*[F.sum(c * F.col("sign")).cast(MONEY if "value" in m and "valued" not in m else "bigint").alias(m) for m, c in measures.items()])
        moved = moved.withColumn("touched", F.lit(True))
        earlier = self._read(old, f"sums/{name}").withColumn("touched", F.lit(False)) if old is not None else moved.withColumn("median", F.lit(None).cast("double")).where("false")
        both = earlier.unionByName(moved, allowMissingColumns=True)
        totals = both.groupBy(*keys).agg(*[F.sum(m).cast(both.schema[m].dataType).alias(m) for m in measures], F.max("median").alias("median"), F.max("touched").alias("touched"))
        totals = totals.where("notices > 0")
        if name in WITH_MEDIAN:
            totals = self._with_medians(name, keys, base, totals, old, new)
        totals = self._save(totals.drop("touched"), new, f"sums/{name}")
        finished = [c.alias(column) for column, c in _finished(name).items()]
        self._save(totals.select(*keys, *finished), new, name)

    def _with_medians(self, name: str, keys: list[str], base: DataFrame, totals: DataFrame, old: int | None, new: int) -> DataFrame:
        """Medians of the rows that changed, from the counts of their values."""
        value = "contract_value_eur"
        moved = base.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum("sign").alias("n"))
        counts = moved if old is None else self._read(old, f"values/{name}").unionByName(moved).groupBy(*keys, value).agg(F.sum("n").alias("n"))
        counts = self._save(counts.where("n > 0"), new, f"values/{name}")
        totals = self._save(totals, new, f"totals/{name}")
        changed = totals.where("touched").select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = lambda left, right: [left[k].eqNullSafe(right[f"_{k}"]) for k in keys]
        medians = exact_quantiles(counts.join(changed, same(counts, changed), "left_semi"), keys, value, {"_median": 0.5}, count="n")
        medians = medians.select(*[F.col(k).alias(f"_{k}") for k in keys], "_median")
        joined = totals.join(medians, same(totals, medians), "left")
        return joined.withColumn("median", F.when(F.col("touched"), F.col("_median")).otherwise(F.col("median"))).select(*totals.columns)


def _in_notices(rows: DataFrame, notices: DataFrame) -> DataFrame:
    """Rows of the given notices; rows without a notice id form one notice."""
    nameless = notices.agg(F.coalesce(F.max(F.col("ID_NOTICE_CAN").isNull()), F.lit(False)).alias("_nameless"))
    found = attach_one_row(mark_members(rows, notices, "ID_NOTICE_CAN", "_named"), nameless)
    return found.where("_named or (ID_NOTICE_CAN is null and _nameless)").select(*rows.columns)


def _notices(rows: DataFrame) -> DataFrame:
    """Enriched notices of landing rows: exported rows first in their order, then new awards."""
    order = F.struct(F.col("row_no").isNull(), "row_no", "exported_at", "id_award")
    cleaned = P.repaired_rows(null_missing_values(first_live_rows(rows))).withColumn("export_order", order)
    return M.enrich_contracts(M.notices_from_cleaned(cleaned, order_col="export_order", columns=NOTICE_COLUMNS))


def changed_rows(before: DataFrame, after: DataFrame, keys: Iterable[str] = tuple(M.SPENDING_KEYS), tolerance: float = 1e-9) -> DataFrame:
    """Mart rows that are 'added', 'removed' or 'changed', with their new measures.

    Numbers within a billionth of each other are equal; null equals only null.
    """
    keys = list(keys)
    measures = [c for c in after.columns if c not in keys]
    one = lambda frame, side: frame.select(*keys, F.struct(*measures).alias(side))
    both = one(before, "before").unionByName(one(after, "after"), allowMissingColumns=True).groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))

    def differs(m: str) -> Column:
        a, b = F.col(f"before.{m}").cast("double"), F.col(f"after.{m}").cast("double")
        apart = F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b))
        return F.coalesce(apart, a.isNull() != b.isNull())

    any_differs = differs(measures[0])
    for m in measures[1:]:
        any_differs |= differs(m)
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(any_differs, "changed")
    return both.withColumn("change", change).where("change is not null").select(*keys, "change", "after.*")
