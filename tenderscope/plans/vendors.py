"""Vendors whose names are nearly alike, and the spending of the groups they form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope import functions as TF
from tenderscope.operators.components import linked_groups
from tenderscope.operators.relational import share_of_total
from tenderscope.operators.similarity import similar_texts
from tenderscope.plans import models as M


def vendor_key_counts(raw: DataFrame) -> DataFrame:
    """(vendor_key, n_rows): keys of all winners, joint ones apart, and the rows naming each.

    Keys are worked out once for each spelling. A row counts once for a key it names twice.
    """
    spellings = raw.where("WIN_NAME is not null").groupBy("WIN_NAME").agg(F.count(F.lit(1)).alias("_rows"))
    keyed = spellings.select(F.explode(TF.vendor_keys("WIN_NAME")).alias("vendor_key"), "_rows")
    return keyed.groupBy("vendor_key").agg(F.sum("_rows").alias("n_rows"))


def similar_vendors(counts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of vendor keys that share at least `threshold` of their trigrams, with their rows."""
    pairs = similar_texts(counts, "vendor_key", threshold).withColumnsRenamed({"text_a": "vendor_key_a", "text_b": "vendor_key_b"})
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("vendor_key").alias(f"vendor_key_{side}"), F.col("n_rows").alias(f"n_rows_{side}")), f"vendor_key_{side}")
    return pairs.select("vendor_key_a", "vendor_key_b", "similarity", "n_rows_a", "n_rows_b")


def vendor_groups(notices: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """Contracts and spend of vendors merged by the links in `pairs` (vendor_key_a and _b).

    A notice's value is shared equally among the groups its vendors belong to, so groups add
    up to all named-vendor spend. n_vendor_keys also counts members that no notice names.
    """
    groups = linked_groups(pairs.select("vendor_key_a", "vendor_key_b"), folder)
    sizes = groups.groupBy(F.col("first").alias("group_key")).agg(F.count(F.lit(1)).alias("n_vendor_keys"))
    value = F.col("contract_value_eur")
    spend = M.in_award_window(notices).where("vendor_name is not null").groupBy("vendor_name").agg(F.count("notice_id").alias("contracts"), F.sum(value).alias("value"))
    named = spend.select("vendor_name", "contracts", "value", F.explode(TF.vendor_keys("vendor_name")).alias("node"))
    # One row for each spelling and group; a spelling has few groups.
    placed = named.join(groups, "node", "left").select("vendor_name", "contracts", "value", F.coalesce("first", "node").alias("group_key")).distinct()
    shares = placed.groupBy("vendor_name").agg(F.count(F.lit(1)).alias("_groups"))
    per_group = placed.join(shares, "vendor_name").groupBy("group_key").agg(F.sum("contracts").alias("total_contracts"), F.sum(F.col("value") / F.col("_groups")).alias("total_value_eur"))
    sized = per_group.join(sizes, "group_key", "left").withColumn("n_vendor_keys", F.coalesce("n_vendor_keys", F.lit(1)).cast("bigint"))
    return share_of_total(sized, "total_value_eur", "pct_of_total_spend", 4).select("group_key", "n_vendor_keys", "total_contracts", "total_value_eur", "pct_of_total_spend")
