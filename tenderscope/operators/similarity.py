"""Exact joins of texts that are nearly alike.

Two sets that differ in at most d elements agree entirely in one of any d + 1 parts that the
elements are dealt to. So texts are joined on the hashes of such parts: all similar pairs
meet, while texts that share only common pieces, such as a legal form, rarely do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A part with fewer elements tells little, so it is joined together with a part of a second deal.
TELLING = 3


def trigrams(text: Column) -> Column:
    """Distinct substrings of three characters; a shorter text has itself as its only one."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(places, lambda i: F.substring(text, i, F.lit(3))))


def part_count(total: int, threshold: float) -> int:
    """Parts for two sets of `total` elements together: more than the elements they may differ in.

    Large numbers are rounded up in steps of a tenth, so that few are in use for each size.
    """
    least = int(total * (1 - threshold) / (1 + threshold) + 1e-9) + 1
    if least <= 10:
        return least
    return math.ceil(1.1 ** math.ceil(math.log(least, 1.1) - 1e-9))


def _part_hashes(frames: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """(part, id, size) for every number of parts that a similar text could ask for."""
    for frame in frames:
        ids, parts, sizes = [], [], []
        for number, elements in zip(frame["id"], frame["elements"]):
            hashes = np.asarray(elements).astype(np.int64).view(np.uint64)
            n = len(hashes)
            partners = range(math.ceil(n * threshold - 1e-9), int(n / threshold + 1e-9) + 1)
            for k in sorted({part_count(n + m, threshold) for m in partners}):
                first, second = hashes % np.uint64(k), (hashes >> np.uint64(24)) % np.uint64(k)
                held = np.bincount(first.astype(np.int64), minlength=k)
                sums, others = np.zeros(k, np.uint64), np.zeros(k, np.uint64)
                np.add.at(sums, first, hashes)
                np.add.at(others, second, hashes)
                # Odd multipliers keep parts and numbers of parts apart.
                sums = (sums + np.arange(k, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
                others = (others ^ np.uint64(0x5851F42D4C957F2D)) * (np.arange(k, dtype=np.uint64) * np.uint64(2) + np.uint64(0xD1342543DE82EF95))
                found = np.concatenate([sums[held >= TELLING], (sums[held < TELLING][:, None] * np.uint64(0xBF58476D1CE4E5B9) + others).ravel()])
                parts.append(found.view(np.int64))
                ids.append(np.full(len(found), number))
                sizes.append(np.full(len(found), n))
        if parts:
            yield pd.DataFrame({"part": np.concatenate(parts), "id": np.concatenate(ids), "size": np.concatenate(sizes)})


def similar_texts(texts: DataFrame, column: str, threshold: float = 0.8) -> DataFrame:
    """Pairs (text_a, text_b, similarity) of different texts that share enough trigrams.

    similarity is the number of shared trigrams over that of trigrams in either text; each
    pair of at least `threshold` appears once, with text_a the smaller text. Nulls are left
    out. `threshold` is at least 0.7: below, sets may differ in so many elements that parts
    would hold one or two each and tell little.
    """
    if not 0.7 <= threshold <= 1:
        raise ValueError(f"threshold {threshold} is outside [0.7, 1]")
    named = texts.where(F.col(column).isNotNull()).select(F.col(column).alias("text")).distinct()
    named = named.select("text", F.xxhash64("text").alias("id"), trigrams(F.col("text")).alias("grams"))
    hashed = named.select("id", F.transform("grams", lambda x: F.xxhash64(x)).alias("elements"))
    parts = hashed.mapInPandas(partial(_part_hashes, threshold=threshold), "part long, id long, size int")
    a, b = (parts.select("part", F.col("id").alias(f"id_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
    near = (F.col("size_a") >= threshold * F.col("size_b") - 1e-9) & (F.col("size_b") >= threshold * F.col("size_a") - 1e-9)
    met = a.join(b, "part").where((F.col("id_a") < F.col("id_b")) & near).select("id_a", "id_b").distinct()
    for x in "ab":
        met = met.join(named.select(*[F.col(c).alias(f"{c}_{x}") for c in ("id", "text", "grams")]), f"id_{x}")
    ordered = [F.least("text_a", "text_b").alias("text_a"), F.greatest("text_a", "text_b").alias("text_b")]
    shared = met.select(*ordered, F.size(F.array_intersect("grams_a", "grams_b")).alias("_shared"), (F.size("grams_a") + F.size("grams_b")).alias("_both"))
    similarity = F.col("_shared") / (F.col("_both") - F.col("_shared"))
    return shared.select("text_a", "text_b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
