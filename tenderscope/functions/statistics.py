"""Probabilities as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi_square_tail(value: Column, degrees: Column) -> Column:
    """The probability that a chi-square variable is at least `value`.

    Sums the power series of the incomplete gamma function. `degrees` are whole and positive;
    0 or null gives null. Values far beyond any probability of 1e-12 give 0.
    """
    a, h = degrees / F.lit(2.0), value / F.lit(2.0)
    # ln Gamma(a + 1): factors down from a, and the square root of pi below one half.
    factors = F.transform(F.sequence(F.lit(0), F.ceil(a).cast("int") - 1), lambda i: F.log(a - i))
    gamma = F.aggregate(factors, F.lit(0.0), lambda total, x: total + x) + F.when(degrees % 2 == 1, F.lit(math.log(math.pi) / 2)).otherwise(F.lit(0.0))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(state: Column, n: Column) -> Column:
        term = state["term"] * h / (a + n)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    series = F.aggregate(F.sequence(F.lit(1), F.ceil(2 * h).cast("int") + 100), start, add, lambda state: state["total"])
    below = F.exp(a * F.log(h) - h - gamma) * series
    tail = F.greatest(F.lit(0.0), F.lit(1.0) - below)
    far = h > a + 40 * F.sqrt(a) + 400
    return F.when(degrees > 0, F.when(value <= 0, F.lit(1.0)).when(far, F.lit(0.0)).otherwise(tail))
