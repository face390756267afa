"""Quality rules learned as a decision list and applied as ordered Spark conditions."""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SIGNS = "#*$%&|<>"
# Labelled documents that the rules are learned from, at most; the rest is not needed.
MOST_LABELLED = 20_000
MOST_CONDITIONS = 3
LEAST_PRECISION = 0.98

MEASURES = ["n_words", "word_length", "symbol_share", "repeated_share", "duplicate_line_share", "distinct_share", "mark_share"]


def _count_of(text: Column, signs: str) -> Column:
    """How often any of these ASCII signs stands in a text."""
    rest = text
    for sign in signs:
        rest = F.replace(rest, F.lit(sign), F.lit(""))
    return F.octet_length(text) - F.octet_length(rest)


def text_statistics(docs: DataFrame) -> DataFrame:
    """The input's columns with counts of each whole text; a null text counts as empty.

    n_words and word_chars: words (runs without white space) and code points in them;
    n_symbols: signs of `#*$%&|<>`; n_dup_lines: lines with a word that equal an earlier
    line; n_repeat_words: words inside five-word windows found twice or more in the text.
    Input columns with these names, or n_lines, n_marks, n_distinct, are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_distinct"]
    docs = docs.drop(*names, "_t", "_w", "_l", "_h", "_s")
    t = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))
    words = F.array_remove(F.split(trimmed(F.col("_t")), f"[{SPACE}]+"), "")
    counted = docs.withColumn("_t", t).withColumn("_w", words).withColumn("_l", F.filter(F.split("_t", "\n"), lambda x: trimmed(x) != ""))
    n = F.size("_w")
    window = F.transform(F.sequence(F.lit(0), F.greatest(n - 5, F.lit(0))), lambda i: F.xxhash64(*(F.get("_w", i + j) for j in range(5))))
    counted = counted.withColumn("_h", F.when(n >= 5, window).otherwise(F.array().cast("array<bigint>")))
    # Only texts with a repeated window have their windows sorted to find where.
    repeated = F.size(F.array_distinct("_h")) < F.size("_h")
    placed = F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counted = counted.withColumn("_s", F.when(repeated, placed))
    beside = lambda x, j: F.coalesce(F.get("_s", j)["h"] == x["h"], F.lit(False))
    twice = F.filter("_s", lambda x, j: beside(x, j - 1) | beside(x, j + 1))
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-5).alias("last"))
    covered = F.aggregate(starts, start, lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(5))).alias("n"), i.alias("last")), lambda a: a["n"])
    text = F.col("_t")
    counts = {
        "n_words": n,
        "word_chars": F.length(F.array_join("_w", "")),
        "n_symbols": _count_of(text, SIGNS),
        "n_dup_lines": F.size("_l") - F.size(F.array_distinct("_l")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("_l"),
        "n_marks": _count_of(text, "!?"),
        "n_distinct": F.size(F.array_distinct("_w")),
    }
    # As a generated row: a later filter on a count would else be moved below these columns
    # and take their whole definitions along, to be worked out again for every word.
    return counted.select(*docs.columns, F.inline(F.array(F.struct(*(c.cast("long").alias(k) for k, c in counts.items())))))


def _measures() -> list[Column]:
    """Shares by word or character that the learned conditions compare with thresholds."""
    per = lambda x, y: (F.col(x) / F.greatest(F.col(y), F.lit(1))).cast("double")
    columns = [F.col("n_words").cast("double"), per("word_chars", "n_words"), per("n_symbols", "word_chars"), per("n_repeat_words", "n_words"), per("n_dup_lines", "n_lines"), per("n_distinct", "n_words"), per("n_marks", "n_words")]
    return [c.alias(m) for c, m in zip(columns, MEASURES)]


@dataclass(frozen=True)
class Condition:
    """A measure above or at most a threshold."""

    measure: str
    above: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return (row[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        value = dict(zip(MEASURES, _measures()))[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


def _precision(rule: tuple[Condition, ...], rows: list[dict]) -> tuple[float, int]:
    """Share of bad rows among those the rule covers (smoothed), and how many it covers."""
    held = [r["bad"] for r in rows if all(c.holds(r) for c in rule)]
    return (sum(held) + 0.5) / (len(held) + 1), sum(held)


def _grow(rows: list[dict]) -> tuple[Condition, ...]:
    """Add the condition of most gain until only bad rows are covered."""
    rule: tuple[Condition, ...] = ()
    while rows and len(rule) < MOST_CONDITIONS and not all(r["bad"] for r in rows):
        n, bad = len(rows), sum(r["bad"] for r in rows)
        best = (0.0, None)
        for m in MEASURES:
            ordered = sorted((r[m], r["bad"]) for r in rows)
            below, seen = 0, 0
            for i, (value, is_bad) in enumerate(ordered[:-1]):
                below += is_bad
                seen += 1
                if value == ordered[i + 1][0]:
                    continue
                for above, p, size in ((False, below, seen), (True, bad - below, n - seen)):
                    # Weighted accuracy: how many bad rows stay covered times the purer share.
                    gain = p * ((p + 0.5) / (size + 1) - bad / n)
                    if gain > best[0]:
                        best = gain, Condition(m, above, (value + ordered[i + 1][0]) / 2)
        if best[1] is None:
            break
        rule += (best[1],)
        rows = [r for r in rows if best[1].holds(r)]
    return rule


def learn_decision_list(rows: list[dict]) -> list[tuple[Condition, ...]]:
    """Rules that recognise bad documents, by sequential covering.

    Each rule is grown on two thirds of the rows not yet covered (in seeded random order, so
    that no pattern in the ids matters) and pruned on the rest, by
    leaving out last conditions while precision does not fall. Rules that are less than
    98 % right on all rows end the list, so doubtful documents pass.
    """
    rules: list[tuple[Condition, ...]] = []
    rows = random.Random(1).sample(rows, len(rows))
    while sum(r["bad"] for r in rows) >= 5:
        growing, pruning = [r for i, r in enumerate(rows) if i % 3], rows[::3]
        rule = _grow(growing)
        while len(rule) > 1 and _precision(rule[:-1], pruning)[0] >= _precision(rule, pruning)[0]:
            rule = rule[:-1]
        held = [r["bad"] for r in rows if all(c.holds(r) for c in rule)]
        if not rule or sum(held) < 5 or sum(held) < LEAST_PRECISION * len(held):
            break
        rules.append(rule)
        rows = [r for r in rows if not all(c.holds(r) for c in rule)]
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame) -> list[tuple[Condition, ...]]:
    """Decision list from labelled documents (doc_id, quality 0 or 1), at most MOST_LABELLED."""
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = text_statistics(texts).select("doc_id", (F.col("quality") == 0).alias("bad"), *_measures()).collect()
    return learn_decision_list([r.asDict() for r in sorted(rows, key=lambda r: r["doc_id"])])


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The input with text statistics, base_failed, rule and kept.

    base_failed: fewer than ten words, or more than a fifth of the words in repeated
    windows. `rule` is the number of the first learned rule that holds (from 1; null if
    none does or base_failed). kept: neither applies. With no or one-sided labels there are
    no learned rules. Repeated rows are judged alike; input columns with these names are
    replaced.
    """
    rules = learn_rules(docs, labels)
    out = text_statistics(docs.drop("base_failed", "rule", "kept")).withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    verdict = F.when(F.col("base_failed"), F.lit(None).cast("int"))
    for i, rule in enumerate(rules, 1):
        holds = rule[0].column()
        for c in rule[1:]:
            holds &= c.column()
        verdict = verdict.when(holds, F.lit(i))
    out = out.withColumn("rule", verdict)
    return out.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
