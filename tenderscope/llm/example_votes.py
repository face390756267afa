"""How likely a text is to bear a label, judged by the labelled examples most like it.

Texts are compared by their words and the beginnings of their words, which hold together the
forms of one word in inflected languages. Only terms that are clearly more frequent among
positive examples count, weighted by frequency and rarity (TF-IDF); likeness is the cosine.
Examples are held in an inverted index whose blocks know their greatest weights, so most
blocks are passed over without losing a nearest example.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.llm.scratch import Scratch

# Labelled examples that are learned from, at most, and terms that likeness is measured in.
MOST_EXAMPLES = 20_000
MOST_TERMS = 512
# Least chi-square of a term and the label over the examples (one in ten thousand by chance).
LEAST_EVIDENCE = 15.0
BEGINNINGS = (3, 4, 5, 6, 7)
NEIGHBOURS = 15
BLOCK = 64
_WORD = re.compile(r"\w+")
_CACHED = 200_000  # words and counts kept by a task at once


def terms_of(word: str) -> list[str]:
    """The word itself, marked by a final full stop, and its beginnings of three to seven letters."""
    return [word + ".", *(word[:n] for n in BEGINNINGS if n < len(word))]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples that hold each term: all and positive ones, added up within the task."""
    counts: dict[str, list[int]] = {}

    def part() -> pa.RecordBatch:
        sums = np.array(list(counts.values()), np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["term", "n", "positive"])

    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
            for term in {t for w in set(_WORD.findall((text.as_py() or "").lower())) for t in terms_of(w)}:
                found = counts.setdefault(term, [0, 0])
                found[0] += 1
                found[1] += label
            if len(counts) > _CACHED:
                yield part()
                counts.clear()
    yield part()


def _find_terms(batches: Iterator[pa.RecordBatch], numbers: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """The chosen terms in each text and how often it holds them."""
    known: dict[str, list[int]] = {}
    for batch in batches:
        terms, counts = [], []
        for text in batch.column("text"):
            held: Counter = Counter()
            for word, n in Counter(_WORD.findall((text.as_py() or "").lower())).items():
                found = known.get(word)
                if found is None:
                    if len(known) > _CACHED:
                        known.clear()
                    found = known[word] = [numbers[t] for t in terms_of(word) if t in numbers]
                for t in found:
                    held[t] += n
            terms.append(list(held))
            counts.append(list(held.values()))
        yield pa.record_batch([batch.column("doc_id"), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "terms", "counts"])


def unit_vector(terms: list[int], counts: list[int], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms and TF-IDF weights of length one."""
    terms = np.array(terms, np.int64)
    weights = (1 + np.log(np.array(counts, np.float64))) * rarity[terms]
    return terms, weights / np.linalg.norm(weights)


class Examples:
    """Labelled unit vectors in an inverted index with the greatest weight of each block."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        # Examples led by one term stand together, so that few blocks hold it.
        order = sorted(range(len(ids)), key=lambda i: (vectors[i][0][vectors[i][1].argmax()], -vectors[i][1].max(), ids[i]))
        self.ids, self.labels = ids[order], labels[order]
        n_blocks = -(-len(ids) // BLOCK)
        self.cell = np.zeros((n_terms, n_blocks), np.int32)  # 0: the term is not in the block
        cells = [np.zeros(BLOCK)]
        for at, i in enumerate(order):
            for term, weight in zip(*vectors[i]):
                if not self.cell[term, at // BLOCK]:
                    self.cell[term, at // BLOCK] = len(cells)
                    cells.append(np.zeros(BLOCK))
                cells[self.cell[term, at // BLOCK]][at % BLOCK] = weight
        self.cells = np.array(cells)
        self.greatest = self.cells.max(axis=1)

    def _near(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        likeness = np.tensordot(weights, self.cells[self.cell[np.ix_(terms, blocks)]], axes=1).ravel()
        rows = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        found = np.flatnonzero(likeness > 0)
        found = found[self.ids[rows[found]] != own]
        return rows[found], likeness[found]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the k most similar examples with a term in common, best first,
        other than the text's own; equally similar ones by id."""
        bound = weights @ self.greatest[self.cell[terms]]
        order = np.argsort(-bound, kind="stable")
        order = order[: np.count_nonzero(bound)]
        rows, likeness = self._near(terms, weights, order[:4], own)
        limit = np.partition(likeness, -k)[-k] if len(likeness) >= k else 0.0
        # Sums in another order may differ in their last digits.
        more = order[4:][bound[order[4:]] >= limit - 1e-9]
        if len(more):
            others = self._near(terms, weights, more, own)
            rows, likeness = np.concatenate([rows, others[0]]), np.concatenate([likeness, others[1]])
        best = np.lexsort((self.ids[rows], -likeness.round(9)))[:k]
        return rows[best], likeness[best]


def _vote(batches: Iterator[pa.RecordBatch], examples: Examples, rarity: np.ndarray, share: float, line: tuple[np.ndarray, np.ndarray] | None = None, rest: float = 0.0) -> Iterator[pa.RecordBatch]:
    """Share of votes for the label among each text's nearest examples; nearer ones weigh more.

    Half a vote goes to the examples' overall share. With `line`, votes are turned into the
    share of positive examples found at such votes. A text without any of the terms gets `rest`.
    """
    for batch in batches:
        votes, evidence = [], []
        for doc, terms, counts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "terms", "counts"))):
            if not terms:
                votes.append(rest)
                evidence.append([])
                continue
            rows, likeness = examples.nearest(*unit_vector(terms, counts, rarity), NEIGHBOURS, doc)
            weight = 1 / (1.1 - np.minimum(likeness, 1))
            votes.append(float((weight @ examples.labels[rows] + share / 2) / (weight.sum() + 0.5)))
            evidence.append(examples.ids[rows[:3]].tolist())
            if line:
                votes[-1] = float(np.interp(votes[-1], *line))
        yield pa.record_batch([batch.column("doc_id"), pa.array(votes, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])


def rising_shares(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising line from votes to the share of positive examples.

    Neighbouring groups of equal votes are merged until shares rise (isotonic regression).
    """
    merged: list[list[float]] = []  # votes, positives, rows
    levels, level = np.unique(votes, return_inverse=True)
    for vote, positive, n in zip(levels, np.bincount(level, labels), np.bincount(level)):
        merged.append([vote * n, positive, n])
        while len(merged) > 1 and merged[-2][1] * merged[-1][2] >= merged[-1][1] * merged[-2][2]:
            last = merged.pop()
            merged[-1] = [a + b for a, b in zip(merged[-1], last)]
    sums = np.array(merged).reshape(-1, 3)
    return sums[:, 0] / sums[:, 2], (sums[:, 1] + 0.5 * labels.mean()) / (sums[:, 2] + 0.5)


def score_by_examples(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1) and evidence (ids of up to three nearest examples) of each text.

    `docs` holds doc_id and text, `examples` doc_id and label (0 or 1); their other columns are
    ignored. Examples with a null id or label are left out, and of an id with two labels the
    smaller counts. At most MOST_EXAMPLES are learned from, chosen by a hash of their ids;
    how rare a term is comes from all documents. A labelled document is no evidence for itself.
    Null and empty texts and those without any term of the kind get the share of positive ones
    among such examples. Without examples, or with one label only, every score is that label's
    share, 0 if there is none. Each repeated row is scored.
    """
    scratch = Scratch(docs.sparkSession, "example-votes")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = examples.where("doc_id is not null and label is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("label").cast("int").alias("label"))
    chosen = scratch.save(named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES), "examples")

    labelled = texts.join(F.broadcast(chosen), "doc_id")
    counted = labelled.select("text", "label").mapInArrow(_count_terms, "term string, n long, positive long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"))
    total, positive = (int(x or 0) for x in labelled.agg(F.count("label"), F.sum("label")).first())
    share = positive / total if total else 0.0
    # Chi-square of the four counts: with or without the term, positive or not.
    apart = F.col("positive").cast("double") * total - F.col("n").cast("double") * positive
    spread = F.col("n").cast("double") * (total - F.col("n")) * float(positive * (total - positive))
    telling = counted.where("n >= 3").withColumn("evidence", F.when((apart > 0) & (spread > 0), apart * apart / spread * total)).where(F.col("evidence") >= LEAST_EVIDENCE)
    terms = [r["term"] for r in telling.orderBy(F.col("evidence").desc(), "term").limit(MOST_TERMS).collect()]
    if not terms:
        return texts.select("doc_id", F.lit(share).alias("score"), F.array().cast("array<long>").alias("evidence"))

    found = scratch.save(texts.mapInArrow(partial(_find_terms, numbers={t: i for i, t in enumerate(terms)}), "doc_id long, terms array<int>, counts array<int>"), "terms")
    held = {r["t"]: r["count"] for r in found.select(F.explode("terms").alias("t")).groupBy("t").count().collect()}
    n_docs = found.count()
    rarity = np.array([np.log((n_docs + 1) / (held.get(i, 0) + 0.5)) for i in range(len(terms))])
    # Bounded by MOST_EXAMPLES: the index every task holds.
    known = found.join(F.broadcast(chosen), "doc_id")
    rows = [r for r in known.dropDuplicates(["doc_id"]).collect()]
    telling_rows = [r for r in rows if r["terms"]]
    index = Examples(np.array([r["doc_id"] for r in telling_rows]), np.array([r["label"] for r in telling_rows], np.float64), [unit_vector(r["terms"], r["counts"], rarity) for r in telling_rows], len(terms))
    vote = partial(_vote, examples=index, rarity=rarity, share=share)
    schema = "doc_id long, score double, evidence array<long>"

    # Votes on the examples themselves tell what share of positive ones a vote stands for.
    judged = known.select("doc_id", "terms", "counts").where("size(terms) > 0").mapInArrow(vote, schema).join(F.broadcast(chosen), "doc_id").select("score", "label").toPandas()
    line = rising_shares(judged["score"].to_numpy(), judged["label"].to_numpy(np.float64))
    silent = [r["label"] for r in rows if not r["terms"]]
    rest = (sum(silent) + share / 2) / (len(silent) + 0.5)
    return found.mapInArrow(partial(vote, line=line, rest=rest), schema)
