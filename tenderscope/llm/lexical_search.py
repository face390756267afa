"""The best documents for each of many texts, by words that both hold.

A document's score adds up, over the query's words, the word's rarity times its frequency in
the document, damped by the document's length. All of it is whole-number arithmetic, so
results do not depend on how the work is divided.

Each task indexes its documents in chunks. The documents holding a word are clustered by
similarity, and each cluster keeps the greatest weight of every other word in it. A query
opens only clusters in which those greatest weights add up to a place among its best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.llm.scratch import Scratch
from tenderscope.operators.relational import top_k_per_group

# Queries searched together hold about this many different words; more go in further passes.
PASS_TERMS = 8192
# Weights in one chunk's table of documents and words.
CHUNK_CELLS = 12 << 20
CLUSTER = 32
SKETCH = 16

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts words.
_LETTERS = bytes(b if b >= 128 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, as UTF-8; only A-Z are lower-cased."""
    return text.encode().translate(_LETTERS).split() if text else []


def _count_words(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Words of each document, and how often it holds each numbered one."""
    for batch in batches:
        lengths, terms, counts = [], [], []
        for text in batch.column("text"):
            words = words_of(text.as_py())
            held = Counter(words)
            found = [(numbers[w], n) for w, n in held.items() if w in numbers]
            lengths.append(len(words))
            terms.append([t for t, _ in found])
            counts.append([n for _, n in found])
        yield pa.record_batch([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n_words", "terms", "counts"])


class Best:
    """The k best documents so far for each query; equal scores go to the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.ids = [np.zeros(0, np.int64)] * n_queries
        self.scores = [np.zeros(0)] * n_queries

    def limit(self, q: int) -> float:
        """Documents below this score cannot enter; those that reach it may."""
        return self.scores[q][-1] if len(self.scores[q]) == self.k else 0.5

    def add(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        able = scores >= self.limit(q)
        if able.any():
            ids, scores = np.concatenate([self.ids[q], ids[able]]), np.concatenate([self.scores[q], scores[able]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids[q], self.scores[q] = ids[order], scores[order]


class ClusteredLists:
    """Documents by word, in clusters of similar ones with the greatest weights in each."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, together: list[np.ndarray]):
        self.ids, self.weights, self.together = ids, weights, together
        self.greatest = weights.max(axis=0).astype(np.float64)
        directions = np.random.default_rng(5).standard_normal((weights.shape[1], SKETCH)).astype(np.float32)
        sketch = weights @ directions
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
        docs, terms = np.nonzero(weights)
        order = np.argsort(terms, kind="stable")
        self.docs = docs[order]
        self.starts = np.searchsorted(terms[order], np.arange(weights.shape[1] + 1))
        self.clusters: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with a word in cluster order, the clusters' starts, and their summaries
        over the words that share a query with it."""
        if term not in self.clusters:
            docs = self.docs[self.starts[term] : self.starts[term + 1]]
            centres = docs[:: CLUSTER]
            nearest = (self.sketch[docs] @ self.sketch[centres].T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            docs = docs[order]
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            summary = np.maximum.reduceat(self.weights[np.ix_(docs, self.together[term])], starts)
            self.clusters[term] = docs, starts, summary
        return self.clusters[term]

    def search(self, terms: np.ndarray, rarity: np.ndarray, q: int, best: Best) -> None:
        """Add this chunk's documents to the best of a query."""
        gain = rarity * self.greatest[terms]
        order = np.argsort(-gain, kind="stable")
        left = np.cumsum(gain[order][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for t, most in zip(terms[order], left):
            # A document with none of the words before has at most what is left.
            if most < best.limit(q) or most == 0:
                break
            docs, starts, summary = self.of(t)
            bound = summary[:, np.searchsorted(self.together[t], terms)] @ rarity
            opened = np.repeat(bound >= best.limit(q), np.diff(starts, append=len(docs)))
            docs = docs[opened & ~seen[docs]]
            if len(docs):
                seen[docs] = True
                best.add(q, self.ids[docs], self.weights[np.ix_(docs, terms)] @ rarity)


def _search(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], rarity: np.ndarray, n: int, length: int, k: int) -> Iterator[pa.RecordBatch]:
    """Each query's best documents among those of one task."""
    best = Best(len(queries), k)
    holders: list[list[np.ndarray]] = [[] for _ in rarity]
    for terms in queries:
        for t in terms:
            holders[t].append(terms)
    together = [np.unique(np.concatenate(x)) for x in holders]
    step = max(256, CHUNK_CELLS // len(rarity))
    for batch in batches:
        # Chunks of even size, so that none is left with a few rows.
        rows_each = -(-batch.num_rows // -(-batch.num_rows // step)) if batch.num_rows else 1
        for start in range(0, batch.num_rows, rows_each):
            part = batch.slice(start, rows_each)
            held = part.column("terms")
            sizes = np.diff(held.offsets.to_numpy())
            rows = np.repeat(np.arange(part.num_rows), sizes)
            words = part.column("n_words").to_numpy()[rows]
            counts = part.column("counts").flatten().to_numpy().astype(np.int64)
            damping = 100 - 50 + (50 * words * n) // length
            # At most a million, so single precision holds them exactly.
            weights = np.zeros((part.num_rows, len(rarity)), np.float32)
            weights[rows, held.flatten().to_numpy()] = (1_000_000_000 * counts) // (1000 * counts + 20 * damping)
            lists = ClusteredLists(part.column("doc_id").to_numpy(), weights, together)
            for q, terms in enumerate(queries):
                lists.search(terms, rarity[terms], q, best)
    query = np.repeat(np.arange(len(queries)), [len(x) for x in best.ids])
    yield pa.record_batch([pa.array(query), pa.array(np.concatenate([np.zeros(0, np.int64), *best.ids])), pa.array(np.concatenate([np.zeros(0), *best.scores]).astype(np.int64))], ["query", "doc_id", "score"])


def _passes(items: DataFrame) -> Iterator[tuple[list, list[set[bytes]]]]:
    """Item ids and their words, as many at a time as one pass over the documents takes."""
    ids, texts, seen = [], [], set()
    for row in items.toLocalIterator():
        words = {w for text in row["texts"] for w in words_of(text)}
        if ids and len(seen | words) > PASS_TERMS:
            yield ids, texts
            ids, texts, seen = [], [], set()
        if words:
            ids.append(row["item_id"])
            texts.append(words)
            seen |= words
    if ids:
        yield ids, texts


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    `docs` holds doc_id and text, `items` item_id and text; other columns are ignored. Equal
    scores go to the smaller doc_id. Rows with one item_id count as one item, so repeated
    items have one result; each repeated document is ranked. Null texts and texts without
    words match nothing. With no items or no documents the result is empty.

    Document counts and lengths cover the whole table. Items are taken in passes of about
    8,192 different words, each over all documents.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "lexical-search")
    item_type = items.schema["item_id"].dataType.simpleString()
    columns = f"item_id {item_type}, rank int, doc_id long, score long"
    results = spark.createDataFrame([], columns)
    grouped = items.groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for number, (ids, words) in enumerate(_passes(grouped)):
        numbers = {w: i for i, w in enumerate(sorted(set().union(*words)))}
        counted = scratch.save(texts.mapInArrow(partial(_count_words, numbers=numbers), "doc_id long, n_words long, terms array<int>, counts array<int>"), f"words-{number}")
        n, length = counted.agg(F.count(F.when(F.col("n_words") > 0, 1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
        if not n:
            continue
        holding = np.zeros(len(numbers), np.int64)
        for r in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # one row for each word
            holding[r["t"]] = r["count"]
        rarity = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(d) + 1))) for d in holding], np.float64)
        queries = [np.array(sorted(numbers[w] for w in x)) for x in words]
        found = counted.where("size(terms) > 0").mapInArrow(partial(_search, queries=queries, rarity=rarity, n=n, length=length, k=k), "query long, doc_id long, score long")
        named = spark.createDataFrame(list(enumerate(ids)), f"query long, item_id {item_type}")
        ranked = top_k_per_group(found, ["query"], [F.col("score").desc(), F.col("doc_id").asc()], k)
        results = results.unionByName(scratch.save(ranked.join(F.broadcast(named), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"), f"ranked-{number}"))
    return results
