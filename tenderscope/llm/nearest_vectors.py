"""Approximate nearest neighbours from low-dimensional projections in kd-trees."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows in one kd-tree, and queries that one task holds against it.
TREE_ROWS, QUERY_ROWS = 8192, 8192
PROJECTED = 8  # an even number, for the closed form below
CONFIDENCE = 0.98
LEAF = 32


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value below which a chi-square variable with an even number of degrees falls with
    probability p."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < p else (low, middle)
    return high


class ProjectedTree:
    """A kd-tree over Gaussian projections, which keep squared distances up to a chi-square
    factor, and the vectors themselves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 17):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTED))
        points = vectors @ self.directions
        leaves, open_ = [], [np.arange(len(ids))]
        while open_:
            rows = open_.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            spread = points[rows]
            axis = int(np.argmax(spread.max(axis=0) - spread.min(axis=0)))
            order = rows[np.argpartition(spread[:, axis], len(rows) // 2)]
            open_ += [order[: len(rows) // 2], order[len(rows) // 2 :]]
        self.leaves = leaves
        self.low = np.array([points[r].min(axis=0) for r in leaves])
        self.high = np.array([points[r].max(axis=0) for r in leaves])
        self.stop = chi_square_quantile(CONFIDENCE, PROJECTED)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of about the k nearest vectors under other ids, nearest first.

        Leaves are opened in order of projected distance and their vectors measured. The
        search ends when a vector as near as the k-th found would, with high probability,
        have been projected nearer than all that is left.
        """
        at = query @ self.directions
        outside = np.maximum(np.maximum(self.low - at, at - self.high), 0)
        distance = (outside**2).sum(axis=1)
        order = np.argsort(distance)
        found, squares = np.zeros(0, np.int64), np.zeros(0)
        step = 4
        for i in range(0, len(order), step):
            if len(found) >= k and distance[order[i]] > self.stop * squares[k - 1]:
                break
            rows = np.concatenate([self.leaves[j] for j in order[i : i + step]])
            rows = rows[self.ids[rows] != query_id]
            found = np.concatenate([found, rows])
            squares = np.concatenate([squares, ((self.vectors[rows] - query) ** 2).sum(axis=1)])
            best = np.lexsort((self.ids[found], squares))[:k]
            found, squares = found[best], squares[best]
        return self.ids[found], np.sqrt(squares)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    return table.column("id").to_numpy(), vectors.flatten().to_numpy().reshape(len(table), -1)


def _search(k: int, vectors: pa.Table, queries: pa.Table) -> pa.Table:
    rows = {"query_id": [], "vec_id": [], "score": []}
    if len(vectors) and len(queries):
        tree = ProjectedTree(*_matrix(vectors))
        for query_id, query in zip(*_matrix(queries)):
            ids, distances = tree.nearest(query_id, query, k)
            rows["query_id"].append(np.full(len(ids), query_id))
            rows["vec_id"].append(ids)
            rows["score"].append(distances)
    kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table({c: pa.array(np.concatenate(v) if v else [], kinds[c]) for c, v in rows.items()})


def _usable(rows: DataFrame) -> DataFrame:
    """Ids and vectors in double precision, without null, zero and non-finite vectors."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.toDF("id", "vector").select(F.col("id").cast("long"), vector.cast("array<double>")).where(F.col("id").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest of `vectors` to each of `queries`, by Euclidean distance.

    Both frames have an id and an array of numbers, in this order. Returns query_id, rank
    (from 1), vec_id and score (the distance, in double precision); ties go to the smaller
    id. A query's own id is no candidate. Vectors that are null, empty, zero or hold a null
    or non-finite number take no part; vectors of another dimension than the query's are
    no candidates. Rows that repeat an id count each.

    Vectors are dealt into blocks with a kd-tree each, queries into blocks too, and every
    pair of blocks is one bounded task. Each sends on at most k rows for a query.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    per = lambda frame, rows: frame.groupBy(F.size("vector").alias("dims")).agg(F.ceil(F.count("*") / rows).cast("int").alias("blocks"))
    trees, held = per(vectors, TREE_ROWS), per(queries, QUERY_ROWS)
    sizes = trees.withColumnRenamed("blocks", "v").join(held.withColumnRenamed("blocks", "q"), "dims")

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        rows = frame.withColumn("dims", F.size("vector")).join(F.broadcast(sizes), "dims")
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("dims", "v", "q", "id", "vector")

    cells = dealt(vectors, "v", "q").groupBy("dims", "v", "q").cogroup(dealt(queries, "q", "v").groupBy("dims", "v", "q"))
    found = cells.applyInArrow(partial(_search, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
