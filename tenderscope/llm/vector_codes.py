"""Short codes for vectors: for each part of a vector, the index of its nearest codebook entry.

Vectors are stored once, in chunks, with the parts at each position sorted along a Hilbert
curve and cut into blocks. A block knows its bounding box and its sum. Each round of
learning compares boxes with entries first: an entry that is farther from the box than
another one's farthest corner can be nearest to nothing inside. Whole numbers keep every
distance, sum and tie exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.llm.scratch import Scratch

SCALE = 1024  # steps that a component's unit is divided into
CHUNK_ROWS, BLOCK_ROWS = 16_384, 32
# Components are below this in size, so that squared distances fit in 64 bits.
MOST_COMPONENT = 1 << 18


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Row order along a Hilbert curve through integer points.

    Coordinates are scaled to a common grid, as fine as 64-bit keys allow; points in one
    cell stay in their order. More than 64 coordinates are cut to the first 64.
    """
    points = points[:, :64]
    n, dims = points.shape
    if not n or not dims:
        return np.arange(n)
    bits = max(1, 64 // dims)
    low = points.min(axis=0)
    span = max(int((points - low).max()), 1)
    x = ((points - low).astype(np.float64) / span * ((1 << min(bits, 31)) - 1)).astype(np.uint64).T.copy()
    bits = min(bits, 31)
    # Undo the curve's rotations from the coarsest bit down, then read off a Gray code.
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for i in range(dims):
            turned = (x[i] & bit) != 0
            swapped = np.where(turned, 0, (x[0] ^ x[i]) & below).astype(np.uint64)
            x[0] ^= np.where(turned, below, swapped)
            if i:
                x[i] ^= swapped
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros(n, np.uint64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= flip
    key = np.zeros(n, np.uint64)
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << np.uint64(1)) | ((x[i] >> np.uint64(level)) & np.uint64(1))
    return np.argsort(key, kind="stable")


class Blocks:
    """The parts at one position of a chunk's vectors, along the curve and in blocks."""

    def __init__(self, order: np.ndarray, values: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.order, self.values, self.low, self.high, self.sums = order, values, low, high, sums

    @staticmethod
    def of(parts: np.ndarray) -> Blocks:
        order = hilbert_order(parts)
        values = parts[order]
        starts = np.arange(0, len(values), BLOCK_ROWS)
        return Blocks(order, values, np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts), np.add.reduceat(values, starts))

    def pack(self) -> list[bytes]:
        return [self.order.astype("<i4").tobytes(), self.values.astype("<i4").tobytes(), self.low.astype("<i4").tobytes(), self.high.astype("<i4").tobytes(), self.sums.astype("<i8").tobytes()]

    @staticmethod
    def unpack(stored: list[bytes], width: int) -> Blocks:
        arrays = [np.frombuffer(b, "<i8" if i == 4 else "<i4").astype(np.int64) for i, b in enumerate(stored)]
        return Blocks(arrays[0], *(a.reshape(-1, width) for a in arrays[1:]))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of each part (in curve order), and per entry the
        sum and count of its parts; of equally near entries the first is taken."""
        nearest, error = np.zeros(len(self.values), np.int64), np.zeros(len(self.values), np.int64)
        sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
        norms = (entries**2).sum(axis=1)
        for start in range(0, len(self.low), 256):
            low, high = self.low[start : start + 256, None], self.high[start : start + 256, None]
            least = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(axis=2)
            most = (np.maximum(np.abs(entries - low), np.abs(high - entries)) ** 2).sum(axis=2)
            possible = least <= most.min(axis=1, keepdims=True)
            for i, row in enumerate(possible, start):
                rows = slice(i * BLOCK_ROWS, (i + 1) * BLOCK_ROWS)
                listed, values = np.flatnonzero(row), self.values[rows]
                if len(listed) == 1:
                    only = listed[0]
                    nearest[rows] = only
                    error[rows] = ((values - entries[only]) ** 2).sum(axis=1)
                    sums[only] += self.sums[i]
                    counts[only] += len(values)
                    continue
                # |v - e|^2 without |v|^2, which is the same for all entries.
                apart = norms[listed] - 2 * (values @ entries[listed].T)
                best = apart.argmin(axis=1)
                nearest[rows] = listed[best]
                error[rows] = apart[np.arange(len(values)), best] + (values**2).sum(axis=1)
                np.add.at(sums, listed[best], values)
                np.add.at(counts, listed[best], 1)
        return nearest, error, sums, counts


CHUNK_SCHEMA = "others binary, parts array<array<binary>>"


def _store(batches: Iterator[pa.RecordBatch], vector: str, dims: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Chunks of vectors as blocks for each part position, with the rows' other columns."""

    def chunk(rows: pa.Table) -> pa.RecordBatch:
        column = rows.column(vector).combine_chunks()
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
        if np.abs(values).max() >= MOST_COMPONENT:
            raise ValueError(f"{vector} holds components of {MOST_COMPONENT} or more")
        whole = np.floor(values * SCALE).astype(np.int64)
        others = pa.BufferOutputStream()
        rest = rows.drop_columns([vector])
        with pa.ipc.new_stream(others, rest.schema) as out:
            out.write_table(rest)
        stored = [Blocks.of(p).pack() for p in np.split(whole, parts, axis=1)]
        return pa.record_batch([pa.array([others.getvalue().to_pybytes()], pa.binary()), pa.array([stored], pa.list_(pa.list_(pa.binary())))], ["others", "parts"])

    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += batch.num_rows
        while n >= CHUNK_ROWS:
            rows = pa.Table.from_batches(waiting)
            yield chunk(rows.slice(0, CHUNK_ROWS))
            waiting, n = rows.slice(CHUNK_ROWS).to_batches(), n - CHUNK_ROWS
    if n:
        yield chunk(pa.Table.from_batches(waiting))


def _sum_parts(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum and count of the parts nearest to each entry, over all chunks of a task."""
    sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
    for batch in batches:
        for stored in batch.column("parts"):
            for p, blocks in enumerate(stored.as_py()):
                _, _, s, c = Blocks.unpack(blocks, books.shape[2]).assign(books[p])
                sums[p] += s
                counts[p] += c
    part, entry = np.nonzero(counts)
    yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])


def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of all chunks with code and error."""
    for batch in batches:
        for others, stored in zip(batch.column("others"), batch.column("parts")):
            rows = pa.ipc.open_stream(others.as_py()).read_all().combine_chunks()
            codes, error = np.zeros((rows.num_rows, len(books)), np.uint8), np.zeros(rows.num_rows, np.int64)
            for p, packed in enumerate(stored.as_py()):
                blocks = Blocks.unpack(packed, books.shape[2])
                nearest, apart, _, _ = blocks.assign(books[p])
                codes[blocks.order, p] = nearest
                error[blocks.order] += apart
            texts = [row.tobytes().hex() for row in codes]
            yield from rows.append_column("code", pa.array(texts, pa.string())).append_column("error", pa.array(error)).to_batches()


def encode_vectors(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, component).

    Each component becomes floor(1024 * x). A part's codebook starts as that part of the
    vectors with the smallest keys; in each round every part goes to its nearest entry (the
    first of equally near ones) and entries move to the rounded-down mean of their parts.

    Returns the input's columns but the vector, with code (two hexadecimal digits for each
    part) and error (squared distance to the entries). Input columns of these names are
    replaced. Rows whose vector is null, holds null, NaN or infinite components, or differs
    in length from the first one (by key) are left out; repeated rows are coded each. With
    fewer vectors than entries, codebooks are smaller; with none, no row is returned.
    Components of 2**18 or more in size are an error, and so are lengths that do not divide
    into the parts. At most 256 entries.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    kept = rows.drop("code", "error").where(F.col(vector).isNotNull() & ~F.exists(vector, odd) & (F.size(vector) > 0))
    first = [r[0] for r in kept.orderBy(key).select(vector).limit(entries).collect()]
    dims = len(first[0]) if first else parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components do not divide into {parts} parts")
    first = [v for v in first if len(v) == dims]
    start = np.floor(np.array(first, np.float64).reshape(-1, dims) * SCALE).astype(np.int64)
    books = np.stack(np.split(start, parts, axis=1))

    scratch = Scratch(rows.sparkSession, "vector-codes")
    chunks = scratch.save(kept.where(F.size(vector) == dims).mapInArrow(partial(_store, vector=vector, dims=dims, parts=parts), CHUNK_SCHEMA), "chunks")
    width = dims // parts
    for _ in range(rounds if first else 0):
        partials = chunks.select("parts").mapInArrow(partial(_sum_parts, books=books), "part long, entry long, n long, sums array<long>")
        totals = partials.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)])
        books = books.copy()
        for r in totals.collect():  # one row for each entry at most
            books[r["part"], r["entry"]] = [r[f"s{i}"] // r["n"] for i in range(width)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.drop(vector).schema)
    return chunks.mapInArrow(partial(_codes, books=books), f"{schema}, code string, error long"), books
