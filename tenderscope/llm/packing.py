"""Packing documents into training sequences of a fixed length with few gaps."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.llm.textarrays import text_slices
from tenderscope.llm.tokens import chunk_encoder, with_end

SALTS = 64
PATTERNS_PER_LENGTH = 4
ROUNDS = 6


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Token ids of whole texts, `end_id` after each, cut only where longer than `capacity`.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids
    (little-endian unsigned 32-bit integers). A null text counts as empty. Other columns
    are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chunk_encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch):
                ids, offsets = with_end(*encode(part.column("text")), end_id)
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(capacity, sizes[row] - number * capacity)
                where = np.concatenate([[0], np.cumsum(4 * length)]).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(where), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), pa.array(number, pa.int32()), pa.array(number * capacity, pa.int64()), pa.array(length, pa.int64()), data], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _patterns(counts: np.ndarray, capacity: int, rng: np.random.Generator) -> list[dict[int, int]]:
    """Sets of few lengths that fill a sequence, led by each length that is left.

    Lengths are drawn as often as they occur; the last is the largest that fits the gap.
    """
    lengths = np.flatnonzero(counts)
    shares = np.cumsum(counts[lengths])
    found = {}
    for lead in lengths.tolist():
        for _ in range(PATTERNS_PER_LENGTH):
            pattern, gap = defaultdict(int), capacity - lead
            pattern[lead] += 1
            while gap >= lengths[0]:
                last = int(np.searchsorted(lengths, gap, side="right")) - 1
                if lengths[last] < gap or rng.random() < 0.5:
                    drawn = int(np.searchsorted(shares, rng.integers(shares[last]), side="right"))
                    if gap - lengths[drawn] >= lengths[0]:
                        last = drawn
                pattern[int(lengths[last])] += 1
                gap -= int(lengths[last])
            if gap == 0 or len(lengths) < 50:
                found[tuple(sorted(pattern.items()))] = dict(pattern)
    return list(found.values())


def _repeats(patterns: list[dict[int, int]], counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that the lengths they
    hold come closest to the histogram, by multiplicative updates."""
    column = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    row = np.array([k for p in patterns for k in p])
    times = np.array([v for p in patterns for v in p.values()], float)
    target = np.bincount(column, times * counts[row], len(patterns))
    x = np.full(len(patterns), counts.sum() / max(1, times.sum()))
    for _ in range(steps):
        held = np.bincount(row, times * x[column], len(counts))
        x *= target / np.maximum(np.bincount(column, times * held[row], len(patterns)), 1e-12)
    return x


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (length: how many) and how many sequences to fill with each.

    `histogram` counts pieces by length, so the plan's cost depends on `capacity`, not on
    the corpus. Patterns are fitted to it and rounded down a few times over; best fit
    decreasing packs what is left, all equal sequences at once.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    plan, rng = [], np.random.default_rng(5)
    for _ in range(ROUNDS):
        if counts.sum() < 200:
            break
        patterns = _patterns(counts, capacity, rng)
        for k in np.argsort(-(x := _repeats(patterns, counts)) if patterns else []):
            n = min([round(x[k]), *(counts[length] // m for length, m in patterns[k].items())])
            if n > 0:
                plan.append((patterns[k], int(n)))
                for length, m in patterns[k].items():
                    counts[length] -= n * m
    open_, gaps = defaultdict(list), 0  # equal sequences and their number, by gap; bit g of gaps: some have gap g
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fitting = gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                pattern, n = open_[gap].pop()
            else:
                gap, pattern, n = capacity, {}, left
            each = min(gap // length, left)  # the fullest sequence that fits takes pieces until none fits
            filled = min(n, left // each)
            if fitting and filled < n:
                open_[gap].append((pattern, n - filled))
            elif fitting and not open_[gap]:
                gaps ^= 1 << gap
            open_[gap - each * length].append((pattern | {length: each}, filled))
            gaps |= 1 << (gap - each * length)
            left -= each * filled
    return plan + [x for same_gap in open_.values() for x in same_gap]


def pack_pieces(pieces: DataFrame, capacity: int = 4096, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Put pieces into as few sequences of at most `capacity` tokens as the plan finds.

    Returns the input with sequence_id (from 0) and offset (tokens before the piece in its
    sequence). `length` must be from 1 to `capacity`. `pieces` is read three times, so
    pass a written table. An empty table gives an empty result.

    The pieces of one length are interchangeable: they are numbered, and the number says
    which sequence and place of the plan a piece gets. Numbering is divided by a salt, so
    a length that very many pieces share is no single group.
    """
    pieces = pieces.drop("sequence_id", "offset", "_salt", "_rank", "_before")
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(SALTS)).cast("int"))
    groups = salted.groupBy("length", "_salt").agg(F.count("*").alias("n"))
    histogram = {int(r["length"]): r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")

    slots, used, sequence = [], defaultdict(int), 0
    for pattern, n in plan_sequences(histogram, capacity):
        offset = 0
        for length, times in pattern.items():
            slots.append((length, used[length], times, sequence, offset))
            used[length] += n * times
            offset += length * times
        sequence += n
    slots = np.array(sorted(slots), np.int64).reshape(-1, 5)
    keys = slots[:, 0] << 48 | slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "_rank"))
            slot = slots[np.searchsorted(keys, length << 48 | rank, side="right") - 1] if batch.num_rows else slots[:0]
            ahead = rank - slot[:, 1]
            rest = [x for x in batch.schema.names if x != "_rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in rest), pa.array(slot[:, 3] + ahead // np.maximum(slot[:, 2], 1)), pa.array(slot[:, 4] + length * (ahead % np.maximum(slot[:, 2], 1)))], names=[*rest, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    earlier = groups.select("length", "_salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order)) - 1
    ranked = salted.withColumn("_rank", number).join(earlier, ["length", "_salt"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.select(*pieces.columns, "_rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")
