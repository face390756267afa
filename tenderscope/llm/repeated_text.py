"""Long passages that repeat anywhere in a corpus, found with run-length indexes and removed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tenderscope.llm.runindex import RunIndex
from tenderscope.llm.scratch import Scratch
from tenderscope.llm.textarrays import RollingHash, ranges, text_buffer, text_slices

ANCHOR_BYTES = 64
INDEX_BYTES = 1 << 16  # text in one index, so that its sorts stay in the cache
GROUP_PIECES = 512  # different pieces that may meet under one anchor; groups of more get longer anchors
STARTS = (16, 1)  # string starts in a piece under longer anchors; under the longest a piece is one string
SPANS = ArrayType(StructType().add("start", "long").add("end", "long"))
SLICE = 1 << 19  # bytes of text cut at once; numpy needs about a hundred times that


def _pieces(column: pa.Array, length: int, starts_in_piece: int | None = None) -> tuple[np.ndarray, ...]:
    """Cut texts into pieces so that equal strings of `length` bytes meet under one anchor.

    Each string's anchor is the 64-byte stretch in it with the least hash, so equal strings
    have the same anchor at the same place. Strings that start one after the other and
    share an anchor form a piece. With `starts_in_piece`, they are divided by the anchor's
    place in them, and the anchor is widened to all that the strings of one part have in
    common. Returns row, first start, past-the-last start, anchor hash and text hash of each piece.
    """
    raw, offsets = text_buffer(column)
    empty = np.zeros(0, np.int64)
    if len(raw) < length:
        return empty, empty, empty, empty, empty
    rolling = RollingHash(raw)
    low = np.uint64((1 << 32) - 1)
    order = rolling.all_of_length(ANCHOR_BYTES) & ~low | np.arange(len(raw) - ANCHOR_BYTES + 1, dtype=np.uint64)  # ties go to the leftmost
    width = length - ANCHOR_BYTES + 1
    # The minimum of each window from minima towards both ends of fixed blocks.
    full = -(-len(order) // width) * width
    blocks = np.concatenate([order, np.full(full - len(order), ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(raw) - length + 1
    chosen = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & low).astype(np.int64)
    step = starts_in_piece or width
    part = (chosen - np.arange(n)) // step
    room = np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n) >= length
    new = (chosen[1:] != chosen[:-1]) | (part[1:] != part[:-1])
    starts = np.flatnonzero(room & np.concatenate([[True], new | ~room[:-1]]))
    ends = np.flatnonzero(room & np.concatenate([new | ~room[1:], [True]])) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    first, last = part[starts] * step, np.minimum((part[starts] + 1) * step, width) - 1
    anchors = rolling.of(chosen[starts] - first, chosen[starts] - last + length)
    return rows, starts - offsets[rows], ends - offsets[rows], anchors.view(np.int64), rolling.of(starts, ends - 1 + length).view(np.int64)


def _cutter(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE):
                rows, starts, ends, anchors, texts = _pieces(part.column("text"), length)
                yield pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), pa.array(texts, pa.int64()), part.column("doc_id").take(pa.array(rows)), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=["anchor", "piece", "doc_id", "start", "stop"])

    return cut


def _texts_of_pieces(length: int):
    """Rows (text, wanted: list of pieces) to one row for each wanted piece, with its bytes."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE):
                raw, offsets = text_buffer(part.column("text"))
                wanted = part.column("wanted")
                rows = pc.list_parent_indices(wanted).to_numpy()
                flat = pc.list_flatten(wanted)
                starts, stops = (flat.field(x).to_numpy(zero_copy_only=False).astype(np.int64) + offsets[rows] for x in ("start", "stop"))
                ends = stops - 1 + length
                good = ends <= offsets[rows + 1]  # another text under a repeated id may be shorter
                good[good] = RollingHash(raw).of(starts[good], ends[good]).view(np.int64) == flat.field("piece").to_numpy()[good]
                sizes = np.where(good, ends - starts, 0)[good]
                data = raw[ranges(starts[good], sizes)]
                where = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(where), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*(flat.field(x).filter(pa.array(good)) for x in ("anchor", "piece", "copies")), text], names=["anchor", "piece", "copies", "bytes"])

    return fetch


def _index_block(anchors: list, pieces: list, copies: list, texts: list, length: int) -> pa.RecordBatch:
    """Repeated strings of the pieces: (anchor, piece, from, to), counted in string starts."""
    seen, keep = set(), []
    for i, key in enumerate(zip(anchors, pieces)):
        if key not in seen:
            seen.add(key)
            keep.append(i)
    laid = [texts[i] for i in keep]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in laid])])
    repeated = RunIndex(np.frombuffer(b"".join(laid), np.uint8), offsets).matching_statistics() >= length
    # Equal pieces are laid once; where there were several, every string of the piece repeats.
    for k, i in enumerate(keep):
        if copies[i] > 1:
            repeated[offsets[k] : offsets[k + 1] - length + 1] = True
    edge = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
    # No string starts in a piece's last length - 1 bytes, so runs end inside their piece.
    starts, ends = edge[::2], edge[1::2]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array([anchors[keep[i]] for i in owner], pa.int64()), pa.array([pieces[keep[i]] for i in owner], pa.int64()), pa.array(starts - offsets[owner], pa.int32()), pa.array(ends - offsets[owner], pa.int32())],
        names=["anchor", "piece", "lo", "hi"],
    )


def _indexer(length: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; whole groups gather until an index is full."""
        held: tuple[list, list, list, list] = ([], [], [], [])
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(x).to_pylist() for x in ("anchor", "piece", "copies", "bytes"))):
                if size >= INDEX_BYTES and row[0] != held[0][-1]:
                    yield _index_block(*held, length)
                    held, size = ([], [], [], []), 0
                for column, value in zip(held, row):
                    column.append(value)
                size += len(row[3])
        if held[0]:
            yield _index_block(*held, length)

    return index


def _divider(length: int, starts_in_piece: int):
    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The parts of each piece under longer anchors, with their bytes and place in the piece."""
        for batch in batches:
            for part in text_slices(batch, "bytes", SLICE // 4):
                raw, offsets = text_buffer(part.column("bytes"))
                rows, starts, ends, anchors, texts = _pieces(part.column("bytes"), length, starts_in_piece)
                sizes = ends - starts - 1 + length
                data = raw[ranges(starts + offsets[rows], sizes)]
                where = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(where), pa.py_buffer(data)])
                whole = [part.column(x).take(pa.array(rows)) for x in ("anchor", "piece", "copies")]
                yield pa.RecordBatch.from_arrays([*whole, pa.array(starts, pa.int32()), pa.array(anchors), pa.array(texts), text], names=["of_anchor", "of_piece", "copies", "place", "anchor", "piece", "bytes"])

    return divide


def _with_company(pieces: DataFrame, group_pieces: int) -> DataFrame:
    """Pieces that share their anchor with another or a copy, and whether the group is large."""
    shared = pieces.groupBy("anchor").agg(F.sum("copies").alias("total"), (F.count("*") > group_pieces).alias("large")).where("total > 1")
    return pieces.join(shared.select("anchor", "large"), "anchor")


def _indexed(texts: DataFrame, length: int) -> DataFrame:
    """Repeated strings of pieces (anchor, piece, copies, bytes), by an index for each few anchors."""
    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_indexer(length), "anchor long, piece long, lo int, hi int")


def _repeats_under_longer_anchors(texts: DataFrame, length: int, group_pieces: int, scratch: Scratch, level: int = 0) -> DataFrame:
    """What an index finds in groups that are too large for one, as (anchor, piece, lo, hi).

    The pieces are divided under longer anchors, so that groups shrink and most parts are
    equal or alone. What is still too large is divided again; under the longest anchors
    all pieces of a group are equal, so every group fits an index in the end.
    """
    parts = scratch.save(texts.mapInArrow(_divider(length, STARTS[level]), "of_anchor long, of_piece long, copies long, place int, anchor long, piece long, bytes binary"), f"parts-{level}")
    different = parts.groupBy("anchor", "piece").agg(F.sum("copies").alias("copies"), F.first("bytes").alias("bytes"))
    common = scratch.save(_with_company(scratch.save(different, f"different-parts-{level}"), group_pieces), f"common-parts-{level}")
    last = level + 1 == len(STARTS)
    repeats = scratch.save(_indexed((common if last else common.where("not large")).drop("large"), length), f"part-repeats-{level}")
    large = common.where("large").drop("large")
    if not last and not large.isEmpty():
        repeats = repeats.union(_repeats_under_longer_anchors(large, length, group_pieces, scratch, level + 1))
    found = parts.drop("bytes", "copies").join(repeats, ["anchor", "piece"])
    return found.select(F.col("of_anchor").alias("anchor"), F.col("of_piece").alias("piece"), (F.col("place") + F.col("lo")).alias("lo"), (F.col("place") + F.col("hi")).alias("hi"))


def _whole_characters(text: bytes, lo: int, hi: int) -> tuple[int, int]:
    """The byte range widened to whole UTF-8 characters."""
    while 0 < lo and text[lo] & 0xC0 == 0x80:
        lo -= 1
    while hi < len(text) and text[hi] & 0xC0 == 0x80:
        hi += 1
    return lo, hi


def _remover(length: int, whole_characters: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, max_bytes=4 * SLICE)):
            kept, removed, spans = [], [], []
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "").cast(pa.large_binary())
            for text, found in zip(texts, batch.column("found")):
                text, end = text.as_py(), 0
                parts, cuts = [], []
                for x in sorted((f["from"], f["to"]) for f in found.as_py() or ()):
                    lo, hi = x[0], min(x[1] - 1 + length, len(text))
                    if whole_characters:
                        lo, hi = _whole_characters(text, lo, hi)
                    if cuts and lo <= cuts[-1][1]:
                        cuts[-1][1] = max(hi, cuts[-1][1])
                    else:
                        cuts.append([lo, hi])
                for lo, hi in cuts:
                    parts.append(text[end:lo])
                    end = hi
                kept.append(b"".join([*parts, text[end:]]))
                removed.append(len(text) - len(kept[-1]))
                spans.append([{"start": lo, "end": hi} for lo, hi in cuts])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in batch.schema.names if x != "found"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, kind)], names=[*(x for x in batch.schema.names if x != "found"), "kept_bytes", "n_removed", "removed"])

    return remove


def remove_repeated_text(docs: DataFrame, length: int = 200, group_pieces: int = GROUP_PIECES, whole_characters: bool = False) -> DataFrame:
    """Cut from each text every byte covered by a `length`-byte string found elsewhere too.

    Texts are UTF-8 bytes; a null text counts as empty. A string repeats if it also starts
    at any other place of any text, the same text included; overlaps count, and all
    occurrences go. Strings are judged on the input, not on what is left. With
    `whole_characters`, a character that a cut would divide goes too, so that what is left
    is text again.

    Returns the input's columns and kept_bytes (what is left, end to end), n_removed, and
    removed (list of byte ranges start, end). A column of the input with one of these names
    is replaced. Rows without doc_id stay as they are; ids should be unique.

    Texts are cut into pieces that meet at a common anchor if they share a string. Equal
    pieces are counted before they move, pieces alone under their anchor are dropped, and
    the text of the others goes, once for each distinct piece, to run-length indexes whose
    matching statistics tell which strings repeat. The different pieces under one anchor
    share an index. Where more than `group_pieces` would, as with a passage in very many
    surroundings, they are divided under longer anchors first.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeated-text")
    docs = docs.drop("kept_bytes", "n_removed", "removed")
    # All columns but the text travel as one, so that their names cannot clash with those here.
    others = F.struct(*(F.col(f"`{x}`") for x in docs.columns if x != "text")).alias("row")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), others)
    cut = rows.where(F.octet_length("text") >= length).where("doc_id is not null").select("doc_id", "text").mapInArrow(_cutter(length), "anchor long, piece long, doc_id long, start int, stop int")
    groups = cut.groupBy("anchor", "piece").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "stop")).alias("at"))
    pieces = scratch.save(groups, "pieces", gathered=True)
    common = scratch.save(_with_company(pieces, group_pieces), "shared", gathered=True)

    def texts_of(some: DataFrame) -> DataFrame:
        wanted = some.groupBy("at.doc_id").agg(F.collect_list(F.struct("anchor", "piece", "copies", "at.start", "at.stop")).alias("wanted"))
        return rows.select("doc_id", "text").join(wanted, "doc_id").select("text", "wanted").mapInArrow(_texts_of_pieces(length), "anchor long, piece long, copies long, bytes binary")

    repeats = scratch.save(_indexed(texts_of(common.where("not large")), length), "repeats")
    large = common.where("large")
    if not large.isEmpty():
        texts = scratch.save(texts_of(large), "large-groups")
        repeats = repeats.union(scratch.save(_repeats_under_longer_anchors(texts, length, group_pieces, scratch), "large-repeats"))

    found = cut.join(repeats, ["anchor", "piece"]).groupBy("doc_id").agg(F.collect_list(F.struct((F.col("start") + F.col("lo")).alias("from"), (F.col("start") + F.col("hi")).alias("to"))).alias("found"))
    joined = rows.join(found, "doc_id", "left").select("row", "text", "found")
    schema = joined.drop("found").schema.add("kept_bytes", "binary").add("n_removed", "long").add("removed", SPANS)
    done = joined.mapInArrow(_remover(length, whole_characters), schema)
    back = (F.col("text") if x == "text" else F.col("row").getField(x).alias(x) for x in docs.columns)
    return done.select(*back, "kept_bytes", "n_removed", "removed")
