"""Token ids of a corpus in packed binary files, in document order, and their reader.

A file holds the ids of consecutive documents as Simple-8b words, then a footer with the
documents' ids and token counts and the first word of each block, then the footer's place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.llm import simple8b
from tenderscope.llm.scratch import Scratch
from tenderscope.llm.textarrays import text_slices
from tenderscope.llm.tokens import chunk_encoder, with_end

MAGIC = b"PACKIDS1"
READ_BLOCKS = 512


def _store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder; shared stores go by their address."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (pyarrow.fs.LocalFileSystem(), folder) if folder.startswith("/") else pyarrow.fs.FileSystem.from_uri(folder)


def _writer(tokenizer: str, end_id: int, folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One file for each task; an attempt that fails leaves a file that no row names."""
        encode = chunk_encoder(tokenizer)
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.ids"
        docs, counts, blocks = [], [], []
        rest, words = np.zeros(0, np.uint32), 0
        with store.open_output_stream(f"{path}/{name}") as out:
            out.write(MAGIC)

            def put(ids: np.ndarray) -> None:
                nonlocal words
                packed, starts = simple8b.pack(ids)
                out.write(packed.astype("<u8").tobytes())
                blocks.append(starts + words)
                words += len(packed)

            for batch in batches:
                for piece in text_slices(batch):
                    ids, offsets = with_end(*encode(piece.column("text")), end_id)
                    docs.append(piece.column("doc_id"))
                    counts.append(np.diff(offsets))
                    rest = np.concatenate([rest, ids])
                    whole = len(rest) // simple8b.BLOCK * simple8b.BLOCK
                    put(rest[:whole])
                    rest = rest[whole:]
            put(rest)
            footer = pa.BufferOutputStream()
            for columns in ({"doc_id": pa.chunked_array(docs, pa.int64()), "count": pa.array(np.concatenate(counts or [[]]), pa.int64())}, {"start": pa.array(np.concatenate(blocks), pa.int64())}):
                table = pa.table(columns)
                with pa.ipc.new_stream(footer, table.schema) as stream:
                    stream.write_table(table)
            out.write(footer.getvalue())
            out.write(np.array([len(MAGIC) + 8 * words], "<u8").tobytes())
        total = int(sum(c.sum() for c in counts))
        if total:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name], "n_ids": [total]})

    return write


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode whole texts and write their ids to files in `folder`, in ascending doc_id order.

    `tokenizer` is a tokenizer file that every worker can read, `folder` a folder they all
    share. `end_id` follows each document; a null or empty text has only that. Rows with
    equal ids are ordered by text and null ids come first. Other columns are ignored.

    Returns one row for each file in order: part, file, n_ids and start (ids in all files
    before). Only files named there belong to the corpus: a task that is run again writes
    a new file.
    """
    scratch = Scratch(docs.sparkSession, "token-files")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = scratch.save(ordered.mapInArrow(_writer(tokenizer, end_id, folder), "part int, file string, n_ids long"), "files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read_file(store: pyarrow.fs.FileSystem, path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, id offsets and ids of consecutive documents, some blocks at a time."""
    with store.open_input_file(path) as f:
        if f.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"not a token file: {path}")
        size = f.size()
        foot = int(np.frombuffer(f.read_at(8, size - 8), "<u8")[0])
        footer = pa.BufferReader(f.read_at(size - 8 - foot, foot))
        docs, blocks = pa.ipc.open_stream(footer).read_all(), pa.ipc.open_stream(footer).read_all()
        counts, starts = docs["count"].to_numpy(), blocks["start"].to_numpy()
        ends, total = np.cumsum(counts), int(counts.sum())
        words = (foot - len(MAGIC)) // 8
        held, done = np.zeros(0, np.uint32), 0
        for b in range(0, len(starts), READ_BLOCKS):
            own = starts[b : b + READ_BLOCKS]
            stop = starts[b + READ_BLOCKS] if b + READ_BLOCKS < len(starts) else words
            raw = np.frombuffer(f.read_at(8 * int(stop - own[0]), len(MAGIC) + 8 * int(own[0])), "<u8")
            upto = min(total, (b + READ_BLOCKS) * simple8b.BLOCK)
            held = np.concatenate([held, simple8b.unpack(raw).astype(np.uint32)])
            whole = int(np.searchsorted(ends, upto, side="right"))
            if whole > done:
                offsets = np.concatenate([[0], np.cumsum(counts[done:whole])])
                yield docs["doc_id"].slice(done, whole - done).combine_chunks(), offsets, held[: offsets[-1]]
                held, done = held[offsets[-1] :], whole


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                for docs, offsets, ids in _read_file(store, f"{path}/{name}"):
                    data = pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                    yield pa.RecordBatch.from_arrays([docs, pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)), data], names=["doc_id", "start", "n_tokens", "ids"])
                    start += int(offsets[-1])

    return read


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents of written token files: doc_id, start, n_tokens and ids.

    `files` is what `write_token_files` returned. `start` counts the ids of all documents
    before; `ids` are little-endian unsigned 32-bit integers.
    """
    spread = files.select("file", "start").repartition(F.col("file"))
    return spread.mapInArrow(_reader(folder), "doc_id long, start long, n_tokens long, ids binary")
