"""Encoding, token files and packing: exact round trips and comparison with the library."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenderscope.llm import simple8b
from tenderscope.llm.bpe import decode_documents, encode_documents
from tenderscope.llm.packing import pack_pieces, plan_sequences, token_pieces
from tenderscope.llm.token_files import read_token_files, write_token_files


def _ids(value):
    return np.frombuffer(bytes(value), "<u4").tolist()


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50_000) | st.integers(0, 1), max_size=3000))
def test_packed_numbers_come_back(values):
    words, _ = simple8b.pack(np.array(values, np.uint64))
    assert simple8b.unpack(words).tolist() == values


def test_pair_merges_equal_the_library(docs, corpus, tokenizer):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    encoded = encode_documents(docs, tokenizer("byte_bpe_50k.json")).cache()
    assert {r["doc_id"]: _ids(r["ids"]) for r in encoded.collect()} == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in corpus}
    assert {r["doc_id"]: r["text"] for r in decode_documents(encoded, tokenizer("byte_bpe_50k.json")).collect()} == {i: t or "" for i, t in corpus}


def test_token_files_hold_the_corpus_in_order(docs, corpus, tokenizer, tmp_path):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    files = write_token_files(docs, tokenizer("byte_bpe_50k.json"), 2, str(tmp_path / "files"))
    rows = sorted(read_token_files(files, str(tmp_path / "files")).collect(), key=lambda r: r["doc_id"])
    start = 0
    for (i, text), row in zip(corpus, rows, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"], _ids(row["ids"])) == (i, start, len(ids), ids)
        start += len(ids)


def test_packing_places_every_token_once(spark, docs, corpus, tokenizer, tmp_path):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    token_pieces(docs, tokenizer("word_bpe_49k.json"), 1, 512).write.parquet(f"{tmp_path}/pieces")
    packed = pack_pieces(spark.read.parquet(f"{tmp_path}/pieces"), 512).collect()
    sequences, texts = {}, {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(texts.setdefault(r["doc_id"], []))
        texts[r["doc_id"]] += _ids(r["ids"])
    assert texts == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in corpus}
    assert max(sequences.values()) <= 512


def test_plan_is_near_a_known_optimum():
    """Pieces cut from 2000 full sequences fit 2000 again, or a few more."""
    rng, histogram = np.random.default_rng(6), {}
    for _ in range(2000):
        cuts = np.unique(rng.integers(1, 4096, rng.integers(1, 9)))
        for length in np.diff([0, *cuts, 4096]).tolist():
            histogram[length] = histogram.get(length, 0) + 1
    assert sum(n for _, n in plan_sequences(histogram, 4096)) <= 2010


def test_plan_costs_no_more_for_more_pieces():
    """Pieces longer than half a sequence fill none exactly, so best fit places them all."""
    many = 10**12
    plan = plan_sequences({3000: many, 2500: 2 * many, 1000: many, 300: 7}, 4096)
    assert sum(n for _, n in plan) == 3 * many
    assert sum(n * pattern.get(300, 0) for pattern, n in plan) == 7


def test_plan_uses_each_piece_once_and_rejects_long_ones(spark):
    histogram = {4096: 3, 2000: 5000, 1: 10, 900: 7001, 196: 1}
    used = {}
    for pattern, n in plan_sequences(histogram, 4096):
        assert sum(k * v for k, v in pattern.items()) <= 4096
        for k, v in pattern.items():
            used[k] = used.get(k, 0) + v * n
    assert used == histogram
    assert plan_sequences({}, 4096) == []
    with pytest.raises(ValueError):
        pack_pieces(spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8)
