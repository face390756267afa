"""Vector codes, lexical search and scores by labelled examples, on rows made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tenderscope.llm import jobs
from tenderscope.llm.example_votes import Examples, rising_shares, score_by_examples, unit_vector
from tenderscope.llm.lexical_search import rank_documents
from tenderscope.llm.vector_codes import encode_vectors, hilbert_order


def test_hilbert_order_walks_through_neighbouring_cells():
    for dims, side in ((2, 16), (3, 4)):
        # The far corner pins the grid's scale to the coordinates.
        cells = np.stack(np.meshgrid(*[np.arange(side)] * dims), axis=-1).reshape(-1, dims)
        bits = min(64 // dims, 31)
        walk = cells[hilbert_order(cells * ((1 << bits) // side))]
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def _codes(values: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[list[str], list[int], np.ndarray]:
    """The same codes by comparing every part with every entry."""
    codes, errors, books = [], 0, []
    for part in np.split(values, parts, axis=1):
        book = part[:entries].copy()
        for last in [False] * rounds + [True]:
            apart = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            if not last:
                for e in set(nearest):
                    book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        errors = errors + apart.min(axis=1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in zip(*codes)], list(errors), np.array(books)


@pytest.mark.parametrize("n", [700, 20])
def test_codes_equal_all_comparisons(spark, n):
    rng = np.random.default_rng(n)
    points = (rng.standard_normal((n, 8)) + rng.integers(0, 5, (n, 1)) * 3).round(2)
    points[n // 2 : n // 2 + 8] = points[0]
    odd = [(n, None, 1), (n + 1, [None] * 8, 1), (n + 2, [float("nan")] * 8, 1), (n + 3, [float("inf")] * 8, 1), (n + 4, [1.0], 1), (n + 5, [], None)]
    rows = [*((i, p.tolist(), None if i % 7 == 0 else i % 3) for i, p in enumerate(points)), *odd]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code int").repartition(3)
    found, books = encode_vectors(frame, parts=4, entries=32, rounds=3)
    codes, errors, expected = _codes(np.floor(points * 1024).astype(np.int64), 4, 32, 3)
    assert found.columns == ["vec_id", "code", "error"]
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found.collect()} == {i: (c, e) for i, (c, e) in enumerate(zip(codes, errors))}
    assert (books == expected).all()
    assert encode_vectors(frame.where("vec_id > 100000"))[0].count() == 0


def test_errors_add_up_by_label(spark, tmp_path):
    rows = [(i, [float(i % 5), i / 7, 0.5, -0.25 * i], i % 2 if i % 3 else None) for i in range(600)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.vector_codes(spark, str(tmp_path)).collect()
    errors = Counter()
    for r in found:
        errors[rows[r["vec_id"]][2]] += r["error"]
    assert len(found) == 600 and all(r["label_error"] == errors[rows[r["vec_id"]][2]] for r in found)
    assert len({r["codebooks_sha256"] for r in found}) == 1


def test_search_equals_scoring_every_document(spark, corpus, docs):
    items = [(1, corpus[0][1][:200]), (2, corpus[5][1]), (3, "é 漢字 KARA kara"), (4, None), (5, "no such words"), (6, " "), (None, corpus[7][1]), (2, "odd")]
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = {i: Counter(split(t)) for i, t in corpus}
    size = {i: sum(c.values()) for i, c in counts.items()}
    n, length = sum(s > 0 for s in size.values()), sum(size.values())
    expected = set()
    for item in {i for i, _ in items}:
        scores = Counter()
        for term in {w for i, t in items if i == item for w in split(t)}:
            holding = [i for i, c in counts.items() if term in c]
            rarity = math.floor(1000 * math.log((2 * n + 2) / (2 * len(holding) + 1)))
            for i in holding:
                damping = 50 + 50 * size[i] * n // length
                scores[i] += rarity * (10**9 * counts[i][term] // (1000 * counts[i][term] + 20 * damping))
        best = sorted(((-s, i) for i, s in scores.items() if s > 0))[:10]
        expected |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    frame = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in rank_documents(docs, frame, 10).collect()} == expected
    assert rank_documents(docs.where("false"), frame).count() == rank_documents(docs, frame.where("false")).count() == 0


def test_nearest_examples_equal_all_cosines():
    rng = np.random.default_rng(8)
    rarity = rng.uniform(1, 5, 40)
    draw = lambda: unit_vector(t := rng.choice(40, rng.integers(1, 6), replace=False).tolist(), rng.integers(1, 9, len(t)).tolist(), rarity)
    vectors = [draw() for _ in range(900)]
    dense = np.zeros((900, 40))
    for row, (t, w) in zip(dense, vectors):
        row[t] = w
    index = Examples(np.arange(900), np.zeros(900), vectors, 40)
    for own in range(0, 900, 9):
        likeness = (dense @ dense[own]).round(9)
        likeness[own] = 0
        expected = [i for i in np.lexsort((np.arange(900), -likeness))[:12] if likeness[i] > 0]
        assert index.ids[index.nearest(*vectors[own], 12, own)[0]].tolist() == expected


def test_scores_find_forms_of_words_in_held_out_texts(spark):
    """Insults with changing endings, invented for the test."""
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("abcdefghij"), 4))
    text = lambda bad: " ".join([word() for _ in range(40)] + ["zorgl" + word() for _ in range(3 * bad)])
    rows = [(i, text(i % 5 == 0)) for i in range(900)] + [(1000, None), (1001, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (601, None)], "doc_id long, label int")
    found = {r["doc_id"]: r for r in score_by_examples(frame, labels).collect()}
    assert len(found) == 902
    assert all(found[i]["score"] > 0.9 and all(e % 5 == 0 for e in found[i]["evidence"]) for i in range(600, 900, 5))
    # A few clean texts share a rare word beginning with bad ones by chance.
    assert sum(found[i]["score"] >= 0.3 for i in range(600, 900) if i % 5) <= 4
    assert found[1000]["score"] == found[1001]["score"] < 0.1
    assert {r["score"] for r in score_by_examples(frame, labels.where("false")).collect()} == {0.0}
    assert {r["score"] for r in score_by_examples(frame, labels.where("label = 1")).collect()} == {1.0}


def test_shares_rise_with_votes():
    points, shares = rising_shares(np.array([0.1, 0.1, 0.2, 0.3, 0.9, 0.9]), np.array([0, 1, 0, 0, 1, 1.0]))
    assert (np.diff(points) > 0).all() and (np.diff(shares) >= 0).all() and len(points) == 2
