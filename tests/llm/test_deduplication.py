"""Near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from corpus_pipeline import drop_repeated_passages
from tenderscope.llm.near_duplicates import near_duplicates
from tenderscope.llm.repeated_text import remove_repeated_text
from tenderscope.llm.runindex import RunIndex


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _check_classes(result, corpus, percent):
    sets = {i: _shingles(t) for i, t in corpus}
    component = {i: i for i in sets}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            a, b = sorted((top(a), top(b)))
            component[b] = a
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in result.collect()}
    assert found == {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}
    return found


@pytest.mark.parametrize("percent", [80, 85])
def test_classes_equal_brute_force(docs, corpus, percent):
    _check_classes(near_duplicates(docs, percent), corpus, percent)


def test_members_just_under_the_limit_find_each_other(spark):
    """One large class, and texts too far from its centre that are linked with other texts.

    Words are numbers, and all edits are made up for the test.
    """
    rng = np.random.default_rng(4)
    base = list(map(str, rng.integers(0, 10**6, 104)))
    texts = [base]
    for edits in [1] * 60 + [2] * 120:
        text = list(base)
        for place in rng.choice(np.arange(2, 100, 7), edits, replace=False):
            text[place] = str(rng.integers(0, 10**6))
            if rng.random() < 0.3:
                del text[place]
        texts.append(text)
    for text in texts[61:101]:  # near copies of what is itself just under the limit
        texts.append([*text[:-1], "end"])
    corpus = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = _check_classes(near_duplicates(spark.createDataFrame(corpus, "doc_id long, text string"), 85), corpus, 85)
    sizes = Counter(c for _, c, _ in found.values())
    assert sizes[0] > 50 and len(sizes) > 50 and sorted(sizes.values())[-5] > 1


@pytest.mark.parametrize("group_pieces", [512, 3, 1])
def test_repeated_strings_equal_brute_force(docs, corpus, group_pieces):
    _compare_with_brute_force(remove_repeated_text(docs, group_pieces=group_pieces), corpus)


def test_one_passage_in_very_many_surroundings(spark):
    """More surroundings than one index takes; their words are numbers made up for the test."""
    rng = np.random.default_rng(5)
    passage = " ".join(map(str, rng.integers(0, 10**6, 45)))
    around = lambda: " ".join(map(str, rng.integers(0, 10**6, 20)))
    texts = [(i, f"{around()} {passage} {around()}") for i in range(1200)]
    rows = spark.createDataFrame([(i, t, "n") for i, t in texts], "doc_id long, text string, node string")
    _compare_with_brute_force(remove_repeated_text(rows), texts)


def _compare_with_brute_force(result, corpus):
    texts = {i: (t or "").encode() for i, t in corpus}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    found = {r["doc_id"]: r for r in result.collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert found[i]["kept_bytes"] == bytes(np.frombuffer(text, np.uint8)[~gone]), i
        assert found[i]["n_removed"] == gone.sum()
        assert found[i]["node"] == "n"


def test_cuts_leave_whole_characters_and_the_rest_as_it_is(spark, corpus):
    """The characters around the passage differ but share a byte with each other.

    The replacement character in the first text is put there for the test.
    """
    passage = corpus[0][1][:100] + corpus[1][1][:120]
    texts = ["a\ufffd \u00e9" + passage + "\u00e9 b", "c \u0129" + passage + "\u00e8 d", "e\ufffd"]
    rows = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in drop_repeated_passages(spark, rows, "").collect()}
    assert found == {0: ("a\ufffd  b", 5), 1: ("c  d", 4), 2: ("e\ufffd", 2)}


def test_dropping_passages_keeps_all_columns(spark, corpus):
    """Columns may bear any name, and n_chars may be missing."""
    passage = corpus[0][1][:150] + corpus[1][1][:150]
    names = ["found", "_id", "removed", "n_removed", "row", "a.b"]
    rows = spark.createDataFrame([(i, f"{i}{passage}", *names) for i in range(2)] + [(None, passage, *names), (3, None, *names)], ["doc_id", "text", *names])
    left = drop_repeated_passages(spark, rows, "")
    assert left.columns == rows.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(0, "0", *names), (1, "1", *names), (None, passage, *names), (3, None, *names)], key=str)


def test_matching_statistics_equal_brute_force():
    rng = np.random.default_rng(2)
    pieces = [bytes(rng.integers(97, 99, rng.integers(0, 40), dtype=np.uint8)) for _ in range(12)]
    pieces += [pieces[0], b"a" * 30, b"", b"\0\0a\0"]
    starts = [(p, i) for p, piece in enumerate(pieces) for i in range(len(piece))]
    common = lambda x, y: next((k for k, (a, b) in enumerate(zip(x, y)) if a != b), min(len(x), len(y)))
    expected = [max(common(pieces[p][i:], pieces[q][j:]) for q, j in starts if (p, i) != (q, j)) for p, i in starts]
    index = RunIndex(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)]))
    assert index.matching_statistics().tolist() == expected


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert near_duplicates(none).count() == 0
    assert remove_repeated_text(none).count() == 0
