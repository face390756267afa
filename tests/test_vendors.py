"""Nearly alike texts, groups of linked things and vendor groups, against brute force. Names are made up."""

from __future__ import annotations

import random

import pytest
from rows import notice_rows, raw_frame

from tenderscope.operators.components import linked_groups
from tenderscope.operators.similarity import similar_texts
from tenderscope.plans import pipelines as P
from tenderscope.plans import vendors as V


def _grams(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(len(text) - 2)} or {text}


def _names() -> list[str]:
    """Few syllables and one legal form, so that most trigrams are common; some short and long ones."""
    rng = random.Random(6)
    syllables = ["BAU", "KER", "LIN", "TÖR", "SAN", "RAD"]
    names = {"".join(rng.choices(syllables, k=rng.randint(1, 5))) + rng.choice([" GMBH & CO. KG", " SA", ""]) for _ in range(500)}
    names |= {n[:-1] + "X" for n in sorted(names)[:60]} | {"A", "AB", "ABC", "AAAA", "AAAAA", "ABABAB", "ABABABA", "漢字漢字漢字", "漢字漢字漢"}
    long = "".join(rng.choices("ABCDEFGHIJ ", k=900))
    return sorted(names | {long, long[:-20], long[:300]})


@pytest.mark.parametrize("threshold", [0.8, 0.7, 1.0])
def test_similar_texts_equal_all_comparisons(spark, threshold):
    names = _names()
    grams = {n: _grams(n) for n in names}
    expected = {}
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            shared = len(grams[a] & grams[b])
            similarity = shared / (len(grams[a]) + len(grams[b]) - shared)
            if similarity >= threshold:
                expected[a, b] = similarity
    frame = spark.createDataFrame([(n,) for n in [*names, names[0], None]], "name string").repartition(4)
    found = similar_texts(frame, "name", threshold).collect()
    assert len(found) == len(expected) > 0
    assert {(r["text_a"], r["text_b"]): r["similarity"] for r in found} == expected


def test_groups_equal_union_find(spark, tmp_path):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(1000, 1060)] + [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(5, 5), (None, 7), (2000, 2001), (2001, 2000)]
    parent = {n: n for a, b in links if a is not None for n in (a, b)}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        if a is not None:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    found = linked_groups(spark.createDataFrame(links, "a long, b long"), str(tmp_path)).collect()
    assert {r["node"]: r["first"] for r in found} == {n: root(n) for n in parent}


def test_spend_of_vendor_groups(spark, tmp_path):
    vendors = ["Northern Lights Trading", "northern  lights trading", "Northern Lights Tradings---Harbour Works", "Harbour Works---Quiet Mill", None]
    rows = [r for i, name in enumerate(vendors) for r in notice_rows(i + 1, i + 1, WIN_NAME=name, VALUE_EURO_FIN_2=100.0)]
    rows += notice_rows(9, 9, WIN_NAME="Quiet Mill", VALUE_EURO_FIN_2=None) + notice_rows(10, 10, WIN_NAME="Northern Lights Tradin", DT_AWARD=None)
    raw = raw_frame(spark, rows)
    counts = V.vendor_key_counts(raw).cache()
    assert {r["vendor_key"]: r["n_rows"] for r in counts.collect()} == {"NORTHERN LIGHTS TRADING": 2, "NORTHERN LIGHTS TRADINGS": 1, "NORTHERN LIGHTS TRADIN": 1, "HARBOUR WORKS": 2, "QUIET MILL": 2}
    groups = V.vendor_groups(P.enriched_notices(raw), V.similar_vendors(counts), str(tmp_path / "groups")).collect()
    assert {r["group_key"]: tuple(r)[1:] for r in groups} == {
        "NORTHERN LIGHTS TRADIN": (3, 3, 250.0, 62.5),
        "HARBOUR WORKS": (1, 2, 100.0, 25.0),
        "QUIET MILL": (1, 2, 50.0, 12.5),
    }
