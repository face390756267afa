"""Quality rules, conversations, page text, shards and nearest vectors on made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderscope.llm.chat import format_conversations
from tenderscope.llm.nearest_vectors import nearest_vectors
from tenderscope.llm.page_text import extract_main_text, text_blocks
from tenderscope.llm.quality_rules import judge_quality, learn_decision_list, text_statistics
from tenderscope.llm.sharding import shard_by_mixture


def test_text_statistics_equal_brute_force(docs, corpus):
    found = {r["doc_id"]: tuple(r)[4:9] for r in text_statistics(docs).collect()}
    for i, text in corpus:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        places = {}
        for k in range(len(words) - 4):
            places.setdefault(tuple(words[k : k + 5]), []).append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(5)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        assert found[i] == (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated)), i


def test_rules_recognise_held_out_junk(spark):
    """Junk with signs after words is told from prose that the rules were not learned on."""
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    text = lambda junk: " ".join(word() + ("###" if junk else "") for _ in range(60))
    rows = [(i, text(i % 3 == 0), i % 3 == 0) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, junk boolean")
    labels = frame.where("doc_id < 160").select("doc_id", F.when(F.col("junk"), 0).otherwise(1).alias("quality"))
    held_out = judge_quality(frame, labels).where("doc_id >= 160").where("kept")
    assert held_out.where("junk").count() == 0
    assert held_out.count() == frame.where("doc_id >= 160 and not junk").count()
    assert judge_quality(frame, labels.where("false")).where("kept").count() == 240
    assert learn_decision_list([]) == []


def test_only_the_longest_snapshots_stay(spark):
    talks = {1: "ab", 2: "abc", 3: "abc", 4: "b", 5: "ba", 6: "a", 7: "abd"}
    rows = [(c, k, "user" if k % 2 == 0 else None, t) for c, turns in talks.items() for k, t in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "x"), (8, None, "user", None)]
    found = {r["conv_id"]: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {i: (r["n_turns"], r["n_copies"]) for i, r in found.items()} == {2: (3, 2), 5: (2, 1), 7: (3, 1), 8: (1, 1)}
    assert found[5]["text"] == "<|im_start|>user\nb<|im_end|>\n<|im_start|>unknown\na<|im_end|>\n"


def test_page_text_leaves_out_what_stands_beside(spark):
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav><!-- <p>no</p> -->
    <article><h1>Fish &amp; chips</h1><p>Good\n food<b>s</b>.<br>Cheap.<p>Here.</p><div class="comments"><p>I liked it a lot and will come again soon.</p></div></article><footer>&copy; us</footer></body></html>"""
    frame = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, page)], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(frame).collect()}
    assert found[1] == found[5] == "Fish & chips Good foods. Cheap. Here."
    assert found[2] == found[3] == ""


@pytest.mark.parametrize(
    "before",
    ["<video-js id=v></video-js>", "<button-group></button-group>", "<svg class='i'/>", "<svg><title/></svg>", "<select><option>A<option>B", "<button>Menu", "<div><button>Menu</div>", "<object data=x>", "<audio src=x>", "<noscript>", "</button>", "<template><article>no</article></template>", "<svg><text>no</text></svg>", "<script>'<svg>'</script>"],
)
def test_silent_elements_hide_only_their_content(before):
    blocks = text_blocks(f"<body>{before}<article><p>Good food.</p></article><button>Share</button><p>End<script>no")
    assert [b.text for b in blocks] == ["Good food.", "End"]


@pytest.mark.parametrize("names", ["content has-sidebar", "no-comments", "page with-banner", "x hidden md:block", "layout sidebar-right", "layout--sidebar", "sidebar", "post tag-cookies", 'x" data-id="search'])
def test_wrappers_named_after_other_parts_keep_the_article(spark, names):
    article = "<article><h1>Fish</h1><p>Good food is served here every day until nine in the evening.</p><div class='share-buttons'>Share this page</div></article>"
    beside = "<div class='related-posts'><article><p>Where to eat on the other side of the river this summer.</p></article></div><div id='comments'><article>I liked it.</article></div>"
    frame = spark.createDataFrame([(1, f'<body><div class="{names}">{article}{beside}</div></body>')], "page_id long, html string")
    assert extract_main_text(frame).first()["text"] == "Fish Good food is served here every day until nine in the evening."


def test_forms_around_the_page_keep_the_article():
    article = "<article><p>The bridge opens again on Monday after two years of work.</p><form>Leave your address</form></article>"
    for form in ("<form>", "<form id='aspnetForm' class='page'>", "<form><div class='has-sidebar'>"):
        blocks = text_blocks(f"<body>{form}<nav>Home</nav>{article}<p>Search the site</p></form>")
        assert [b.text for b in blocks if b.place == 1] == ["The bridge opens again on Monday after two years of work."]


def test_parts_beside_stay_beside():
    """Teasers do not become the article of a page without article elements."""
    story = "<div><p>The ferry leaves at noon and comes back when the tide allows it.</p></div>"
    for part in ("<div class='sidebar'><article>Ten quiet beaches</article></div>", "<div id='comments'><article>I liked it.</article></div>", "<div hidden><main>Menu</main></div>", "<aside><article>More</article></aside>", "<div class='site-footer'>Imprint</div>"):
        assert [b.place for b in text_blocks(f"<body>{story}{part}</body>")] == [0, -1]


def test_shards_share_rows_and_sources_evenly(spark):
    rows = spark.range(1003).select("id", F.when(F.col("id") < 600, "hot").when(F.col("id") < 1000, "other").alias("source"), F.lit(1).alias("slot"))
    found = shard_by_mixture(rows, 8).collect()
    for s in range(8):
        own = [r for r in found if r["shard"] == s]
        assert len(own) in (125, 126) and sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["source"] == "hot" for r in own) - 75) <= 2
    assert len({r["id"] for r in found}) == 1003
    assert shard_by_mixture(rows.where("false"), 8).count() == 0


def test_small_sources_spread_over_all_shards(spark):
    """Sources of one or two rows each, beside a large one."""
    rows = spark.range(8000).select("id", F.when(F.col("id") < 4000, "hot").when(F.col("id") < 6000, F.col("id").cast("string")).otherwise(F.floor(F.col("id") / 2).cast("string")).alias("source"))
    found = shard_by_mixture(rows, 8).groupBy("shard").agg(F.count("*").alias("n"), F.count_if(F.expr("id < 4000")).alias("hot"), F.count_if(F.expr("id between 4000 and 5999")).alias("single")).collect()
    assert len(found) == 8
    for r in found:
        assert r["n"] == 1000 and abs(r["hot"] - 500) < 80 and abs(r["single"] - 250) < 80


@pytest.mark.parametrize("dims", [3, 32])
def test_nearest_vectors_reach_nine_tenths_of_brute_force(spark, dims):
    rng = np.random.default_rng(dims)
    points = rng.standard_normal((1500, dims)).round(1)
    points[700:720] = points[0]  # ties
    odd = [(9001, None), (9002, [0.0] * dims), (9003, [float("nan")] * dims), (9004, [None] * dims), (9005, [1.0])]
    frame = spark.createDataFrame([*((i, p.tolist()) for i, p in enumerate(points)), *odd], "vec_id long, embedding array<double>")
    rows = nearest_vectors(frame, frame.where("vec_id % 50 = 0"), 10).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(np.linalg.norm(points[r["query_id"]] - points[r["vec_id"]]))
    hits = 0
    for q in range(0, 1500, 50):
        distance = np.linalg.norm(points - points[q], axis=1)
        distance[q] = np.inf
        hits += len(set(np.lexsort((np.arange(1500), distance))[:10]) & set(found[q]))
    assert hits >= 0.9 * 300
    assert found[0] == list(range(700, 710))
