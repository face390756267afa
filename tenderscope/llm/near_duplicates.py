"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.llm.components import connected_components
from tenderscope.llm.scratch import Scratch
from tenderscope.llm.textarrays import RollingHash, mix, text_buffer, text_slices, word_bounds

WORDS = 5  # words in a shingle
BANDS, ROWS = 36, 6  # a pair at similarity 0.8 is in no common bucket with probability 2e-5, at 0.85 with 4e-8
UNIVERSE = 1 << 20

_ODD = np.random.default_rng(7).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_tables: dict[int, np.ndarray] = {}


def _shifted_permutation() -> np.ndarray:
    """Row p holds the second permutation's values at p, p + 1, ..., one for each coordinate."""
    if UNIVERSE not in _tables:
        order = np.random.default_rng(11).permutation(UNIVERSE).astype(np.uint32)
        circular = np.concatenate([order, order[: BANDS * ROWS]])
        _tables[UNIVERSE] = np.lib.stride_tricks.sliding_window_view(circular, BANDS * ROWS)
    return _tables[UNIVERSE]


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of each text's word shingles, end to end and with repeats, and row offsets."""
    raw, offsets = text_buffer(column)
    raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    starts, ends, first = word_bounds(raw, offsets)
    words = RollingHash(raw).of(starts, ends)
    n_words = np.diff(first)
    sums = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for j in range(WORDS):
        sums += words[j : j + len(sums)] * _ODD[j]
    counts = np.where(n_words >= WORDS, n_words - WORDS + 1, n_words > 0)
    out_offsets = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(out_offsets[-1], np.uint64)
    for i in range(len(n_words)):
        a = first[i]
        if n_words[i] >= WORDS:
            out[out_offsets[i] : out_offsets[i + 1]] = sums[a : a + counts[i]]
        elif n_words[i]:
            short = words[a : a + n_words[i]]
            out[out_offsets[i]] = (short * _ODD[: len(short)]).sum(dtype=np.uint64) ^ _ODD[-len(short)]
    return mix(out), out_offsets


def _signature(hashes: np.ndarray) -> np.ndarray:
    """Circulant MinHash: the hash scatters shingles over the universe (the first permutation);
    coordinate k is the least value of the second permutation shifted by k."""
    table = _shifted_permutation()
    places = (hashes & np.uint64(UNIVERSE - 1)).astype(np.int64)
    return np.min([table[places[i : i + 1024]].min(axis=0) for i in range(0, len(places), 1024)], axis=0)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seeds = _ODD[:ROWS]
    band_no = np.arange(BANDS, dtype=np.uint64) << np.uint64(32)
    for batch in batches:
        for part in text_slices(batch):
            hashes, offsets = shingles(part.column("text"))
            n = part.num_rows
            sizes, keys = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            signatures = np.zeros((n, BANDS * ROWS), np.uint32)
            for i in range(n):
                own = np.unique(hashes[offsets[i] : offsets[i + 1]])
                if len(own):
                    sizes[i] = len(own)
                    keys[i] = own.sum(dtype=np.uint64), mix(own ^ _ODD[9]).sum(dtype=np.uint64)
                    signatures[i] = _signature(own)
            bands = mix((signatures.reshape(n, BANDS, ROWS).astype(np.uint64) * seeds).sum(axis=2, dtype=np.uint64) ^ band_no)
            bits = np.packbits((signatures & 1).astype(np.uint8), axis=1)
            bits = np.pad(bits, ((0, 0), (0, 32 - bits.shape[1]))).copy().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(keys[:, 0].view(np.int64)), pa.array(np.ascontiguousarray(keys[:, 1]).view(np.int64)), *(pa.array(np.ascontiguousarray(bits[:, j])) for j in range(4)),
                 pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), pa.array(bands.reshape(-1).view(np.int64)))],
                names=["doc_id", "n_shingles", "key1", "key2", "b0", "b1", "b2", "b3", "bands"],
            )


def _least_agreeing(percent: int) -> int:
    """One-bit coordinates on which a pair at the similarity agrees, less six standard deviations."""
    p = (1 + percent / 100) / 2
    return int(BANDS * ROWS * p - 6 * (BANDS * ROWS * p * (1 - p)) ** 0.5)


def _alike(x: str, y: str, percent: int) -> Column:
    """Whether sizes and one-bit signatures of two rows leave room for a link."""
    agreeing = BANDS * ROWS - sum(F.bit_count(F.col(f"{x}.b{j}").bitwiseXOR(F.col(f"{y}.b{j}"))) for j in range(4))
    small, large = F.least(f"{x}.n_shingles", f"{y}.n_shingles"), F.greatest(f"{x}.n_shingles", f"{y}.n_shingles")
    return (small * 100 >= large * percent) & (agreeing >= _least_agreeing(percent))


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            hashes, offsets = shingles(part.column("text"))
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], names=["node", "shingles"])


def _verifier(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * common >= percent * (len(x) + len(y) - common)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep))

    return verify


def _sets_of(nodes: DataFrame, docs: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Full shingle sets (node, shingles) of some documents.

    The ids are written first: their size is then known when the join is planned, and while
    they are few the texts of all other documents stay where they are.
    """
    wanted = scratch.save(nodes.select(F.col("node").alias("doc_id")).distinct(), f"{name}-nodes", gathered=True)
    return scratch.save(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_full_sets, "node long, shingles binary"), f"{name}-sets")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with their sets x and y. Many pairs may share their a: its set comes last,
    so that no copies of it are moved."""
    return pairs.join(sets.toDF("b", "y"), "b").join(sets.toDF("a", "x"), "a").select("a", "b", "x", "y")


def _comparer(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How the set of b differs from that of a: shingles added, and those left out under other hashes.

        Two sets have |d| + |e| - 2 |d and e| differences where d and e are their differences
        from a third one. So a set linked with b must share a least number of b's differences
        from a: `near` and `far` tell how many of these, in any fixed order, are enough to
        find one that is shared, if the other set is not linked with a, or whatever it is.
        """
        least, most = 100 - percent, 100 + percent
        for batch in batches:
            linked, near, far, found = [], [], [], []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                added, lacking = np.setdiff1d(y, x, assume_unique=True), np.setdiff1d(x, y, assume_unique=True)
                d = len(added) + len(lacking)
                linked.append(most * d <= least * (len(x) + len(y)))
                near.append(d - (most * d + least * (len(x) - len(y))) // (2 * most))
                far.append(d + 1 - max(1, -((least * (len(x) + len(y)) - most * d) // (2 * most))))
                found.append(np.concatenate([added, mix(lacking ^ _ODD[11])]).view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *found])))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_()), pa.array(near, pa.int64()), pa.array(far, pa.int64()), lists], names=["a", "b", "linked", "near", "far", "differences"])

    return compare


def _pairs_with_shared_differences(compared: DataFrame, nodes: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) in different components that share enough differences from a common centre to be linked.

    Each set is found by its rarest differences only. Those of one set alone come first,
    and mostly nothing else is needed, so that sets alike but for edits of their own do
    not meet. `nodes` has the component, size and one-bit signature of each.
    """
    items = compared.select("a", "b", F.explode("differences").alias("difference"))
    common = items.groupBy("a", "difference").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("a", "b")
    ranked = items.join(common, ["a", "difference"]).select("a", "b", "difference", F.row_number().over(own.orderBy("n", "difference")).alias("place"), F.count("*").over(own).alias("n_common"))
    limits = compared.select("a", "b", "linked", "near", "far", F.size("differences").alias("size"))
    rank = F.col("place") + F.col("size") - F.col("n_common")
    keys = ranked.join(limits, ["a", "b"]).withColumn("rank", rank).withColumn("is_near", F.col("rank") <= F.col("near")).where("is_near or not linked and rank <= far")
    keys = keys.select("a", "difference", "b", "linked", "is_near", "rank", "size").join(nodes.withColumnRenamed("node", "b"), "b")
    keys = scratch.save(keys, "rare-differences", gathered=True)
    s, t = keys.where("is_near").alias("s"), keys.where("not linked").alias("t")
    # At the first difference that two sets share, enough must be left in both for a link.
    left = F.least(F.col("s.size") - F.col("s.rank"), F.col("t.size") - F.col("t.rank")) + 1
    enough = (100 + percent) * (F.col("s.size") + F.col("t.size") - 2 * left) <= (100 - percent) * (F.col("s.n_shingles") + F.col("t.n_shingles"))
    met = s.join(t, (F.col("s.a") == F.col("t.a")) & (F.col("s.difference") == F.col("t.difference")) & (F.col("s.component") != F.col("t.component")) & (F.col("s.linked") | F.col("t.is_near")) & enough & _alike("s", "t", percent))
    return met.select(F.least("s.b", "t.b").alias("a"), F.greatest("s.b", "t.b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Class of near-duplicates of each document, and whether it is the one to keep.

    Texts are lower-cased (A-Z) and split at white space. A text's set is its distinct
    five-word shingles, or its whole word sequence when shorter. Two texts are linked when
    100 * |common| >= percent * |union|; classes are the connected components of links.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the class) and kept
    (doc_id = component_id). A null or blank text has no shingles and is linked with
    nothing. Rows without doc_id are left out. Repeated rows fall in one class. Other
    columns are ignored.

    Texts with equal sets are merged by a grouped minimum, so a large group of copies is one
    node. Each node is first compared with one other, the smallest in any of its band
    buckets. After the links found so far are contracted, members of a bucket may still be in
    different components. They are compared with a common centre, and those meet that share enough differences from it to be linked with each other. So no link between
    components is left untested, and large groups of near copies cost about one comparison
    for each member.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = scratch.save(docs.mapInArrow(_sign, "doc_id long, n_shingles long, key1 long, key2 long, b0 long, b1 long, b2 long, b3 long, bands array<long>"), "signatures")
    same = scratch.save(signed.where("n_shingles > 0").groupBy("key1", "key2").agg(F.min("doc_id").alias("node")), "equal-sets", gathered=True)
    node = signed.join(same, (signed.doc_id == same.node) & (signed.key1 == same.key1) & (signed.key2 == same.key2), "left_semi").dropDuplicates(["doc_id"])
    sketch = scratch.save(node.select(F.col("doc_id").alias("node"), "n_shingles", "b0", "b1", "b2", "b3", "bands"), "sketches", gathered=True)

    entries = sketch.select(F.explode("bands").alias("bucket"), "node")
    centres = entries.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a != z").select("bucket", "a")
    shared = scratch.save(entries.join(centres, "bucket"), "buckets", gathered=True)
    traits = sketch.drop("bands")

    nearest = scratch.save(shared.where("a != node").groupBy(F.col("node").alias("b")).agg(F.min("a").alias("a")), "centres", gathered=True)
    pairs = nearest.join(traits.alias("s"), F.col("a") == F.col("s.node")).join(traits.alias("t"), F.col("b") == F.col("t.node")).where(_alike("s", "t", percent)).select("a", "b")
    pairs = scratch.save(pairs, "pairs", gathered=True)
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs, scratch, "first")
    links = scratch.save(_with_sets(pairs, sets).mapInArrow(_verifier(percent), "a long, b long"), "links")
    found = connected_components(links, scratch)

    members = shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = members.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi").select("bucket")
    open_members = members.join(mixed, "bucket").select("a", "node", "component").distinct()
    for _ in range(2):  # a bucket's smallest node may be an odd one; that node's own centre has more in common with all
        open_members = open_members.join(nearest.select(F.col("b").alias("a"), F.col("a").alias("up")), "a", "left").select(F.coalesce("up", "a").alias("a"), "node", "component").distinct()
    open_members = scratch.save(open_members, "open", gathered=True)
    sets = _sets_of(open_members, docs, scratch, "open")
    around = open_members.where("a != node").select("a", F.col("node").alias("b"))
    compared = scratch.save(_with_sets(around, sets).mapInArrow(_comparer(percent), "a long, b long, linked boolean, near long, far long, differences array<long>"), "differences")
    rest = scratch.save(_pairs_with_shared_differences(compared, open_members.select("node", "component").distinct().join(traits, "node"), percent, scratch), "more-pairs", gathered=True)
    more = _with_sets(rest, sets).mapInArrow(_verifier(percent), "a long, b long").union(compared.where("linked").select("a", "b"))
    more = scratch.save(more, "more-links")
    if not more.isEmpty():
        found = connected_components(found.select("node", "component").union(more), scratch, "all-components")

    classes = same.join(found, "node", "left").select("key1", "key2", F.coalesce("component", "node").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "key1", "key2").join(classes, ["key1", "key2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
