"""Byte-level byte-pair encoding with an index from each pair to all its places."""

from __future__ import annotations

import hashlib
import heapq
import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.llm.textarrays import ranges, text_slices
from tenderscope.llm.tokens import Encode, chunk_encoder, flat_ids

# The split pattern of byte-level tokenizers: contractions, words, numbers, signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such vocabularies, to the byte.

    Printable bytes stand for themselves; the others take the letters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairMerger:
    """Encoder and decoder for the vocabulary, merges and special tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[a], vocab[b]] = rank, vocab[a + b]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.token_bytes[i] = token.encode() if token in self.special else bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()

    def _words(self, text: str) -> list[str | int]:
        """Stretches that are merged separately; a special token comes as its id."""
        if self.special_split is None or not self.special_split.search(text):
            return SPLIT.findall(text)
        parts = self.special_split.split(text)
        return [w for i, part in enumerate(parts) for w in ([self.special[part]] if i % 2 else SPLIT.findall(part))]

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word.

        All words lie end to end in one array of symbols. An index maps each mergeable pair
        to all its places; the pair of least rank is merged at all of them at once, which
        removes the pairs around each place and enters the new ones.
        """
        ids, following, before, ends, places = [], [], [], [], defaultdict(list)
        merges, byte_ids = self.merges, self.byte_ids
        for word in words:
            start = len(ids)
            ids.extend([byte_ids[b] for b in word])
            ids.append(-1)  # no pair reaches across words
            ends.append((start, len(ids) - 1))
        n = len(ids)
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair_of: dict[int, tuple[int, int, int]] = {}
        for i in range(n - 1):
            found = merges.get((ids[i], ids[i + 1]))
            if found is not None:
                places[found[0]].append(i)
                if found[0] not in pair_of:
                    pair_of[found[0]] = ids[i], ids[i + 1], found[1]
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            a, b, merged = pair_of[rank]
            at = places.pop(rank, ())
            for i in sorted(at):
                j = following[i]
                if ids[i] != a or j >= n or ids[j] != b:
                    continue  # an earlier merge took one of the two
                ids[i], ids[j] = merged, -2
                k = following[j]
                following[i] = k
                if k < n:
                    before[k] = i
                    found = merges.get((merged, ids[k]))
                    if found is not None:
                        if found[0] not in places:
                            heapq.heappush(active, found[0])
                            pair_of[found[0]] = merged, ids[k], found[1]
                        places[found[0]].append(i)
                h = before[i]
                if h >= 0:
                    found = merges.get((ids[h], merged))
                    if found is not None:
                        if found[0] not in places:
                            heapq.heappush(active, found[0])
                            pair_of[found[0]] = ids[h], merged, found[1]
                        places[found[0]].append(h)
        return [[x for x in ids[start:end] if x >= 0] for start, end in ends]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; equal words are merged once."""
        split = [self._words(t) for t in texts]
        distinct = list(dict.fromkeys(w for words in split for w in words if isinstance(w, str)))
        known = dict(zip(distinct, self.merge([w.encode() for w in distinct])))
        return [[i for w in words for i in (known[w] if isinstance(w, str) else (w,))] for words in split]


def merging_encoder(path: str) -> Encode:
    """Encode strings with this module's merges, for `chunk_encoder`."""
    merger = PairMerger(path)
    return lambda texts: flat_ids(merger.encode(texts))


class TokenTable:
    """Byte strings by token id, to lay those of many ids end to end at once."""

    def __init__(self, entries: list[bytes]):
        self.sizes = np.fromiter(map(len, entries), np.int64, len(entries))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(entries), np.uint8)

    def join(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Bytes of all ids end to end, and the row offsets among them."""
        sizes = self.sizes[ids]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.data[ranges(self.starts[ids], sizes)].tobytes(), total[offsets]


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of each whole text: doc_id and ids (little-endian unsigned 32-bit integers).

    `tokenizer` is the file of a byte-level tokenizer. Special tokens that stand in a text
    get their own ids; none are added. A null or empty text has no ids. Repeated rows are
    encoded alike and other columns ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer, merging_encoder)
        for batch in batches:
            for part in text_slices(batch):
                ids, offsets = encoder(part.column("text"))
                data = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), data], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Texts of encoded documents: doc_id and text; bytes that are no UTF-8 are replaced."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PairMerger(tokenizer).token_bytes
        for batch in batches:
            texts = [b"".join([table[i] for i in np.frombuffer(x.as_buffer(), "<u4").tolist()]).decode("utf-8", "replace") if x.is_valid else "" for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode whole texts, decode the ids again and return digests of both, to compare runs.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text). Texts are treated as in `encode_documents`; ids
    and decoded texts do not leave the worker.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = chunk_encoder(tokenizer, merging_encoder), PairMerger(tokenizer).token_bytes
        decoded, decimal = TokenTable(tokens), TokenTable([b"%d," % i for i in range(len(tokens))])
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for part in text_slices(batch):
                ids, offsets = encoder(part.column("text"))
                text, ends = decoded.join(ids, offsets)
                texts = [sha(text[a:b].decode("utf-8", "replace").encode()) for a, b in zip(ends[:-1], ends[1:])]
                numbers, ends = decimal.join(ids, offsets)
                lists = [sha(numbers[a : max(a, b - 1)]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(lists, pa.string()), pa.array(texts, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
