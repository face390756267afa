"""Token ids of whole texts, encoding each distinct stretch of text once per worker."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa

from tenderscope.llm.textarrays import RollingHash, ranges, text_buffer

# Stretches a worker remembers; past it the memory starts afresh with the current text.
REMEMBERED = 3 << 20

# Strings to the ids of all of them end to end, and the number of ids of each.
Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_encoders: dict[tuple, ChunkEncoder] = {}


def flat_ids(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all lists end to end, and each list's length."""
    lists = list(lists)
    return np.fromiter(chain.from_iterable(lists), np.uint32, sum(map(len, lists))), np.fromiter(map(len, lists), np.int64, len(lists))


def library_encoder(path: str) -> Encode:
    """Encode strings with the tokenizers library and the tokenizer file at `path`.

    Strings go to the library a few hundred at a time, with one of the tokenizer's special
    tokens between them, which costs half as much as one call for each.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items() if t.special and not (t.lstrip or t.rstrip)}

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not special or any(t in x for x in texts for t in special if t[0] in x):
            return flat_ids(e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        between, mark = next(iter(special.items()))
        joined = [between.join(texts[i : i + 256]) + between for i in range(0, len(texts), 256)]
        ids, _ = flat_ids(e.ids for e in tokenizer.encode_batch_fast(joined, add_special_tokens=False))
        ends = np.flatnonzero(ids == mark)
        return ids[ids != mark], np.diff(ends, prepend=-1) - 1

    return encode


_PLAIN, _SIGN = np.zeros(256, bool), np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_SIGN[list(b".,;:!?*#$%&()/")] = True  # none that special tokens or contractions hold


class ChunkEncoder:
    """Encodes texts in chunks cut before a space that an ASCII letter or digit follows,
    and between such a letter or digit and a punctuation mark.

    The split patterns of word-based tokenizers always end a token there, so the chunks'
    ids laid end to end are the ids of the whole text. Corpora repeat their words, and
    most chunks are found by hash among those encoded before.
    """

    def __init__(self, encode: Encode):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new chunks and merge them into the memory; keys are sorted and not in it."""
        flat, sizes = self.encode([raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())])
        places = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, places, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, places, sizes)
        self.keys = np.insert(self.keys, places, keys)
        self.ids = np.concatenate([self.ids, flat])

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows end to end, and n + 1 row offsets; a null text has none."""
        raw, offsets = text_buffer(column)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        cut = np.zeros(len(raw), bool)
        cut[:-1] = (raw[:-1] == 32) & _PLAIN[raw[1:]]
        cut[1:] |= _PLAIN[raw[:-1]] & _SIGN[raw[1:]]
        last = offsets[1:] - 1
        cut[last[last >= 0]] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(raw))
        keys, first, which = np.unique(RollingHash(raw).of(starts, ends), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[place] != keys) if len(self.keys) else np.arange(len(keys))
        if len(self.keys) + len(new) > REMEMBERED and len(self.keys):
            self.forget()
            new = np.arange(len(keys))
        if len(new):
            self._learn(keys[new], raw.tobytes(), starts[first[new]], ends[first[new]])
        at = np.searchsorted(self.keys, keys)[which]
        sizes = self.sizes[at]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[ranges(self.starts[at], sizes)], total[np.searchsorted(starts, offsets)]


def chunk_encoder(path: str, make: Callable[[str], Encode] = library_encoder) -> ChunkEncoder:
    """This worker's encoder for a tokenizer file, with what it has learnt so far."""
    key = path, make.__module__, make.__qualname__
    if key not in _encoders:
        _encoders[key] = ChunkEncoder(make(path))
    return _encoders[key]


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with `end_id` after each row's."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def crc32_of(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
