"""Split texts into tokenizer pieces with whole-array operations.

The texts of a batch stay in one flat UTF-8 buffer. Every byte gets the class
of its character, piece starts follow from class changes, and Arrow then finds
the distinct pieces, so a tokenizer looks at each distinct piece once.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, SPACE, LETTER, NUMBER = range(4)

# The characters with Unicode's White_Space property, as ranges.
WHITE_SPACE = [(0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
               (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)]

# English contractions that count as pieces of their own, without the apostrophe.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]

#: Distinct pieces a Python worker remembers; beyond that it starts afresh.
REMEMBERED_PIECES = 500_000

#: Bytes of text handled at once; bounds the arrays beside a batch.
SLICE_BYTES = 1 << 20


@cache
def char_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for first, last in WHITE_SPACE:
        table[first : last + 1] = SPACE
    return table


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte of UTF-8 ``data`` belongs to."""
    table = char_classes()
    classes = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if lead.size:
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        first, a, b, c = (padded[lead + k].astype(np.uint32) for k in range(4))
        a, b, c = a & 0x3F, b & 0x3F, c & 0x3F
        code = np.where(first < 0xE0, (first & 0x1F) << 6 | a,
                        np.where(first < 0xF0, (first & 0x0F) << 12 | a << 6 | b,
                                 (first & 0x07) << 18 | a << 12 | b << 6 | c))
        width = 2 + (first >= 0xE0) + (first >= 0xF0)
        kind = table[code]
        for k in range(4):
            wide = width > k
            classes[lead[wide] + k] = kind[wide]
    return classes


def _starts(data: np.ndarray, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    starts = np.empty(len(data), bool)
    starts[0] = True
    np.not_equal(classes[1:], classes[:-1], out=starts[1:])
    starts[text_starts] = True
    return starts


def _split_contractions(data: np.ndarray, starts: np.ndarray, text_starts: np.ndarray) -> None:
    at = np.flatnonzero((data == ord("'")) & starts)
    if not at.size:
        return
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    fresh = np.zeros(len(data) + 4, bool)
    fresh[text_starts] = True
    for tail in CONTRACTIONS:
        found = at
        for k, char in enumerate(tail.encode(), 1):
            found = found[(padded[found + k] == char) & ~fresh[found + k]]
        starts[found + 1] = False
        after = found + 1 + len(tail)
        starts[after[after < len(data)]] = True


def word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Starts of letter runs, single digits, symbol runs, white space runs and contractions."""
    classes = byte_classes(data)
    starts = _starts(data, classes, text_starts)
    starts |= (classes == NUMBER) & ((data & 0xC0) != 0x80)
    _split_contractions(data, starts, text_starts)
    return starts


def spaced_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Starts of letter, digit and symbol runs, each with one leading space, and of the other white space."""
    classes = byte_classes(data)
    starts = _starts(data, classes, text_starts)
    fresh = np.zeros(len(data), bool)
    fresh[text_starts] = True
    after = np.flatnonzero(starts[1:] & (classes[:-1] == SPACE) & ~fresh[1:]) + 1
    last = after - 1
    for _ in range(3):
        last = last - ((data[last] & 0xC0) == 0x80)
    starts[last] = True
    starts[after[data[last] == 0x20]] = False
    _split_contractions(data, starts, text_starts)
    return starts


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of texts with about ``most`` bytes each; a longer text comes alone."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)), dtype=np.int64)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + most, "right")))
        yield texts.slice(first, last - first)
        first = last


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's offsets in them. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(data: np.ndarray, offsets: np.ndarray, find_starts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All pieces as a dictionary array, and the number of pieces before each text and after the last."""
    if not len(data):
        return pa.array([], pa.large_binary()).dictionary_encode(), np.zeros(len(offsets), np.int64)
    starts = np.flatnonzero(find_starts(data, offsets[:-1][offsets[:-1] < len(data)]))
    bounds = np.append(starts, len(data)).astype(np.int64)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers)
    return found.dictionary_encode(), np.searchsorted(starts, offsets)


class PieceIds:
    """The ids of pieces seen before. New ones go to ``encode``, which gives their ids in a row and their offsets."""

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = pa.array([], pa.large_list(pa.int32()))

    def lookup(self, distinct: pa.Array) -> pa.Array:
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        pieces = distinct.to_pylist()
        at = np.fromiter((self.known.get(piece, -1) for piece in pieces), np.int64, len(pieces))
        new = np.flatnonzero(at < 0)
        if len(new):
            ids, offsets = self.encode(distinct.take(pa.array(new)))
            at[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip((pieces[n] for n in new), at[new].tolist(), strict=True))
            self.ids = pa.concat_arrays([self.ids, pa.LargeListArray.from_arrays(offsets, ids.astype(np.int32))])
        return self.ids.take(pa.array(at))

    def of_texts(self, texts: pa.Array, find_starts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and each text's offsets in them."""
        found, before = pieces(*flat(texts), find_starts)
        lists = self.lookup(found.dictionary)
        sizes = np.asarray(pc.list_value_length(lists), np.int64)[np.asarray(found.indices)]
        return np.asarray(lists.take(found.indices).flatten()), np.concatenate([[0], np.cumsum(sizes)])[before]


def insert(ids: np.ndarray, offsets: np.ndarray, at: np.ndarray, more: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Put the ids ``more`` into the texts numbered ``at``, which have none so far."""
    sizes = np.zeros(len(offsets), np.int64)
    sizes[at + 1] = [len(x) for x in more]
    ids = np.insert(ids, np.repeat(offsets[at], sizes[at + 1]), np.concatenate([np.asarray(x, np.int64) for x in more]))
    return ids, offsets + np.cumsum(sizes)
