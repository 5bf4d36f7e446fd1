"""Byte-pair encoding and decoding of whole corpora.

A vocabulary file of the ``tokenizers`` library is applied without that
library's merge loop. The distinct words of a batch lie in one flat array of
symbols. In every round each word's lowest-ranked pair is found by binary
search over the sorted pair keys, and all words merge at once, until no word
holds a known pair.

Null texts count as empty and give no ids. A table without rows gives a table
without rows. Rows are handled one by one, so repeated ids or texts are encoded
each time; only the id and text columns are read, whatever else the table holds.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import pieces as P

WORD_FILE = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    symbols = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    return [symbols[b] for b in range(256)]


class WordEncoder:
    """Encodes and decodes with a lower-casing word vocabulary whose last symbols carry a word end."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.token_text = pa.array([f"{t} " for t in self.tokens], pa.large_string())
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + end] for s in symbols], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.words = P.PieceIds(self.encode_words)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or the number of merges for an unknown pair."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], len(self.merged))

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and each word's offsets in them. Words are not empty."""
        none = len(self.merged)
        symbols = self.inner[data]
        symbols[offsets[1:] - 1] = self.final[data[offsets[1:] - 1]]
        word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        done_symbols, done_words = [], []
        # The rank of each symbol with the one after it; the last of a word has none.
        rank = np.full(len(symbols), none, np.int64)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(rank, starts)
            active = lowest < none
            if not active.all():
                keep = np.repeat(active, lengths)
                done_symbols.append(symbols[~keep])
                done_words.append(word[~keep])
                symbols, word, rank = symbols[keep], word[keep], rank[keep]
                lowest, lengths = lowest[active], lengths[active]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # In a row of overlapping equal pairs every second one merges, from the left.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            now = np.cumsum(keep) - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            stale = np.concatenate([now[hit], now[hit] - 1])
            stale = stale[stale >= 0]
            rank[stale] = none
            stale = stale[stale < len(word) - 1]
            stale = stale[word[stale] == word[stale + 1]]
            rank[stale] = self.ranks(symbols[stale], symbols[stale + 1])
        word = np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        counts = np.bincount(word, minlength=len(offsets) - 1)
        return np.concatenate([*done_symbols, symbols])[order], np.concatenate([[0], np.cumsum(counts)])

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and each word's offsets in them; white space has none."""
        data, offsets = P.flat(words)
        solid = P.byte_classes(data)[offsets[:-1]] != P.SPACE
        sizes = np.diff(offsets)
        ids, ends = self.merge(data[np.repeat(solid, sizes)], np.concatenate([[0], np.cumsum(sizes[solid])]))
        counts = np.zeros(len(words), np.int64)
        counts[solid] = np.diff(ends)
        return ids, np.concatenate([[0], np.cumsum(counts)])

    def normalized(self, text: str | None) -> str:
        # Capital sigma always becomes the inner small form, wherever it stands.
        return unicodedata.normalize("NFC", text or "").replace("Σ", "σ").lower()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and each text's offsets in them."""
        marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        parts, owner, special = [], [], {}
        for n, text in enumerate(texts.to_pylist()):
            # Special tokens stand between the odd and even parts of a text.
            for k, part in enumerate(marks.split(text) if text and any(m in text for m in self.special) else [text]):
                if k % 2:
                    special[len(parts)] = [self.special[part]]
                parts.append("" if k % 2 else self.normalized(part))
                owner.append(n)
        ids, offsets = self.words.of_texts(pa.array(parts, pa.large_string()), P.word_starts)
        if special:
            ids, offsets = P.insert(ids, offsets, np.array([*special]), [*special.values()])
        return ids, offsets[np.searchsorted(owner, np.arange(len(texts) + 1))]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The tokens of each text, joined by one space."""
        text = self.token_text.take(pa.array(ids))
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        bounds = pa.py_buffer(np.ascontiguousarray(ends[offsets]))
        joined = pa.LargeStringArray.from_buffers(len(offsets) - 1, bounds, text.buffers()[2] or pa.py_buffer(b""))
        return pc.binary_slice(joined.cast(pa.large_binary()), 0, -1).cast(pa.large_string())


@lru_cache(maxsize=2)
def word_encoder(file: str) -> WordEncoder:
    return WordEncoder(file)


def encode_documents(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                     decoded: bool = False) -> DataFrame:
    """One row per document: its id, ``ids`` and, if asked for, the text that these ids decode to."""
    with_text = ", decoded string" if decoded else ""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            done = 0
            for texts in P.slices(batch.column(1)):
                ids, offsets = encoder.encode(texts)
                columns = [batch.column(0).slice(done, len(texts)),
                           pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))]
                if decoded:
                    columns.append(encoder.decode(ids, offsets).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"][: len(columns)])
                done += len(texts)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>{with_text}").withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, vocabulary: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """One row per document: its id and the text of its ids, which may be null or empty."""
    rows = encoded.select(F.col(id_column).alias("id"), F.coalesce(ids_column, F.array().cast("array<int>")).alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            ids = batch.column(1)
            offsets = np.asarray(ids.offsets, np.int64)
            text = encoder.decode(np.asarray(ids.flatten()), offsets - offsets[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), text.cast(pa.string())], ["id", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, decoded string").withColumnRenamed("id", id_column)
