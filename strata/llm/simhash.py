"""Near-duplicate groups by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most 3 bits share at least 5 of their
8 bytes, and therefore 3 bytes of their first or second half. The inverted index
lists fingerprints under every three positional bytes of a half (8 lists each).
Within a list the shared positional bytes of each pair are tallied, pairs that
reach the guaranteed minimum stay, and their bits are compared.

Only distinct fingerprints enter the index, so copies cost nothing. A list that is
longer than ``LIST_LIMIT`` is dealt out anew under each two of its other five
bytes, of which a linked pair shares two as well. There 24 bits are left free, and
lists that are still long look up the neighbours of each fingerprint instead of
comparing pairs. From every list come the links of a spanning forest, never all
pairs.

A null text counts as empty. Texts without words have fingerprint zero and are
linked like any other. A table without rows gives no rows. Rows that share an id
stay separate rows; the smallest id of a group names it, and null ids never do
unless a group has no other. Of a group's rows with that id, those with the smallest
text hash are the ones to keep. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm import pieces as P
from strata.llm.components import components
from strata.operators.joins import broadcast_if_small

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

#: Longest list whose pairs are compared one by one.
LIST_LIMIT = 2048


def squeeze(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words joined by one space.

    Returns the bytes of all texts in a row, each word's first byte and end in
    them, and the number of words before each text.
    """
    data = np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    first = ~blank
    first[1:] &= blank[:-1]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    first[starts] = ~blank[starts]
    # One byte before each word becomes its space; the first word of all gets one in front.
    begins = np.flatnonzero(first)
    solid = np.flatnonzero(~blank)
    out = np.full(len(solid) + len(begins), 0x20, np.uint8)
    number = np.cumsum(first)[solid]
    out[np.arange(len(solid)) + number] = data[solid]
    sizes = np.bincount(number - 1, minlength=len(begins)) if len(begins) else np.zeros(0, np.int64)
    ends = np.cumsum(sizes + 1)
    return out.tobytes(), ends - sizes, ends, np.searchsorted(begins, offsets)


def fingerprints(texts: pa.Array, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text over its shingles, repeats included."""
    body, begins, ends, before = squeeze(*P.flat(texts))
    n_words = np.diff(before)
    n_shingles = np.where(n_words >= words, n_words - words + 1, np.minimum(n_words, 1))
    owner = np.repeat(np.arange(len(texts)), n_shingles)
    offsets = np.concatenate([[0], np.cumsum(n_shingles)])
    first = before[owner] + np.arange(offsets[-1]) - offsets[owner]
    last = np.minimum(first + words, before[owner + 1]) - 1
    hashes = np.fromiter((xxh64_intdigest(body[i:j], SEED) for i, j in zip(begins[first].tolist(), ends[last].tolist(), strict=True)),
                         np.uint64, offsets[-1])
    ones = np.zeros((len(texts), 64), np.int64)
    filled = np.flatnonzero(n_shingles)
    # Bits are counted in runs short enough for their array to stay small.
    for run in np.split(filled, np.flatnonzero(np.diff(offsets[filled] >> 18)) + 1) if len(filled) else []:
        begin, end = offsets[run[0]], offsets[run[-1] + 1]
        if len(run) == 1:
            for at in range(begin, end, 1 << 18):
                part = hashes[at : min(end, at + (1 << 18))]
                ones[run[0]] += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        else:
            bits = np.unpackbits(hashes[begin:end].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones[run] = np.add.reduceat(bits, offsets[run] - begin, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > n_shingles[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


class Forest:
    """Joins items by links and keeps one link from each item to the smallest one of its tree."""

    def __init__(self, size: int):
        self.label = np.arange(size)
        self.a, self.b, self.waiting = [], [], 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.a.append(a)
        self.b.append(b)
        self.waiting += len(a)
        if self.waiting > 1 << 20:
            self.settle()

    def settle(self) -> None:
        if self.waiting:
            a, b, label = np.concatenate(self.a), np.concatenate(self.b), self.label
            while True:
                x, y = label[a], label[b]
                apart = x != y
                if not apart.any():
                    break
                a, b, x, y = a[apart], b[apart], x[apart], y[apart]
                np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
                while (label != label[label]).any():
                    label = label[label]
            self.label, self.a, self.b, self.waiting = label, [], [], 0

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        self.settle()
        linked = np.flatnonzero(self.label != np.arange(len(self.label)))
        return linked, self.label[linked]


def compare_pairs(prints: np.ndarray, lists: np.ndarray, forest: Forest, max_bits: int) -> None:
    """Link fingerprints within ``max_bits`` that stand in the same list; ``lists`` is sorted."""
    shared = 8 - max_bits
    ends = np.searchsorted(lists, lists, "right")
    at = np.arange(len(prints))
    for step in range(1, len(prints)):
        at = at[at + step < ends[at]]
        if not len(at):
            break
        differ = prints[at] ^ prints[at + step]
        tally = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        near = tally >= shared
        near[near] = np.bitwise_count(differ[near]) <= max_bits
        if near.any():
            forest.add(at[near], at[near] + step)


def look_up_neighbours(prints: np.ndarray, members: np.ndarray, free: np.uint64, forest: Forest, max_bits: int) -> None:
    """Link the ``members`` of one list by looking up every value within ``max_bits`` in the ``free`` bits."""
    own = prints[members]
    order = np.argsort(own)
    ordered = own[order]
    bits = [np.uint64(1 << k) for k in range(64) if int(free) >> k & 1]
    for n in range(1, max_bits + 1):
        for flips in combinations(bits, n):
            other = own ^ np.bitwise_or.reduce(np.array(flips, np.uint64))
            place = np.minimum(np.searchsorted(ordered, other), len(own) - 1)
            hit = np.flatnonzero((ordered[place] == other) & (own < other))
            if len(hit):
                forest.add(members[hit], members[order[place[hit]]])


def _positions(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions of each list: all triples of a half for 3 bits. Fewer bits need no more."""
    if not 0 <= max_bits <= 3:
        raise ValueError("fingerprints are linked at 0 to 3 differing bits")
    return [*combinations(range(4), 3), *combinations(range(4, 8), 3)]


def _mask(positions: tuple[int, ...]) -> int:
    value = sum(0xFF << 8 * p for p in positions)
    return value - (1 << 64) if value >> 63 else value


def _linked(listed: DataFrame, max_bits: int) -> DataFrame:
    """Links within the lists of ``kind`` (a mask of the shared bytes) and ``value``."""
    rows = listed.repartition("kind", "value").sortWithinPartitions("kind", "value", "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(kind: np.ndarray, value: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            new = np.ones(len(prints), bool)
            new[1:] = (kind[1:] != kind[:-1]) | (value[1:] != value[:-1])
            starts, forest = np.flatnonzero(new), Forest(len(prints))
            sizes = np.diff(starts, append=len(prints))
            for k in np.flatnonzero(sizes > LIST_LIMIT):
                look_up_neighbours(prints, np.arange(starts[k], starts[k] + sizes[k]), ~kind[starts[k]].astype(np.uint64), forest, max_bits)
            short = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= LIST_LIMIT), sizes))
            small = Forest(len(short))
            compare_pairs(prints[short], np.cumsum(new)[short], small, max_bits)
            a, b = small.links()
            forest.add(short[a], short[b])
            a, b = forest.links()
            return pa.RecordBatch.from_arrays([pa.array(prints[a].view(np.int64)), pa.array(prints[b].view(np.int64))], ["a", "b"])

        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, np.asarray(c)]) for h, c in zip(held, batch.columns, strict=True)]
            # The last list may go on in the next batch.
            last = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1])) if len(held[0]) else []
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield linked(held[0][:cut], held[1][:cut], held[2][:cut].view(np.uint64))
                held = [h[cut:] for h in held]
        if len(held[0]):
            yield linked(held[0], held[1], held[2].view(np.uint64))

    return rows.select("kind", "value", "print").mapInArrow(link, "a long, b long").distinct()


def _listed(prints: DataFrame, masks) -> DataFrame:
    kinds = prints.withColumn("kind", F.explode(masks))
    return kinds.select("kind", F.col("print").bitwiseAND(F.col("kind")).alias("value"), "print")


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits``, directly or through others.

    ``prints`` holds each distinct fingerprint once, as a signed long ``print``.
    """
    positions = _positions(max_bits)
    listed = _listed(prints, F.array(*[F.lit(_mask(p)) for p in positions]))
    # Long lists are few: at most 8 in LIST_LIMIT fingerprints can start one.
    long = broadcast_if_small(listed.groupBy("kind", "value").count().where(F.col("count") > LIST_LIMIT).select("kind", "value"))
    finer = F.create_map(*[x for p in positions for x in (
        F.lit(_mask(p)), F.array(*[F.lit(_mask((*p, *more))) for more in combinations([k for k in range(8) if k not in p], 2)]))])
    dealt = listed.join(long, ["kind", "value"], "left_semi").select("print", finer[F.col("kind")].alias("kinds"))
    short = listed.join(long, ["kind", "value"], "left_anti").select("kind", "value", "print")
    return _linked(short.union(_listed(dealt, F.col("kinds")).distinct()), max_bits)


def near_duplicates(documents: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: id, ``fingerprint`` (long), ``component_id``, the smallest id of its group, ``tag`` and ``kept``.

    ``tag`` is a hash of the text. All ``kept`` rows of a group have the same id and text.
    Tables between the steps are written below ``folder``, which all executors share.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("tag"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in P.slices(batch.column(2)):
                own = [column.slice(done, len(texts)) for column in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays([*own, pa.array(fingerprints(texts, words).view(np.int64))], ["id", "tag", "print"])
                done += len(texts)

    rows.mapInArrow(hashed, f"id {kind}, tag long, print long").write.parquet(f"{folder}/fingerprints")
    found = spark.read.parquet(f"{folder}/fingerprints")
    # Null ids come last.
    found.groupBy("print").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "tag")).alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = components(links(distinct.select("print"), max_bits), f"{folder}/components")
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("keep"))
    rooted.join(named, "root").select("print", F.col("keep.id").alias("component_id"), F.col("keep.tag").alias("keep_tag")).write.parquet(f"{folder}/named")
    return found.join(spark.read.parquet(f"{folder}/named"), "print").select(
        F.col("id").alias(id_column), F.col("print").alias("fingerprint"), "component_id", "tag",
        (F.col("id").eqNullSafe(F.col("component_id")) & (F.col("tag") == F.col("keep_tag"))).alias("kept"))
