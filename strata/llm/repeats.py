"""Find and remove long strings that a corpus holds more than once.

Every string of ``length`` bytes contains an anchor: the short substring with the
lowest hash, so equal strings share their anchor, at the same place. Anchors are
counted over the whole corpus, and only the surroundings of repeated ones go on.
Equal surroundings collapse into one row with a count. The others are brought
together by anchor, put into one suffix array per few megabytes, and adjacent common
prefixes tell which strings of ``length`` bytes are repeated.

An anchor with very many different surroundings, as a frequent phrase has, is not
left to one task. Equal strings hold it at the same place, so its strings are divided
by that place into two halves, and each half by a second, longer anchor: the bytes that
all its strings have around the first. Halves that are still too frequent are divided
again, down to single strings.

A null text counts as empty. Texts shorter than ``length`` stay whole. Repeated
rows repeat their strings, so their text goes. Rows that share both id and text
are treated alike. A table without rows gives no rows. Only the id and text
columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import pieces as P
from strata.llm.suffixes import repeated_windows
from strata.llm.tables import remove, written
from strata.operators.joins import broadcast_if_small

LENGTH = 200
ANCHOR_BYTES = 48

#: Most different surroundings that one anchor brings together; frequent anchors are divided.
SURROUNDINGS = 2000

#: Bytes that go into one suffix array.
ARRAY_BYTES = 2 << 20


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on."""
    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mixed = a * np.uint64(0x9E3779B97F4A7C15) + b
        mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(0xD6E8FEB86659FD93)

    power, size = data.astype(np.uint64) + np.uint64(1), 1
    out, done = None, 0
    while True:
        if length & size:
            # The parts of a length are its powers of two, smallest first.
            n = len(data) - done - size + 1
            out = power[:n] if out is None else joined(out[:n], power[done : done + n])
            done += size
        if done == length:
            return out
        power = joined(power[:-size], power[size:])
        size *= 2


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of strings that share an anchor: text, first string's start in it, number of strings, anchor hash and start."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    hashes = substring_hashes(data, anchor)
    width = length - anchor + 1
    # Of equal hashes the last one counts, which holds wherever the string stands.
    order = hashes & np.uint64(0xFFFFFFFF << 32) | np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max)
    blocks[: len(order)] = order
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(data) - length + 1
    place = np.uint64(0xFFFFFFFF) - (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF))
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)[:n]
    whole = np.arange(n) + length <= offsets[text + 1]
    new = np.ones(n, bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    starts, changes = np.flatnonzero(new & whole), np.append(np.flatnonzero(new), n)
    ends = np.minimum(changes[np.searchsorted(changes, starts) + 1], offsets[text[starts] + 1] - length + 1)
    place = place[starts].astype(np.int64)
    return text[starts], starts - offsets[text[starts]], ends - starts, hashes[place].view(np.int64), place - offsets[text[starts]]


def _sliced(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the flat bytes and offsets of their texts."""
    for batch in batches:
        done = 0
        for texts in P.slices(batch.column(column), ARRAY_BYTES):
            yield batch.slice(done, len(texts)), *P.flat(texts)
            done += len(texts)


def _find_anchors(rows: DataFrame, kind: str, length: int, anchor: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in _sliced(batches, 2):
            text, at, n, key, place = anchors(data, offsets, length, anchor)
            text = pa.array(text)
            yield pa.RecordBatch.from_pydict({
                "id": part.column(0).take(text), "tag": part.column(1).take(text),
                "at": pa.array(at.astype(np.int32)), "n": pa.array(n.astype(np.int32)), "key": pa.array(key),
                "lead": pa.array((place - at).astype(np.int32))})

    return rows.mapInArrow(find, f"id {kind}, tag long, at int, n int, key long, lead int")


def _cut_surroundings(flagged: DataFrame, kind: str, length: int) -> DataFrame:
    """The strings around each repeated anchor as one stretch of text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in _sliced(batches, 2):
            runs = part.column(3)
            sizes = np.diff(np.asarray(runs.offsets, np.int64))
            at, n, key, lead = (np.asarray(runs.flatten().field(k)) for k in range(4))
            text = np.repeat(np.arange(len(part)), sizes)
            first = offsets[text] + at
            body = [data[a : a + m].tobytes() for a, m in zip(first.tolist(), (n + length - 1).tolist(), strict=True)]
            text = pa.array(text)
            yield pa.RecordBatch.from_pydict({
                "id": part.column(0).take(text), "tag": part.column(1).take(text),
                "at": pa.array(at), "key": pa.array(key), "lead": pa.array(lead), "body": pa.array(body, pa.binary())})

    return flagged.mapInArrow(cut, f"id {kind}, tag long, at int, key long, lead int, body binary")


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]])))
    return edges[::2], edges[1::2]


def _sort_surroundings(different: DataFrame, length: int) -> DataFrame:
    """Which strings of each ``group`` are repeated, as runs of starts in the surroundings that they were cut from."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.RecordBatch) -> pa.RecordBatch:
            data, offsets = P.flat(rows.column(4))
            starts = np.zeros(len(data), bool)
            for first, last in zip(offsets[:-1], offsets[1:] - length + 1, strict=True):
                starts[first:last] = True
            row = np.repeat(np.arange(len(rows)), np.diff(offsets))
            marked = repeated_windows(data, starts, length)
            marked |= starts & np.asarray(rows.column(5)).astype(bool)[row]
            first, last = _runs(marked)
            owner = pa.array(row[first])
            return pa.RecordBatch.from_pydict({
                "key": rows.column(1).take(owner), "digest": rows.column(2).take(owner),
                "skip": pa.array((first - offsets[row[first]] + np.asarray(rows.column(3))[row[first]]).astype(np.int32)),
                "n": pa.array((last - first).astype(np.int32))})

        held: pa.Table | None = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held["body"].nbytes >= ARRAY_BYTES:
                rows = held.combine_chunks().to_batches()[0]
                # The last group may go on in the next batch.
                key = np.asarray(rows.column(0))
                while len(rows) and key[0] != key[-1]:
                    ends = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
                    sizes = P.flat(rows.column(4))[1][ends]
                    end = int(ends[min(int(np.searchsorted(sizes, ARRAY_BYTES)), len(ends) - 2)])
                    yield found(rows.slice(0, end))
                    rows, key = rows.slice(end), key[end:]
                held = pa.Table.from_batches([rows])
        if held is not None and len(held):
            yield found(held.combine_chunks().to_batches()[0])

    grouped = different.select("group", "key", "digest", "skip", "body", "many").repartition("group").sortWithinPartitions("group", "key", "digest")
    return grouped.mapInArrow(sort, "key long, digest long, skip int, n int")


def _divide(different: DataFrame, folder: str, length: int, anchor: int) -> tuple[DataFrame, DataFrame]:
    """Groups of at most ``SURROUNDINGS`` rows that hold all equal strings together, and runs found repeated on the way.

    A string belongs to the number of bytes that it has before the anchor. A group
    holds the strings for the numbers from ``low`` to ``high``, which all share the bytes
    from ``low`` before the anchor on; the hash of these names it.
    """
    rest = different.select(F.col("key").alias("group"), "key", "digest", F.lit(0).alias("skip"), "lead", "body", "many",
                            F.lit(0).alias("low"), F.lit(length - anchor).alias("high"))
    ready, settled = [], []
    while True:
        frequent = written(rest.groupBy("group").count().where(F.col("count") > SURROUNDINGS).select("group"), f"{folder}/frequent-{len(ready)}")
        if frequent.isEmpty():
            ready.append(rest)
            return reduce(DataFrame.unionByName, [r.select("group", "key", "digest", "skip", "body", "many") for r in ready]), (
                reduce(DataFrame.union, settled) if settled else rest.select("key", "digest", "skip", F.lit(0).alias("n")).limit(0))
        frequent = broadcast_if_small(frequent)
        ready.append(rest.join(frequent, "group", "left_anti"))
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.explode(F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high")))
        # The strings of a half that this row has, from first to last.
        first, last = F.greatest(F.lit(0), F.expr("lead - half.high")), F.least(F.octet_length("body") - length, F.expr("lead - half.low"))
        shared = F.expr(f"substring(body, lead - half.low + 1, {length} - half.high + half.low)")
        parts = (rest.join(frequent, "group", "left_semi").withColumn("half", halves).withColumn("first", first).withColumn("last", last).where("first <= last")
                 .select(F.xxhash64("group", "half", shared).alias("group"), "key", "digest", (F.col("skip") + F.col("first")).alias("skip"),
                         (F.col("lead") - F.col("first")).alias("lead"), F.expr(f"substring(body, first + 1, last - first + {length})").alias("body"), "many", "half.*"))
        parts = written(parts, f"{folder}/parts-{len(ready)}")
        # Strings of equal parts are all repeated; one part of them stands for all from here on.
        place, text = F.struct("key", "digest", "skip"), F.xxhash64("body", F.crc32("body"))
        same = parts.groupBy("group", text.alias("text")).agg(F.count("*").alias("times"), F.min(place).alias("chosen"))
        same = written(same.where("times > 1").drop("times"), f"{folder}/equal-{len(ready)}")
        known = written(parts.withColumn("text", text).join(same, ["group", "text"], "left"), f"{folder}/known-{len(ready)}")
        settled.append(known.where("chosen IS NOT NULL").select("key", "digest", "skip", (F.octet_length("body") - length + 1).alias("n")))
        rest = known.where(F.col("chosen").isNull() | (F.col("chosen") == place)).withColumn("many", F.col("many") | F.col("chosen").isNotNull()).drop("text", "chosen")


def repeated_strings(documents: DataFrame, folder: str, length: int = LENGTH, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """For each document (``id``, ``tag``, ``text``) with repeated strings, ``runs`` of their starts.

    ``tag`` is a hash of the text. Tables between the steps are written below ``folder``.
    """
    spark = documents.sparkSession
    kind = documents.schema["id"].dataType.simpleString()
    found = written(_find_anchors(documents, kind, length, anchor), f"{folder}/anchors")
    # As a written table, so the join can split an anchor that very many documents hold.
    repeated = written(found.groupBy("key").agg(F.count("*").alias("times")).where("times > 1").select("key"),
                       f"{folder}/repeated-anchors")
    # A document has as many anchors as its length allows, however often they are repeated.
    flagged = written(found.join(repeated, "key").groupBy("id", "tag")
                      .agg(F.collect_set(F.struct("at", "n", "key", "lead")).alias("anchors")), f"{folder}/flagged")
    remove(spark, f"{folder}/anchors")
    texts = documents.join(flagged, documents["id"].eqNullSafe(flagged["id"]) & (documents["tag"] == flagged["tag"])).select(
        documents["id"], documents["tag"], "text", "anchors")
    digest = F.xxhash64("body", F.crc32("body"))
    around = written(_cut_surroundings(texts, kind, length).withColumn("digest", digest), f"{folder}/surroundings")
    different = written(around.groupBy("key", "digest", "body").agg((F.count("*") > 1).alias("many"), F.max("lead").alias("lead")), f"{folder}/different")
    places = written(around.select("id", "tag", "at", "key", "digest"), f"{folder}/places")
    remove(spark, f"{folder}/surroundings")

    groups, settled = _divide(different, folder, length, anchor)
    runs = written(_sort_surroundings(groups, length).union(settled), f"{folder}/runs")
    remove(spark, f"{folder}/different")
    return written(places.join(runs, ["key", "digest"]).groupBy("id", "tag")
                   .agg(F.collect_set(F.struct((F.col("at") + F.col("skip")).alias("at"), "n")).alias("runs")), f"{folder}/repeated")


def remove_repeats(documents: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
                   length: int = LENGTH, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``spans`` (removed byte ranges, end exclusive) and ``kept`` (the other bytes)."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("tag"), text.alias("text"))
    runs = repeated_strings(rows, folder, length, anchor)
    joined = rows.join(runs, rows["id"].eqNullSafe(runs["id"]) & (rows["tag"] == runs["tag"]), "left").select(rows["id"], "text", "runs")
    kind = rows.schema["id"].dataType.simpleString()

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in _sliced(batches, 1):
            found = part.column(2)
            sizes = np.diff(offsets)
            at, n = (np.asarray(found.flatten().field(k), np.int64) for k in range(2))
            first = offsets[np.repeat(np.arange(len(part)), np.asarray(pa.compute.fill_null(pa.compute.list_value_length(found), 0)))] + at
            steps = np.bincount(first, minlength=len(data) + 1) - np.bincount(first + n + length - 1, minlength=len(data) + 1)
            gone = np.cumsum(steps[: len(data)]) > 0
            kept = pa.array([data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())
            spans = []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                spans.append([{"start": int(x), "end": int(y)} for x, y in zip(*_runs(gone[a:b]), strict=True)])
            spans = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), spans, kept], ["id", "n_bytes", "spans", "kept"])

    schema = f"id {kind}, n_bytes long, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return joined.mapInArrow(cut_out, schema).withColumnRenamed("id", id_column)
