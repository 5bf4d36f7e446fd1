"""Find personal data and the terms that give it away, and replace both.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers; each
distinct value is a protected entity. How much a nearby term reveals of an entity is
the share of the entity's information content that the term carries: their pointwise
mutual information, from counts over the whole corpus, over ``-log2 p(entity)``. A
share of 1 means that the term never occurs without the entity. Few occurrences say
little, so the term's chance to come with the entity is taken as ``(together + 1) /
(n + 2)`` (Laplace's rule). Copies of one text count once. Terms that reach
``DISCLOSURE`` for an entity are removed like the entity itself, wherever they occur.

A null text stays null and has no spans; an empty one has none either. Repeated rows
get the same spans. A table without rows gives no rows. Columns other than the id and
text pass through.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm import pieces as P
from strata.llm.tables import free_names, written
from strata.operators.joins import broadcast_if_small

#: What each kind of span is replaced by, in the order in which spans with equal starts are listed.
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}

DISCLOSURE = 0.95

#: Words on either side of an entity, and the characters they are looked for in.
NEAR_WORDS = 10
NEAR_CHARS = 200

#: Most bits, as a power of two, of the table that picks out words which may be disclosing terms.
FILTER_BITS = 27

# A match can only begin where a run of its first class does, so each pattern reads a run once.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")
TERM = re.compile(r"[^\W\d_]{3,}")


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end of every match, in characters; matches of one kind do not overlap."""
    if not text:
        return []
    found, end = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NO_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(NO_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    order = list(LABELS)
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def hide(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with spaces in place of the spans, so that no term is found in them."""
    parts, done = [], 0
    for _, start, end in spans:
        parts += [text[done:start], " " * (end - max(start, done))]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def term_key(term: str) -> int:
    return xxh64_intdigest(term.lower()) - (1 << 63)


def surroundings(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Entity (hashed), its start, and key and start of the term, for the terms around each span."""
    hidden = hide(text, spans)
    for kind, start, end in spans:
        value = text[start:end].lower() if kind in ("email", "ip") else NO_DIGIT.sub("", text[start:end])
        # Words that the edges cut are left out.
        low, high = max(0, start - NEAR_CHARS), min(len(text), end + NEAR_CHARS)
        before = [m for m in TERM.finditer(hidden, low, start) if m.start() > low or not low][-NEAR_WORDS:]
        after = [m for m in TERM.finditer(hidden, end, high) if m.end() < high or high == len(text)][:NEAR_WORDS]
        entity = xxh64_intdigest(f"{kind} {value}") - (1 << 63)
        for m in before + after:
            yield entity, start, term_key(m[0]), m.start()


def sanitized(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with each span replaced by its label; overlapping spans become one."""
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], LABELS[kind]]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _count_words(texts: DataFrame) -> DataFrame:
    """``term`` (its key) and ``n``: partial counts of the terms of all texts, each divided by the ``copies`` of its text.

    Words in personal data don't count: they never stand there without the entity.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in P.slices(batch.column(0)):
                copies = np.asarray(batch.column(1).slice(done, len(part)))
                done += len(part)
                counts = defaultdict(float)
                for number in np.unique(copies):
                    texts = part.filter(pa.array(copies == number)).to_pylist()
                    found = Counter(chain.from_iterable(TERM.findall(hide(text or "", find_personal_data(text))) for text in texts))
                    for word, n in found.items():
                        counts[word] += n / number
                keys = pa.array(map(term_key, counts), pa.int64())
                yield pa.RecordBatch.from_pydict({"term": keys, "n": pa.array(counts.values(), pa.float64())})

    return texts.select("text", "copies").mapInArrow(count, "term long, n double")


def _filter(terms: DataFrame) -> np.ndarray:
    """A bit table, as 64-bit words, in which the lowest bits of every term's key are set.

    Its size is bounded. The more terms there are, the more other words pass as well.
    """
    bits = min(FILTER_BITS, max(10, (16 * terms.count()).bit_length()))
    cell = F.col("term").bitwiseAND(F.lit((1 << bits) - 1))
    filled = (terms.groupBy(F.shiftright(cell, 6).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(term & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << bits - 6, np.int64)
    table[np.asarray(filled["word"])] = np.asarray(filled["bits"])
    return table


def _find_terms(documents: DataFrame, table: np.ndarray) -> DataFrame:
    """``id``, ``tag``, ``term`` (its key), ``start`` and ``end`` of all words that pass the filter ``table``."""
    kind = documents.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in P.slices(batch.column(2)):
                part = batch.slice(done, len(texts))
                done += len(texts)
                hidden = [hide(text or "", find_personal_data(text)) for text in texts.to_pylist()]
                held = [set(TERM.findall(text)) for text in hidden]
                words = [*set().union(*held)]
                keys = np.fromiter(map(term_key, words), np.int64, len(words))
                passed = table[keys >> 6 & len(table) - 1] >> (keys & 63) & 1
                passed = {words[k]: int(keys[k]) for k in np.flatnonzero(passed)}
                row, found = [], []
                for n, own in enumerate(held):
                    if not passed.keys().isdisjoint(own):
                        new = [(passed[m[0]], *m.span()) for m in TERM.finditer(hidden[n]) if m[0] in passed]
                        row += [n] * len(new)
                        found += new
                columns = zip(*found, strict=True) if found else [[]] * 3
                columns = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)]
                row = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0).take(row), part.column(1).take(row), *columns],
                                                 ["id", "tag", "term", "start", "end"])

    return documents.mapInArrow(find, f"id {kind}, tag long, term long, start int, end int")


def disclosing_terms(documents: DataFrame, folder: str) -> DataFrame:
    """The terms to remove: ``id`` and ``tag`` (a hash of the text) of their document, ``start`` and ``end``.

    ``documents`` holds ``id``, ``tag`` and ``text``. Tables between the steps are written below ``folder``.
    """
    spark = documents.sparkSession
    schema = pa.schema([("entity", pa.int64()), ("at", pa.int32()), ("term", pa.int64()), ("start", pa.int32())])

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in P.slices(batch.column(2)):
                part = batch.slice(done, len(texts))
                done += len(texts)
                row, near = [], []
                for n, text in enumerate(texts.to_pylist()):
                    spans = find_personal_data(text)
                    found = list(surroundings(text, spans)) if spans else []
                    row += [n] * len(found)
                    near += found
                columns = zip(*near, strict=True) if near else [[]] * len(schema)
                columns = [pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)]
                row = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(1).take(row), *columns], ["tag", *schema.names])

    documents.mapInArrow(look_around, "tag long, entity long, at int, term long, start int").write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    # Distinct places first: copies of a text count once and never meet in one task.
    together = near.select("entity", "term", "tag", "start").distinct().groupBy("entity", "term").agg(F.count("*").alias("together"))
    together = written(together, f"{folder}/together")
    mentions = near.select("entity", "tag", "at").distinct().groupBy("entity").agg(F.count("*").alias("mentions"))
    mentions = broadcast_if_small(written(mentions, f"{folder}/mentions"))
    copies = documents.groupBy("tag").agg(F.count("*").alias("copies")).where("copies > 1")
    copies = broadcast_if_small(written(copies, f"{folder}/copies"))
    counted = documents.join(copies, "tag", "left").select("text", F.coalesce("copies", F.lit(1)).alias("copies"))
    words = written(_count_words(counted).groupBy("term").agg(F.round(F.sum("n"), 6).alias("n")), f"{folder}/words")
    total = float(words.agg(F.sum("n")).first()[0] or 1)
    # The share reaches DISCLOSURE where (together + 1) / (n + 2) >= p(entity) ** (1 - DISCLOSURE).
    # The largest n for which it does is kept per term, so that common terms have one row to join.
    most = (F.col("together") + 1) * F.pow(total / F.col("mentions"), F.lit(1 - DISCLOSURE)) - 2
    bounds = together.join(mentions, "entity").groupBy("term").agg(F.max(most).alias("most"))
    risky = written(bounds.join(words, "term").where("n <= most").select("term"), f"{folder}/risky")
    found = written(_find_terms(documents, _filter(risky)), f"{folder}/found")
    return found.join(broadcast_if_small(risky), "term").select("id", "tag", "start", "end").distinct()


def protect(documents: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
            spans_column: str = "spans") -> DataFrame:
    """All columns of ``documents``, with sanitized texts, and ``spans_column``: ``kind``, ``start`` and ``end`` in the old text.

    A column that has the name ``spans_column`` is replaced.
    """
    rows = documents.drop(spans_column)
    text = F.col(text_column).cast("string")
    keyed = rows.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("tag"), text.alias("text"))
    terms = disclosing_terms(keyed, folder).groupBy("id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("terms"))
    terms.write.parquet(f"{folder}/terms")
    names = rows.columns
    own_id, own_tag, own_terms = free_names(names, "id", "tag", "terms")
    terms = broadcast_if_small(documents.sparkSession.read.parquet(f"{folder}/terms").toDF(own_id, own_tag, own_terms))
    same = rows[id_column].eqNullSafe(terms[own_id]) & (F.xxhash64(rows[text_column].cast("string")) == terms[own_tag])
    joined = rows.join(terms, same, "left").select(*[rows[c] for c in names], own_terms)
    at, order = names.index(text_column), list(LABELS)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in P.slices(batch.column(at)):
                part = batch.slice(done, len(texts))
                done += len(texts)
                new, found = [], []
                for old, terms in zip(texts.to_pylist(), part.column(len(names)).to_pylist(), strict=True):
                    spans = find_personal_data(old)
                    if terms:
                        spans += [("term", t["start"], t["end"]) for t in terms]
                        spans.sort(key=lambda s: (s[1], order.index(s[0])))
                    new.append(sanitized(old, spans))
                    found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
                columns = [*part.columns[: len(names)], pa.array(found, kind)]
                columns[at] = pa.array(new, pa.string())
                yield pa.RecordBatch.from_arrays(columns, [*names, spans_column])

    kinds = [f"`{f.name}` {'string' if f.name == text_column else f.dataType.simpleString()}" for f in rows.schema.fields]
    return joined.mapInArrow(replace, ", ".join([*kinds, f"`{spans_column}` array<struct<kind: string, start: bigint, end: bigint>>"]))
