"""Identify the language of texts by words first, and by character n-grams for unseen words.

Training counts words and the n-grams of words per language over all labelled
texts. A word that the model knows scores its log frequency in each language. An
unseen word falls back to its longest n-grams that the model knows, and from
there to shorter ones. A text gets the language with the highest sum; the score is
that language's share of the probability.

The model keeps entries from a fixed relative frequency on, so a language has at
most ``1 / LEAST_SHARE`` words and as many n-grams of each length, whatever the
size of the corpus. That bounds what is broadcast.

A text that is null or has no letter is ``und`` with score 0, and so is every text
if nothing was labelled. Rows with a null language are not learned from. Repeated
rows count, and are answered, once each. A table without rows gives no rows. Only
the id, text and language columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import pieces as P

UNKNOWN = "und"
LONGEST_GRAM = 4

#: Entries below this share of a language's words or n-grams are left out of the model.
LEAST_SHARE = 2e-5

#: Log frequency of an entry in a language that lacks it, relative to the least share.
ABSENT = np.log(0.05)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct lower-cased words of all texts, each occurrence's place among them, and its text."""
    found, before = P.pieces(*P.flat(pc.utf8_lower(texts.cast(pa.large_string()))), P.word_starts)
    if not len(found):
        return pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(0, np.int64)
    data, offsets = P.flat(found.dictionary)
    letters = P.byte_classes(data)[offsets[:-1]] == P.LETTER
    place = np.where(letters, np.cumsum(letters) - 1, -1)[np.asarray(found.indices)]
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    return found.dictionary.filter(pa.array(letters)).cast(pa.large_string()), place[place >= 0], text[place >= 0]


def grams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of ``length`` characters, word edges included, and the word of each."""
    codes = np.frombuffer("".join(f" {w} " for w in words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.asarray(pc.utf8_length(words), np.int64) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    if len(codes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    n = len(codes) - length + 1
    key = np.full(n, length, np.uint64)
    for k in range(length):
        key = (key ^ codes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    inside = word[:n] == word[length - 1 :]
    return key[inside].view(np.int64), word[:n][inside]


@dataclass
class LanguageModel:
    """Log frequencies per language of known words and n-grams; n-gram keys are sorted by length."""

    languages: list[str]
    words: pa.Array
    word_scores: np.ndarray
    gram_keys: dict[int, np.ndarray]
    gram_scores: dict[int, np.ndarray]

    def score_words(self, words: pa.Array) -> np.ndarray:
        """The log frequency of each word in each language, backing off for unseen words."""
        scores = np.zeros((len(words), len(self.languages)))
        at = pc.index_in(words, self.words)
        known = np.asarray(pc.is_valid(at))
        scores[known] = self.word_scores[np.asarray(pc.drop_null(at))]
        left = np.flatnonzero(~known)
        for length in range(LONGEST_GRAM, 0, -1):
            if not len(left):
                break
            keys, word = grams(words.take(pa.array(left)), length)
            table = self.gram_keys[length]
            if not len(table) or not len(keys):
                continue
            place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
            hit = table[place] == keys
            counts = np.bincount(word[hit], minlength=len(left))
            for k in range(len(self.languages)):
                # The mean over the n-grams found keeps a long word from outweighing others.
                total = np.bincount(word[hit], self.gram_scores[length][place[hit], k], len(left))
                scores[left, k] = total / np.maximum(counts, 1)
            left = left[counts == 0]
        return scores

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and the probability given to it."""
        words, place, text = words_of(texts)
        if not self.languages or not len(words):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        scores = self.score_words(words)
        sums = np.stack([np.bincount(text, scores[place, k], len(texts)) for k in range(len(self.languages))], 1)
        best, some = sums.argmax(1), np.bincount(text, minlength=len(texts)) > 0
        share = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best, some, strict=True)], np.where(some, share, 0.0)


def _frequent(counts: DataFrame, by: list[str]) -> DataFrame:
    """The entries that reach the least share of their language, with that share. ``by`` groups comparable entries."""
    totals = counts.groupBy(by).agg(F.sum("n").alias("total"))
    return (counts.join(F.broadcast(totals), by).withColumn("share", F.col("n") / F.col("total"))
            .where(F.col("share") >= LEAST_SHARE).drop("n", "total"))


def _table(found: list, languages: list[str]) -> tuple[list, np.ndarray]:
    """The distinct entries of ``found`` (rows of language, entry, share) and their log shares per language."""
    entries = sorted({r.entry for r in found})
    place, column = {e: k for k, e in enumerate(entries)}, {x: k for k, x in enumerate(languages)}
    scores = np.full((len(entries), len(languages)), np.log(LEAST_SHARE) + ABSENT)
    for r in found:
        scores[place[r.entry], column[r.language]] = np.log(r.share)
    return entries, scores


def train(labelled: DataFrame, folder: str, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count words and n-grams of all ``labelled`` texts; the counts are written below ``folder``."""
    spark = labelled.sparkSession
    rows = labelled.select(F.col(language_column).cast("string").alias("language"),
                           F.col(text_column).cast("string").alias("text")).where("language is not null")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in P.slices(batch.column(1)):
                languages = batch.column(0).slice(done, len(texts)).dictionary_encode()
                done += len(texts)
                words, place, text = words_of(texts)
                n = max(1, len(words))
                keys, counts = np.unique(np.asarray(languages.indices, np.int64)[text] * n + place, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [languages.dictionary.take(pa.array(keys // n)), words.take(pa.array(keys % n)).cast(pa.string()), pa.array(counts)],
                    ["language", "entry", "n"])

    counted = rows.mapInArrow(count_words, "language string, entry string, n long")
    counted.groupBy("language", "entry").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, weights = batch.column(0).dictionary_encode(), np.asarray(batch.column(2))
            own = np.asarray(languages.indices, np.int64)
            for length in range(1, LONGEST_GRAM + 1):
                keys, word = grams(batch.column(1).cast(pa.large_string()), length)
                for k, language in enumerate(languages.dictionary.to_pylist()):
                    mine = own[word] == k
                    entries, place = np.unique(keys[mine], return_inverse=True)
                    n = np.bincount(place, weights[word[mine]], len(entries)).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "language": pa.array([language] * len(entries), pa.string()),
                        "length": pa.array(np.full(len(entries), length, np.int32)),
                        "entry": pa.array(entries), "n": pa.array(n)})

    pairs = words.mapInArrow(count_grams, "language string, length int, entry long, n long")
    pairs.groupBy("language", "length", "entry").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/grams")
    frequent = _frequent(words, ["language"]).collect()
    languages = sorted({r.language for r in frequent})
    entries, word_scores = _table(frequent, languages)
    gram_rows = _frequent(spark.read.parquet(f"{folder}/grams"), ["language", "length"]).collect()
    keys, scores = {}, {}
    for length in range(1, LONGEST_GRAM + 1):
        found, scores[length] = _table([r for r in gram_rows if r.length == length], languages)
        keys[length] = np.array(found, np.int64)
    return LanguageModel(languages, pa.array(entries, pa.large_string()), word_scores, keys, scores)


def identify(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text",
             keep: list[Column] | None = None) -> DataFrame:
    """One row per document: id, the columns ``keep``, ``lang_pred`` and ``score``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(id_column), *(keep or []), F.col(text_column).cast("string").alias("_text"))
    kept = rows.schema.fields[:-1]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in P.slices(batch.column(len(kept))):
                languages, scores = shared.value.predict(texts)
                columns = [c.slice(done, len(texts)) for c in batch.columns[: len(kept)]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(languages, pa.string()), pa.array(scores)],
                                                 [*(f.name for f in kept), "lang_pred", "score"])
                done += len(texts)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(predict, f"{schema}, lang_pred string, score double")
