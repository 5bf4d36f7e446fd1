"""Quality rules: fixed text measures, and a classifier trained on labelled documents.

The classifier is a logistic regression over hashed n-grams of words and of
characters. It is fitted on a bounded sample of labelled documents, its output is
calibrated to probabilities on a part of the sample it has not seen, and all
documents are scored in Arrow batches against a fixed threshold.

A null or empty text has no words and fails the measures. Without labelled
documents of both kinds the measures alone decide. Rows are judged one by one, so
repeated ids or texts get equal verdicts. A table without rows gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import pieces as P

LEAST_WORDS = 50
#: Most words, in percent, that may stand in windows found more than once.
MOST_REPEATED = 50
WINDOW_WORDS = 3
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"

#: Documents whose calibrated probability of good quality is below this go.
LEAST_PROBABILITY = 0.5

#: Labelled documents that the classifier is fitted on at most.
LABELLED_ROWS = 3000

#: Rows added to them where one of the labels is rare, until it has this many, and the share it weighs at least.
RARE_ROWS = 300
LEAST_SHARE = 0.1

#: Hash buckets of each kind of n-gram.
BUCKETS = 2048
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _marks(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``offsets``."""
    sums = np.concatenate([[0], np.cumsum(values)])[offsets]
    return sums[1:] - sums[:-1]


class Words:
    """The words of several texts: codes of equal words, their text, and the number of words before each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        blank = _marks(BLANKS)[data]

        def starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
            new = np.ones(len(data), bool)
            np.not_equal(blank[1:], blank[:-1], out=new[1:])
            new[text_starts] = True
            return new

        found, before = P.pieces(data, offsets, starts)
        first, ends = P.flat(found.dictionary)
        solid = ~_marks(BLANKS)[first[ends[:-1]]] if len(found.dictionary) else np.zeros(0, bool)
        codes = np.asarray(found.indices, np.int64)
        is_word = solid[codes]
        self.blank, self.distinct = blank, found.dictionary
        self.codes = codes[is_word]
        self.before = np.concatenate([[0], np.cumsum(is_word)])[before]
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.before))

    def repeated(self) -> np.ndarray:
        """Whether each word stands in a window that its text holds more than once."""
        covered = np.zeros(len(self.codes), bool)
        n = len(self.codes) - WINDOW_WORDS + 1
        if n < 2:
            return covered
        key = self.codes[:n]
        for k in range(1, WINDOW_WORDS):
            # Codes stay below the number of windows, so the product fits 63 bits.
            if len(self.distinct) ** (k + 1) >= 1 << 62:
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(self.distinct) + self.codes[k : k + n]
        order = np.argsort(key, kind="stable")
        order = order[self.text[order] == self.text[order + WINDOW_WORDS - 1]]
        same = (key[order[1:]] == key[order[:-1]]) & (self.text[order[1:]] == self.text[order[:-1]])
        twice = np.zeros(len(order), bool)
        twice[1:] |= same
        twice[:-1] |= same
        for k in range(WINDOW_WORDS):
            covered[order[twice] + k] = True
        return covered


def repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array, data: np.ndarray, offsets: np.ndarray, words: Words) -> list[np.ndarray]:
    """The ``MEASURES`` of each text."""
    chars = ~words.blank & ((data & 0xC0) != 0x80)
    return [np.diff(words.before), _per_text(chars, offsets), _per_text(_marks(SYMBOLS)[data], offsets),
            np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64), _per_text(words.repeated(), words.before)]


def hashed(data: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the three-byte window at each byte, of each word, and of each word with the next one.

    What would reach into the next text falls into bucket 0.
    """
    wide = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    window = (wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1)
    own = np.array([zlib.crc32(w) for w in words.distinct.to_pylist()], np.uint32)[words.codes]
    following = (own ^ np.roll(own, -1) * np.uint32(0x85EBCA6B)) * np.uint32(0x9E3779B1)
    window, following = window >> 21, following >> 21
    for back in (1, 2):
        window[np.maximum(offsets[1:] - back, 0)[: None if len(window) else 0]] = 0
    following[(words.before[1:] - 1)[np.diff(words.before) > 0]] = 0
    return window, own & (BUCKETS - 1), following


def features(texts: pa.Array) -> np.ndarray:
    """For each text the shares of its character windows, words and word pairs per bucket."""
    data, offsets = P.flat(texts)
    words = Words(data, offsets)
    out = np.zeros((len(texts), 3, BUCKETS), np.float32)
    for kind, (buckets, bounds) in enumerate(zip(hashed(data, offsets, words), (offsets, words.before, words.before), strict=True)):
        for n, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if first < last:
                out[n, kind] = np.bincount(buckets[first:last], minlength=BUCKETS) / (last - first)
    return out.reshape(len(texts), -1)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def probabilities(self, data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
        total = np.full(len(offsets) - 1, self.bias)
        bounds_of = (offsets, words.before, words.before)
        for weights, buckets, bounds in zip(self.weights.reshape(3, -1), hashed(data, offsets, words), bounds_of, strict=True):
            total += _per_text(weights[buckets], bounds) / np.maximum(np.diff(bounds), 1)
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated gradient descent. A rare label weighs ``LEAST_SHARE`` of all rows."""
    rare, weigh = min(y.mean(), 1 - y.mean()), x.dtype.type(1)
    if rare < LEAST_SHARE:
        weigh = np.where((y > 0) == (y.mean() < 0.5), LEAST_SHARE / rare, (1 - LEAST_SHARE) / (1 - rare)).astype(x.dtype)
    v, c = np.ones(x.shape[1], x.dtype), 1.0
    for _ in range(12):
        size = float(np.sqrt(v @ v + c * c))
        out = weigh * (x @ (v / size) + c / size)
        v, c = x.T @ out, float(out.sum())
    rate = x.dtype.type(1 / (0.3 * np.sqrt(v @ v + c * c) / len(x) + penalty))
    now = ahead = np.zeros(x.shape[1], x.dtype)
    bias = ahead_bias = 0.0
    for step in range(steps):
        error = weigh * (1 / (1 + np.exp(-np.clip(x @ ahead + x.dtype.type(ahead_bias), -50, 50))) - y) / len(x)
        new = ahead - rate * (x.T @ error + x.dtype.type(penalty) * ahead)
        new_bias = ahead_bias - float(rate) * float(error.sum())
        share = step / (step + 3)
        ahead, ahead_bias = new + x.dtype.type(share) * (new - now), new_bias + share * (new_bias - bias)
        now, bias = new, new_bias
    return now, bias


def fit(x: np.ndarray, good: np.ndarray) -> QualityModel | None:
    """Calibrate on the first fifth of each label's rows and fit on the others; rows are in random order.

    The only row of a label serves for both.
    """
    kinds = [np.flatnonzero(good == kind) for kind in (False, True)]
    if not all(map(len, kinds)):
        return None
    first = [k[: -(-len(k) // 5)] for k in kinds]
    others = [k[-(-len(k) // 5) :] if len(k) > 1 else k for k in kinds]
    held, order = sum(map(len, first)), np.concatenate(first + others)
    scale = 1 / (np.sqrt(x.mean(0)) + np.float32(1e-2))
    x, y = x[order], good[order].astype(np.float32)
    x *= scale
    weights, bias = _logistic(x[held:], y[held:], 1e-4, 300)
    score = (x[:held] @ weights + np.float32(bias)).astype(np.float64)[:, None]
    slope, shift = _logistic(score, y[:held], 1e-3, 500)
    return QualityModel((weights * scale).astype(np.float64) * slope[0], bias * float(slope[0]) + shift)


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality") -> QualityModel | None:
    """Fit on ``LABELLED_ROWS`` labelled documents, picked by a hash of their ids, and up to ``RARE_ROWS`` more of a rare label."""
    picked = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), (F.col(label_column) > 0).alias("good"), F.xxhash64(id_column).alias("place"))
              .orderBy("place", "id"))
    sample = (picked.limit(LABELLED_ROWS).union(picked.where("good").limit(RARE_ROWS))
              .union(picked.where("not good").limit(RARE_ROWS)).distinct())
    # The sample has a bounded size, so it is safe to broadcast.
    rows = (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .join(F.broadcast(sample), "id").select("place", "good", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in P.slices(batch.column(2)):
                x = pa.array([row.tobytes() for row in features(texts)], pa.binary())
                own = batch.slice(done, len(texts))
                yield pa.RecordBatch.from_pydict({"place": own.column(0), "good": own.column(1), "x": x})
                done += len(texts)

    found = rows.mapInArrow(count, "place long, good boolean, x binary").toArrow().sort_by("place")
    if not len(found):
        return None
    x, _ = P.flat(found["x"].combine_chunks())
    return fit(x.view(np.float32).reshape(len(found), -1), np.asarray(found["good"]))


def judge(documents: DataFrame, model: QualityModel | None, text_column: str = "text", verdict: str = "verdict") -> DataFrame:
    """All columns of ``documents`` and the struct ``verdict``.

    It holds the ``MEASURES``, ``base_failed``, ``probability`` (null without a
    model) and ``kept``. A column that has the verdict's name is replaced.
    """
    rows = documents.drop(verdict)
    text = rows.columns.index(text_column)
    result = pa.struct([*((m, pa.int64()) for m in MEASURES), ("base_failed", pa.bool_()),
                        ("probability", pa.float64()), ("kept", pa.bool_())])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in P.slices(batch.column(text)):
                data, offsets = P.flat(texts)
                words = Words(data, offsets)
                values = measure(texts, data, offsets, words)
                failed = (values[0] < LEAST_WORDS) | (100 * values[4] > MOST_REPEATED * values[0])
                good = model.probabilities(data, offsets, words) if model else None
                kept = ~failed & (good >= LEAST_PROBABILITY) if model else ~failed
                probability = pa.array(good) if model else pa.nulls(len(texts), pa.float64())
                fields = [*map(pa.array, values), pa.array(failed), probability, pa.array(kept)]
                own = batch.slice(done, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.StructArray.from_arrays(fields, fields=list(result))],
                                                 [*own.schema.names, verdict])
                done += len(texts)

    measures = ", ".join(f"{m}: bigint" for m in MEASURES)
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields]
    kinds.append(f"`{verdict}` struct<{measures}, base_failed: boolean, probability: double, kept: boolean>")
    return rows.mapInArrow(judged, ", ".join(kinds))
