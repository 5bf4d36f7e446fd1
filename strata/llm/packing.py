"""Pack token streams into fixed windows by the sum-of-squares rule.

Each task packs the documents of its own input split, in order. Whole windows
are cut off long documents; the rest of a document goes to the fill level that
minimises the sum of squared counts of open windows per level, which keeps the
levels varied enough to fill most windows exactly. The counts live in one array
indexed by level. What is still open at the end of a split is cut and poured
into full windows, and the last tokens into sequences whose lengths are powers
of two, so a split leaves no padding behind, however small it is.

Null texts count as empty; every document ends with the end id, so each has at
least one token. A table without rows gives no pieces. Repeated ids or texts are
packed once per row. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import pieces as P
from strata.llm.bpe import word_encoder

WINDOW = 2048
END_ID = 1

#: Sequence ids of one task start at its number shifted by this many bits.
SEQUENCE_BITS = 40


class SquaresPacker:
    """Places items online; a window is a list of ``(item, start, length)`` parts."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list[tuple[int, int, int]]]] = [[] for _ in range(window + 1)]

    def place(self, item: int, start: int, length: int) -> list[tuple[int, int, int]] | None:
        """Put a part of fewer than ``window`` tokens into a window; returns the window if that fills it."""
        # Moving a window from one level to another changes the sum of squares by
        # 2 * (count at the new level - count at the old one + 1); full windows count nothing.
        old = self.counts[: self.window - length + 1]
        new = self.counts[length:].copy()
        change = 2 * (new - old + 1)
        change[-1] = 1 - 2 * old[-1]
        change[0] = 2 * self.counts[length] + 1
        change[1:][old[1:] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        parts = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        parts.append((item, start, length))
        if level + length == self.window:
            return parts
        self.open[level + length].append(parts)
        self.counts[level + length] += 1
        return None

    def drain(self) -> Iterator[list[tuple[int, int, int]]]:
        """Pour the open windows, fullest first, into full ones and the rest into powers of two."""
        left = sum(level * len(windows) for level, windows in enumerate(self.open))
        room = self._next_size(left)
        parts: list[tuple[int, int, int]] = []
        for windows in reversed(self.open):
            for item, start, length in (part for window in windows for part in window):
                while length:
                    taken = min(room, length)
                    parts.append((item, start, taken))
                    start, length, room, left = start + taken, length - taken, room - taken, left - taken
                    if not room:
                        yield parts
                        parts, room = [], self._next_size(left)
        self.__init__(self.window)

    def _next_size(self, left: int) -> int:
        return self.window if left >= self.window else 1 << left.bit_length() >> 1


def pack_documents(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document.

    ``start`` is the number of the document's ids before the piece, ``tokens``
    the piece's ids as little-endian unsigned 32-bit integers, and ``offset`` its
    place in sequence ``sequence_id``. Ids and lengths of a split depend on its
    rows alone, so a task that runs again gives the same pieces.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(vocabulary), SquaresPacker(window)
        sequence = TaskContext.get().partitionId() << SEQUENCE_BITS
        # Ids and tokens of documents with a part in an open window.
        waiting: dict[int, tuple[pa.Scalar, np.ndarray, int]] = {}
        number = 0

        def emit(windows: list[list[tuple[int, int, int]]], held: dict) -> pa.RecordBatch:
            nonlocal sequence
            out: list[tuple] = []
            for parts in windows:
                offset = 0
                for item, start, length in parts:
                    doc, tail, total = held[item]
                    at = start - (total - len(tail))
                    out.append((doc, start, length, tail[at : at + length].tobytes(), total, sequence, offset))
                    offset += length
                sequence += 1
            columns = list(zip(*out, strict=True)) or [()] * 7
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

        id_type = pa.int64()
        for batch in batches:
            id_type, done = batch.schema.field(0).type, 0
            for texts in P.slices(batch.column(1)):
                ids, offsets = encoder.encode(texts)
                docs = batch.column(0).slice(done, len(texts)).to_pylist()
                done += len(texts)
                full, held = [], {}
                for doc, first, last in zip(docs, offsets[:-1], offsets[1:], strict=True):
                    tokens = np.append(ids[first:last], end_id).astype("<u4")
                    whole = len(tokens) // window * window
                    held[number] = (doc, tokens, len(tokens))
                    full += [[(number, start, window)] for start in range(0, whole, window)]
                    if whole < len(tokens):
                        waiting[number] = (doc, tokens[whole:].copy(), len(tokens))
                        filled = packer.place(number, whole, len(tokens) - whole)
                        if filled:
                            full.append(filled)
                    number += 1
                yield emit(full, waiting | held)
                for parts in full:
                    for item, start, _ in parts:
                        if item in waiting and start == waiting[item][2] - len(waiting[item][1]):
                            del waiting[item]
        yield emit(list(packer.drain()), waiting)

    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_column)
