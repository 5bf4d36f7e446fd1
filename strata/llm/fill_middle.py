"""Turn documents into fill-in-the-middle examples.

A text is cut at two random boundaries of words, lines or characters. The parts
then change places, each behind a mark of its own, so that a model reads what
stands before and after a gap and writes the gap last.

All texts of a slice share one wavelet matrix over the class of each character.
The boundaries of a unit are the characters of some classes, so their ranks add up
to the number of boundaries before any position, and bisection on those counts
finds both cuts of every text at once.

The draws hash the seed and the document's id, so a task that runs again makes the
same examples. Null texts count as empty and stay plain, as do texts that hold a
mark. Null ids draw like an empty id, repeated ids alike. A table without rows
gives none. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import pieces as P
from strata.llm.wavelet import WaveletMatrix

# Classes of the last byte of each character; PART is any byte before it.
PART, INNER, WORD_END, SPACE, LINE_FEED, FINAL = range(6)

#: The classes that end each kind of unit. The last character of a text ends every kind.
UNITS = {
    "characters": (INNER, WORD_END, SPACE, LINE_FEED, FINAL),
    "words": (WORD_END, FINAL),
    "lines": (LINE_FEED, FINAL),
}

#: The marks before the prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")


def character_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of every byte of UTF-8 ``data``, whose texts begin and end at ``offsets``."""
    space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    last = np.ones(len(data), bool)
    last[:-1] = data[1:] & 0xC0 != 0x80
    classes = last.astype(np.uint8) * INNER
    classes[:-1][last[:-1] & space[1:]] = WORD_END
    classes[space] = SPACE
    classes[data == 0x0A] = LINE_FEED
    classes[offsets[1:][np.diff(offsets) > 0] - 1] = FINAL
    return classes


def find_cuts(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray], unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of every text, and the characters before its first cut and between its two cuts."""
    data, offsets = P.flat(texts)
    starts, ends = offsets[:-1], offsets[1:]
    matrix = WaveletMatrix(character_classes(data, offsets), 3)
    before = matrix.count(UNITS[unit], offsets)
    units = np.diff(before)
    chosen = np.sort([draw % (units + 1) for draw in draws], axis=0)
    first, second = (matrix.locate(UNITS[unit], before[:-1] + n, starts, ends) for n in chosen)
    at, start, end = (x - matrix.rank(PART, x) for x in (first, starts, second))
    return units, at - start, end - at


def _draw(id_column: str, seed: int, number: int) -> Column:
    """The ``number``-th of a document's independent draws, from 0 up to 2 ** 32 - 1."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def make_examples(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", unit: str = "words",
                  rate: int = 50, suffix_first: int = 80, seed: int = 42, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One row per document: its id, ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``rate`` percent of the texts are rearranged, the others stay ``plain``. Of the
    former, ``suffix_first`` percent begin with the suffix (``spm``), the others with
    the prefix (``psm``). No end of a mark may be the start of a mark.
    """
    if any(a.endswith(b[:n]) for a in marks for b in marks for n in range(1, len(b))):
        raise ValueError(f"marks run into each other: {marks}")
    prefix_mark, suffix_mark, middle_mark = map(F.lit, marks)
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))

    @F.arrow_udf("units long, prefix long, middle long")
    def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            done, found = 0, []
            for part in P.slices(texts):
                own = tuple(np.asarray(d.slice(done, len(part))) for d in draws)
                found.append(np.array(find_cuts(part, own, unit)))
                done += len(part)
            columns = np.concatenate(found or [np.zeros((3, 0), np.int64)], axis=1)
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["units", "prefix", "middle"])

    plain = (F.col("text") == "") | (_draw("id", seed, 2) % 100 >= rate)
    for mark in marks:
        plain |= F.contains("text", F.lit(mark))
    form = F.when(plain, "plain").when(_draw("id", seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    cut = rows.select("id", "text", form.alias("form"), cuts("text", _draw("id", seed, 0), _draw("id", seed, 1)).alias("cut"))
    first, length = F.col("cut.prefix").cast("int"), F.col("cut.middle").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, length)
    suffix = F.substring("text", first + length + 1, F.length("text"))
    output = (F.when(F.col("form") == "psm", F.concat(prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle))
              .when(F.col("form") == "spm", F.concat(suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle))
              .otherwise(F.col("text")))
    moved = F.col("form") != "plain"
    return cut.select(F.col("id").alias(id_column), "cut.units", "form", F.when(moved, F.col("cut.prefix")).alias("prefix_chars"),
                      F.when(moved, F.col("cut.middle")).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, "|".join(f"\\Q{mark}\\E" for mark in marks), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
