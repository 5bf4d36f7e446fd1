"""Text as databases with case-insensitive collations compare it."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def _folded_letters() -> tuple[str, str]:
    """All letters that simple case folding changes, and what they become.

    Full folding may give several letters; simple folding then takes the lower-case
    letter, or leaves the letter alone if that is several letters as well.
    """
    pairs = []
    for letter in map(chr, range(0x110000)):
        folded = letter.casefold() if len(letter.casefold()) == 1 else letter.lower()
        if len(folded) == 1 and folded != letter:
            pairs.append((letter, folded))
    before, after = zip(*pairs, strict=True)
    return "".join(before), "".join(after)


def database_text(text: Column) -> Column:
    """Equal for texts that differ only in case (simple folding) and trailing spaces (U+0020)."""
    return F.translate(F.rtrim(text), *_folded_letters())
