"""Bring conversations of any known layout into one chat format.

Sources store conversations as lists of messages, as prompt and answer, as
instruction and input, or as one row per turn. The nested paths of the fields that a
row fills are joined and hashed; this fingerprint selects the layout's mapping, an
SQL expression that turns the row into turns of ``role`` and ``text``. So one table
may mix layouts, and a new one needs a new entry in ``LAYOUTS`` and no code.

The format marks every turn, and control strings inside a role or text get a
backslash after their first character (one more if they have some), which reading
takes away again. A formatted conversation is a list of parts that say whether
training counts their loss, which holds for the assistants' texts alone.

Null roles and texts count as empty. Rows that fill no layout's fields, or a mix that
no layout has, keep their id, with a null ``layout`` and no parts. In a table with a
field ``turn``, all rows with one id form one conversation, ordered by turn, then role
and text, nulls first, repeated rows included; it must fit into one row, as its text
does. In other tables each row is a conversation, whatever its id. Fields that no
layout names are ignored. No rows give none.
"""

from __future__ import annotations

import re
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Layout(NamedTuple):
    """A way to store conversations: the paths it needs, those it may have, and its turns in SQL."""

    needed: tuple[str, ...]
    optional: tuple[str, ...]
    turns: str


LAYOUTS = {
    "messages": Layout(("messages[].content", "messages[].role"), (),
                       "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    "conversations": Layout(("conversations[].from", "conversations[].value"), (), """transform(conversations, m -> struct(
        CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END AS role, m.value AS text))"""),
    "completion": Layout(("completion", "prompt"), (), "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))"),
    "response": Layout(("prompt", "response"), (), "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))"),
    "instruction": Layout(("instruction", "output"), ("input",), """array(
        struct('user' AS role, concat_ws('\n\n', instruction, nullif(input, '')) AS text), struct('assistant' AS role, output AS text))"""),
    "rows": Layout((), ("role", "text", "turn"), "array(struct(role, text))"),
}

TURN, SAYS, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Strings with a meaning to this format or to other common ones. Their first character stands nowhere else in them.
CONTROLS = [TURN, SAYS, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]

#: The role whose texts a model learns to write.
LEARNED = "assistant"

_FIRST = "([" + "".join(sorted({"\\" + c[0] for c in CONTROLS})) + "])"
_REST = "(" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")"


def escape(text: Column) -> Column:
    """``text`` without control strings; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The paths of all innermost fields; ``[]`` follows the name of an array."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    if isinstance(kind, T.StructType):
        return [found for f in kind.fields for found in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    return [path]


def _column_of(path: str) -> str:
    return path.split("[")[0]


def _fingerprint(paths: list) -> Column:
    return F.xxhash64(F.concat_ws("\n", F.array(*paths).cast("array<string>")))


def _selected(layout: Layout, found: Column) -> Column:
    """Whether a fingerprint is that of the layout, with any of its optional fields."""
    prints = [_fingerprint([F.lit(p) for p in sorted({*layout.needed, *more})])
              for n in range(len(layout.optional) + 1) for more in combinations(layout.optional, n)]
    return found.isin(*prints) if len(prints) > 1 else found == prints[0]


def canonical_turns(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: its id, ``layout`` and ``turns``, an array of ``role`` and ``text``."""
    known = {p for layout in LAYOUTS.values() for p in layout.needed + layout.optional}
    held = known.intersection(field_paths(rows.drop(id_column).schema))
    usable = {name: x for name, x in LAYOUTS.items() if held.issuperset(x.needed) and held.intersection(x.needed + x.optional)}
    missing = {p for x in usable.values() for p in x.optional} - held
    fields = rows.select(F.col(id_column).alias("_id"), *{_column_of(p) for p in held}, *[F.lit(None).cast("string").alias(p) for p in missing])

    layout, turns = F.lit(None).cast("string"), F.array().cast("array<struct<role:string,text:string>>")
    for name, x in usable.items():
        layout = F.when(_selected(x, F.col("_print")), name).otherwise(layout)
        turns = F.when(F.col("_layout") == name, F.expr(x.turns).cast("array<struct<role:string,text:string>>")).otherwise(turns)
    filled = [F.when(F.col(_column_of(p)).isNotNull(), p) for p in sorted(held)]
    found = fields.withColumn("_print", _fingerprint(filled)).withColumn("_layout", layout).withColumn("_turns", turns)
    if "turn" in held:
        ordered = F.sort_array(F.collect_list(F.struct("turn", "_turns")))
        found = found.groupBy("_id").agg(F.max("_layout").alias("_layout"), F.flatten(F.transform(ordered, lambda x: x["_turns"])).alias("_turns"))
    return found.select(F.col("_id").alias(id_column), F.col("_layout").alias("layout"), F.col("_turns").alias("turns"))


def format_turns(turns: Column) -> Column:
    """The parts of a formatted conversation, an array of ``text`` and ``learned``."""
    def parts(turn: Column) -> Column:
        role, text = escape(turn["role"]), escape(turn["text"])
        shown = [(F.concat(F.lit(TURN), role, F.lit(SAYS)), F.lit(False)), (text, F.coalesce(turn["role"] == LEARNED, F.lit(False))),
                 (F.lit(END), F.lit(False))]
        return F.array(*[F.struct(t.alias("text"), learned.alias("learned")) for t, learned in shown])

    return F.flatten(F.transform(turns, parts))


def joined(parts: Column) -> Column:
    """The text of all parts."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as they were before."""
    def turn(part: Column) -> Column:
        role_and_text = F.split(F.substring(part, len(TURN) + 1, 1 << 30), re.escape(SAYS), -1)
        return F.struct(unescape(role_and_text[0]).alias("role"), unescape(role_and_text[1]).alias("text"))

    ended = F.split(text, re.escape(END), -1)
    return F.transform(F.slice(ended, 1, F.size(ended) - 1), turn)


def format_conversations(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: its id, ``layout`` and the ``parts`` of its formatted text."""
    return canonical_turns(rows, id_column).select(id_column, "layout", format_turns(F.col("turns")).alias("parts"))
