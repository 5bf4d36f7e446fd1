"""Undeclared JSON fields and text equality; all documents are made up for the test."""

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from strata.functions.text import database_text
from strata.plans import music
from strata.sources.documents import field_report, split_items

TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def values(value, path=""):
    inner = value.items() if isinstance(value, dict) else ((None, x) for x in value) if isinstance(value, list) else ()
    for key, x in inner:
        name = f"{path}[]" if key is None else f"{path}.{key}" if path else key
        yield name, TYPES[type(x)]
        yield from values(x, name)


def test_fields_equal_walking_each_document(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    documents = [{"a": [1, None, {"b": "x", "c": [[]]}], "d": None, "B": {}}, {"a": "now text", "b": {"a": 1.5, "A": True}}, [3, [4]], {}, 7,
                 {"items": [{"id": 1}, {"id": "2", "new": []}, None]}]
    rows = spark.createDataFrame([(start + dt.timedelta(days=k), json.dumps(d)) for k, d in enumerate(documents)] + [(start, None)], "ts timestamp, document string")
    expected = defaultdict(list)
    for k, document in enumerate(documents):
        for found in values(document):
            expected[found].append(k)
    report = field_report(rows).selectExpr("field", "json_type", "occurrences", "date_diff(first_ts, '2024-01-01') a", "date_diff(last_ts, '2024-01-01') b").collect()
    assert {(r.field, r.json_type): (r.occurrences, r.a, r.b) for r in report} == {k: (len(v), v[0], v[-1]) for k, v in expected.items()}
    items = split_items(rows, "$.items").select(F.to_json("item").alias("item")).collect()
    assert sorted(r.item for r in items) == ["null", '{"id":"2","new":[]}', '{"id":1}']
    assert field_report(rows.limit(0)).count() == 0


def test_texts_fold_one_letter_at_a_time(spark):
    pairs = [("Straße", "STRASSE", False), ("STRAẞE", "straße", True), ("Σας", "σΑΣ", True), ("K", "K", True), ("é", "e", False),
             ("İ", "i", False), ("a  ", "A", True), ("a\t", "a", False), (" a", "a", False), ("ſ", "S", True), ("𐐀", "𐐨", True), ("", "  ", True)]
    rows = spark.createDataFrame(pairs, "a string, b string, same boolean")
    found = rows.select((database_text(F.col("a")) == database_text(F.col("b"))).alias("found"), "same", "a").collect()
    assert not [r.a for r in found if r.found != r.same]


def test_texts_equal_in_database(spark, odd):
    valid = {r.file_path for r in music.validate_snapshot_headers(spark, odd).where("valid").collect()}
    counts = defaultdict(int)
    for entity, table in {"artists": "artist_rows", "albums": "album_rows", "tracks": "track_rows"}.items():
        for r in spark.read.parquet(f"{odd}/{table}.parquet").collect():
            for kind, places in music.TEXT_KINDS.items():
                for e, column in places:
                    if e == entity and r.file_path in valid and r[column] is not None:
                        counts[kind, r[column]] += 1
    groups = defaultdict(list)
    for kind, text in counts:
        # The table's letters fold to one letter each.
        groups[kind, text.rstrip(" ").lower()].append(text)
    expected = {(kind, t, min(texts, key=str.encode), counts[kind, t]) for (kind, _), texts in groups.items() if len(texts) > 1 for t in texts}
    found = music.texts_equal_in_database(spark, odd).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0
