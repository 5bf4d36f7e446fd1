"""Scalar expressions against plain-Python definitions."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from strata.functions import (
    cast_int,
    complete_date,
    hash_diff,
    key_or_unknown,
    snapshot_date,
    snapshot_entity,
    snapshot_file_name,
    snapshot_name,
    surrogate_key,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_surrogate_key_is_md5_of_untrimmed_text(spark):
    for v in ["abc", " abc ", "Ёлка", "aB", ""]:
        assert _one(spark, surrogate_key, v) == hashlib.md5(v.encode()).hexdigest()
    assert _one(spark, surrogate_key, None) is None


def test_hash_diff_trims_spaces_and_appends_separators(spark):
    df = spark.createDataFrame([(" a ", "1", " x")], "a string, b string, c string")
    got = df.select(hash_diff(["a", "b", "c"]).alias("h"), hash_diff(["a", "b"], trim=False).alias("u")).first()
    assert got.h == hashlib.md5("a|1| x|".encode()).hexdigest()
    assert got.u == hashlib.md5(" a |1|".encode()).hexdigest()
    nulls = spark.createDataFrame([("a", None)], "a string, b string")
    assert nulls.select(hash_diff(["a", "b"]).alias("h")).first().h is None


def test_cast_int(spark):
    cases = {"42": 42, " 7": 7, "+5": 5, "-3": -3, "abc": None, "": None, "1.0": None, "12e3": None,
             "2147483647": 2147483647, "2147483648": None, "99999999999": None}
    for text, want in cases.items():
        assert _one(spark, cast_int, text) == want, text
    assert _one(spark, lambda c: cast_int(c, trim=False), " 7") is None


def test_complete_date(spark):
    cases = {"1999": dt.date(1999, 1, 1), "1999-05": dt.date(1999, 5, 1), "1999-05-07": dt.date(1999, 5, 7),
             " 1999 ": dt.date(1999, 1, 1), "0000": None, "": None, "1999-02-30": None, "1999-13": None,
             "99": None, "1999-5-7": None, "2020-02-29": dt.date(2020, 2, 29)}
    for text, want in cases.items():
        assert _one(spark, complete_date, text) == want, text


def test_key_or_unknown(spark):
    assert _one(spark, key_or_unknown, None) == "-1"
    assert _one(spark, key_or_unknown, "abc") == "abc"


def test_snapshot_names(spark):
    rows = [("incoming/artists_2024_03_02.csv/part-00000-0.csv",), ("x/albums_2024_13_40.csv",),
            ("tracks_2024-03-02.csv/p.csv",), ("notes.txt",)]
    df = spark.createDataFrame(rows, "p string").select(
        snapshot_name("p").alias("n")).select("n", snapshot_entity("n").alias("e"), snapshot_date("n").alias("d"))
    assert [tuple(r) for r in df.collect()] == [
        ("artists_2024_03_02.csv", "artists", dt.date(2024, 3, 2)),
        ("albums_2024_13_40.csv", "albums", None),
        ("tracks_2024-03-02.csv", "tracks", None),
        (None, None, None),
    ]
    made = spark.range(1).select(snapshot_file_name("albums", "2024-03-07").alias("f")).first().f
    assert made == "albums_2024_03_07.csv"
