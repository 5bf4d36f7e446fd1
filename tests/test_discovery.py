"""Keys and references found from rows alone, against trying every column set and pair."""

import random
from collections import Counter
from itertools import combinations

import pytest

from strata.operators.discovery import minimal_keys, references


def every_key(rows, columns, percent):
    rows = set(rows)
    keys = {}
    for size in range(1, len(columns) + 1):
        for places in combinations(range(len(columns)), size):
            if any(set(k) <= set(places) for k in keys):
                continue
            seen = Counter(tuple(r[i] for i in places) for r in rows)
            repeated = sum(n for n in seen.values() if n > 1)
            if rows and repeated * 100 <= percent * len(rows):
                keys[places] = repeated
    return sorted((sorted(columns[i] for i in k), n) for k, n in keys.items())


@pytest.mark.parametrize("seed,percent", [(1, 0), (2, 10), (3, 25)])
def test_keys_equal_those_of_a_full_search(spark, seed, percent):
    rnd = random.Random(seed)
    columns = ["b", "a", "d.x", "c"]
    rows = [(str(rnd.randint(0, 40)), rnd.choice(["x", "X", "", None]), str(rnd.randint(0, 9)), rnd.choice([None, "1", "1 "]))
            for _ in range(60)]
    rows += rows[:10]
    found = minimal_keys(spark.createDataFrame(rows, "b string, a string, `d.x` string, c string").distinct(), percent / 100)
    assert sorted(found) == every_key(rows, columns, percent)


def test_tables_without_rows_have_no_keys(spark):
    assert minimal_keys(spark.createDataFrame([], "a string, b string")) == []


def test_one_row_is_identified_by_any_column(spark):
    assert sorted(minimal_keys(spark.createDataFrame([(None, "x")], "a string, b string"))) == [(["a"], 0), (["b"], 0)]


def test_references_equal_those_of_all_pairs(spark):
    rnd = random.Random(5)
    names = {"one": ["id", "name"], "two": ["id", "one_id"], "three": ["two_id", "none"]}
    rows = {t: [tuple(None if c == "none" else rnd.choice(["", None, *"abcdefghijA"[: 4 + 3 * i]]) for i, c in enumerate(cols)) for _ in range(15)]
            for t, cols in names.items()}
    values = {(t, c): {r[i] for r in rows[t]} - {None, ""} for t, cols in names.items() for i, c in enumerate(cols)}
    want = {(*a, *b, len(va), len(va & vb)) for a, va in values.items() for b, vb in values.items()
            if a[0] != b[0] and va and 2 * len(va & vb) >= len(va)}
    found = references({t: spark.createDataFrame(r, ", ".join(f"{c} string" for c in names[t])) for t, r in rows.items()})
    assert {tuple(r) for r in found.collect()} == want
