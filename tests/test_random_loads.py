"""Random small snapshot feeds, loaded by Spark and by the plain-Python replay, must agree.

All rows are made up by a seeded generator: a few ids reused across files and
days, NULLs, repeated rows, padded names, junk integers, reordered and broken
headers, and polls that deliver an older snapshot late.
"""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import warehouse_model as model
from strata.plans import music

COLS = {"artists": model.FEEDS["artists"], "albums": model.FEEDS["albums"], "tracks": model.FEEDS["tracks"]}
TABLES = {"artists": "artist_rows", "albums": "album_rows", "tracks": "track_rows"}


def _value(rnd, kind):
    if rnd.random() < 0.05:
        return None
    if kind == "int":
        return rnd.choice(["1", "2", " 3", "+4", "abc", "", "1.0", "99999999999", "7"])
    if kind == "date":
        return rnd.choice(["1999", "1999-05", "1999-05-07", "0000", "", "2001-02-30", "2010"])
    return rnd.choice(["Ann", "Ann ", "Bo", "Ёлка", 'Say "hi"', "", "x#y"])


def _row(rnd, entity, ids):
    if entity == "artists":
        return [rnd.choice(["pop", "rock", "Pop", None]), _value(rnd, "text"), rnd.choice(ids["a"]),
                _value(rnd, "int"), _value(rnd, "int")]
    if entity == "albums":
        return [_value(rnd, "text"), rnd.choice(ids["b"]), _value(rnd, "date"), _value(rnd, "int"),
                rnd.choice(ids["a"] + ["zz"])]
    return [rnd.choice(ids["t"]), _value(rnd, "text"), _value(rnd, "int"), _value(rnd, "int"),
            rnd.choice(ids["b"] + ["nb"]), rnd.choice(ids["a"] + ["na"])]


def build(tmp_path, seed):
    rnd = random.Random(seed)
    ids = {"a": ["A1", "a1", "A2", "A3", None], "b": ["B1", "B2", "b2", "B3"], "t": ["T1", "T2", "T3", "T4", "t4"]}
    manifest, feeds = [], {e: [] for e in COLS}
    days = [1, 2, 3, 4]
    polls = {1: 2, 2: 3, 3: 3, 4: rnd.choice([4, 5])}
    if rnd.random() < 0.5:
        polls[1] = 5  # the oldest snapshot arrives last
    for day in days:
        at = dt.datetime(2024, 3, polls[day], 6, tzinfo=dt.timezone.utc)
        for entity, cols in COLS.items():
            if rnd.random() < 0.2:
                continue
            path = f"incoming/{entity}_2024_03_0{day}.csv/part-0.csv"
            header = cols[:]
            if rnd.random() < 0.3:
                rnd.shuffle(header)
            if rnd.random() < 0.1:
                header = header[:-1]  # a missing column makes the file invalid
            manifest.append({"file_path": path, "arrived_ts": at, "header": "#".join(header)})
            rows = [_row(rnd, entity, ids) for _ in range(rnd.randint(0, 12))]
            rows += rows[: rnd.randint(0, 3)]  # exact repeats
            for r in rows:
                feeds[entity].append({"file_path": path, **dict(zip(cols, r))})
    root = tmp_path / f"random{seed}"
    root.mkdir()
    pq.write_table(pa.Table.from_pylist(manifest, schema=pa.schema(
        [("file_path", pa.string()), ("arrived_ts", pa.timestamp("us", tz="UTC")), ("header", pa.string())])),
        root / "snapshot_files.parquet")
    for entity, cols in COLS.items():
        schema = pa.schema([("file_path", pa.string())] + [(c, pa.string()) for c in cols])
        pq.write_table(pa.Table.from_pylist(feeds[entity], schema=schema), root / f"{TABLES[entity]}.parquet")
    return str(root)


@pytest.mark.parametrize("seed", [11, 22, 33])
def test_random_feeds_match_the_replay(spark, tmp_path, seed):
    data_dir = build(tmp_path, seed)
    ledger, store, _ = model.replay(data_dir)
    got = {r.file_path: (r.data_load_id, r.status) for r in music.warehouse_load(spark, data_dir).collect()}
    assert got == ledger
    for table in ["artists", "genres", "artist_genres", "albums", "tracks"]:
        rows = {tuple(r) for r in getattr(music, f"store_{table}")(spark, data_dir).collect()}
        assert rows == set(store[table].values()), table
