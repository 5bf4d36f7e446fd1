"""Loads that go on, damaged stores, time zones and versions, on small made-up snapshots."""

import datetime as dt
import os
import shutil
import time

import pytest

from oracle import bag
from strata.functions import cast_int
from strata.operators.stage import lookup_key
from strata.plans import music
from strata.plans import warehouse as warehouse_module
from strata.plans.warehouse import Warehouse
from strata.session import scratch_dir
from test_scenarios import build, md5, poll


def day(n, name="x", at=None):
    return ("artists", f"2024_03_0{n}", at or poll(n), [("pop", name, f"A{n}", "1", "1")], None)


def test_new_files_reach_loads_and_reports(spark, tmp_path):
    folder = build(tmp_path, [day(1)])
    assert music.warehouse_load(spark, folder).count() == 1 and music.store_artists(spark, folder).count() == 2
    for name in os.listdir(more := build(tmp_path, [day(1), day(2)])):
        shutil.copy(f"{more}/{name}", f"{folder}/{name}")
    spark.catalog.refreshByPath(folder)
    assert music.warehouse_load(spark, folder).count() == 2 and music.store_artists(spark, folder).count() == 3


def test_changes_are_kept_once_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse_module, "COMPACT_AFTER", 3)
    names = ["a", "b", "b", "c", "d", "e"]
    folder = build(tmp_path, [("artists", f"2024_03_0{k}", poll(k), [("pop", n, "A1", "1", "1"), ("pop", "same", "A2", "1", "1")], None)
                              for k, n in enumerate(names, 1)])
    wh = Warehouse(spark, scratch_dir(spark, "compact"))
    wh.load(music.read_manifest(spark, folder), music.read_feeds(spark, folder))
    assert wh.full["artists"] and bag(wh.keys("artists").collect()) == bag([("-1",), (md5("A1"),), (md5("A2"),)])
    finished = [c for c, (phase, _) in sorted(wh.commits.items()) if phase == "finish"]
    found = [[r.artist_nm for r in wh.read("artists", c).where("artist_src_id = 'A1'").collect()] for c in finished]
    assert found == [[n] for n in names]
    assert wh.changes("artists").where("arrived_ts = timestamp'2024-03-03 06:00:05Z'").count() == 0
    assert wh.changes("artists").count() == 6


def test_history_and_coverage(spark, tmp_path):
    album = ("Al", "B1", "1999", "3", "A1")
    folder = build(tmp_path, [day(1), day(2), ("artists", "2024_03_03", poll(3), [("pop", "y", "A1", "1", "1")], None),
                              ("albums", "2024_03_01", poll(1), [album], None), ("albums", "2024_03_04", poll(4), [], None),
                              ("tracks", "2024_03_01", poll(1), [("T1", "s", "1", "1", "B1", "A1")], None)])
    utc = {r.written: r.replaced for r in music.store_history(spark, folder).where(f"row_key = '{md5('A1')}'")
           .selectExpr("date(written_ts) AS written", "date(replaced_ts) AS replaced").collect()}
    assert utc == {dt.date(2024, 3, 1): dt.date(2024, 3, 3), dt.date(2024, 3, 3): None}
    coverage = music.album_track_coverage(spark, folder).collect()
    assert [tuple(r) for r in coverage] == [("B1", 3, 1, 2)]
    stale = {tuple(r) for r in music.stale_store_rows(spark, folder).collect()}
    assert stale == {("artists", "A2", "x", dt.date(2024, 3, 2)), ("albums", "B1", "Al", dt.date(2024, 3, 1))}
    # An empty valid file has a row as well.
    unresolved = {(r.arrived_ts.day, r.edge): (r.staged_rows, r.unknown) for r in music.unresolved_parents(spark, folder).collect()}
    assert unresolved == {(1, "albums_artist"): (1, 0), (4, "albums_artist"): (0, 0), (1, "tracks_album"): (1, 0), (1, "tracks_artist"): (1, 0)}


def test_increment_of_the_first_batch(spark, tmp_path):
    rows = [("pop", "old", "A1", "1", "1")], [("pop", "new", "A1", "1", "1")]
    folder = build(tmp_path, [("artists", f"2024_03_0{k}", poll(5), r, None) for k, r in enumerate(rows, 1)])
    found = music.increment_artists(spark, folder).collect()
    assert sorted((r.rn, r.data_load_id, r.ds_artist_id) for r in found) == [(1, 2, None), (2, 1, None)]


@pytest.fixture
def new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_batches_do_not_depend_on_the_time_zone(spark, tmp_path, new_york):
    # Both polls are at 01:30 local time, before and after clocks are set back.
    first, second = (dt.datetime(2024, 11, 3, h, 30, tzinfo=dt.timezone.utc) for h in (5, 6))
    folder = build(tmp_path, [("artists", "2024_03_02", first, [("pop", "newer", "A1", "1", "1")], None),
                              ("artists", "2024_03_01", second, [("pop", "later", "A1", "1", "1")], None)])
    wh = music.load_warehouse(spark, folder)
    assert [ts for phase, ts in wh.commits.values() if phase == "finish"] == [first, second]
    assert [r.artist_nm for r in wh.read("artists").where("artist_src_id = 'A1'").collect()] == ["later"]
    marked = music.finish_loads(spark, folder).selectExpr("status", "unix_seconds(finished_ts) AS at").collect()
    assert all(r.status == "finished" and abs(r.at - time.time()) < 600 for r in marked)


def test_hot_parents_are_split(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("if(id % 3 > 0, 'hot', concat('p', id)) AS parent", "repeat(id, 20) AS filler")
    parents = rows.selectExpr("md5(parent) AS key").distinct()
    parents.write.parquet(str(tmp_path / "keys"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = lookup_key(rows, "parent", spark.read.parquet(str(tmp_path / "keys")), "found")
        found.write.format("noop").mode("overwrite").save()
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_line_break_is_no_part_of_an_integer(spark):
    found = spark.createDataFrame([("7\n",), ("7",), (" 7 ",)], "v string").select(cast_int("v").alias("v")).collect()
    assert [r.v for r in found] == [None, 7, 7]
