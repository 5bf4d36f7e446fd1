"""Manifest routing and header validation edge cases."""

import datetime as dt
import hashlib

from strata.operators.manifest import assign_load_ids, batch_fingerprint, pending_files, prepare_manifest


def _manifest(spark, rows):
    return spark.createDataFrame(rows, "file_path string, arrived_ts timestamp, header string")


def test_header_validation_edge_cases(spark):
    t = dt.datetime(2024, 3, 1)
    rows = [
        ("in/artists_2024_03_01.csv/p.csv", t, "followers#id#genre#name#popularity"),
        ("in/artists_2024_03_02.csv/p.csv", t, "genre#name#id#popularity#followers#genre"),
        ("in/albums_2024_03_01.csv/p.csv", t, "name#album_id#release_date#artist_id#extra"),
        ("in/songs_2024_03_01.csv/p.csv", t, "track_id"),
        ("in/tracks_2024_03_01.csv/p.csv", t, "Track_id#track_name#popularity#duration_ms#album_id#artist_id"),
    ]
    got = {r.file_path.split("/")[1]: (r.valid, r.missing, r.extra)
           for r in prepare_manifest(_manifest(spark, rows)).collect()}
    assert got == {
        "artists_2024_03_01.csv": (True, [], []),
        "artists_2024_03_02.csv": (False, [], []),
        "albums_2024_03_01.csv": (False, ["total_tracks"], ["extra"]),
        "songs_2024_03_01.csv": (False, [], ["track_id"]),
        "tracks_2024_03_01.csv": (False, ["track_id"], ["Track_id"]),
    }


def test_load_ids_follow_poll_then_path(spark):
    t1, t2 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    rows = [("b", t2, ""), ("a", t2, ""), ("z", t1, ""), ("c", t1, "")]
    got = {r.file_path: r.data_load_id for r in assign_load_ids(_manifest(spark, rows)).collect()}
    assert got == {"c": 1, "z": 2, "a": 3, "b": 4}
    fp = {r.arrived_ts: (r.files, r.fingerprint) for r in batch_fingerprint(_manifest(spark, rows)).collect()}
    assert fp == {t1: (2, hashlib.md5(b"c-z").hexdigest()), t2: (2, hashlib.md5(b"a-b").hexdigest())}


def test_pending_counts_in_progress_and_failed(spark):
    t = dt.datetime(2024, 3, 1)
    manifest = _manifest(spark, [("a", t, ""), ("b", t, ""), ("c", t, ""), ("d", t, "")])
    ledger = spark.createDataFrame([("a", "finished"), ("b", "in progress"), ("c", "failed")],
                                   "file_path string, status string")
    assert sorted(r.file_path for r in pending_files(manifest, ledger).collect()) == ["b", "c", "d"]
