"""Load rules on small hand-built snapshot tables.

Every row here is made up for the test: a handful of artists, albums and
tracks in dated snapshot files delivered at chosen polls.
"""

import datetime as dt
import hashlib
import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata.plans import music, runs

ART = ["genre", "name", "id", "popularity", "followers"]
ALB = ["name", "album_id", "release_date", "total_tracks", "artist_id"]
TRK = ["track_id", "track_name", "popularity", "duration_ms", "album_id", "artist_id"]
_counter = itertools.count()


def md5(s):
    return hashlib.md5(s.encode()).hexdigest()


def poll(day, hour=6):
    return dt.datetime(2024, 3, day, hour, 0, 5, tzinfo=dt.timezone.utc)


def build(tmp_path, files):
    """files: list of (entity, yyyy_mm_dd, poll, rows, header or None)."""
    root = tmp_path / f"tables{next(_counter)}"
    root.mkdir()
    manifest, feeds = [], {"artists": [], "albums": [], "tracks": []}
    cols = {"artists": ART, "albums": ALB, "tracks": TRK}
    for entity, day, at, rows, header in files:
        path = f"incoming/{entity}_{day}.csv/part-00000.csv"
        manifest.append({"file_path": path, "arrived_ts": at, "header": header or "#".join(cols[entity])})
        for r in rows:
            feeds[entity].append({"file_path": path, **dict(zip(cols[entity], r))})
    pq.write_table(pa.Table.from_pylist(manifest, schema=pa.schema(
        [("file_path", pa.string()), ("arrived_ts", pa.timestamp("us", tz="UTC")), ("header", pa.string())])),
        root / "snapshot_files.parquet")
    for entity, table in [("artists", "artist_rows"), ("albums", "album_rows"), ("tracks", "track_rows")]:
        schema = pa.schema([("file_path", pa.string())] + [(c, pa.string()) for c in cols[entity]])
        pq.write_table(pa.Table.from_pylist(feeds[entity], schema=schema), root / f"{table}.parquet")
    return str(root)


def artists(spark, d):
    return {r.artist_src_id: r for r in music.store_artists(spark, d).collect()}


def test_late_snapshot_wins_only_in_a_later_batch(spark, tmp_path):
    a1 = ("pop", "Old", "A1", "1", "10")
    a2 = ("pop", "New", "A1", "2", "20")
    together = build(tmp_path, [("artists", "2024_03_01", poll(3), [a1], None),
                                ("artists", "2024_03_02", poll(3), [a2], None)])
    assert artists(spark, together)["A1"].artist_nm == "New"
    apart = build(tmp_path, [("artists", "2024_03_02", poll(3), [a2], None),
                             ("artists", "2024_03_01", poll(4), [a1], None)])
    assert artists(spark, apart)["A1"].artist_nm == "Old"
    late = music.late_snapshot_overwrites(spark, apart).collect()
    assert [(r.artist_src_id, r.stored_snapshot_dt, r.newest_snapshot_dt) for r in late] == [
        ("A1", dt.date(2024, 3, 1), dt.date(2024, 3, 2))]


def test_unknown_parents_album_keeps_track_repairs(spark, tmp_path):
    alb = ("Album", "B1", "1999", "3", "A9")
    trk = ("T1", "Song", "5", "1000", "B1", "A9")
    d = build(tmp_path, [
        ("albums", "2024_03_01", poll(1), [alb], None), ("tracks", "2024_03_01", poll(1), [trk], None),
        ("artists", "2024_03_02", poll(2), [("pop", "Nine", "A9", "1", "1")], None),
        ("albums", "2024_03_02", poll(2), [alb], None), ("tracks", "2024_03_02", poll(2), [trk], None)])
    albums = {r.album_src_id: r for r in music.store_albums(spark, d).collect()}
    tracks = {r.track_src_id: r for r in music.store_tracks(spark, d).collect()}
    assert albums["B1"].artist_id == "-1"
    assert tracks["T1"].artist_id == md5("A9") and tracks["T1"].album_id == md5("B1")
    assert "-1" in albums and albums["-1"].release_dt is None


def test_trailing_space_is_no_change_but_date_precision_is(spark, tmp_path):
    d = build(tmp_path, [
        ("artists", "2024_03_01", poll(1), [("pop", "Name", "A1", "1", "1")], None),
        ("albums", "2024_03_01", poll(1), [("Al", "B1", "1999", "3", "A1")], None),
        ("artists", "2024_03_02", poll(2), [("pop", "Name ", "A1", "1", "1")], None),
        ("albums", "2024_03_02", poll(2), [("Al", "B1", "1999-01-01", "3", "A1")], None)])
    # Within a poll load ids follow the path: albums_... before artists_...
    a = artists(spark, d)["A1"]
    assert a.artist_nm == "Name" and a.data_load_id == 2
    b = {r.album_src_id: r for r in music.store_albums(spark, d).collect()}["B1"]
    assert b.data_load_id == 3 and b.release_dt == dt.date(1999, 1, 1)


def test_empty_value_and_missing_header_column(spark, tmp_path):
    d = build(tmp_path, [
        ("artists", "2024_03_01", poll(1), [("pop", "", "A1", "1", "1")], None),
        ("albums", "2024_03_01", poll(1), [("Al", "B1", "1999", None, "A1")],
         "name#album_id#release_date#artist_id")])
    a = artists(spark, d)["A1"]
    assert a.artist_nm == "" and a.hdif == md5("|1|1|")
    ledger = {r.file_path.split("/")[1]: r.status for r in music.warehouse_load(spark, d).collect()}
    assert ledger == {"artists_2024_03_01.csv": "finished", "albums_2024_03_01.csv": "failed"}
    assert music.store_albums(spark, d).count() == 1


def test_ties_in_one_file_pick_the_same_winner(spark, tmp_path):
    rows = [("pop", "Zed", "A1", "1", "1"), ("pop", "Amy", "A1", "2", "2"), ("rock", "Amy", "A1", "2", "2")]
    winners = set()
    for order in [rows, rows[::-1], [rows[1], rows[0], rows[2]]]:
        d = build(tmp_path, [("artists", "2024_03_01", poll(1), order, None)])
        winners.add(artists(spark, d)["A1"].hdif)
    assert len(winners) == 1


def test_unchanged_missing_and_stale_rows_are_kept(spark, tmp_path):
    d = build(tmp_path, [
        ("artists", "2024_03_01", poll(1), [("pop", "One", "A1", "1", "1"), ("rock", "Two", "A2", "1", "1")], None),
        ("artists", "2024_03_02", poll(2), [("jazz", "One", "A1", "1", "1")], None)])
    a = artists(spark, d)
    assert a["A1"].data_load_id == 1 and "A2" in a
    pairs = {(r.genre_id, r.artist_id) for r in music.store_artist_genres(spark, d).collect()}
    assert (md5("pop"), md5("A1")) in pairs and (md5("jazz"), md5("A1")) in pairs
    genres = {r.genre_nm: r.data_load_id for r in music.store_genres(spark, d).collect()}
    assert genres == {"pop": 1, "rock": 1, "jazz": 2}
    counts = {(r.genre_nm, r.artists) for r in music.artists_per_genre(spark, d).collect()}
    assert counts == {("pop", 1), ("rock", 1), ("jazz", 1)}


def test_ids_compare_byte_exact(spark, tmp_path):
    d = build(tmp_path, [("artists", "2024_03_01", poll(1),
                          [("pop", "x", "aB", "1", "1"), ("pop", "y", "Ab", "1", "1")], None),
                         ("albums", "2024_03_01", poll(1), [("Al", "B1", "1999", "3", "ab")], None)])
    assert set(artists(spark, d)) == {"aB", "Ab", "-1"}
    assert music.store_albums(spark, d).where("album_src_id = 'B1'").first().artist_id == "-1"


def test_reordered_header_binds_by_name_and_bad_values_are_audited(spark, tmp_path):
    long_name = "n" * 361
    d = build(tmp_path, [("artists", "2024_03_01", poll(1), [("pop", long_name, "A1", "abc", "5")],
                          "id#genre#popularity#followers#name")])
    a = artists(spark, d)["A1"]
    assert a.artist_nm == long_name and a.artist_popularity is None and a.artist_followers == 5
    audit = {(r.column_name, r.too_long, r.not_castable) for r in music.audit_columns(spark, d).collect()}
    assert audit == {("name", 1, 0), ("popularity", 0, 1)}


def test_pending_files_counts_unfinished(spark, tmp_path):
    d = build(tmp_path, [("artists", "2024_03_01", poll(1), [("pop", "x", "A1", "1", "1")], None),
                         ("albums", "2024_03_01", poll(1), [("Al", "B1", "1999", "3", "A1")], "name#album_id"),
                         ("artists", "2024_03_05", poll(5), [("pop", "x", "A1", "1", "1")], None)])
    got = {r.file_path.split("/")[1] for r in music.pending_files(spark, d, as_of=dt.datetime(2024, 3, 5, 6, 0, 5))
           .collect()}
    assert got == {"albums_2024_03_01.csv", "artists_2024_03_05.csv"}


@pytest.mark.parametrize("entity", ["artists"])
def test_repeated_rows_land_but_stage_once(spark, tmp_path, entity):
    row = ("pop", "x", "A1", "1", "1")
    d = build(tmp_path, [("artists", "2024_03_01", poll(1), [row, row, row], None)])
    counts = {r.file_path.split("/")[1]: r.rows_landed for r in music.load_row_counts(spark, d).collect()}
    assert counts == {"artists_2024_03_01.csv": 3}
    assert music.land_artists(spark, d).count() == 3
    assert music.stage_artists(spark, d).count() == 1
    dist = music.distinct_feed_rows(spark, d).first()
    assert (dist.rows, dist.distinct_rows, dist.removed) == (3, 1, 2)


def test_run_reports_on_empty_polls(spark, tmp_path):
    root = tmp_path / "runs"
    root.mkdir()
    pq.write_table(pa.Table.from_pylist([], schema=pa.schema(
        [("run_id", pa.string()), ("ts", pa.timestamp("us", tz="UTC")), ("state", pa.string())])),
        root / "job_polls.parquet")
    assert runs.state_durations(spark, str(root)).count() == 0
