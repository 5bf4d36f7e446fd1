"""Repairing the store after late snapshots, and figures kept up to date with every load."""

import datetime as dt
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import warehouse_model as model
from strata.plans import music
from test_random_loads import build

COLUMNS = {"artists": ["artist_id", "artist_src_id", "artist_nm", "artist_popularity", "artist_followers"],
           "albums": ["album_id", "artist_id", "album_src_id", "album_nm", "release_dt", "total_tracks"],
           "tracks": ["track_id", "album_id", "artist_id", "track_src_id", "track_nm", "track_popularity", "duration_ms"]}


def deliver_in_date_order(data_dir):
    """Let every snapshot arrive on its own date."""
    files = pq.read_table(f"{data_dir}/snapshot_files.parquet")
    rows = [{**f, "arrived_ts": dt.datetime.combine(model.snapshot_info(f["file_path"])[1], dt.time(), dt.timezone.utc)} for f in files.to_pylist()]
    pq.write_table(pa.Table.from_pylist(rows, schema=files.schema), f"{data_dir}/snapshot_files.parquet")


@pytest.mark.parametrize("seed", [2, 21])
def test_rebuild_in_date_order_lists_what_changes(spark, tmp_path, seed):
    data_dir = build(tmp_path, seed)
    got = Counter(tuple(r) for r in music.rebuild_in_date_order(spark, data_dir).collect())
    _, old, _ = model.replay(data_dir)
    deliver_in_date_order(data_dir)
    _, new, _ = model.replay(data_dir)
    want = Counter()
    for table, columns in COLUMNS.items():
        source = columns.index(f"{table[:-1]}_src_id")
        for key, row in new[table].items():
            want.update((table, row[source], c, None if a is None else str(a), None if b is None else str(b))
                        for c, a, b in zip(columns, old[table][key], row) if a != b)
    assert want and got == want


def test_catalog_figures_equal_a_recount_after_every_batch(spark, tmp_path):
    data_dir = build(tmp_path, 7)
    got = {(r.arrived_ts, r.artist_src_id): tuple(r)[2:] for r in music.artist_catalog_growth(spark, data_dir).collect()}
    assert len(got) == music.artist_catalog_growth(spark, data_dir).count()  # nothing is counted twice
    want, before = {}, {}
    for poll in sorted({f["arrived_ts"] for f in model.manifest(data_dir)}):
        _, store, _ = model.replay(data_dir, until=poll.replace(tzinfo=None) + dt.timedelta(seconds=1))
        now = {}
        for key, artist in store["artists"].items():
            tracks = [t for t in store["tracks"].values() if t[2] == key]
            albums = sum(1 for k, a in store["albums"].items() if a[1] == key and k != "-1")
            now[artist[1]] = (albums, len(tracks), sum(t[6] or 0 for t in tracks))
        at = poll.replace(tzinfo=None)
        want.update({(at, a): n for a, n in now.items() if n != before.get(a, (0, 0, 0))})
        before = now
    assert got == want
