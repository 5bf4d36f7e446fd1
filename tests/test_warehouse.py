"""The warehouse load against a plain-Python replay of the same rules."""

import pytest

import warehouse_model as model
from strata.plans import music


def _rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module", params=["small", "odd"])
def loaded(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, model.replay(data_dir)


def test_ledger(spark, loaded):
    data_dir, (ledger, _, _) = loaded
    got = {r.file_path: (r.data_load_id, r.status) for r in music.warehouse_load(spark, data_dir).collect()}
    assert got == ledger


@pytest.mark.parametrize("table", ["artists", "genres", "artist_genres", "albums", "tracks"])
def test_store_tables(spark, loaded, table):
    data_dir, (_, store, _) = loaded
    got = _rows(getattr(music, f"store_{table}")(spark, data_dir))
    assert got == set(store[table].values())


def test_change_counts(spark, loaded):
    data_dir, (_, _, stats) = loaded
    got = {r.arrived_ts: (r.inserted, r.updated, r.unchanged)
           for r in music.classify_artist_changes(spark, data_dir).collect()}
    want = {s["arrived_ts"].replace(tzinfo=None): (s["artists"]["insert"], s["artists"]["update"],
                                                   s["artists"]["unchanged"])
            for s in stats if "artists" in s}
    assert got == want


def test_unresolved_parents(spark, loaded):
    data_dir, (_, _, stats) = loaded
    got = {(r.arrived_ts, r.edge): (r.staged_rows, r.unknown)
           for r in music.unresolved_parents(spark, data_dir).collect()}
    want = {(s["arrived_ts"].replace(tzinfo=None), e): s[e]
            for s in stats for e in ("albums_artist", "tracks_album", "tracks_artist") if e in s}
    assert got == want


def test_audits_are_clean(spark, loaded):
    data_dir, _ = loaded
    for r in music.audit_primary_keys(spark, data_dir).collect():
        assert r.null_keys == 0 and r.repeated_keys == 0
    for r in music.audit_foreign_keys(spark, data_dir).collect():
        assert r.orphans == 0
