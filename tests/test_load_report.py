"""The load report agrees with the replay model's change counts."""

import warehouse_model as model
from strata.plans import music


def test_artist_rows_of_load_report(spark, small):
    _, store, stats = model.replay(small)
    rows = music.load_report(spark, small).collect()
    got = {r.arrived_ts: (r.inserted, r.updated, r.unchanged) for r in rows if r.table_name == "artists"}
    want = {s["arrived_ts"].replace(tzinfo=None): (s["artists"]["insert"], s["artists"]["update"],
                                                   s["artists"]["unchanged"]) for s in stats if "artists" in s}
    assert got == want
    genres = sum(r.inserted for r in rows if r.table_name == "genres")
    assert genres == len(store["genres"])


def test_genre_profile_and_top_tracks_follow_the_store(spark, small):
    _, store, _ = model.replay(small)
    artists = {k: v for k, v in store["artists"].items() if k != "-1"}
    pairs = {(g, a) for g, a in store["artist_genres"]}
    want = {}
    for gid, genre in store["genres"].items():
        members = [artists[a] for g, a in pairs if g == gid and a in artists]
        pops = [m[3] for m in members if m[3] is not None]
        want[genre[1]] = (len(members), (sum(pops) / len(pops)) if pops else None)
    got = {r.genre_nm: (r.artists, r.mean_popularity) for r in music.genre_profile(spark, small).collect()}
    assert got.keys() == want.keys()
    for g, (n, mean) in want.items():
        assert got[g][0] == n and (mean is None or abs(got[g][1] - mean) < 1e-9)

    tracks = [t for t in store["tracks"].values() if t[2] != "-1" and t[2] in artists]
    by_artist = {}
    for t in tracks:
        by_artist.setdefault(t[2], []).append(t)
    want_top = set()
    for a, ts in by_artist.items():
        ranked = sorted(ts, key=lambda t: (t[5] is None, -(t[5] or 0), t[3]))[:3]
        want_top |= {(artists[a][1], i + 1, t[3]) for i, t in enumerate(ranked)}
    got_top = {(r.artist_src_id, r.rank, r.track_src_id) for r in music.top_tracks_per_artist(spark, small).collect()}
    assert got_top == want_top


def test_change_feed_replays_to_the_store(spark, small):
    feed = sorted(music.artist_change_feed(spark, small).collect(), key=lambda r: r.arrived_ts)
    rebuilt = {}
    for r in feed:
        rebuilt[r.artist_id] = tuple(r)[2:]
    store = {r.artist_id: tuple(r) for r in music.store_artists(spark, small).collect() if r.artist_id != "-1"}
    assert rebuilt == store
    counts = {r.arrived_ts: r.inserted + r.updated for r in music.classify_artist_changes(spark, small).collect()}
    per_batch = {}
    for r in feed:
        per_batch[r.arrived_ts] = per_batch.get(r.arrived_ts, 0) + 1
    assert per_batch == {k: v for k, v in counts.items() if v}
