"""A plain-Python replay of the warehouse load, used as a test oracle.

It follows the load rules directly with dictionaries: batches by arrival
poll, load ids by poll then path, newest snapshot wins within a batch, and a
type-1 upsert (insert-only for genres and the bridge).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import pyarrow.parquet as pq

FEEDS = {
    "artists": ["genre", "name", "id", "popularity", "followers"],
    "albums": ["name", "album_id", "release_date", "total_tracks", "artist_id"],
    "tracks": ["track_id", "track_name", "popularity", "duration_ms", "album_id", "artist_id"],
}
TABLES = {"artists": "artist_rows", "albums": "album_rows", "tracks": "track_rows"}


def md5(s):
    return None if s is None else hashlib.md5(s.encode("utf-8")).hexdigest()


def trim(s):
    return None if s is None else s.strip(" ")


def to_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def hdif(vals, do_trim=True):
    if any(v is None for v in vals):
        return None
    return md5("".join((trim(v) if do_trim else v) + "|" for v in vals))


def complete_date(s):
    if s is None:
        return None
    t = s.strip(" ")
    if re.fullmatch(r"[0-9]{4}", t):
        t += "-01-01"
    elif re.fullmatch(r"[0-9]{4}-[0-9]{2}", t):
        t += "-01"
    elif not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    if t.startswith("0000"):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def snapshot_info(path):
    m = re.search(r"([^/]+\.csv)/[^/]+$", path) or re.search(r"([^/]+\.csv)$", path)
    name = m.group(1)
    entity = name.split("_", 1)[0]
    try:
        day = dt.datetime.strptime(name[-14:-4], "%Y_%m_%d").date()
    except ValueError:
        day = None
    return entity, day


def nk(v):
    """Sort key placing NULL below every value, as Spark's max over structs does."""
    return (0,) if v is None else (1, v)


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def manifest(data_dir):
    files = sorted(read(data_dir, "snapshot_files"), key=lambda r: (r["arrived_ts"], r["file_path"]))
    out = []
    for i, r in enumerate(files, start=1):
        entity, day = snapshot_info(r["file_path"])
        header = r["header"].split("#")
        cols = FEEDS.get(entity)
        valid = cols is not None and sorted(header) == sorted(cols)
        out.append(dict(r, data_load_id=i, entity=entity, snapshot_date=day, valid=valid))
    return out


UNKNOWN = {
    "artists": ("-1", "-1", "-1", -1, -1, "-1", -1),
    "albums": ("-1", "-1", "-1", "-1", None, -1, "-1", -1),
}


def replay(data_dir, until=None):
    """Return (ledger, store, per-batch stats) after loading every poll."""
    files = manifest(data_dir)
    if until is not None:
        files = [f for f in files if f["arrived_ts"].replace(tzinfo=None) < until]
    rows = {e: {} for e in FEEDS}
    for e, t in TABLES.items():
        for r in read(data_dir, t):
            rows[e].setdefault(r["file_path"], []).append(tuple(r[c] for c in FEEDS[e]))
    store = {"artists": {"-1": UNKNOWN["artists"]}, "albums": {"-1": UNKNOWN["albums"]},
             "genres": {}, "artist_genres": {}, "tracks": {}}
    stats = []
    polls = sorted({f["arrived_ts"] for f in files})
    for poll in polls:
        batch = [f for f in files if f["arrived_ts"] == poll and f["valid"]]
        by_entity = {e: [f for f in batch if f["entity"] == e] for e in FEEDS}

        def stage(entity, fn):
            out = set()
            for f in by_entity[entity]:
                for r in rows[entity].get(f["file_path"], []):
                    for s in fn(dict(zip(FEEDS[entity], r))):
                        out.add(s + (f["data_load_id"],))
            return out

        dates = {f["data_load_id"]: f["snapshot_date"] for f in batch}

        def winners(staged, nkeys):
            best = {}
            for s in staged:
                key = s[:nkeys]
                if any(k is None for k in key):
                    continue
                hd, lid = s[-2], s[-1]
                order = (nk(dates[lid]), lid, nk(hd)) + tuple(nk(v) for v in s[nkeys:-2])
                if key not in best or order > best[key][0]:
                    best[key] = (order, s)
            return {k: v[1] for k, v in best.items()}

        def upsert(table, staged, nkeys, append_only=False):
            counts = {"insert": 0, "update": 0, "unchanged": 0}
            for key, s in winners(staged, nkeys).items():
                k = key if nkeys > 1 else key[0]
                cur = store[table].get(k)
                if cur is None:
                    store[table][k] = s
                    counts["insert"] += 1
                elif append_only:
                    counts["unchanged"] += 1
                elif cur[-2] != s[-2]:
                    store[table][k] = s
                    counts["update"] += 1
                else:
                    counts["unchanged"] += 1
            return counts

        stat = {"arrived_ts": poll}
        if by_entity["artists"]:
            art = stage("artists", lambda r: [(md5(r["id"]), r["id"], r["name"], to_int(r["popularity"]),
                                               to_int(r["followers"]),
                                               hdif([r["name"], r["popularity"], r["followers"]]))])
            gen = stage("artists", lambda r: [(md5(r["genre"]), r["genre"], hdif([r["genre"]]))]
                        if r["genre"] is not None else [])
            bri = stage("artists", lambda r: [(md5(r["genre"]), md5(r["id"]), hdif([r["genre"], r["id"]], False))]
                        if r["genre"] is not None and r["id"] is not None else [])
            stat["artists"] = upsert("artists", art, 1)
            upsert("genres", gen, 1, True)
            upsert("artist_genres", bri, 2, True)
        if by_entity["albums"]:
            keys = set(store["artists"])
            alb = stage("albums", lambda r: [(md5(r["album_id"]),
                                              md5(r["artist_id"]) if md5(r["artist_id"]) in keys else "-1",
                                              r["album_id"], r["name"], complete_date(r["release_date"]),
                                              to_int(r["total_tracks"]),
                                              hdif([r["artist_id"], r["name"], r["release_date"], r["total_tracks"]]))])
            stat["albums_artist"] = (len(alb), sum(1 for a in alb if a[1] == "-1"))
            upsert("albums", alb, 1)
        if by_entity["tracks"]:
            akeys, bkeys = set(store["artists"]), set(store["albums"])

            def track(r):
                al = md5(r["album_id"]) if md5(r["album_id"]) in bkeys else "-1"
                ar = md5(r["artist_id"]) if md5(r["artist_id"]) in akeys else "-1"
                return [(md5(r["track_id"]), al, ar, r["track_id"], r["track_name"], to_int(r["popularity"]),
                         to_int(r["duration_ms"]), hdif([ar, al, r["track_name"], r["popularity"], r["duration_ms"]]))]
            trk = stage("tracks", track)
            stat["tracks_album"] = (len(trk), sum(1 for t in trk if t[1] == "-1"))
            stat["tracks_artist"] = (len(trk), sum(1 for t in trk if t[2] == "-1"))
            upsert("tracks", trk, 1)
        stats.append(stat)
    ledger = {f["file_path"]: (f["data_load_id"], "finished" if f["valid"] else "failed") for f in files}
    return ledger, store, stats
