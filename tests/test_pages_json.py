"""Saved responses read as JSON with declared page schemas, then flattened.

The pages are made up for the test.
"""

import json

from strata.operators import nested
from strata.sources.pages import ARTIST_PAGE, TRACK_PAGE, json_page_items, read_json_pages


def test_artist_pages_from_json_flatten(spark, tmp_path):
    pages = [
        {"artists": {"items": [
            {"id": "A1", "name": "Ёлка", "popularity": 50, "followers": {"total": 10}, "genres": ["pop", "rock"]},
            {"id": "A2", "name": "No genres", "popularity": None, "followers": None, "genres": []},
        ]}},
        {"artists": {"items": [{"id": "A1", "name": "Ёлка", "popularity": 51, "followers": {"total": 11},
                                "genres": ["pop"]}]}},
        {"artists": {"items": []}},
    ]
    (tmp_path / "artists.json").write_text("\n".join(json.dumps(p, ensure_ascii=False) for p in pages),
                                           encoding="utf-8")
    df = read_json_pages(spark, str(tmp_path / "artists.json"), ARTIST_PAGE)
    got = sorted(tuple(r) for r in nested.flatten_artists(df).collect())
    assert got == [("pop", "Ёлка", "A1", 50, 10), ("pop", "Ёлка", "A1", 51, 11), ("rock", "Ёлка", "A1", 50, 10)]
    assert sorted(r.id for r in nested.followed_ids(df).collect()) == ["A1", "A2"]
    assert json_page_items(df, "artists.items").count() == 3


def test_track_pages_from_json_keep_first_artist(spark, tmp_path):
    page = {"tracks": [
        {"id": "T1", "name": 'He said "go"', "popularity": 3, "duration_ms": 1000, "album": {"id": "B1"},
         "artists": [{"id": "A1"}, {"id": "A2"}]},
        {"id": "T2", "name": "Solo", "popularity": None, "duration_ms": None, "album": None, "artists": []},
    ]}
    (tmp_path / "tracks.json").write_text(json.dumps(page), encoding="utf-8")
    df = read_json_pages(spark, str(tmp_path / "tracks.json"), TRACK_PAGE)
    got = sorted(tuple(r) for r in nested.flatten_tracks(df).collect())
    assert got == [("T1", 'He said "go"', 3, 1000, "B1", "A1"), ("T2", "Solo", None, None, None, None)]
