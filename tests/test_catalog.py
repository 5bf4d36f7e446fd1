"""Catalogs: entities loaded from their description alone."""

import pytest
from pyspark.sql import functions as F

from strata.plans import files
from strata.specs import MUSIC, Catalog, Entity, Made, StoreTable


def refers_to(name, *parents):
    columns = {f"{name}_id": Made("id", "key")} | {f"{p}_ref": Made(f"{p}_id", "key", p) for p in parents}
    return Entity(("id", *[f"{p}_id" for p in parents]), {name: StoreTable(columns, keys=(f"{name}_id",), hashed_keys=tuple(columns))})


def test_entities_come_after_their_parents():
    catalog = Catalog({n: refers_to(n, *p) for n, p in {"d": "bc", "c": "a", "b": "a", "a": ""}.items()})
    order = [*catalog.entities]
    assert order[0] == "a" and order[-1] == "d" and set(catalog.parents) == {"a", "b", "c"}
    assert [*MUSIC.entities] == ["artists", "albums", "tracks"] and MUSIC.parents == ["artists", "albums"]


@pytest.mark.parametrize("entities, message", [
    ({"a": refers_to("a", "b"), "b": refers_to("b", "c"), "c": refers_to("c", "a")}, "cycle"),
    ({"a": refers_to("a", "a")}, "cycle"),
    ({"a": refers_to("a", "x")}, "no entity"),
    ({**MUSIC.entities, "x": refers_to("x", "artist_genres")}, "several columns"),
    ({"a": refers_to("a"), "b": refers_to("a")}, "same name"),
])
def test_wrong_catalogs_are_refused(entities, message):
    with pytest.raises(ValueError, match=message):
        Catalog(entities)


def test_track_credits_equal_the_pages(spark, small):
    followed = {i.id for p in spark.read.parquet(f"{small}/artist_pages.parquet").collect() for i in p.artists["items"] or []}
    names = {r.artist_src_id: r.artist_nm for r in files.load_api_pages(spark, small).collect()}
    expected = {(t.id or "", a.id or "", names.get(a.id or "", "-1")) for p in spark.read.parquet(f"{small}/track_pages.parquet").collect()
                if p.requested_artist_id in followed for t in p.tracks or [] for a in t.artists or []}
    found = files.load_track_credits(spark, small).collect()
    assert {(r.track_src_id, r.artist_src_id, r.artist_nm) for r in found} == expected and len(found) == len(expected)
    assert all(r.track_nm is not None for r in found)
