"""Flatten saved API pages into snapshot rows.

Pages hold arrays of item structs; ``explode`` turns them into rows without
leaving the JVM. Albums and tracks keep their first credited artist only, other
credits have rows of their own, and an artist without genres yields no artist row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_artists(artist_pages: DataFrame) -> DataFrame:
    """One row per artist item and genre: genre, name, id, popularity, followers."""
    items = artist_pages.select(F.explode("artists.items").alias("it"))
    return items.select(
        F.explode("it.genres").alias("genre"),
        F.col("it.name").alias("name"),
        F.col("it.id").alias("id"),
        F.col("it.popularity").cast("int").alias("popularity"),
        F.col("it.followers.total").cast("int").alias("followers"),
    )


def flatten_albums(album_pages: DataFrame) -> DataFrame:
    """One row per album item, crediting only its first listed artist."""
    items = album_pages.select(F.explode("items").alias("it"))
    return items.select(
        F.col("it.name").alias("name"),
        F.col("it.id").alias("album_id"),
        F.col("it.release_date").alias("release_date"),
        F.col("it.total_tracks").cast("int").alias("total_tracks"),
        F.get("it.artists", 0)["id"].alias("artist_id"),
    )


def flatten_tracks(track_pages: DataFrame) -> DataFrame:
    """One row per track with its album id and first credited artist."""
    items = track_pages.select(F.explode("tracks").alias("it"))
    return items.select(
        F.col("it.id").alias("track_id"),
        F.col("it.name").alias("track_name"),
        F.col("it.popularity").cast("int").alias("popularity"),
        F.col("it.duration_ms").cast("int").alias("duration_ms"),
        F.col("it.album.id").alias("album_id"),
        F.get("it.artists", 0)["id"].alias("artist_id"),
    )


def flatten_credits(track_pages: DataFrame) -> DataFrame:
    """One row per track and artist credited on it, in any place."""
    items = track_pages.select(F.explode("tracks").alias("it"))
    return items.select(F.col("it.id").alias("track_id"), F.explode("it.artists.id").alias("artist_id"))


def _artist_ids(artist_pages: DataFrame) -> DataFrame:
    """The ids on all followed-artist pages, repeats included."""
    return artist_pages.select(F.explode("artists.items.id").alias("id")).where(F.col("id").isNotNull())


def followed_ids(artist_pages: DataFrame) -> DataFrame:
    """Distinct ids of all followed artists, with or without genres."""
    return _artist_ids(artist_pages).distinct()


def followed_pages(pages: DataFrame, artist_pages: DataFrame, request_col: str = "requested_artist_id") -> DataFrame:
    """Pages requested for a followed artist, each page once (a semi join).

    The credited artists of the items play no part: a page counts by whom it
    was requested for.
    """
    ids = _artist_ids(artist_pages)
    return pages.join(ids, pages[request_col] == ids["id"], "left_semi")
