"""Warehouse loads that start from snapshot files rather than from split fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import nested
from strata.operators.manifest import prepare_manifest
from strata.plans.pages import DEFAULT_RUN_DATE, extract_to_snapshots
from strata.plans.warehouse import Warehouse
from strata.session import scratch_dir
from strata.sources.feeds import CsvFeeds, LineFeeds
from strata.sources.snapshots import file_manifest, write_snapshot
from strata.specs import CREDITS, MUSIC, Catalog


def _line_feeds(spark: SparkSession, data_dir: str) -> LineFeeds:
    return LineFeeds(spark.read.parquet(f"{data_dir}/snapshot_lines.parquet"), scratch_dir(spark, "snapshot-rows"))


def malformed_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with a valid header and a row of the wrong width, each of which a load fails as a whole."""
    feeds = _line_feeds(spark, data_dir)
    valid = prepare_manifest(feeds.manifest()).where("valid").select("file_path")
    return feeds.widths().where("bad_rows > 0").join(valid, "file_path", "left_semi")


def load_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw snapshot files; every stored track with the album and artist it points to."""
    feeds = _line_feeds(spark, data_dir)
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse-files"))
    warehouse.load(feeds.manifest(), feeds)
    albums = warehouse.read("albums").select("album_id", "album_nm", "release_dt")
    artists = warehouse.read("artists").select("artist_id", "artist_nm")
    return warehouse.read("tracks").join(albums, "album_id", "left").join(artists, "artist_id", "left").select(
        "track_src_id", "track_nm", "track_popularity", "duration_ms", "album_nm", "release_dt", "artist_nm", "data_load_id")


def _extracted(spark: SparkSession, data_dir: str, folder: str) -> list[DataFrame]:
    """Write the snapshots of all saved pages below ``folder``; returns the artist, album and track pages."""
    pages = [spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("artist_pages", "album_pages", "track_pages")]
    extract_to_snapshots(*pages, f"{folder}/incoming", DEFAULT_RUN_DATE)
    return pages


def _loaded(spark: SparkSession, folder: str, catalog: Catalog = MUSIC) -> Warehouse:
    """Load the snapshots below ``folder``, which were written together, as one batch into an empty store."""
    found = file_manifest(spark, f"{folder}/incoming/*.csv")
    manifest = found.withColumn("arrived_ts", F.lit(DEFAULT_RUN_DATE).cast("timestamp"))
    warehouse = Warehouse(spark, f"{folder}/warehouse", catalog)
    warehouse.load(manifest, CsvFeeds(spark, {r.file_path: r.header for r in found.collect()}, multi_line=True))
    return warehouse


def load_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved pages to snapshot files to the store; every stored artist with its genres, albums and tracks counted."""
    folder = scratch_dir(spark, "pages")
    _extracted(spark, data_dir, folder)
    warehouse = _loaded(spark, folder)

    def counted(table: str, name: str) -> DataFrame:
        rows = warehouse.read(table)
        rows = rows.where("album_id != '-1'") if table == "albums" else rows
        return rows.groupBy("artist_id").agg(F.count(F.lit(1)).alias(name))

    artists = warehouse.read("artists")
    for table, name in [("artist_genres", "genres"), ("albums", "albums"), ("tracks", "tracks")]:
        artists = artists.join(counted(table, name), "artist_id", "left")
    return artists.fillna(0, ["genres", "albums", "tracks"]).select(
        "artist_src_id", "artist_nm", "artist_popularity", "artist_followers", "genres", "albums", "tracks")


def load_track_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the artists credited on each track beside the three feeds; every credit with the names that it points to.

    The load learns of the fourth feed from its description alone.
    """
    folder = scratch_dir(spark, "credits")
    artist_pages, _, track_pages = _extracted(spark, data_dir, folder)
    credits = nested.flatten_credits(nested.followed_pages(track_pages, artist_pages))
    write_snapshot(credits, f"{folder}/incoming/credits_{DEFAULT_RUN_DATE:%Y_%m_%d}.csv")
    warehouse = _loaded(spark, folder, MUSIC.extended("credits", CREDITS))
    return (warehouse.read("credits").join(warehouse.read("tracks").select("track_id", "track_nm"), "track_id", "left")
            .join(warehouse.read("artists").select("artist_id", "artist_nm"), "artist_id", "left")
            .select("track_src_id", "artist_src_id", "track_nm", "artist_nm"))
