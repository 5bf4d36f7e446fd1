"""Extraction: saved API pages -> dated snapshot files, and related reports.

Reads ``artist_pages``, ``album_pages``, ``track_pages`` and ``album_rows``
from a folder of Parquet tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import complete_date
from strata.operators import nested
from strata.session import scratch_dir
from strata.sources.snapshots import read_partitioned_snapshots, read_snapshots, write_snapshot
from strata.specs import FEED_COLUMNS

# Date stamped on extracted snapshots unless another is given.
DEFAULT_RUN_DATE = dt.date(2024, 3, 7)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def extract_to_snapshots(artist_pages: DataFrame, album_pages: DataFrame, track_pages: DataFrame,
                         out_dir: str, run_date: dt.date) -> DataFrame:
    """Write the three dated snapshots and report the rows each holds.

    Albums and top tracks are kept only for pages requested for a followed
    artist. Each snapshot is a dataset folder ``<entity>_<yyyy_MM_dd>.csv``
    in the snapshot dialect; the report is read back from the written files.
    """
    spark = artist_pages.sparkSession
    feeds = {
        "artists": nested.flatten_artists(artist_pages),
        "albums": nested.flatten_albums(nested.followed_pages(album_pages, artist_pages)),
        "tracks": nested.flatten_tracks(nested.followed_pages(track_pages, artist_pages)),
    }
    stamp = run_date.strftime("%Y_%m_%d")
    names = {entity: f"{entity}_{stamp}.csv" for entity in feeds}
    written = []
    for entity, df in feeds.items():
        cols = FEED_COLUMNS[entity]
        path = f"{out_dir}/{names[entity]}"
        write_snapshot(df.select(*[F.col(c).cast("string") for c in cols]), path)
        back = read_snapshots(spark, [(path, "#".join(cols))], cols, multi_line=True)
        written.append(back.select(F.lit(entity).alias("entity")))
    counts = (written[0].unionByName(written[1]).unionByName(written[2])
              .groupBy("entity").agg(F.count(F.lit(1)).alias("rows")))
    # Every written file gets a row, an empty one included.
    files = spark.createDataFrame(list(names.items()), "entity string, file_name string")
    return (files.join(counts, "entity", "left")
            .select("entity", "file_name", F.coalesce("rows", F.lit(0)).alias("rows")))


def extract_snapshots(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Saved pages -> artists, albums and tracks snapshot files in a new folder."""
    out = scratch_dir(spark, "snapshots")
    return extract_to_snapshots(_read(spark, data_dir, "artist_pages"), _read(spark, data_dir, "album_pages"),
                                _read(spark, data_dir, "track_pages"), out, run_date)


def flatten_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist snapshot rows: one per artist item and genre."""
    return nested.flatten_artists(_read(spark, data_dir, "artist_pages"))


def flatten_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album snapshot rows: one per album item on every album page."""
    return nested.flatten_albums(_read(spark, data_dir, "album_pages"))


def flatten_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track snapshot rows: one per track on every track page."""
    return nested.flatten_tracks(_read(spark, data_dir, "track_pages"))


def followed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every followed artist."""
    return nested.followed_ids(_read(spark, data_dir, "artist_pages"))


def followed_album_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album pages requested for a followed artist, unchanged."""
    return nested.followed_pages(_read(spark, data_dir, "album_pages"), _read(spark, data_dir, "artist_pages"))


def followed_track_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-track pages requested for a followed artist, with their track counts."""
    pages = nested.followed_pages(_read(spark, data_dir, "track_pages"), _read(spark, data_dir, "artist_pages"))
    return pages.select("page_id", "fetched_ts", "requested_artist_id", F.size("tracks").cast("int").alias("tracks"))


def round_trip_rows(rows: DataFrame, out_dir: str, entity: str = "albums") -> DataFrame:
    """Write feed rows as snapshot CSV, one folder per ``file_path``, and read them back."""
    cols = FEED_COLUMNS[entity]
    write_snapshot(rows.select("file_path", *cols), out_dir, partition_by=["file_path"])
    return read_partitioned_snapshots(rows.sparkSession, out_dir, cols, "file_path", multi_line=True)


def snapshot_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The album feed rows after a write and read in the snapshot dialect."""
    return round_trip_rows(_read(spark, data_dir, "album_rows"), scratch_dir(spark, "round-trip"))


def album_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw release date text with the date it completes to."""
    dates = _read(spark, data_dir, "album_rows").select("release_date").where(F.col("release_date").isNotNull())
    return dates.distinct().select("release_date", complete_date("release_date").alias("release_dt"))
