"""Music-catalog warehouse jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)``, reads the snapshot manifest
(``snapshot_files``) and the feed rows (``artist_rows``, ``album_rows``,
``track_rows``) from Parquet in that folder, and returns a DataFrame.

Reports on the final store tables use :class:`FinalStore`, which rebuilds
them in one Spark plan per table. Reports that need the load's own records
(ledger, landing, stage rows, changes per batch) use the incremental load,
which a session keeps per folder below its checkpoint folder and goes on with.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import cast_int, surrogate_key
from strata.functions.text import database_text
from strata.operators import audits
from strata.operators.manifest import assign_load_ids, batch_fingerprint, prepare_manifest
from strata.operators.manifest import pending_files as unfinished_files
from strata.operators.joins import broadcast_if_small, shuffled, small_table
from strata.operators.merge import increment_view
from strata.operators.stage import stage_table
from strata.plans.growth import FIGURES, CatalogFigures
from strata.plans.rebuild import changed_values, load_in_date_order, rebuild_table
from strata.plans.warehouse import Warehouse
from strata.session import scratch_dir
from strata.sources.feeds import TableFeeds
from strata.specs import FEED_COLUMNS, FINISHED, MUSIC, STORE_KEYS, STORE_SCHEMAS

_FEED_TABLES = {"artists": "artist_rows", "albums": "album_rows", "tracks": "track_rows"}

# Poll used by the pending-files report unless another is given.
DEFAULT_AS_OF = dt.datetime(2024, 3, 4, 12, 0, 0, tzinfo=dt.timezone.utc)

def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot file manifest: path, arrival poll and header of every file."""
    return spark.read.parquet(f"{data_dir}/snapshot_files.parquet").select("file_path", "arrived_ts", "header")


def read_feeds(spark: SparkSession, data_dir: str) -> TableFeeds:
    """The feed rows of every snapshot file, one table per entity."""
    return TableFeeds({e: spark.read.parquet(f"{data_dir}/{t}.parquet") for e, t in _FEED_TABLES.items()})


_loaded: dict[tuple[str, str, object], str] = {}


def load_warehouse(spark: SparkSession, data_dir: str, until: dt.datetime | None = None,
                   root: str | None = None) -> Warehouse:
    """Load the folder's snapshot files into a warehouse and return it.

    Without ``root`` the warehouse goes to a new folder below the checkpoint
    folder. Later calls of the same session go on with it and load the files
    that have arrived since.
    """
    memo = (spark.sparkContext.applicationId, data_dir, until)
    target = root or _loaded.get(memo) or scratch_dir(spark, "warehouse")
    wh = Warehouse(spark, target)
    wh.load(read_manifest(spark, data_dir), read_feeds(spark, data_dir), until=until, retry_failed=root is not None)
    if root is None:
        _loaded[memo] = target
    return wh


def input_version(spark: SparkSession, data_dir: str) -> tuple:
    """Names, sizes and times of the input files, which change when an input does."""
    found = []
    for table in ["snapshot_files", *_FEED_TABLES.values()]:
        meta = spark.read.parquet(f"{data_dir}/{table}.parquet").select(
            "_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time").alias("time"))
        found += [tuple(r) for r in meta.distinct().collect()]
    return tuple(sorted(found))


class FinalStore:
    """The store tables after loading every snapshot file, each rebuilt in one pass when it is first read.

    Equal to the incremental load's final tables, without a loop over polls. A
    session writes each table once below the checkpoint folder and reads it from
    there until an input changes.
    """

    _written: dict[tuple, str] = {}

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.memo = (spark.sparkContext.applicationId, data_dir, input_version(spark, data_dir))

    def __getitem__(self, table: str) -> DataFrame:
        folder = self._written.get((*self.memo, table))
        if folder is not None:
            try:
                return self.spark.read.schema(STORE_SCHEMAS[table]).parquet(folder)
            except AnalysisException:
                pass  # its folder is gone: rebuild
        folder = scratch_dir(self.spark, f"store-{table}")
        manifest, feeds = read_manifest(self.spark, self.data_dir), read_feeds(self.spark, self.data_dir)
        rebuild_table(self.spark, manifest, feeds, table).write.parquet(folder)
        self._written[(*self.memo, table)] = folder
        return self.spark.read.schema(STORE_SCHEMAS[table]).parquet(folder)


# ---- manifest reports -------------------------------------------------------
def parse_snapshot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity and snapshot date of each file, for routing."""
    return (prepare_manifest(read_manifest(spark, data_dir))
            .select("file_path", "snapshot_name", "entity", "snapshot_date"))


def validate_snapshot_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose header does not name exactly their entity's columns must fail."""
    return (prepare_manifest(read_manifest(spark, data_dir))
            .select("file_path", "valid", "missing", "extra"))


def batch_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per arrival poll, identified by a hash of its sorted file names."""
    return batch_fingerprint(read_manifest(spark, data_dir)).select("arrived_ts", "files", "fingerprint")


def _manifest_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_load_ids(prepare_manifest(read_manifest(spark, data_dir)))


_FILE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("data_load_id", T.IntegerType()),
    T.StructField("entity", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("valid", T.BooleanType()),
])


def _file_rows(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Every snapshot file with its load id, entity, date and validity (driver-side metadata)."""
    cols = _FILE_SCHEMA.fieldNames()
    return [tuple(r[c] for c in cols) for r in _manifest_with_ids(spark, data_dir).select(*cols).collect()]


def _valid_files(spark: SparkSession, data_dir: str, entity: str | None = None,
                 files: list[tuple] | None = None) -> DataFrame:
    """Valid snapshot files with load ids and dates, as a small broadcast table."""
    rows = [r for r in (files if files is not None else _file_rows(spark, data_dir))
            if r[4] and (entity is None or r[2] == entity)]
    return small_table(spark, rows, _FILE_SCHEMA)


def register_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ids for every file, polls in arrival order and paths ascending within a poll."""
    return _manifest_with_ids(spark, data_dir).select(
        "file_path", "data_load_id", F.col("arrived_ts").alias("registered_at_poll"))


# ---- one batch of all valid files (no prior store) --------------------------
def _all_valid_landing(spark: SparkSession, data_dir: str, entity: str,
                       files: list[tuple] | None = None) -> DataFrame:
    """Rows of every valid file of an entity, stamped with load ids, without writing."""
    m = _valid_files(spark, data_dir, entity, files)
    rows = spark.read.parquet(f"{data_dir}/{_FEED_TABLES[entity]}.parquet")
    return rows.join(m.select("file_path", "data_load_id"), "file_path").select(
        *FEED_COLUMNS[entity], "data_load_id")


def valid_rows(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Feed columns of every valid file of an entity, and the file's ``snapshot_dt``."""
    files = _valid_files(spark, data_dir, entity).select("file_path", F.col("snapshot_date").alias("snapshot_dt"))
    rows = spark.read.parquet(f"{data_dir}/{_FEED_TABLES[entity]}.parquet")
    return rows.join(files, "file_path").select(*FEED_COLUMNS[entity], "snapshot_dt")


def _written_keys(rows: DataFrame, source_id: str) -> DataFrame:
    """The distinct keys of ``rows`` as a written table, so joins with it can split hot keys."""
    folder = scratch_dir(rows.sparkSession, "keys")
    rows.select(surrogate_key(source_id).alias("key")).where("key IS NOT NULL").distinct().write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _staged(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stage rows of a store table from all valid files as one batch on an empty store."""
    files, table = _file_rows(spark, data_dir), MUSIC.tables[name]

    def landed(table_name: str) -> DataFrame:
        return _all_valid_landing(spark, data_dir, MUSIC.owners[table_name], files)

    parents = {}
    for made in table.parents.values():
        parent = MUSIC.tables[made.parent]
        parents[made.parent] = _written_keys(landed(made.parent), parent.columns[parent.keys[0]].source)
    return stage_table(table, landed(name), parents)


def stage_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct artist version and load; genre rows collapse."""
    return _staged(spark, data_dir, "artists")


def stage_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre dimension split out of the artist feed; artists without genres add nothing."""
    return _staged(spark, data_dir, "genres")


def stage_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist-genre bridge rows; neither part is trimmed."""
    return _staged(spark, data_dir, "artist_genres")


def stage_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed albums with completed dates and the artist resolved."""
    return _staged(spark, data_dir, "albums")


def stage_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tracks with album and artist resolved independently."""
    return _staged(spark, data_dir, "tracks")


def latest_artist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest snapshot values of each artist id, with the genres of that same file."""
    m = _valid_files(spark, data_dir, "artists")
    rows = (spark.read.parquet(f"{data_dir}/artist_rows.parquet")
            .join(m.select("file_path", "data_load_id", "snapshot_date"), "file_path"))
    best = (rows.groupBy("id")
            .agg(F.max(F.struct("snapshot_date", "data_load_id", "name", "popularity", "followers")).alias("w"))
            .select("id", "w.*"))
    genres = (rows.where(F.col("genre").isNotNull())
              .groupBy("id", "data_load_id").agg(F.sort_array(F.collect_set("genre")).alias("genres")))
    # Null-safe on the id, so rows without an id still find their file's genres.
    on = best["id"].eqNullSafe(genres["id"]) & (best["data_load_id"] == genres["data_load_id"])
    return (best.join(genres, on, "left")
            .select(best["id"], "name", "popularity", "followers", "snapshot_date",
                    F.coalesce("genres", F.array().cast("array<string>")).alias("genres")))


def distinct_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid file: rows, distinct rows (NULL equals NULL) and rows removed."""
    m = _valid_files(spark, data_dir).select("file_path")
    parts = []
    for entity, table in _FEED_TABLES.items():
        rows = spark.read.parquet(f"{data_dir}/{table}.parquet").join(m, "file_path", "left_semi")
        per_row = rows.groupBy("file_path", *FEED_COLUMNS[entity]).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_row.groupBy("file_path").agg(F.sum("n").alias("rows"),
                                                      F.count(F.lit(1)).alias("distinct_rows")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("file_path", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("removed"))


# ---- the load and its store tables -------------------------------------------
def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every snapshot file batch by batch; return the final ledger."""
    return load_warehouse(spark, data_dir).read("ledger").select("file_path", "data_load_id", "status")


def finish_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final status and marking time of every file after the load."""
    return load_warehouse(spark, data_dir).read("ledger").select("file_path", "status", "finished_ts")


def pending_files(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Files arrived by ``as_of`` and not finished, after loading the polls before it."""
    wh = load_warehouse(spark, data_dir, until=as_of)
    arrived = read_manifest(spark, data_dir).where(F.col("arrived_ts") <= F.lit(as_of))
    return unfinished_files(arrived, wh.read("ledger")).select("file_path", "arrived_ts")


def land_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artists landing table after the load."""
    return load_warehouse(spark, data_dir).landing("artists")


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed per snapshot file (0 for invalid and empty files)."""
    wh = load_warehouse(spark, data_dir)
    counts = None
    for entity in FEED_COLUMNS:
        c = wh.landing(entity).groupBy("data_load_id").agg(F.count(F.lit(1)).alias("rows_landed"))
        counts = c if counts is None else counts.unionByName(c)
    ledger = wh.read("ledger").select("file_path", "data_load_id")
    return (ledger.join(counts, "data_load_id", "left")
            .select("file_path", "data_load_id", F.coalesce("rows_landed", F.lit(0)).alias("rows_landed")))


def _store(table: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return FinalStore(spark, data_dir)[table].select(*STORE_SCHEMAS[table].fieldNames())
    run.__name__ = f"store_{table}"
    run.__doc__ = f"The {table} store table after loading every snapshot file."
    return run


store_artists = _store("artists")
store_genres = _store("genres")
store_artist_genres = _store("artist_genres")
store_albums = _store("albums")
store_tracks = _store("tracks")


def _changes_per_batch(wh: Warehouse, table: str) -> DataFrame:
    """Keys inserted, updated and unchanged by each batch that held valid files for ``table``."""
    keys = STORE_KEYS[table]
    polls = wh.read("ledger").select("data_load_id", "arrived_ts")
    staged = (wh.stage(table).dropna(subset=keys).join(polls, "data_load_id").select("arrived_ts", *keys).distinct()
              .groupBy("arrived_ts").agg(F.count(F.lit(1)).alias("staged")))
    changed = wh.changes(table).groupBy("arrived_ts").agg(F.count_if(F.col("_change") == "insert").alias("inserted"),
                                                          F.count_if(F.col("_change") == "update").alias("updated"))
    none = {"staged": 0, "inserted": 0, "updated": 0}
    return (wh.batches(table).select("arrived_ts").distinct()
            .join(staged, "arrived_ts", "left").join(changed, "arrived_ts", "left").fillna(none)
            .select("arrived_ts", "inserted", "updated", (F.col("staged") - F.col("inserted") - F.col("updated")).alias("unchanged")))


def classify_artist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists inserted, updated and unchanged by each batch that carried artists."""
    return _changes_per_batch(load_warehouse(spark, data_dir), "artists")


def unresolved_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch with a valid file of the child, its staged rows and those that point to the unknown parent."""
    wh = load_warehouse(spark, data_dir)
    polls = wh.read("ledger").select("data_load_id", "arrived_ts")

    def count(table: str, col: str, edge: str) -> DataFrame:
        counts = wh.stage(table).join(polls, "data_load_id").groupBy("arrived_ts").agg(
            F.count(F.lit(1)).alias("staged_rows"), F.count_if(F.col(col) == "-1").alias("unknown"))
        return (wh.batches(table).select("arrived_ts").distinct().join(counts, "arrived_ts", "left").fillna(0, ["staged_rows", "unknown"])
                .select("arrived_ts", F.lit(edge).alias("edge"), "staged_rows", "unknown"))

    return (count("albums", "artist_id", "albums_artist")
            .unionByName(count("tracks", "album_id", "tracks_album"))
            .unionByName(count("tracks", "artist_id", "tracks_artist")))


def increment_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The increment view of the first batch that carried valid artists files."""
    wh = load_warehouse(spark, data_dir)
    first = next((c for c in wh.changed["artists"] if wh.commits[c][0] == "finish"), None)
    cols = ("artist_id string, hdif string, data_load_id int, file_path string, snapshot_date date, rn int, "
            "ds_artist_id string")
    if first is None:
        return spark.createDataFrame([], cols)
    ledger = wh.read("ledger", commit=first)
    m = prepare_manifest(read_manifest(spark, data_dir)).where(F.col("entity") == "artists")
    load_files = (ledger.where(F.col("status") == FINISHED).join(m, "file_path")
                  .select("data_load_id", "file_path", "snapshot_date"))
    ids = [r.data_load_id for r in load_files.select("data_load_id").collect()]
    stage = wh.stage("artists", ids)
    # The store as it stood before this batch: the commit just before its registration.
    before = wh.read("artists", commit=first - 2)
    view = increment_view(stage, load_files, before, "artist_id")
    return view.select("artist_id", "hdif", "data_load_id", "file_path", "snapshot_date",
                       F.col("rn").cast("int"), "ds_artist_id")


def late_snapshot_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored artists whose values come from a snapshot older than one loaded before it."""
    wh = load_warehouse(spark, data_dir)
    ledger = broadcast_if_small(parse_snapshot_names(spark, data_dir).where("entity = 'artists'")
                                .join(wh.read("ledger").where(F.col("status") == FINISHED), "file_path").select("data_load_id", "snapshot_date"))
    stored_dates = ledger.select(F.col("data_load_id").alias("stored_id"), F.col("snapshot_date").alias("stored_snapshot_dt"))
    held = wh.stage("artists").select("artist_id", "data_load_id").distinct().join(ledger, "data_load_id")
    stored = (wh.read("artists").where(F.col("artist_id") != "-1")
              .select("artist_id", "artist_src_id", F.col("data_load_id").alias("stored_id"))
              .join(stored_dates, "stored_id"))
    j = held.join(shuffled(stored), "artist_id")
    newer_before = (F.col("data_load_id") < F.col("stored_id")) & (F.col("snapshot_date") > F.col("stored_snapshot_dt"))
    agg = j.groupBy("artist_id", "artist_src_id", "stored_id", "stored_snapshot_dt").agg(
        F.max("snapshot_date").alias("newest_snapshot_dt"), F.max(newer_before).alias("_late"))
    return agg.where("_late").select("artist_src_id", F.col("stored_id").alias("data_load_id"),
                                     "stored_snapshot_dt", "newest_snapshot_dt")


def artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored artists per stored genre, stale bridge pairs included."""
    store = FinalStore(spark, data_dir)
    counts = store["artist_genres"].groupBy("genre_id").agg(F.countDistinct("artist_id").alias("artists"))
    return (store["genres"].join(counts, "genre_id", "left")
            .select("genre_nm", F.coalesce("artists", F.lit(0)).alias("artists")))


def album_track_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks stored per album against the track count its snapshot claims."""
    store = FinalStore(spark, data_dir)
    tracks = store["tracks"].groupBy("album_id").agg(F.count(F.lit(1)).alias("stored_tracks"))
    albums = store["albums"].where(F.col("album_id") != "-1")
    j = albums.join(tracks, "album_id", "left").withColumn("stored_tracks", F.coalesce("stored_tracks", F.lit(0)))
    return j.select("album_src_id", "total_tracks", "stored_tracks",
                    (F.col("total_tracks") - F.col("stored_tracks")).alias("missing"))


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated keys of the five store tables, as they lie in the files.

    Reading a table keeps one row per key, so it would hide repeated ones.
    """
    return audits.audit_primary_keys(load_warehouse(spark, data_dir).keys)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphaned and unknown references among the store tables that the load wrote."""
    return audits.audit_foreign_keys(load_warehouse(spark, data_dir).read)


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file and column: values too long, or not a 32-bit integer where one is declared."""
    wh = load_warehouse(spark, data_dir)
    files = wh.read("ledger").select("data_load_id", "file_path")
    parts = [audits.audit_columns(wh.landing(e).join(files, "data_load_id"), e)
             for e in FEED_COLUMNS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])



class LoadStopped(Exception):
    """Raised to stop a load after a chosen write, as a crash would."""


# Write counts after which the restart drill stops the load (counted across restarts).
DEFAULT_STOP_POINTS = (2, 5, 9, 17, 26, 38, 52)


def resume_ingest(spark: SparkSession, data_dir: str, stop_points: tuple[int, ...] = DEFAULT_STOP_POINTS) -> DataFrame:
    """Restart drill: stop the load after the given writes, restart it each time, return the ledger.

    Every restart opens the warehouse afresh from its commit log, so it only
    sees what was committed. Finished files are skipped, unfinished ones are
    retried under their original load id, and landing partitions of a retried
    load are rewritten rather than appended to.
    """
    root = scratch_dir(spark, "warehouse-resume")
    manifest, feeds = read_manifest(spark, data_dir), read_feeds(spark, data_dir)
    writes = {"n": 0}
    stops = set(stop_points)

    def stop_after(label: str) -> None:
        writes["n"] += 1
        if writes["n"] in stops:
            raise LoadStopped(f"stopped after write {writes['n']} ({label})")

    while True:
        try:
            Warehouse(spark, root).load(manifest, feeds, on_write=stop_after)
            break
        except LoadStopped:
            continue
    return Warehouse(spark, root).read("ledger").select("file_path", "data_load_id", "status")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and store table: keys inserted, updated, unchanged, and kept although the batch lacks them.

    Append-only tables only ever insert.
    """
    wh = load_warehouse(spark, data_dir)
    before = Window.partitionBy("table_name").orderBy("c").rowsBetween(Window.unboundedPreceding, -1)
    parts = [wh.batches(t).join(_changes_per_batch(wh, t), "arrived_ts").withColumn("table_name", F.lit(t)) for t in STORE_SCHEMAS]
    held = F.coalesce(F.sum("inserted").over(before), F.lit(0)) + F.when(F.col("table_name").isin("artists", "albums"), 1).otherwise(0)
    return reduce(DataFrame.unionByName, parts).select(
        "arrived_ts", "table_name", "inserted", "updated", "unchanged", (held - F.col("updated") - F.col("unchanged")).alias("kept"))


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored genre: its artists, their mean popularity and total followers.

    Joins the bridge to the artist store; a genre without stored artists
    shows zero artists and NULL statistics.
    """
    store = FinalStore(spark, data_dir)
    artists = store["artists"].where(F.col("artist_id") != "-1").select(
        "artist_id", "artist_popularity", "artist_followers")
    pairs = store["artist_genres"].select("genre_id", "artist_id").distinct().join(artists, "artist_id")
    stats = pairs.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("artists"),
        F.avg("artist_popularity").alias("mean_popularity"),
        F.sum(F.col("artist_followers").cast("bigint")).alias("total_followers"))
    return (store["genres"].join(stats, "genre_id", "left")
            .select("genre_nm", F.coalesce("artists", F.lit(0)).alias("artists"), "mean_popularity",
                    "total_followers"))


def top_tracks_per_artist(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most popular stored tracks of every stored artist (ties by track id).

    The rank filter lets Spark keep only the top rows per artist inside each
    task before the shuffle, so an artist with a third of all tracks does not
    send them all to one task.
    """
    store = FinalStore(spark, data_dir)
    artists = store["artists"].where(F.col("artist_id") != "-1").select("artist_id", "artist_src_id", "artist_nm")
    tracks = store["tracks"].where(F.col("artist_id") != "-1").select(
        "artist_id", "track_src_id", "track_nm", "track_popularity")
    w = Window.partitionBy("artist_id").orderBy(F.col("track_popularity").desc_nulls_last(), "track_src_id")
    top = tracks.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(artists, "artist_id").select("artist_src_id", "artist_nm", "rank", "track_src_id",
                                                 "track_nm", "track_popularity")


def artist_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist rows each batch inserted or updated, with their new values and the change kind.

    A change-data feed read from the versioned store: replaying it batch by
    batch (later batches replacing earlier rows of the same artist) rebuilds
    the final artist store.
    """
    changed = load_warehouse(spark, data_dir).changes("artists")
    return changed.select("arrived_ts", F.col("_change").alias("change"), *STORE_SCHEMAS["artists"].fieldNames())


def store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each stored row: the batch that wrote it and the one that replaced it."""
    wh = load_warehouse(spark, data_dir)
    parts = [wh.changes(t).select(F.lit(t).alias("table_name"), F.concat_ws("|", *STORE_KEYS[t]).alias("row_key"), "hdif", "data_load_id",
                                  F.col("arrived_ts").alias("written_ts")) for t in STORE_SCHEMAS]
    # A row has at most one version per batch.
    versions = Window.partitionBy("table_name", "row_key").orderBy("written_ts")
    return reduce(DataFrame.unionByName, parts).withColumn("replaced_ts", F.lead("written_ts").over(versions))


def stale_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored artists, albums and tracks that the newest snapshot no longer holds, and when one last did."""
    store, files = FinalStore(spark, data_dir), _file_rows(spark, data_dir)
    parts = []
    for entity, source, src_id, name in [("artists", "id", "artist_src_id", "artist_nm"),
                                         ("albums", "album_id", "album_src_id", "album_nm"),
                                         ("tracks", "track_id", "track_src_id", "track_nm")]:
        own = _valid_files(spark, data_dir, entity, files)
        newest = max((day for _, _, e, day, valid in files if valid and e == entity), default=None)
        seen = (spark.read.parquet(f"{data_dir}/{_FEED_TABLES[entity]}.parquet").join(own, "file_path")
                .groupBy(F.col(source).alias("src_id")).agg(F.max("snapshot_date").alias("last_seen_dt")))
        stored = store[entity].where((F.col(STORE_KEYS[entity][0]) != "-1") & (F.col(src_id) != "")).select(
            F.lit(entity).alias("entity"), F.col(src_id).alias("src_id"), F.col(name).alias("name"))
        gone = seen.where(F.col("last_seen_dt") < F.lit(newest))
        parts.append(stored.join(gone, "src_id").select("entity", "src_id", "name", "last_seen_dt"))
    return reduce(DataFrame.unionByName, parts)


# The feed columns that hold each kind of text, whatever the feed.
TEXT_KINDS = {
    "artist_id": [("artists", "id"), ("albums", "artist_id"), ("tracks", "artist_id")],
    "album_id": [("albums", "album_id"), ("tracks", "album_id")],
    "track_id": [("tracks", "track_id")],
    "genre": [("artists", "genre")],
    "artist_name": [("artists", "name")],
    "album_name": [("albums", "name")],
    "track_name": [("tracks", "track_name")],
}


def texts_equal_in_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids, genres and names that the store keeps apart but a database ignoring case and trailing spaces takes for equal.

    Rows are counted per text first, so a text in a third of all rows stays one row
    per task from there on.
    """
    files = _file_rows(spark, data_dir)
    kinds = {}
    for kind, places in TEXT_KINDS.items():
        for entity, column in places:
            kinds.setdefault(entity, []).append((kind, column))
    parts = []
    for entity, columns in kinds.items():
        rows = _all_valid_landing(spark, data_dir, entity, files)
        texts = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("text_value")) for kind, c in columns]))
        parts.append(rows.select(texts.alias("t")).select("t.*").groupBy("kind", "text_value").agg(F.count(F.lit(1)).alias("n")))
    found = (reduce(DataFrame.unionByName, parts).where("text_value IS NOT NULL").groupBy("kind", "text_value").agg(F.sum("n").alias("row_count"))
             .withColumn("_folded", database_text(F.col("text_value"))))
    same = found.groupBy("kind", "_folded").agg(F.min("text_value").alias("same_as"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return found.join(same, ["kind", "_folded"]).select("kind", "text_value", "same_as", "row_count")


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last follower count of each artist over the snapshot dates, and the gain per day."""
    files = _valid_files(spark, data_dir, "artists").select("file_path", "snapshot_date")
    rows = spark.read.parquet(f"{data_dir}/artist_rows.parquet").where("id IS NOT NULL").join(files, "file_path")
    value = F.struct(F.col("snapshot_date").alias("dt"), F.col("followers").alias("n"))
    daily = (rows.select("id", "snapshot_date", cast_int("followers").alias("followers")).where("followers IS NOT NULL")
             .groupBy("id", "snapshot_date").agg(F.max("followers").alias("followers")))
    ends = daily.groupBy("id").agg(F.min(value).alias("a"), F.max(value).alias("b")).where("a.dt < b.dt")
    gained = (F.col("b.n").cast("long") - F.col("a.n")) / F.date_diff("b.dt", "a.dt")
    return ends.select("id", F.col("a.dt").alias("first_dt"), F.col("b.dt").alias("last_dt"), F.col("a.n").alias("first_followers"),
                       F.col("b.n").alias("last_followers"), gained.alias("per_day"))


def rebuild_in_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair what late snapshots overwrote, in a store of its own, and list every value that changes."""
    wh = load_warehouse(spark, data_dir, root=scratch_dir(spark, "warehouse-reordered"))
    before = wh.commit
    load_in_date_order(wh, read_manifest(spark, data_dir), read_feeds(spark, data_dir))
    return reduce(DataFrame.unionByName, [changed_values(wh, t, before, wh.commit) for t in ("artists", "albums", "tracks")])


def artist_catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Albums, tracks and playing time of each artist after every batch that changed them."""
    wh = load_warehouse(spark, data_dir)
    figures = CatalogFigures(wh, f"{wh.root}/catalog-figures")
    figures.update()
    artists = wh.read("artists").select("artist_id", "artist_src_id")
    return figures.history().join(wh.batches(), "c").join(shuffled(artists), "artist_id").select("arrived_ts", "artist_src_id", *FIGURES)
