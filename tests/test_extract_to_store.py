"""Saved pages -> snapshot files -> manifest -> warehouse, read from the CSV files themselves."""

from pyspark.sql import functions as F

from oracle import bag
from strata.operators import nested
from strata.plans.pages import extract_to_snapshots, DEFAULT_RUN_DATE
from strata.plans.warehouse import Warehouse
from strata.session import scratch_dir
from strata.sources.feeds import CsvFeeds, TableFeeds
from strata.sources.snapshots import file_manifest


def test_pages_load_through_to_the_store(spark, small):
    base = scratch_dir(spark, "extract-load")
    ap, alp, tp = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("artist_pages", "album_pages", "track_pages"))
    report = {r.entity: r.rows for r in extract_to_snapshots(ap, alp, tp, f"{base}/incoming", DEFAULT_RUN_DATE)
              .collect()}
    assert report["artists"] == nested.flatten_artists(ap).count()

    manifest = file_manifest(spark, f"{base}/incoming/*.csv")
    rows = manifest.collect()
    assert sorted(r.file_path.rsplit("/", 1)[1] for r in rows) == [
        "albums_2024_03_07.csv", "artists_2024_03_07.csv", "tracks_2024_03_07.csv"]
    headers = {r.file_path: r.header for r in rows}
    one_poll = manifest.withColumn("arrived_ts", F.lit(rows[0].arrived_ts))
    from_csv = Warehouse(spark, f"{base}/wh-csv")
    from_csv.load(one_poll, CsvFeeds(spark, headers, multi_line=True))

    # The same rows given directly as feed tables must load identically.
    by_entity = {
        "artists": nested.flatten_artists(ap),
        "albums": nested.flatten_albums(nested.followed_pages(alp, ap)),
        "tracks": nested.flatten_tracks(nested.followed_pages(tp, ap)),
    }
    path_of = {p.rsplit("/", 1)[1].split("_")[0]: p for p in headers}
    tables = {e: df.select(F.lit(path_of[e]).alias("file_path"), *[F.col(c).cast("string").alias(c)
                                                                  for c in df.columns])
              for e, df in by_entity.items()}
    # Written NULLs read back as '', so compare with NULLs replaced likewise.
    tables = {e: df.na.fill("") for e, df in tables.items()}
    from_tables = Warehouse(spark, f"{base}/wh-tables")
    from_tables.load(one_poll, TableFeeds(tables))
    for table in ["artists", "genres", "artist_genres", "albums", "tracks"]:
        assert bag(from_csv.read(table).collect()) == bag(from_tables.read(table).collect()), table
    assert {r.status for r in from_csv.read("ledger").collect()} == {"finished"}


def test_extract_reports_empty_feeds(spark, small):
    base = scratch_dir(spark, "extract-empty")
    ap = spark.read.parquet(f"{small}/artist_pages.parquet")
    alp = spark.read.parquet(f"{small}/album_pages.parquet").where("false")
    tp = spark.read.parquet(f"{small}/track_pages.parquet").where("false")
    got = {r.entity: r.rows for r in extract_to_snapshots(ap, alp, tp, base, DEFAULT_RUN_DATE).collect()}
    assert got["albums"] == 0 and got["tracks"] == 0 and got["artists"] > 0


def test_a_row_of_the_wrong_width_fails_its_file(spark, tmp_path):
    # Made-up snapshot files: one clean, one with a row carrying an extra field.
    good = tmp_path / "artists_2024_03_01.csv"
    bad = tmp_path / "artists_2024_03_02.csv"
    header = '"genre"#"name"#"id"#"popularity"#"followers"\n'
    good.write_text(header + '"pop"#"A ""q"""#"A1"#"1"#"10"\n', encoding="utf-8")
    bad.write_text(header + '"pop"#"B"#"B1"#"1"#"10"\n"rock"#"C"#"C1"#"2"#"20"#"x"\n', encoding="utf-8")
    import datetime as dt

    rows = [(str(good), dt.datetime(2024, 3, 2, 6), "genre#name#id#popularity#followers"),
            (str(bad), dt.datetime(2024, 3, 2, 6), "genre#name#id#popularity#followers")]
    manifest = spark.createDataFrame(rows, "file_path string, arrived_ts timestamp, header string")
    wh = Warehouse(spark, scratch_dir(spark, "wrong-width"))
    wh.load(manifest, CsvFeeds(spark, {r[0]: r[2] for r in rows}))
    status = {r.file_path: r.status for r in wh.read("ledger").collect()}
    assert status == {str(good): "finished", str(bad): "failed"}
    assert [(r.artist_src_id, r.artist_nm) for r in wh.read("artists").where("artist_id != '-1'").collect()] == [
        ("A1", 'A "q"')]
    assert wh.landing("artists").count() == 1
