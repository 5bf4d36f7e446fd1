"""Snapshot files parsed from raw lines; all lines here are made up for the test."""

import csv
import io

import pytest

from strata.plans import files
from strata.sources.lines import read_lines, snapshot_rows

HEAD = '"genre"#"name"#"id"#"popularity"#"followers"'
FILES = {
    "raw/artists_2024_03_01.csv/p.csv": HEAD + '\n"pop"#"A ""q"" #1\nsecond line"#"A1"#"1"#"10"\nrock#B#B1#2#\n',
    "raw/artists_2024_03_02.csv/p.csv": HEAD + '\n"pop"#"C"#"C1"#"1"#"10"#"x"\n\n"pop"#"D"#"D1"#"1"#"10"\n',
    "raw/artists_2024_03_03.csv/p.csv": '"genre"#"name"#"id"\n"pop"#"C"\n',
    "raw/artists_2024_03_04.csv/p.csv": HEAD + "\n",
    "raw/albums_2024_03_01.csv/p.csv": '"album_id"#"name"#"release_date"#"total_tracks"#"artist_id"\n"B1"#"Al#bum"#"1999"#"3"#"A1"\n',
    "raw/tracks_2024_03_01.csv/p.csv": '"track_id"#"track_name"#"popularity"#"duration_ms"#"album_id"#"artist_id"\n"T1"#"S"#"5"#"9"#"B1"#"none"\n',
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [(f, n, line) for f, text in FILES.items() for n, line in enumerate(text.split("\n")[:-1], 1)]
    out = str(tmp_path_factory.mktemp("lines"))
    spark.createDataFrame(rows, "file_path string, line_no int, line string").write.parquet(f"{out}/snapshot_lines.parquet")
    return out


@pytest.mark.parametrize("lines_per_range", [1, 3, 10_000])
def test_rows_equal_the_csv_module(spark, folder, lines_per_range):
    found = {}
    lines = spark.read.parquet(f"{folder}/snapshot_lines.parquet")
    for r in sorted(snapshot_rows(lines, lines_per_range).collect(), key=lambda r: r.line_no):
        found.setdefault(r.file_path, []).append(r.fields)
    assert found == {f: list(csv.reader(io.StringIO(text, newline=""), delimiter="#")) for f, text in FILES.items()}


def test_a_large_file_is_read_by_many_tasks(spark, tmp_path):
    rows = [["id", "name"]] + [[str(k), f'line {k}\n"second" # {"x" * (k % 90)}\n'] for k in range(4000)]
    with open(tmp_path / "large.csv", "w", newline="") as out:
        csv.writer(out, delimiter="#", quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        lines = read_lines(spark, [str(tmp_path / "large.csv")])
        found = snapshot_rows(lines).orderBy("block", "line_no").collect()
        assert len({r.block for r in found}) > 8 and [r.fields for r in found] == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_quote_that_is_never_closed_ends_after_a_range(spark):
    lines = spark.createDataFrame([("f", n, '"a' if n == 4 else "b") for n in range(1, 40)], "file_path string, line_no int, line string")
    found = {r.line_no: r.fields for r in snapshot_rows(lines, 5).collect()}
    assert found == {1: ["b"], 2: ["b"], 3: ["b"], 4: None}


def test_malformed_files(spark, folder):
    found = [tuple(r) for r in files.malformed_snapshot_files(spark, folder).select("file_path", "rows", "bad_rows").collect()]
    assert found == [("raw/artists_2024_03_02.csv/p.csv", 3, 2)]


def test_load_from_lines(spark, folder):
    (track,) = files.load_snapshot_files(spark, folder).collect()
    assert (track.track_src_id, track.album_nm, str(track.release_dt), track.artist_nm) == ("T1", "Al#bum", "1999-01-01", "-1")


def test_pages_load_to_the_store(spark, small):
    found = files.load_api_pages(spark, small).collect()
    assert len({r.artist_src_id for r in found}) == len(found) > 1
    assert sum(r.tracks for r in found) > 0 and all(r.genres for r in found if r.artist_src_id != "-1")
