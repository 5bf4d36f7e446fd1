"""A watched folder. All files are made up for the test."""

from strata.plans.folder import SnapshotFolder
from strata.session import scratch_dir

HEAD = '"genre"#"name"#"id"#"popularity"#"followers"\n'


def test_files_load_once_and_leave(spark, tmp_path):
    incoming, base = tmp_path / "in coming+", scratch_dir(spark, "folder-test")

    def drop(name, text):
        path = incoming / f"artists_{name}.csv" / "part 1.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)

    def visit():
        watched = SnapshotFolder(spark, str(incoming), f"{base}/warehouse", f"{base}/archive")
        loaded = watched.load_new()
        ledger = {r.file_path[8:18]: (r.data_load_id, r.status) for r in watched.warehouse.read("ledger").collect()}
        stored = {r.artist_src_id: r.artist_nm for r in watched.warehouse.read("artists").where("artist_id != '-1'").collect()}
        return loaded, ledger, stored, sorted(r.file_path[8:18] for r in watched.files().collect())

    assert visit() == (0, {}, {}, [])
    drop("2024_03_01", HEAD + '"pop"#"Two\nlines"#"A1"#"1"#"1"\n')
    drop("2024_03_02", "")
    drop("2024_03_03", HEAD + '"pop"#"never closed#"A2"#"1"#"1"\n')
    ledger = {"2024_03_01": (1, "finished"), "2024_03_02": (2, "failed"), "2024_03_03": (3, "failed")}
    assert visit() == (3, ledger, {"A1": "Two\nlines"}, ["2024_03_02", "2024_03_03"])
    # Failed files wait; a finished name loads nothing again but leaves the folder.
    drop("2024_03_01", HEAD + '"pop"#"Other"#"A1"#"1"#"1"\n')
    assert visit() == (0, ledger, {"A1": "Two\nlines"}, ["2024_03_02", "2024_03_03"])
    # A failed file that is replaced is tried again under its load id.
    drop("2024_03_03", HEAD + '"pop"#"Closed"#"A2"#"1"#"1"\n')
    ledger["2024_03_03"] = (3, "finished")
    assert visit() == (1, ledger, {"A1": "Two\nlines", "A2": "Closed"}, ["2024_03_02"])
