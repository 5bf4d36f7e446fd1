"""Physical plans: pruning, pushdown, no shuffle where none is needed, no Python in the hot path."""

import io
from contextlib import redirect_stdout

from oracle import bag
from strata.operators.stage import stage_table
from strata.plans import music, runs
from strata.plans.warehouse import Warehouse
from strata.session import scratch_dir
from strata.sources.feeds import TableFeeds
from strata.specs import MUSIC

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_core_jobs_stay_in_the_jvm(spark, small):
    wh = music.load_warehouse(spark, small)
    for df in [stage_table(MUSIC.tables["artists"], wh.landing("artists"), {}), music.audit_columns(spark, small),
               music.late_snapshot_overwrites(spark, small), runs.state_durations(spark, small),
               runs.run_log_scan(spark, small), music.latest_artist_rows(spark, small)]:
        p = plan(df)
        assert not any(n in p for n in PYTHON_NODES), p


def test_rerun_changes_nothing(spark, small):
    root = scratch_dir(spark, "rerun")
    manifest, feeds = music.read_manifest(spark, small), music.read_feeds(spark, small)
    first = Warehouse(spark, root)
    first.load(manifest, feeds)
    commits = first.commit
    again = Warehouse(spark, root)
    again.load(manifest, feeds)
    # Only files that failed validation are tried again; they land nothing.
    failed = {r.file_path for r in first.read("ledger").collect() if r.status == "failed"}
    for table in ["artists", "genres", "artist_genres", "albums", "tracks"]:
        assert bag(again.read(table).collect()) == bag(first.read(table).collect())
    assert again.commit == commits + (2 if failed else 0)


def test_row_order_and_partitioning_do_not_matter(spark, small):
    manifest = music.read_manifest(spark, small)
    feeds = music.read_feeds(spark, small)
    shuffled = TableFeeds({e: df.repartition(7).orderBy("file_path") for e, df in feeds.tables.items()})
    a = Warehouse(spark, scratch_dir(spark, "order-a"))
    a.load(manifest, feeds)
    b = Warehouse(spark, scratch_dir(spark, "order-b"))
    b.load(manifest.repartition(3), shuffled)
    for table in ["artists", "genres", "artist_genres", "albums", "tracks"]:
        assert bag(a.read(table).collect()) == bag(b.read(table).collect())


def test_small_batches_do_not_move_the_store(spark, small):
    wh = music.load_warehouse(spark, small)
    batch = wh.stage("tracks", [3])
    tree = plan(wh.read("tracks", among=batch)).split("\n\n")[0]
    # The stored rows meet the batch's keys before the only shuffle.
    above, *below = tree.split("BroadcastHashJoin LeftSemi")
    assert above.count("Exchange") == 1 and below
    assert not any("Exchange" in part.replace("BroadcastExchange", "") for part in below)


def test_a_load_is_written_in_few_files(spark, small):
    wh = music.load_warehouse(spark, small)
    landed = wh.landing("tracks").selectExpr("data_load_id", "_metadata.file_path AS file").distinct().groupBy("data_load_id").count()
    assert max(r["count"] for r in landed.collect()) == 1
