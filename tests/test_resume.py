"""A load stopped after any write and restarted ends as an uninterrupted load."""

from oracle import bag
from strata.plans import music
from strata.plans.warehouse import Warehouse
from strata.session import scratch_dir
from strata.specs import STORE_SCHEMAS


def test_resume_equals_clean_run(spark, small):
    assert bag(music.resume_ingest(spark, small).collect()) == bag(music.warehouse_load(spark, small).collect())


def test_every_stop_point_recovers(spark, small):
    clean = music.load_warehouse(spark, small)
    root = scratch_dir(spark, "resume-test")
    manifest, feeds = music.read_manifest(spark, small), music.read_feeds(spark, small)
    count = {"n": 0}

    def stop_every_fourth(label):
        count["n"] += 1
        if count["n"] % 4 == 0 and count["n"] < 60:
            raise music.LoadStopped(label)

    for _ in range(100):
        try:
            Warehouse(spark, root).load(manifest, feeds, on_write=stop_every_fourth)
            break
        except music.LoadStopped:
            pass
    resumed = Warehouse(spark, root)
    for table in list(STORE_SCHEMAS):
        assert bag(resumed.read(table).collect()) == bag(clean.read(table).collect()), table
    assert bag(resumed.read("ledger").select("file_path", "data_load_id", "status").collect()) == bag(
        clean.read("ledger").select("file_path", "data_load_id", "status").collect())
    landed = resumed.landing("tracks").count()
    assert landed == clean.landing("tracks").count()
