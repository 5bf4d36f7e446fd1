"""What a load reads and sends when many others came before it, on small made-up snapshots."""

import pytest
from strata.plans import music
from strata.plans.warehouse import Warehouse
from strata.session import scratch_dir
from test_scenarios import build, poll


def joins(df):
    """The join operators of a plan as Spark first chooses them."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip(" :+-") for line in plan.splitlines() if "Join " in line]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    files = [("artists", f"2024_03_0{k}", poll(k), [("pop", f"n{k}", f"A{k}", "1", "1"), ("pop", f"m{k}", "A", "1", "1")], None) for k in (1, 2, 3)]
    return build(tmp_path_factory.mktemp("growth"), files)


@pytest.fixture(scope="module")
def loaded(spark, folder):
    wh = Warehouse(spark, scratch_dir(spark, "growth"))
    wh.load(music.read_manifest(spark, folder), music.read_feeds(spark, folder))
    return wh


def test_a_batch_lists_only_its_own_loads(loaded):
    for rows in (loaded.landing("artists", [2, 3]), loaded.stage("artists", [2, 3])):
        assert {f.split("data_load_id=")[1].split("/")[0] for f in rows.inputFiles()} == {"2", "3"}
        assert {r.data_load_id for r in rows.collect()} == {2, 3}
    assert loaded.stage("artists", [9]).count() == loaded.landing("artists", []).count() == 0
    assert loaded.stage("artists").count() == 6


def test_late_snapshots_compare_artists_without_broadcasting_them(spark, folder):
    assert any("SortMergeJoin [artist_id" in j for j in joins(music.late_snapshot_overwrites(spark, folder)))
