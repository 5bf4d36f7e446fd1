"""Runs followed live. All polls are made up for the test."""

import datetime as dt

import pytest

from strata.session import scratch_dir
from strata.streaming import runs

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
FINAL = {"SUCCEEDED": "success", "SUCCESS": "success"} | dict.fromkeys(["FAILED", "ERROR", "TIMEOUT", "STOPPED"], "failure")


def closed_runs(polls, silence=600.0):
    """The rows that polls (run, seconds, state) must give, from each run's own times and the newest of all."""
    newest, found = max((at for _, at, _ in polls), default=0), set()
    for run in {r for r, _, _ in polls}:
        own = sorted({(at, state) for r, at, state in polls if r == run})
        for k, (at, state) in enumerate(own):
            later = own[k + 1][0] if k + 1 < len(own) else newest
            outcome = FINAL.get(state) or ("silent" if round(later - at, 6) > silence else None)
            if outcome:
                found.add((run, outcome, state, round(at, 6), round(at - own[0][0], 6)))
                break
    return found


def watch(spark, slices, reported=None):
    """Run the stream once per slice, each time from its checkpoint."""
    base, schema = scratch_dir(spark, "watch-test"), "run_id string, ts timestamp, state string"
    counts = []
    for k, part in enumerate(slices):
        rows = [(run, START + dt.timedelta(seconds=at), state) for run, at, state in part]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/incoming/part={k}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/incoming")
        runs.watch_runs(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
        counts.append(spark.read.parquet(f"{base}/out").count())
    found = [(r.run_id, r.outcome, r.state, round((r.at - START.timestamp() * 1e6) / 1e6, 6), round(r.seconds, 6))
             for r in spark.read.parquet(f"{base}/out").selectExpr("*", "unix_micros(last_ts) AS at").collect()]
    assert len(found) == len(set(found))
    return set(found), counts


POLLS = [("done", 0, "RUNNING"), ("done", 2.5, "SUCCEEDED"), ("done", 3, "FAILED"), ("gone", 1, "RUNNING"), ("gone", 4.000001, "STOPPING"),
         ("back", 5, "RUNNING"), ("edge", 10, "WAITING"), ("edge", 610, "RUNNING"), ("back", 700, "SUCCESS"), ("lower", 800, "success"),
         ("last", 1100, "STOPPED"), ("edge", 1200, "RUNNING"), ("open", 1400, "RUNNING"), ("clock", 1400, "RUNNING")]


@pytest.mark.parametrize("cuts", [[], [5, 8], [4, 7, 13]])
def test_every_split_reports_the_same_runs(spark, cuts):
    polls = sorted(POLLS + POLLS[:2], key=lambda p: p[1])
    slices = [polls[a:b] for a, b in zip([0, *cuts], [*cuts, None], strict=True)]
    found, counts = watch(spark, slices)
    assert found == closed_runs(polls)
    assert {(r[0], r[1]) for r in found} == {("done", "success"), ("gone", "silent"), ("back", "silent"), ("last", "failure")}
    # Runs are reported while the stream goes on.
    assert not cuts or 0 < counts[0] < counts[-1]
