"""Job-run reports against reference SQL and hand-made cases."""

import datetime as dt

import numpy as np
import pytest

from oracle import assert_matches
from strata.plans import runs
from strata.plans.sql import reference_sql

QUERIES = ["state_durations", "capacity_hours", "classify_runs", "run_cost", "compare_runs", "run_log_scan",
           "log_state_durations", "service_ratios", "job_run_metrics"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_against_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(getattr(runs, name)(spark, data_dir), data_dir, reference_sql(name))


def test_reports_cover_every_run(spark, medium):
    n = spark.read.parquet(f"{medium}/job_runs.parquet").count()
    assert runs.job_run_metrics(spark, medium).count() == n
    assert runs.service_ratios(spark, medium).count() <= 3
    assert runs.log_state_durations(spark, medium).count() > 0


def _python_durations(polls):
    out = {}
    by_run = {}
    for run, ts, st in sorted(set(polls)):
        by_run.setdefault(run, []).append((ts, st))
    for run, seq in by_run.items():
        i = 0
        while i < len(seq):
            j = i
            while j + 1 < len(seq) and seq[j + 1][1] == seq[i][1]:
                j += 1
            end = seq[j + 1][0] if j + 1 < len(seq) else seq[-1][0]
            out[(run, seq[i][1])] = (end - seq[i][0]).total_seconds()
            i = j + 1
    return out
