"""Job-run reports over a folder holding ``job_runs``, ``job_polls`` and ``run_log_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import runs as ops


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/job_runs.parquet")


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/job_polls.parquet").select("run_id", "ts", "state")


def _log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/run_log_lines.parquet")


def state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each run spent in each state; a revisited state keeps its last visit."""
    return ops.state_durations(_polls(spark, data_dir))


def capacity_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed DPU-hours, vCPU-hours and GB-hours per run."""
    return ops.capacity_hours(_runs(spark, data_dir))


def classify_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome by last polled state, and the autoscaling flag, per run."""
    return ops.classify_runs(_runs(spark, data_dir), _polls(spark, data_dir))


def run_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar cost per run from billed usage and unit prices."""
    return ops.run_cost(_runs(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run time, spread and mean cost of successful runs per service and setup."""
    return ops.compare_runs(_runs(spark, data_dir), _polls(spark, data_dir))


def service_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much slower and costlier one service was than the other, per setup."""
    return ops.service_ratios(compare_runs(spark, data_dir))


def service_ratio_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one service really was slower or costlier: each ratio with a 95% interval."""
    return ops.service_ratio_intervals(_runs(spark, data_dir), _polls(spark, data_dir))


def run_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The poll table recovered from launcher log files."""
    return ops.run_log_polls(_log_lines(spark, data_dir))


def log_state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """State durations straight from the log files, polls ordered by line number."""
    return ops.log_state_durations(_log_lines(spark, data_dir))


def benchmark_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark's result table, collated from the launcher log files."""
    return ops.benchmark_results(_log_lines(spark, data_dir))


def monthly_job_bill(spark: SparkSession, data_dir: str, prices: dict[str, dict[str, float]] = ops.PRICES) -> DataFrame:
    """What the runs of each service and job cost per month."""
    return ops.monthly_bill(_runs(spark, data_dir), prices)


def job_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome, autoscaling, running time, billed hours and cost per run."""
    return ops.job_run_metrics(_runs(spark, data_dir), _polls(spark, data_dir))
