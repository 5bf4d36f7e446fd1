"""Keys and references of the snapshot feeds, found from their rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import discovery
from strata.operators.joins import small_table
from strata.plans.music import valid_rows
from strata.session import scratch_dir
from strata.specs import FEED_COLUMNS


def discover_keys(spark: SparkSession, data_dir: str, repeated_share: float = discovery.REPEATED_SHARE) -> DataFrame:
    """The smallest column sets that identify a row of each feed, snapshot dates included."""
    folder, found = scratch_dir(spark, "feed-rows"), []
    for feed in FEED_COLUMNS:
        valid_rows(spark, data_dir, feed).distinct().write.parquet(f"{folder}/{feed}")
        rows = spark.read.parquet(f"{folder}/{feed}")
        found += [(feed, ",".join(columns), repeated) for columns, repeated in discovery.minimal_keys(rows, repeated_share)]
    return small_table(spark, found, "feed string, key_columns string, repeated_rows bigint")


def discover_references(spark: SparkSession, data_dir: str, found_share: float = discovery.FOUND_SHARE) -> DataFrame:
    """Which columns of the feeds refer to columns of other feeds, and how completely."""
    return discovery.references({feed: valid_rows(spark, data_dir, feed).drop("snapshot_dt") for feed in FEED_COLUMNS}, found_share)
