"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table (in rows) that is broadcast on request; per-file and
# per-commit tables stay far below it.
MAX_BROADCAST_ROWS = 200_000

# Most rows of a batch that are sent to every task to filter a stored table.
MAX_FILTER_ROWS = 20_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows. A larger table gets no
    hint, so adaptive execution picks the join from measured sizes.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def shuffled(df: DataFrame) -> DataFrame:
    """Hint that ``df``, which grows with the data, is joined by shuffling it.

    Spark would broadcast it while it is estimated to be small, once per join and
    batch, and every broadcast passes through the driver.
    """
    return df.hint("merge")


def small_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str,
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A table built from driver-side metadata rows, broadcast when their count allows.

    The row count is known on the driver, so no counting job is needed.
    """
    df = spark.createDataFrame(rows, schema)
    return F.broadcast(df) if len(rows) <= max_rows else df
