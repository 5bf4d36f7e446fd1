"""Remote databases over JDBC: pushed-down queries, partitioned table reads, batched appends.

The driver class and credentials come from the caller's options; nothing
here names a vendor. Reads of a whole table split on a numeric column so
every executor pulls its own range in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query(spark: SparkSession, url: str, sql: str, options: dict[str, str] | None = None,
          limit: int | None = None) -> DataFrame:
    """Run ``sql`` in the remote database and return its rows.

    The whole statement is sent to the database (the ``query`` option), so
    filtering and joins happen there. ``limit`` keeps a preview short.
    """
    df = spark.read.format("jdbc").option("url", url).option("query", sql).options(**(options or {})).load()
    return df.limit(limit) if limit is not None else df


def read_table(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
               partitions: int, options: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of a numeric ``column``.

    The bounds only shape the ranges: rows outside them land in the first or
    last partition, so nothing is filtered out.
    """
    return (spark.read.format("jdbc")
            .option("url", url).option("dbtable", table)
            .option("partitionColumn", column).option("lowerBound", str(lower)).option("upperBound", str(upper))
            .option("numPartitions", str(partitions)).option("fetchsize", str(fetch_size))
            .options(**(options or {})).load())


def bounds(spark: SparkSession, url: str, table: str, column: str,
           options: dict[str, str] | None = None) -> tuple[int, int]:
    """Minimum and maximum of ``column``, computed in the database (one row comes back)."""
    row = query(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", options).first()
    return int(row[0] or 0), int(row[1] or 0)


def append_table(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                 batch_size: int = 1_000, column_types: str | None = None) -> None:
    """Create ``table`` if missing and append ``df`` in batched inserts, one connection per partition."""
    w = (df.write.format("jdbc").mode("append")
         .option("url", url).option("dbtable", table).option("batchsize", str(batch_size)))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.options(**(options or {})).save()
