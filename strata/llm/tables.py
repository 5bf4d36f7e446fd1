"""Intermediate tables in the shared folder, kept no longer than needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Removes the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to the new folder ``path`` and return the written table.

    Nothing reads the shuffle files of the write again, so they go at once
    instead of when the driver next collects its garbage.
    """
    spark = rows.sparkSession
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.parquet(path)


def free_names(taken: list[str], *names: str) -> list[str]:
    """``names`` with as many underscores in front as keep them apart from the columns ``taken``, whatever their case."""
    lower, prefix = {c.lower() for c in taken}, "_"
    while any(f"{prefix}{n}".lower() in lower for n in names):
        prefix += "_"
    return [prefix + n for n in names]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table that :func:`written` made in this run and that nothing reads any more."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
