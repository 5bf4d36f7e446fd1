"""The snapshot file dialect: UTF-8, ``#``-separated, every field quoted.

Inner quotes are doubled, NULL is written as an empty field and values are
never trimmed. A snapshot is written as a Spark dataset directory named
``<entity>_<yyyy_MM_dd>.csv`` whose part files each carry the header, so the
file name keeps its meaning however many tasks write it.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.lake import first_lines
from strata.times import collect_utc

# Reader and writer options of the dialect.
_COMMON = {
    "sep": "#",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A value that never occurs in a feed, so an empty field is read as '' rather
# than NULL.
_NO_NULL = "\u0000"


def write_snapshot(df: DataFrame, path: str, mode: str = "overwrite",
                   partition_by: list[str] | None = None) -> None:
    """Write ``df`` (string columns, in feed order) as one snapshot dataset.

    With ``partition_by`` each distinct value gets its own sub-folder, so one
    job writes many snapshots at once.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    (w.options(**_COMMON)
     .option("quoteAll", "true")
     .option("header", "true")
     .option("nullValue", "")
     .option("emptyValue", '""')
     .csv(path))


# Column that flags rows of the wrong width when reading with ``PERMISSIVE``.
CORRUPT_COLUMN = "_corrupt_record"


def read_snapshot_group(spark: SparkSession, paths: Iterable[str], header: list[str],
                        multi_line: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """Read files sharing one header, binding columns by that header's names.

    Returns the header's columns as strings plus ``file_path``. ``FAILFAST``
    makes a row of the wrong width fail the read, as a malformed file must;
    ``PERMISSIVE`` instead keeps such rows and flags them in ``CORRUPT_COLUMN``.
    ``multi_line`` allows quoted newlines at the cost of one task per file.
    """
    fields = [T.StructField(c, T.StringType(), True) for c in header]
    if mode == "PERMISSIVE":
        fields.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
    schema = T.StructType(fields)
    df = (spark.read.options(**_COMMON)
          .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
          .option("header", "true")
          .option("enforceSchema", "true")
          .option("nullValue", _NO_NULL)
          .option("emptyValue", "")
          .option("multiLine", str(multi_line).lower())
          .option("mode", mode)
          .schema(schema)
          .csv(list(paths)))
    extra = [CORRUPT_COLUMN] if mode == "PERMISSIVE" else []
    return df.select(*header, *extra, F.col("_metadata.file_path").alias("file_path"))


def read_snapshots(spark: SparkSession, files: list[tuple[str, str]], columns: list[str],
                   multi_line: bool = False) -> DataFrame:
    """Read snapshot files whose headers may list the columns in any order.

    ``files`` holds ``(path, header)`` pairs; files are grouped by header and
    the groups are combined by name, so a reordered header binds correctly.
    """
    groups: dict[str, list[str]] = {}
    for path, header in files:
        groups.setdefault(header, []).append(path)
    parts = [read_snapshot_group(spark, paths, header.split("#"), multi_line).select("file_path", *columns)
             for header, paths in sorted(groups.items())]
    if not parts:
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in ["file_path", *columns]])
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_partitioned_snapshots(spark: SparkSession, root: str, header: list[str], partition_col: str,
                               multi_line: bool = False) -> DataFrame:
    """Read a folder written by :func:`write_snapshot` with ``partition_by=[partition_col]``.

    Returns the partition value (as text) followed by the header's columns.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header]
                          + [T.StructField(partition_col, T.StringType(), True)])
    df = (spark.read.options(**_COMMON)
          .option("header", "true")
          .option("nullValue", _NO_NULL)
          .option("emptyValue", "")
          .option("multiLine", str(multi_line).lower())
          .option("mode", "FAILFAST")
          .schema(schema)
          .csv(root))
    return df.select(partition_col, *header)


def file_manifest(spark: SparkSession, pattern: str) -> DataFrame:
    """Snapshot files (or snapshot dataset folders) matching ``pattern``, with their headers.

    Returns ``file_path`` (the snapshot: the ``.csv`` folder a part file sits
    in, or the file itself), ``arrived_ts`` (latest modification time of its
    parts) and ``header`` (its column names joined by '#'), the first line of its
    first part that has one. No other line is read. No match gives an empty
    manifest.
    """
    schema = "file_path string, arrived_ts timestamp, header string"
    try:
        parts = collect_utc(spark.read.format("binaryFile").load(pattern).select("path", "modificationTime"))
    except AnalysisException:
        # A pattern that matches nothing raises in a batch read: an empty manifest.
        return spark.createDataFrame([], schema)
    lines = first_lines(spark, [r.path for r in parts])
    found: dict[str, tuple] = {}
    for r in sorted(parts, key=lambda r: r.path):
        folder = r.path.rsplit("/", 1)[0]
        name = folder if folder.endswith(".csv") else r.path
        time, header = found.get(name, (r.modificationTime, None))
        own = lines[r.path] and "#".join(next(csv.reader([lines[r.path]], delimiter="#")))
        found[name] = max(time, r.modificationTime), header or own
    return spark.createDataFrame([(name, *rest) for name, rest in found.items()], schema)
