"""Where the raw rows of snapshot files come from.

A feed source answers one question: the raw text rows (``file_path`` plus
the given columns, or else those of the music catalog) of a list of snapshot files. ``TableFeeds`` reads
tables that already hold one row per file line; ``CsvFeeds`` reads the files
themselves in the snapshot dialect, and ``LineFeeds`` parses their raw lines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import snapshot_date, snapshot_name
from strata.operators.joins import small_table
from strata.sources.lines import bare_file_path, snapshot_rows
from strata.sources.snapshots import CORRUPT_COLUMN, read_snapshot_group
from strata.specs import FEED_COLUMNS


class TableFeeds:
    """Rows from per-entity tables keyed by ``file_path``.

    The path filter is an ``IN`` list, which Parquet scans push down to skip
    row groups of other files.
    """

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    def bad_files(self, entity: str, files: list[str]) -> set[str]:
        """Table rows are already split into fields, so no file is malformed."""
        return set()

    def rows(self, entity: str, files: list[str], columns: Sequence[str] = ()) -> DataFrame:
        """Raw rows of the given files: ``file_path`` and the feed columns."""
        return self.tables[entity].where(F.col("file_path").isin(files)).select("file_path", *(columns or FEED_COLUMNS[entity]))


def bare_path(path: str) -> str:
    """A path without its scheme, which readers and manifests may write differently."""
    return re.sub(r"^[A-Za-z0-9+.-]+:/*", "/", path)


class CsvFeeds:
    """Rows read from snapshot CSV files or dataset directories.

    ``headers`` maps each path to its header line, so every file binds its
    columns by name whatever their order. Files with the same header are scanned
    together. Rows are labelled with the path exactly as the manifest names it.
    """

    def __init__(self, spark: SparkSession, headers: dict[str, str], multi_line: bool = False):
        self.spark = spark
        self.headers = headers
        self.multi_line = multi_line

    def _scans(self, files: list[str], mode: str) -> list[tuple[list[str], DataFrame]]:
        """The rows of all files with one header, for each header."""
        groups: dict[str, list[str]] = {}
        for path in sorted(files):
            groups.setdefault(self.headers[path], []).append(path)
        names = small_table(self.spark, [(bare_path(f), f) for f in files], "_bare string, _name string")
        scans = []
        for header, paths in sorted(groups.items()):
            rows = read_snapshot_group(self.spark, paths, header.split("#"), self.multi_line, mode)
            part = bare_file_path(F.col("file_path"))
            # A part of a dataset belongs to its folder.
            folder = F.regexp_replace(part, r"/[^/]*$", "")
            own = F.when(folder.endswith(".csv"), folder).otherwise(part)
            rows = rows.withColumn("_bare", own).join(names, "_bare")
            scans.append((header.split("#"), rows.withColumn("file_path", F.col("_name"))))
        return scans

    def bad_files(self, entity: str, files: list[str]) -> set[str]:
        """Files holding a row with more or fewer fields than their header (one pass)."""
        # Spark only fills the flag when real columns are read too, and
        # reading all of them keeps every field in the width check.
        parts = [rows.where(F.col(CORRUPT_COLUMN).isNotNull()).groupBy("file_path")
                 .agg(F.max(F.concat_ws("#", *header)).alias("_fields")) for header, rows in self._scans(files, "PERMISSIVE")]
        return {r.file_path for r in reduce(DataFrame.unionByName, parts).collect()} if parts else set()

    def rows(self, entity: str, files: list[str], columns: Sequence[str] = ()) -> DataFrame:
        """Raw rows of the given files, each bound by its own header."""
        scans = self._scans(files, "FAILFAST")
        return reduce(DataFrame.unionByName, [rows.select("file_path", *(columns or FEED_COLUMNS[entity])) for _, rows in scans])


class LineFeeds:
    """Rows parsed from the raw lines of snapshot files (``file_path``, ``line_no``, ``line``, perhaps ``block``).

    Files of any size are split at their lines, even where quoted values span
    some. The parsed rows are written once below ``folder``.
    """

    def __init__(self, lines: DataFrame, folder: str):
        snapshot_rows(lines).write.parquet(f"{folder}/rows")
        self.parsed = lines.sparkSession.read.parquet(f"{folder}/rows")
        first = self.parsed.groupBy("file_path").agg(F.min(F.struct("block", "line_no", "fields")).alias("_first"))
        first.select("file_path", F.col("_first.fields").alias("header"), F.struct("_first.block", "_first.line_no").alias("header_at")).write.parquet(f"{folder}/headers")
        self.headers = lines.sparkSession.read.parquet(f"{folder}/headers")

    def manifest(self) -> DataFrame:
        """Every file with its header; files of one snapshot date arrive together, at its start."""
        return self.headers.select("file_path", snapshot_date(snapshot_name("file_path")).cast("timestamp").alias("arrived_ts"),
                                   F.array_join("header", "#").alias("header"))

    def data_rows(self) -> DataFrame:
        """All rows but the headers, with the header of their file."""
        return self.parsed.join(self.headers, "file_path").where(F.struct("block", "line_no") != F.col("header_at"))

    def widths(self) -> DataFrame:
        """Data rows per file that has any, and how many have more or fewer fields than the header, or no end."""
        wrong = F.col("fields").isNull() | (F.size("fields") != F.size("header"))
        return self.data_rows().groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"), F.count_if(wrong).alias("bad_rows"))

    def bad_files(self, entity: str, files: list[str]) -> set[str]:
        """Files holding a row with more or fewer fields than their header."""
        return {r.file_path for r in self.widths().where(F.col("file_path").isin(files) & (F.col("bad_rows") > 0)).collect()}

    def rows(self, entity: str, files: list[str], columns: Sequence[str] = ()) -> DataFrame:
        """Raw rows of the given files, each bound by its own header."""
        fields = [F.try_element_at("fields", F.array_position("header", c).cast("int")).alias(c)
                  for c in columns or FEED_COLUMNS[entity]]
        return self.data_rows().where(F.col("file_path").isin(files)).select("file_path", *fields)
