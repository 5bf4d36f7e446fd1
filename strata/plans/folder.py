"""Load snapshot files from a folder that they are dropped into.

The warehouse's ledger says which files are done, so there is no list of known files
beside it: every visit looks at what lies in the folder, loads what the ledger lacks
as one batch, and moves finished files to an archive. A stop at any point is made good
by the next visit.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import small_table
from strata.plans.warehouse import Warehouse
from strata.session import scratch_dir
from strata.sources.feeds import LineFeeds, bare_path
from strata.sources.lines import read_lines
from strata.specs import FAILED, FINISHED, MUSIC, Catalog


class SnapshotFolder:
    """A watched folder, the warehouse that its files go to, and their archive.

    Files are named by their path below the folder, such as
    ``artists_2024_03_01.csv/part.csv``, and should appear in it complete. A name that
    is finished loads nothing again, whatever its new content. A failed file stays
    where it is and is tried again once it is replaced.
    """

    def __init__(self, spark: SparkSession, folder: str, warehouse: str, archive: str, catalog: Catalog = MUSIC):
        self.spark, self.folder, self.archive = spark, folder.rstrip("/"), archive.rstrip("/")
        self.warehouse = Warehouse(spark, warehouse, catalog)

    def files(self) -> DataFrame:
        """``file_path`` below the folder, full ``path`` and time of change of every file in it."""
        jvm, start = self.spark.sparkContext._jvm, len(bare_path(self.folder)) + 1
        top, found = jvm.org.apache.hadoop.fs.Path(self.folder), []
        store = top.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        listed = store.listFiles(top, True) if store.exists(top) else None
        while listed is not None and listed.hasNext():
            file = listed.next()
            if not file.getPath().getName().startswith((".", "_")):
                path, changed = file.getPath().toString(), dt.datetime.fromtimestamp(file.getModificationTime() / 1000, dt.timezone.utc)
                found.append((bare_path(path)[start:], path, changed))
        return small_table(self.spark, found, "file_path string, path string, changed_ts timestamp")

    def load_new(self) -> int:
        """Load what is new as one batch and archive what is finished; returns the number of files loaded."""
        status = self.warehouse.read("ledger").select("file_path", "status", "finished_ts")
        known = self.files().join(status, "file_path", "left")
        waiting = known.where(F.col("status").isNull() | (F.col("status") != FINISHED)
                              & ((F.col("status") != FAILED) | (F.col("changed_ts") > F.col("finished_ts")))).select("file_path", "path").collect()
        if waiting:
            start = len(bare_path(self.folder)) + 2
            lines = read_lines(self.spark, [r.path for r in waiting]).withColumn("file_path", F.expr(f"substring(file_path, {start})"))
            feeds = LineFeeds(lines, scratch_dir(self.spark, "dropped-rows"))
            names = small_table(self.spark, [(r.file_path,) for r in waiting], "file_path string")
            # A file without a line has no header and fails like one with a wrong header.
            manifest = names.join(feeds.manifest().drop("arrived_ts"), "file_path", "left")
            self.warehouse.load(manifest.withColumn("arrived_ts", F.lit(dt.datetime.now(dt.timezone.utc))), feeds)
        self._archive_finished()
        return len(waiting)

    def _archive_finished(self) -> None:
        """Move finished files, and later files of their names, into a new folder of the archive."""
        done = self.warehouse.read("ledger").where(F.col("status") == FINISHED)
        found = self.files().join(done, "file_path", "left_semi").select("file_path", "path").collect()
        visit = f"{self.archive}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}"
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for r in found:
            source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (r.path, f"{visit}/{r.file_path}"))
            store = source.getFileSystem(conf)
            store.mkdirs(target.getParent())
            if not store.rename(source, target):
                raise OSError(f"cannot move {r.path} to {visit}")

    def follow(self, stop: threading.Event, seconds: float = 60) -> None:
        """Visit the folder again and again until ``stop`` is set."""
        while not stop.is_set():
            self.load_new()
            stop.wait(seconds)
