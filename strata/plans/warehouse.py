"""The incremental warehouse load: landing -> stage -> store, one batch per poll.

Storage layout under one root folder (any Hadoop path):

* ``landing/<entity>/data_load_id=<id>`` - raw rows, rewritten per load id, so
  a retried load replaces rather than duplicates its rows.
* ``stage/<table>/data_load_id=<id>`` - typed, hashed rows of each load.
* ``store/<table>/changes/c=<n>`` - the rows that commit ``n`` inserted or
  updated, and nothing else.
* ``store/<table>/full/c=<n>`` - the whole table as of commit ``n``, written
  after every ``COMPACT_AFTER`` changes so reads stay short.
* ``_log/c=<n>`` - the commit record: the tables it wrote, and the ledger rows
  (one per file) that it sets.

A batch commits twice: once when its files are registered ('in progress'),
and once after every store table is written, with the ledger marked
'finished' last. Readers only see committed changes, so a stop at any point
leaves the last committed state intact, and a rerun retries unfinished files
under their original load ids. Changes stay, so each table can be read as of
any earlier commit.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strata.operators.joins import MAX_FILTER_ROWS, shuffled, small_table
from strata.operators.manifest import prepare_manifest
from strata.operators.merge import changed_rows, insert_new, latest_per_key
from strata.operators.stage import stage_table
from strata.specs import FAILED, FINISHED, IN_PROGRESS, LEDGER_SCHEMA, MUSIC, Catalog, StoreTable
from strata.times import collect_utc

# One commit record: a row for the commit, a row per table it wrote, and a row
# per file whose ledger entry it sets. The ledger is each file's latest row.
_LOG_SCHEMA = T.StructType([
    T.StructField("commit", T.IntegerType(), False),
    T.StructField("phase", T.StringType(), True),
    T.StructField("batch_ts", T.TimestampType(), True),
    T.StructField("table", T.StringType(), True),
    T.StructField("full", T.BooleanType(), True),
    *LEDGER_SCHEMA.fields,
])

# A table is written in full once this many commits have changed it since.
COMPACT_AFTER = 8


def unknown_member(spark: SparkSession, table: StoreTable) -> DataFrame:
    """The unknown member row: '-1' in every text column, -1 in every number, no date."""
    values = []
    for f in table.schema.fields:
        if isinstance(f.dataType, T.StringType):
            values.append("-1")
        elif isinstance(f.dataType, T.IntegerType):
            values.append(-1)
        else:
            values.append(None)
    return spark.createDataFrame([tuple(values)], table.schema)


def run_concurrently(tasks: list[Callable[[], None]]) -> None:
    """Run independent Spark jobs concurrently from driver threads; re-raise the first error."""
    if len(tasks) <= 1:
        for t in tasks:
            t()
        return
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        for fut in [pool.submit(t) for t in tasks]:
            fut.result()


class Warehouse:
    """One warehouse root: store tables kept as changes, and their commit log.

    ``catalog`` describes the feeds and tables. An entity that it gains later starts
    with the next batch that holds its files.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog = MUSIC):
        self.spark, self.catalog = spark, catalog
        self.root = root.rstrip("/")
        # Phase and arrival poll of each commit, and the commits that wrote each table.
        self.commits: dict[int, tuple[str, dt.datetime | None]] = {}
        self.changed: dict[str, list[int]] = {t: [] for t in catalog.tables}
        self.full: dict[str, list[int]] = {t: [] for t in catalog.tables}
        log = self._log_rows()
        if log is not None:
            for r in sorted(collect_utc(log.where("file_path IS NULL").select("commit", "phase", "batch_ts", "table", "full")),
                            key=lambda r: r.commit):
                self._note(r.commit, r.phase, r.batch_ts, {} if r.table is None else {r.table: r.full})

    # ---- commit log -------------------------------------------------
    def _log_rows(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/_log/c=*")
        except AnalysisException:
            return None

    def _note(self, commit: int, phase: str, batch_ts: dt.datetime | None, tables: dict[str, bool]) -> None:
        self.commits[commit] = (phase, batch_ts)
        for table, full in tables.items():
            self.changed[table].append(commit)
            if full:
                self.full[table].append(commit)

    @property
    def commit(self) -> int:
        """Number of the latest commit (0 for an empty warehouse)."""
        return max(self.commits, default=0)

    def _write_commit(self, commit: int, phase: str, batch_ts: dt.datetime | None, tables: dict[str, bool],
                      files: list[tuple] = ()) -> None:
        """Write one commit record; once it exists the commit is visible to readers."""
        none = (None,) * len(LEDGER_SCHEMA.fields)
        rows = [(commit, phase, batch_ts, None, None, *none)]
        rows += [(commit, phase, batch_ts, t, full, *none) for t, full in sorted(tables.items())]
        rows += [(commit, phase, batch_ts, None, None, *f) for f in files]
        (self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/_log/c={commit}"))
        self._note(commit, phase, batch_ts, tables)

    def batches(self, table: str | None = None) -> DataFrame:
        """``c`` and ``arrived_ts`` of every finished batch, or of those that held valid files for ``table``."""
        rows = [(c, ts) for c, (phase, ts) in sorted(self.commits.items())
                if phase == "finish" and (table is None or c in self.changed[table])]
        return small_table(self.spark, rows, "c int, arrived_ts timestamp")

    # ---- tables -----------------------------------------------------
    def _read_folders(self, table: str, kind: str, commits: list[int]) -> DataFrame:
        schema = T.StructType([*self.catalog.tables[table].schema.fields, T.StructField("_change", T.StringType()), T.StructField("c", T.IntegerType())])
        if not commits:
            return self.spark.createDataFrame([], schema)
        top = f"{self.root}/store/{table}/{kind}"
        return self.spark.read.schema(schema).option("basePath", top).parquet(*[f"{top}/c={c}" for c in commits])

    def _parts(self, table: str, commit: int | None) -> tuple[DataFrame, DataFrame, int]:
        """The last full table up to ``commit``, the changes since, and the number of folders read."""
        c = self.commit if commit is None else commit
        full = [v for v in self.full[table] if v <= c][-1:]
        since = [v for v in self.changed[table] if v <= c and v > max(full, default=0)]
        return self._read_folders(table, "full", full), self._read_folders(table, "changes", since), len(full) + len(since)

    def read(self, table: str, commit: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """A table (or ``"ledger"``) as of a commit (default: the latest).

        Only the rows whose keys are ``among`` the given ones need to be right.
        If these are few, the stored rows are filtered before any of them moves.
        """
        if table == "ledger":
            return self.read_ledger(commit)
        full, since, folders = self._parts(table, commit)
        described = self.catalog.tables[table]
        rows, columns, keys = full.unionByName(since), described.schema.fieldNames(), described.keys
        if folders < 2 or described.append_only:
            return rows.select(*columns)
        if among is not None and among.limit(MAX_FILTER_ROWS + 1).count() <= MAX_FILTER_ROWS:
            rows = rows.join(F.broadcast(among.select(*keys)), [*keys], "left_semi")
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in columns if c not in keys]), "c").alias("_r"))
        return latest.select(*keys, "_r.*").select(*columns)

    def keys(self, table: str) -> DataFrame:
        """The stored keys of a table, each once: those of the last full table and those inserted since.

        They need no grouping, so joins with them can split a hot key.
        """
        full, since, _ = self._parts(table, None)
        return full.unionByName(since.where("_change != 'update'")).select(*self.catalog.tables[table].keys)

    def changes(self, table: str) -> DataFrame:
        """Every row that a batch inserted or updated, with ``_change`` and the batch's ``arrived_ts``."""
        return self._read_folders(table, "changes", self._batches_of(table)).join(self.batches(), "c").drop("c")

    def _batches_of(self, table: str) -> list[int]:
        return [c for c in self.changed[table] if self.commits[c][0] == "finish"]

    def changed_by(self, table: str, commit: int) -> DataFrame | None:
        """The rows that one batch inserted or updated, or None if it held no file for the table."""
        return self._read_folders(table, "changes", [commit]).drop("c") if commit in self._batches_of(table) else None

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Put whole new tables in place of the stored ones, all in one commit.

        Later batches go on from them. Earlier commits can still be read.
        """
        commit = self.commit + 1

        def write(table: str) -> None:
            rows = tables[table].select(*self.catalog.tables[table].schema.fieldNames()).withColumn("_change", F.lit("full"))
            rows.write.mode("overwrite").parquet(f"{self.root}/store/{table}/full/c={commit}")

        run_concurrently([lambda t=t: write(t) for t in tables])
        self._write_commit(commit, "replace", None, {t: True for t in tables})

    def read_ledger(self, commit: int | None = None) -> DataFrame:
        """Each file's latest ledger row among commits up to ``commit``."""
        log = self._log_rows()
        if log is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        files = log.where(F.col("file_path").isNotNull() & (F.col("commit") <= (self.commit if commit is None else commit)))
        latest = files.groupBy("file_path").agg(F.max_by(F.struct(*LEDGER_SCHEMA.fieldNames()), "commit").alias("_r"))
        return latest.select("_r.*")

    def landing(self, entity: str, load_ids: list[int] | None = None) -> DataFrame:
        """Landed raw rows, of all loads or of those given."""
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in self.catalog.entities[entity].columns]
                              + [T.StructField("data_load_id", T.IntegerType(), True)])
        return self._read_partitions("landing", entity, schema, load_ids)

    def stage(self, table: str, load_ids: list[int] | None = None) -> DataFrame:
        """Stage rows written by the loads (all loads when ``load_ids`` is None)."""
        return self._read_partitions("stage", table, self.catalog.tables[table].schema, load_ids)

    def _read_partitions(self, kind: str, name: str, schema: T.StructType, load_ids: list[int] | None) -> DataFrame:
        """The partitions of the given loads. Only their folders are listed, so a batch costs the same after many others."""
        top = f"{self.root}/{kind}/{name}"
        path = top if load_ids is None else f"{top}/data_load_id={{{','.join(map(str, load_ids))}}}"
        try:
            return self.spark.read.schema(schema).option("basePath", top).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _write_partitions(self, kind: str, name: str, df: DataFrame) -> None:
        """Replace the partitions of the loads in ``df``; rows of one load are gathered first, a large load in several parts."""
        (df.hint("rebalance", "data_load_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("data_load_id").parquet(f"{self.root}/{kind}/{name}"))

    # ---- the load ---------------------------------------------------
    def load(self, manifest: DataFrame, feeds, until: dt.datetime | None = None,
             on_write: Callable[[str], None] | None = None, retry_failed: bool = True) -> DataFrame:
        """Load every pending file, one batch per arrival poll, oldest poll first.

        ``manifest`` has ``file_path``, ``arrived_ts`` and ``header``; ``feeds``
        supplies each file's rows. Files already 'finished' are skipped; files
        registered earlier but not finished keep their load id. Failed files are
        tried again unless ``retry_failed`` is off. ``until`` stops before polls
        at or after that time (give it a time zone; naive means UTC only when the
        process runs in UTC). ``on_write`` is called with a label after every
        write, which lets callers stop the load at any point.
        """
        prepared = prepare_manifest(manifest, self.catalog)
        if until is not None:
            prepared = prepared.where(F.col("arrived_ts") < F.lit(until))
        done = [FINISHED] if retry_failed else [FINISHED, FAILED]
        ledger = self.read("ledger").select("file_path", "data_load_id", "status", "registered_ts")
        pending = (prepared.select("file_path", "arrived_ts", "entity", "snapshot_date", "valid").join(ledger, "file_path", "left")
                   .where(F.col("status").isNull() | ~F.col("status").isin(done)))
        polls: dict[dt.datetime, list[Row]] = {}
        for f in collect_utc(pending):
            polls.setdefault(f.arrived_ts, []).append(f)
        lock = threading.Lock()

        def hook(label: str) -> None:
            if on_write is not None:
                with lock:
                    on_write(label)

        if self.commit == 0:
            self._seed(hook)
        next_id = (ledger.agg(F.max("data_load_id")).first()[0] or 0) + 1 if polls else 1
        for ts in sorted(polls):
            next_id = self._load_batch(ts, sorted(polls[ts], key=lambda f: f.file_path), feeds, next_id, hook)
        return self.read("ledger")

    def _seed(self, hook: Callable[[str], None]) -> None:
        """Commit 1: the unknown member of every parent table."""
        seeded = self.catalog.parents
        run_concurrently([lambda t=t: self._write_changes(t, unknown_member(self.spark, self.catalog.tables[t]).withColumn("_change", F.lit("seed")), 1)
                          for t in seeded])
        self._write_commit(1, "seed", None, {t: False for t in seeded})
        hook("seed")

    def _write_changes(self, table: str, rows: DataFrame, commit: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/store/{table}/changes/c={commit}")

    def _load_batch(self, arrived_ts: dt.datetime, batch: list[Row], feeds, next_id: int, hook: Callable[[str], None]) -> int:
        """Load one poll's files; returns the next free load id."""
        now = dt.datetime.now(dt.timezone.utc)
        ids: dict[str, int] = {}
        for f in batch:
            ids[f.file_path] = f.data_load_id or next_id
            next_id += f.data_load_id is None
        registered = {f.file_path: f.registered_ts or now for f in batch}

        # 1. register the batch's files as 'in progress'
        self._write_commit(self.commit + 1, "register", arrived_ts, {},
                           [(f.file_path, ids[f.file_path], IN_PROGRESS, f.arrived_ts, registered[f.file_path], None)
                            for f in batch])
        hook("register")

        # 2. land the raw rows of valid files, replacing any earlier attempt.
        #    A file whose header is right but holds a row of the wrong width
        #    fails as a whole, when the feed source can tell.
        by_entity = {e: [f for f in batch if f.valid and f.entity == e] for e in self.catalog.entities}
        for entity, files in by_entity.items():
            malformed = feeds.bad_files(entity, [f.file_path for f in files]) if files else set()
            by_entity[entity] = [f for f in files if f.file_path not in malformed]
        by_entity = {e: files for e, files in by_entity.items() if files}
        valid = [f for files in by_entity.values() for f in files]
        loads = small_table(self.spark, [(f.file_path, ids[f.file_path], f.snapshot_date) for f in valid],
                            "file_path string, data_load_id int, snapshot_date date")

        def land(entity: str) -> None:
            columns = self.catalog.entities[entity].columns
            raw = feeds.rows(entity, [f.file_path for f in by_entity[entity]], columns)
            landed = raw.join(loads, "file_path").select(*columns, "data_load_id")
            self._write_partitions("landing", entity, landed)
            hook(f"landing:{entity}")

        run_concurrently([lambda e=e: land(e) for e in by_entity])

        # 3. stage and store, parents before children. Each table's merge reads
        #    its written stage rows, so the stage is computed once; tables split
        #    from the same feed are written concurrently.
        commit = self.commit + 1
        written: dict[str, bool] = {}
        for entity in by_entity:
            entity_ids = [ids[f.file_path] for f in by_entity[entity]]
            la = self.landing(entity, entity_ids)
            tables = self.catalog.entities[entity].tables
            parents = {made.parent for t in tables.values() for made in t.parents.values()}
            keys = {p: self._keys_with(p, written, commit) for p in parents}
            staged = {name: stage_table(t, la, keys) for name, t in tables.items()}

            def stage_one(table: str, rows: DataFrame) -> None:
                self._write_partitions("stage", table, rows)
                hook(f"stage:{table}")

            def store_one(table: str) -> None:
                written[table] = self._merge(table, self.stage(table, entity_ids), loads.drop("file_path"), commit)
                hook(f"store:{table}")

            run_concurrently([lambda t=t, rows=rows: stage_one(t, rows) for t, rows in staged.items()])
            run_concurrently([lambda t=t: store_one(t) for t in staged])

        # 4. mark files finished (invalid ones failed) and commit the batch
        ok = {f.file_path for f in valid}
        finished = dt.datetime.now(dt.timezone.utc)
        self._write_commit(commit, "finish", arrived_ts, written,
                           [(f.file_path, ids[f.file_path], FINISHED if f.file_path in ok else FAILED, f.arrived_ts,
                             registered[f.file_path], finished) for f in batch])
        hook("finish")
        return next_id

    def _keys_with(self, table: str, written: dict[str, bool], commit: int) -> DataFrame:
        """The committed keys of a parent table and those that the running batch has inserted."""
        keys = self.keys(table)
        if table not in written:
            return keys
        return keys.union(self._read_folders(table, "changes", [commit]).where("_change = 'insert'").select(*self.catalog.tables[table].keys))

    def _merge(self, table: str, staged: DataFrame, loads: DataFrame, commit: int) -> bool:
        """Write what the batch inserts or updates; True if the table was written in full as well."""
        described = self.catalog.tables[table]
        keys, columns = [*described.keys], described.schema.fieldNames()
        # A row without a natural key cannot be stored under a primary key.
        has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        winners = latest_per_key(staged.join(loads, "data_load_id"), keys).where(has_key)
        if described.append_only:
            new = insert_new(self.keys(table), winners, keys, columns)
        else:
            new = changed_rows(self.read(table, among=staged), winners, keys, columns)
        self._write_changes(table, new, commit)
        if len([v for v in self.changed[table] if v > max(self.full[table], default=0)]) + 1 < COMPACT_AFTER:
            return False
        before = self.read(table)
        new = self._read_folders(table, "changes", [commit]).select(*columns)
        whole = before.join(shuffled(new), keys, "left_anti").unionByName(new).withColumn("_change", F.lit("full"))
        whole.write.mode("overwrite").parquet(f"{self.root}/store/{table}/full/c={commit}")
        return True
