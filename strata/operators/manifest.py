"""File manifests: routing, header validation, load ids and batch identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import snapshot_date, snapshot_entity, snapshot_name
from strata.specs import MUSIC, Catalog


def _entity_columns(catalog: Catalog) -> Column:
    """Map literal entity -> its sorted column names."""
    pairs = []
    for name, entity in sorted(catalog.entities.items()):
        pairs += [F.lit(name), F.array(*[F.lit(c) for c in sorted(entity.columns)])]
    return F.create_map(*pairs)


def parse_snapshot_names(manifest: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``snapshot_name``, ``entity`` and ``snapshot_date`` derived from each path."""
    name = snapshot_name(path_col)
    return (manifest
            .withColumn("snapshot_name", name)
            .withColumn("entity", snapshot_entity("snapshot_name"))
            .withColumn("snapshot_date", snapshot_date("snapshot_name")))


def validate_headers(manifest: DataFrame, catalog: Catalog = MUSIC) -> DataFrame:
    """Add ``valid``, ``missing`` and ``extra`` by comparing each header with its entity.

    A header is valid when it names exactly the entity's columns, each once, in
    any order. Names compare exactly; unknown entities have no columns.
    """
    header = F.split(F.col("header"), "#", -1)
    expected = F.coalesce(F.element_at(_entity_columns(catalog), F.col("entity")), F.array().cast("array<string>"))
    missing = F.sort_array(F.array_except(expected, header))
    extra = F.sort_array(F.array_except(header, expected))
    valid = ((F.size(missing) == 0) & (F.size(extra) == 0)
             & (F.size(header) == F.size(expected)) & (F.size(expected) > 0))
    return (manifest
            .withColumn("_h", header)
            .withColumn("missing", missing)
            .withColumn("extra", extra)
            .withColumn("valid", F.coalesce(valid, F.lit(False)))
            .drop("_h"))


def prepare_manifest(manifest: DataFrame, catalog: Catalog = MUSIC) -> DataFrame:
    """Names, entity, snapshot date and validity for every manifest row."""
    return validate_headers(parse_snapshot_names(manifest), catalog)


def assign_load_ids(manifest: DataFrame, start: int = 1) -> DataFrame:
    """Number files by arrival poll, then by path, from ``start`` upwards.

    The rank within a poll is a window per ``arrived_ts``; each poll's offset
    comes from a running sum over the one-row-per-poll counts, so no single
    task sees the whole manifest.
    """
    within = Window.partitionBy("arrived_ts").orderBy("file_path")
    per_poll = manifest.groupBy("arrived_ts").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("arrived_ts").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_poll.select("arrived_ts", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    return (manifest
            .withColumn("_rank", F.row_number().over(within))
            .join(offsets, "arrived_ts")
            .withColumn("data_load_id", (F.col("_off") + F.col("_rank") + F.lit(start - 1)).cast("int"))
            .drop("_rank", "_off"))


def batch_fingerprint(manifest: DataFrame) -> DataFrame:
    """One row per arrival poll: file count and MD5 of its sorted paths joined by '-'."""
    return (manifest.groupBy("arrived_ts")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.md5(F.array_join(F.sort_array(F.collect_list("file_path")), "-")).alias("fingerprint")))


def finished_files(ledger: DataFrame) -> DataFrame:
    """Names of files the ledger marks 'finished'."""
    return ledger.where(F.col("status") == "finished").select("file_path")


def pending_files(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Manifest rows not finished yet: never registered, 'in progress' or 'failed'."""
    return manifest.join(finished_files(ledger), "file_path", "left_anti")
