"""Snapshot file names carry data: ``<entity>_<yyyy_MM_dd>.csv``.

Spark writes a dataset as a directory of part files, so a snapshot may be a
plain file or a directory holding parts. The snapshot name is the last path
segment ending in ``.csv`` that is followed by a file name, or the final
segment itself when it is the snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_name(path: str | Column) -> Column:
    """The ``<entity>_<yyyy_MM_dd>.csv`` segment of a file path."""
    p = _col(path)
    in_dir = F.regexp_extract(p, r"([^/]+\.csv)/[^/]+$", 1)
    as_file = F.regexp_extract(p, r"([^/]+\.csv)$", 1)
    return F.when(in_dir != "", in_dir).otherwise(F.nullif(as_file, F.lit("")))


def snapshot_entity(name: str | Column) -> Column:
    """Entity of a snapshot name: the text before its first underscore."""
    return F.substring_index(_col(name), "_", 1)


def snapshot_date(name: str | Column) -> Column:
    """Snapshot date: the ten characters before ``.csv`` read as yyyy_MM_dd."""
    return F.try_to_date(F.substring(_col(name), -14, 10), "yyyy_MM_dd")


def snapshot_file_name(entity: str | Column, day: str | Column) -> Column:
    """Build ``<entity>_<yyyy_MM_dd>.csv`` from an entity and a date."""
    e = F.lit(entity) if isinstance(entity, str) else entity
    d = F.lit(day).cast("date") if isinstance(day, str) else day
    return F.concat(e, F.lit("_"), F.date_format(d, "yyyy_MM_dd"), F.lit(".csv"))
