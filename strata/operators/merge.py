"""Stage -> store: pick each key's newest row, then upsert or append.

Winners are chosen with ``max`` over an ordering struct, which Spark
aggregates partially on the map side, so a key that fills a third of a batch
still sends one row per task to the shuffle. The ranking window is kept for
the increment view, which must list every candidate with its rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small, shuffled

# Winner ordering, highest first: newest snapshot, then latest load, then hash.
_ORDER_HEAD = ["snapshot_date", "data_load_id", "hdif"]


def _order_cols(df: DataFrame, keys: list[str]) -> list[str]:
    rest = [c for c in df.columns if c not in keys and c not in _ORDER_HEAD]
    return _ORDER_HEAD + rest


def latest_per_key(increment: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row per key among rows carrying ``snapshot_date`` and ``data_load_id``.

    Ties on date go to the highest load id, then the highest hash, then the
    highest remaining columns, so the result never depends on row order.
    """
    order = _order_cols(increment, keys)
    best = increment.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_w"))
    return best.select(*keys, *[F.col("_w")[c].alias(c) for c in order])


def rank_snapshots(increment: DataFrame, keys: list[str]) -> Column:
    """``row_number`` of each row within its key in winner order (1 = winner)."""
    order = _order_cols(increment, keys)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return F.row_number().over(w)


def changed_rows(store: DataFrame, winners: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The winners that a type-1 upsert inserts or updates, with ``_change``.

    A new key is an 'insert', a stored key whose hash differs an 'update'. Other
    winners change nothing and are left out, and so are stored keys that the
    batch lacks: they are never removed.
    """
    held = store.select(*keys, F.col("hdif").alias("_hdif"), F.lit(True).alias("_held"))
    change = (F.when(F.col("_held").isNull(), F.lit("insert"))
              .when(~F.col("_hdif").eqNullSafe(F.col("hdif")), F.lit("update")))
    return (winners.join(shuffled(held), keys, "left").select(*columns, change.alias("_change"))
            .where(F.col("_change").isNotNull()))


def insert_new(store: DataFrame, winners: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Rows of keys that ``store`` lacks, for tables that are appended to and never updated."""
    return (winners.join(shuffled(store.select(*keys)), keys, "left_anti")
            .select(*columns, F.lit("insert").alias("_change")))


def increment_view(stage: DataFrame, load_files: DataFrame, store: DataFrame, key: str) -> DataFrame:
    """Stage rows with their file, snapshot date, recency rank and matching stored key.

    ``load_files`` maps ``data_load_id`` to ``file_path`` and ``snapshot_date``
    (one row per file); stage rows of loads it lacks drop out.
    """
    inc = stage.join(broadcast_if_small(load_files), "data_load_id", "inner")
    ranked = inc.withColumn("rn", rank_snapshots(inc.drop("file_path"), [key]))
    stored = store.select(F.col(key).alias(f"ds_{key}"))
    return ranked.join(shuffled(stored), ranked[key] == stored[f"ds_{key}"], "left")
