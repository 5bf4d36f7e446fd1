"""Landing -> stage: typed, hashed, de-duplicated rows per load, as a table's description says.

Keys are MD5 of the untrimmed natural key. Change hashes mostly use trimmed raw
text, so a value that only gains outer spaces is no change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import cast_int, complete_date, hash_diff, key_or_unknown, surrogate_key
from strata.operators.joins import shuffled
from strata.specs import Made, StoreTable


def lookup_key(df: DataFrame, src_col: str, parent_keys: DataFrame, out_col: str) -> DataFrame:
    """Resolve a source id to its parent's surrogate key, or the unknown member.

    ``parent_keys`` holds one column with each existing key once, read from
    written tables. Grouping it here would keep Spark from splitting a parent
    that many rows point to.
    """
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("_pk"))
    joined = (df.withColumn("_sk", surrogate_key(src_col))
              .join(shuffled(keys), F.col("_sk") == F.col("_pk"), "left"))
    return joined.withColumn(out_col, key_or_unknown(F.col("_pk"))).drop("_sk", "_pk")


def resolved_column(name: str) -> str:
    """Where a landing row holds the resolved parent key of a store column."""
    return f"_{name}_key"


def stage_rows(table: StoreTable, resolved: DataFrame) -> DataFrame:
    """Distinct stage rows from landing rows whose parent keys are already resolved."""
    def value(name: str, made: Made) -> Column:
        if made.parent:
            return F.col(resolved_column(name))
        return {"key": surrogate_key, "int": cast_int, "date": complete_date, "text": F.col}[made.kind](made.source)

    hashed = [value(name, table.columns[name]) for name in table.hashed_keys] + [*table.hashed]
    return resolved.dropna(subset=[*table.needs]).select(
        *[value(name, made).alias(name) for name, made in table.columns.items()],
        hash_diff(hashed, trim=table.trim_hashed).alias("hdif"), F.col("data_load_id").cast("int")).distinct()


def stage_table(table: StoreTable, landing: DataFrame, parent_keys: dict[str, DataFrame]) -> DataFrame:
    """Distinct stage rows from landing rows; ``parent_keys`` holds the keys of each parent table."""
    for name, made in table.parents.items():
        landing = lookup_key(landing, made.source, parent_keys[made.parent], resolved_column(name))
    return stage_rows(table, landing)
