"""Read saved API responses without declaring their fields, and report which fields they hold.

Documents are parsed into Spark's VARIANT type, which keeps whatever a response
holds. A field that appears, vanishes or changes its type breaks no load and shows in
the report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import scratch_dir


def json_type(value: Column) -> Column:
    """'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    return reduce(lambda rest, kind: F.when(name == kind, named[kind]).otherwise(rest), named, F.lit("number"))


def _children(values: DataFrame) -> DataFrame:
    """The values directly below each object and array, with their paths."""
    inner = values.lateralJoin(values.sparkSession.tvf.variant_explode(F.col("held").outer()))
    path = F.when(F.col("key").isNull(), F.concat(F.coalesce("field", F.lit("")), F.lit("[]"))).otherwise(F.concat_ws(".", "field", "key"))
    return inner.select("ts", path.alias("field"), F.col("value").alias("held"), json_type(F.col("value")).alias("json_type"))


def field_report(documents: DataFrame) -> DataFrame:
    """Per field and type, its ``occurrences`` and the first and last time of a document that holds one.

    ``documents`` has ``ts`` and the JSON text ``document``. ``field`` is a path such as
    ``tracks[].album.id``. Every value below a document's root counts, null and empty
    ones too. One pass per level of nesting; each level is written, so none is
    computed twice.
    """
    folder = scratch_dir(documents.sparkSession, "fields")
    level, counts = documents.select("ts", F.lit(None).cast("string").alias("field"), F.parse_json("document").alias("held")), []
    while True:
        _children(level).write.parquet(f"{folder}/{len(counts)}")
        found = documents.sparkSession.read.parquet(f"{folder}/{len(counts)}")
        counts.append(found.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("occurrences"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
        level = found.where("json_type IN ('object', 'array')")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, counts)


def split_items(documents: DataFrame, path: str) -> DataFrame:
    """One row per element of the array at ``path`` (such as ``$.artists.items``): ``ts`` and ``item``, with all its fields."""
    items = F.try_variant_get(F.parse_json("document"), path, "array<variant>")
    return documents.select("ts", F.explode(items).alias("item"))
