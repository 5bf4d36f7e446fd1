"""Saved API responses stored as JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTIST_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("followers", T.StructType([T.StructField("total", T.IntegerType())])),
    T.StructField("genres", T.ArrayType(T.StringType())),
])
_ID = T.StructType([T.StructField("id", T.StringType())])
ALBUM_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("total_tracks", T.IntegerType()),
    T.StructField("artists", T.ArrayType(_ID)),
])
TRACK_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("album", _ID),
    T.StructField("artists", T.ArrayType(_ID)),
])

# Page layouts: where each response keeps its records.
ARTIST_PAGE = T.StructType([T.StructField("artists", T.StructType([T.StructField("items", T.ArrayType(ARTIST_ITEM))]))])
ALBUM_PAGE = T.StructType([T.StructField("next", T.StringType()), T.StructField("items", T.ArrayType(ALBUM_ITEM))])
TRACK_PAGE = T.StructType([T.StructField("tracks", T.ArrayType(TRACK_ITEM))])


def read_json_pages(spark: SparkSession, path: str | list[str], schema: T.StructType,
                    multi_line: bool = False) -> DataFrame:
    """Read page documents with a declared schema (no inference pass).

    Line-delimited files split across tasks; ``multi_line`` reads documents
    spanning lines, one task per file.
    """
    return spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(path)


def json_page_items(pages: DataFrame, items_path: str) -> DataFrame:
    """One row per element of the array at ``items_path``, its fields as columns."""
    return pages.selectExpr(f"inline({items_path})")
