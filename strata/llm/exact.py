"""Find exact copies through an extendible-hash index on shared files.

The index assigns every text to a bucket by the leading bits of its 64-bit hash. A
bucket with more hashes than its capacity splits in two; where that takes more bits
than the directory has, the directory doubles. Tasks own ranges of buckets: each takes
the texts of its range, compares those with equal hashes byte by byte, and chains the
ones that differ. A text whose hash no other document has needs no comparison, so only
texts that may have copies are moved.

Copies collapse where they are read before they reach the bucket's owner, so the size of
a group of copies does not matter. All steps are DataFrame operations.

A null text counts as empty. Of equal texts the row with the largest id stays;
rows that share this id and text all stay. Null ids lose to any other. A table
without rows gives no groups. Only the id and text columns are read.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import written
from strata.operators.joins import broadcast_if_small

#: Most hashes of a bucket before it splits.
BUCKET_ENTRIES = 2000

#: Most rows of one text that reach the owner of its bucket.
PARTS = 32


def _text(column: str):
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _first_key(key: str, depth: int) -> Column:
    """The smallest hash that shares the first ``depth`` bits of ``key``; it names their bucket."""
    return F.shiftleft(F.shiftright(key, 64 - depth), 64 - depth)


def directory(keys: DataFrame, folder: str, capacity: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """The bucket of every cell, and the number of hash bits that make a cell.

    ``keys`` holds each hash once, as ``key``. The directory starts with the bits that evenly
    filled buckets need. While a bucket is overfull, it doubles, and only such buckets split.
    """
    depth = max(1, math.ceil(math.log2(max(1, keys.count() / capacity))))
    unsettled, settled = keys.select("key"), []
    while True:
        counts = written(unsettled.groupBy(_first_key("key", depth).alias("bucket")).agg(F.count("*").alias("n")), f"{folder}/{depth}")
        settled.append(counts.where(F.col("n") <= capacity).select("bucket", F.lit(depth).alias("depth")))
        overfull = counts.where(F.col("n") > capacity).select("bucket")
        if overfull.isEmpty():
            break
        unsettled = unsettled.join(broadcast_if_small(overfull), _first_key("key", depth) == F.col("bucket"), "left_semi")
        depth += 1
    first = F.shiftright("bucket", 64 - depth)
    cells = F.sequence(first, first + F.expr(f"shiftleft(1L, {depth} - depth) - 1"))
    return reduce(DataFrame.union, settled).select("bucket", F.explode(cells).alias("cell")), depth


def build_index(documents: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
                capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``documents`` below ``folder``, which all executors share, and return it.

    One row per distinct text: ``bucket``, ``key`` (hash), ``chain`` (place among the texts of
    that hash, from 1), ``digest`` (SHA-256; null if no other document has the hash), ``keep_id``
    and ``group_size``.
    """
    texts = documents.select(F.col(id_column).alias("id"), _text(text_column).alias("text")).withColumn("key", F.xxhash64("text"))
    keys = written(texts.groupBy("key").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), f"{folder}/keys")
    cells, depth = directory(keys, f"{folder}/directory", capacity)
    placed = keys.withColumn("cell", F.shiftright("key", 64 - depth)).join(broadcast_if_small(cells), "cell").drop("cell")

    shared = broadcast_if_small(placed.where("group_size > 1").select("key", "bucket"))
    part = F.pmod(F.spark_partition_id(), F.lit(PARTS))
    collapsed = written(texts.join(shared, "key").withColumn("part", part).groupBy("part", "bucket", "key", "text")
                        .agg(F.max("id").alias("keep_id"), F.count("*").alias("n")), f"{folder}/texts")
    # The range partitioning holds for the grouping and the chains, so one task does both for its buckets.
    compared = (collapsed.repartitionByRange("bucket").groupBy("bucket", "key", "text")
                .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")))
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text"))
    chained = compared.select("bucket", "key", chain.alias("chain"), F.sha2("text", 256).alias("digest"), "keep_id", "group_size")
    alone = placed.where("group_size = 1").select("bucket", "key", F.lit(1).alias("chain"), F.lit(None).cast("string").alias("digest"),
                                                  "keep_id", "group_size")
    return written(chained.union(alone), f"{folder}/buckets")


def find_copies(documents: DataFrame, index: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Only entries of several documents are looked up; other documents stay as they are.
    """
    rows = documents.select(F.col(id_column).alias("id"), _text(text_column).alias("text")).select(
        "id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("digest"))
    copies = index.where("group_size > 1").select("key", "digest", "keep_id", "group_size")
    single = F.col("group_size").isNull()
    return rows.join(copies, ["key", "digest"], "left").select(
        F.col("id").alias(id_column), F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (single | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(documents: DataFrame, index: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    dropped = broadcast_if_small(find_copies(documents, index, id_column, text_column).where(~F.col("kept"))
                                 .select(F.col(id_column).alias("id"), "text_sha256"))
    digest = F.sha2(_text(text_column), 256)
    return documents.join(dropped, documents[id_column].eqNullSafe(dropped["id"]) & (digest == dropped["text_sha256"]), "left_anti")
