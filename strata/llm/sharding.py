"""Deal documents into shards of near equal size, keeping equal texts together.

Groups of equal texts are indivisible. Sorted by falling size, each enters the
shard with the tightest remaining capacity that still holds it (best fit), found
in a balanced tree of shards. Groups of one size can stand in for each other, so
the driver only needs to know how many there are of each size: it fills shards with
runs of equal groups, and each group finds its shard by its number among those of its
size. N bytes of text hold less than the square root of 2 N different sizes, and no
text is shuffled.

A group larger than an even share gets a shard of its own, and the others share
the rest evenly.

A null text counts as empty and as equal to an empty one. A table without rows
gives no rows. Rows that share an id each get a slot of their own. Only the id and
text columns are read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import written
from strata.operators.joins import broadcast_if_small, small_table

SHARDS = 24
ROW_BYTES = 8

#: Groups with more than this part of all rows are looked up apart from the others.
FREQUENT_PART = 1000

#: Rows that one task numbers at once.
RUN_ROWS = 1000


class RoomTree:
    """A treap of bins ordered by remaining room, then by number."""

    def __init__(self):
        self.root = None

    def _split(self, node, key):
        """The nodes before ``key`` and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            a, b = self._split(node[3], key)
            return (node[0], node[1], node[2], a), b
        a, b = self._split(node[2], key)
        return a, (node[0], node[1], b, node[3])

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            return a[0], a[1], a[2], self._merge(a[3], b)
        return b[0], b[1], self._merge(a, b[2]), b[3]

    def add(self, room: int, number: int) -> None:
        before, after = self._split(self.root, (room, number))
        # A fixed mix of the bits stands in for a random priority.
        priority = (room * 0x9E3779B97F4A7C15 + number * 0xC2B2AE3D27D4EB4F) >> 7 & 0xFFFFFFFFFFFF
        self.root = self._merge(self._merge(before, ((room, number), priority, None, None)), after)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the bin with the smallest room of at least ``least``."""
        before, after = self._split(self.root, (least, -1))
        if after is None:
            return None
        node = after
        while node[2] is not None:
            node = node[2]
        _, after = self._split(after, (node[0][0], node[0][1] + 1))
        self.root = self._merge(before, after)
        return node[0]


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int, bins: int = 0) -> list[tuple[int, int, int]]:
    """Place groups, given as pairs of a size and the number of groups of that size.

    Returns runs of equal groups in the order placed: size, number of groups and bin. Opens as few
    bins of ``capacity`` as the rule allows, ``bins`` of them from the start. The tightest bin that
    holds a group stays the tightest while it holds another, so it takes as many as fit at once.
    """
    tree, placed, opened = RoomTree(), [], bins
    for number in range(bins):
        tree.add(capacity, number)
    for size, left in sorted(sizes, reverse=True):
        while left:
            found = tree.take(size)
            if found is None:
                found, opened = (max(capacity, size), opened), opened + 1
            room, number = found
            taken = min(left, room // size)
            placed.append((size, taken, number))
            tree.add(room - taken * size, number)
            left -= taken
    return placed


def even_shards(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Best fit into exactly ``shards`` bins, at the smallest capacity tried for which they suffice."""
    rest, placed, alone = sorted(sizes), [], 0
    left = sum(size * count for size, count in rest)
    while rest and alone < shards - 1 and rest[-1][0] * (shards - alone) > left:
        size, count = rest.pop()
        placed.append((size, 1, alone))
        rest += [(size, count - 1)] if count > 1 else []
        left -= size
        alone += 1
    bins, slack = shards - alone, 0
    while rest:
        found = best_fit_decreasing(rest, max(-(-left // bins) + slack, rest[-1][0]), bins)
        if max(number for _, _, number in found) < bins:
            return placed + [(size, count, alone + number) for size, count, number in found]
        slack = max(1, 2 * slack, left // bins // 100_000)
    return placed


def number_rows(rows: DataFrame, group: str, groups: int, order: str, run_rows: int = RUN_ROWS) -> DataFrame:
    """``rows`` with ``slot``, which numbers the rows of each of about ``groups`` equal groups from 0 without gaps.

    Rows of a group are dealt by hash into runs that separate tasks number; the
    counts of the runs before give each run's first number.
    """
    runs = max(1, math.ceil(rows.count() / run_rows / groups))
    rows = rows.withColumn("run", F.pmod(F.xxhash64(order), F.lit(runs)))
    before = F.sum("n").over(Window.partitionBy(group).orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    firsts = rows.groupBy(group, "run").agg(F.count("*").alias("n")).select(group, "run", F.coalesce(before, F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy(group, "run").orderBy(order))
    return (rows.withColumn("within", within).join(broadcast_if_small(firsts), [group, "run"])
            .withColumn("slot", F.col("first") + F.col("within") - 1).drop("run", "within", "first"))


def deal_shards(documents: DataFrame, folder: str, shards: int = SHARDS, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's length in bytes plus ``ROW_BYTES``. What each document
    weighs is written once below ``folder``, which all executors share.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # Texts whose hashes collide would only stay together.
    rows = written(documents.select(F.col(id_column).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                                    F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), f"{folder}/sizes")
    groups = written(rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), f"{folder}/groups")

    runs = {}
    for size, count, shard in even_shards([tuple(r) for r in groups.groupBy("bytes").count().collect()], shards):
        before = runs.setdefault(size, [])
        before.append(((before[-1][0] if before else 0) + count, shard))
    whole = small_table(spark, [(size, r[0][1]) for size, r in runs.items() if len(r) == 1], "bytes long, shard int")
    divided = small_table(spark, [(size, r) for size, r in runs.items() if len(r) > 1], "bytes long, runs array<struct<upto: long, shard: int>>")
    numbered = number_rows(groups.join(divided, "bytes"), "bytes", 1, "key")
    own_run = F.filter("runs", lambda r: r["upto"] > F.col("slot"))[0]
    homes = written(groups.join(whole, "bytes").select("key", "n", "shard").union(numbered.select("key", "n", own_run["shard"])), f"{folder}/homes")

    # There are fewer than FREQUENT_PART frequent groups, so they can be broadcast, and no task gets all rows of one.
    least = rows.count() / FREQUENT_PART
    frequent = F.broadcast(homes.where((F.col("n") > least) & (F.col("n") > 1)).select("key", "shard"))
    others = homes.where((F.col("n") <= least) | (F.col("n") == 1)).select("key", "shard")
    dealt = rows.join(frequent, "key").union(rows.join(frequent, "key", "left_anti").join(others, "key"))
    return number_rows(dealt.drop("key"), "shard", shards, "id").withColumnRenamed("id", id_column)
