"""Find keys and references in tables that declare none.

Both searches tolerate dirty data: a share of rows may be repeated in a key, and a
share of values may be missing from the column that they refer to.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest share of rows that may be repeated in a key.
REPEATED_SHARE = 0.02

#: Smallest share of a column's values that must stand in the column it refers to.
FOUND_SHARE = 0.5


def _count_groups(rows: DataFrame, sets: list[frozenset[str]]) -> dict[frozenset[str], tuple[int, int]]:
    """For each column set, its distinct values and the rows that share theirs with another row.

    All sets are counted in one pass over the rows.
    """
    columns = sorted(set().union(*sets))
    groups = (rows.groupingSets([[F.col(f"`{c}`") for c in sorted(s)] for s in sets], *[F.col(f"`{c}`") for c in columns])
              .agg(F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("_n")))
    counts = groups.groupBy("_set").agg(F.count(F.lit(1)).alias("groups"), F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("repeated"))
    # A grouping id has a bit for each column that is not in the set, the first column's being the highest.
    found = {r["_set"]: (r["groups"], r["repeated"]) for r in counts.collect()}
    return {s: found[sum(1 << i for i, c in enumerate(reversed(columns)) if c not in s)] for s in sets}


def minimal_keys(rows: DataFrame, repeated_share: float = REPEATED_SHARE) -> list[tuple[list[str], int]]:
    """The smallest column sets that identify the distinct ``rows``, and how many rows are repeated in each.

    A set is a key if at most ``repeated_share`` of the rows agree with another row in
    all its columns; NULL agrees with NULL. Sets are searched by size. Those that hold
    a key are left out, and those whose parts have too few distinct values to tell
    enough rows apart are ruled out without counting. A table without rows has no keys.

    ``rows`` is read once per size, so it should be a written table.
    """
    total, share = rows.count(), Fraction(str(repeated_share))
    if not total:
        return []
    keys: dict[frozenset[str], int] = {}
    # The most distinct values that each set without a key can have.
    most: dict[frozenset[str], int] = {}
    for size in range(1, len(rows.columns) + 1):
        sets = [frozenset(s) for s in combinations(sorted(rows.columns), size)]
        sets = [s for s in sets if not any(k <= s for k in keys)]
        if size > 1:
            for s in sets:
                most[s] = min(total, *[most[s - {c}] * most[frozenset([c])] for c in s])
        # A row that is not repeated has a value of its own.
        counted = [s for s in sets if size == 1 or total - most[s] <= share * total]
        for s, (groups, repeated) in (_count_groups(rows, counted) if counted else {}).items():
            most[s] = groups
            if repeated <= share * total:
                keys[s] = repeated
    return [(sorted(s), repeated) for s, repeated in keys.items()]


def references(tables: dict[str, DataFrame], found_share: float = FOUND_SHARE) -> DataFrame:
    """Pairs of columns of different tables where the second holds at least ``found_share`` of the first's values.

    Values are the distinct texts of a column, without NULL and empty ones. Every value
    is shuffled once, with the columns that hold it; pairs are made from the few
    combinations of columns that occur, not from values.
    """
    def places(name: str, rows: DataFrame) -> DataFrame:
        held = F.array(*[F.struct(F.lit(name).alias("feed"), F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                         for c in rows.columns])
        return rows.select(F.inline(held)).where("value != ''").distinct()

    values = reduce(DataFrame.unionByName, [places(name, rows) for name, rows in tables.items()])
    together = (values.groupBy("value").agg(F.sort_array(F.collect_set(F.struct("feed", "column_name"))).alias("places"))
                .groupBy("places").agg(F.count(F.lit(1)).alias("n")))
    pairs = (together.select("n", "places", F.explode("places").alias("child")).select("n", "child", F.explode("places").alias("parent"))
             .groupBy("child", "parent").agg(F.sum("n").alias("n")))
    # A column stands together with itself once for each of its values.
    own = pairs.where("child = parent").select("child", F.col("n").alias("distinct_values"))
    return (pairs.where("child.feed != parent.feed").join(own, "child").where(F.col("n") >= F.lit(found_share) * F.col("distinct_values"))
            .select("child.feed", "child.column_name", F.col("parent.feed").alias("parent_feed"),
                    F.col("parent.column_name").alias("parent_column"), "distinct_values", F.col("n").alias("found_values")))
