"""Parse snapshot files from their raw lines, where quoted values may span lines.

A plain multi-line CSV scan reads each file in one task. Here only the count of
quotes is carried from one range of lines to the next, so a large file is split.
A range is a number of lines, or the block of the file that a task reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES_PER_RANGE = 10_000

# One field after its separator: quoted with doubled inner quotes, or plain.
_FIELD = r'#("(?:[^"]++|"")*+"|[^#]*+)'


def bare_file_path(uri: Column) -> Column:
    """The path in a file's URI, without scheme and encoding, as readers write them differently."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"^[A-Za-z0-9+.-]+:/*", "/")


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of text files: ``file_path``, ``block``, ``line_no`` and ``line``.

    Large files are read by many tasks, each a block of bytes. ``block`` and, inside
    it, ``line_no`` order the lines of a file; only line feeds end a line.
    """
    return spark.read.option("lineSep", "\n").text(paths).select(
        bare_file_path(F.col("_metadata.file_path")).alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def snapshot_rows(lines: DataFrame, lines_per_range: int = LINES_PER_RANGE) -> DataFrame:
    """The rows of '#'-separated files: ``file_path``, ``block``, ``line_no`` (of a row's first line) and ``fields``.

    An empty line outside quotes is a row without fields. ``block`` and ``line_no``
    order a file's lines; without a column ``block`` they are cut into ranges of
    ``lines_per_range``. A row may reach into the range after its own. One that goes
    on beyond, as after a quote that is never closed, has null ``fields``, so no task
    gathers the rest of a file.
    """
    block = F.col("block") if "block" in lines.columns else F.floor(F.col("line_no") / lines_per_range)
    counted = lines.select("file_path", "line_no", "line", block.alias("_b"),
                           (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).alias("_q"))
    ranges = Window.partitionBy("file_path").orderBy("_b")
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("file_path", "_b").orderBy("line_no")
    quotes_before = counted.groupBy("file_path", "_b").agg(F.sum("_q").alias("_n")).select(
        "file_path", "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    quotes = F.col("_before") + F.coalesce(F.sum("_q").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A row starts where an even number of quotes lies behind.
    started = (counted.join(quotes_before, ["file_path", "_b"]).withColumn("_start", F.when(quotes % 2 == 0, F.struct("_b", "line_no")))
               .select("file_path", "_b", "line_no", "line", "_start"))
    last = started.groupBy("file_path", "_b").agg(F.max("_start").alias("_last")).select(
        "file_path", "_b", F.max("_last").over(earlier).alias("_carried"), F.lag("_last").over(ranges).isNotNull().alias("_near"))
    own = F.max("_start").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    owned = (started.join(last, ["file_path", "_b"]).withColumn("_own", own)
             .select("file_path", "_b", "line_no", "line", F.coalesce("_own", "_carried").alias("_row"),
                     (F.col("_own").isNotNull() | F.col("_near")).alias("_held")))
    held = F.collect_list(F.when(F.col("_held"), F.struct("_b", "line_no", "line")))
    text = F.array_join(F.transform(F.array_sort(held), lambda x: x["line"]), "\n")
    rows = owned.groupBy("file_path", "_row").agg(text.alias("_text"), F.bool_and("_held").alias("_whole"))
    found = F.regexp_extract_all(F.concat(F.lit("#"), "_text"), F.lit(_FIELD), F.lit(1))
    plain = F.transform(found, lambda f: F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    fields = F.when(F.col("_text") == "", F.array().cast("array<string>")).otherwise(plain)
    return rows.select("file_path", F.col("_row._b").alias("block"), "_row.line_no", F.when(F.col("_whole"), fields).alias("fields"))
