"""Turn the ``documents`` table into packed training sequences.

Every stage takes the session, the documents that the stage before it kept, and the
folder of the input tables. All but the last return documents with the same columns.
``run`` writes each stage's result and reads it again, so a lost executor costs one
stage at most.

Each stage has a result for every input: null texts fail the quality rules, and the
stages after them treat null as empty; no rows give no rows; rows with equal ids are
handled one by one, and repeated rows count as copies; columns that the stages do not know pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, exact, packing, privacy, quality, simhash
from strata.llm.tables import free_names
from strata.operators.joins import broadcast_if_small
from strata.session import scratch_dir


def text_hash(docs: DataFrame) -> Column:
    return F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))


def drop_repeated_rows(docs: DataFrame) -> DataFrame:
    """One of the rows that share both id and text; other rows don't move."""
    own_id, own_hash, count = free_names(docs.columns, "id", "hash", "n")
    repeated = (docs.groupBy(docs["doc_id"].alias(own_id), text_hash(docs).alias(own_hash)).agg(F.count("*").alias(count))
                .where(F.col(count) > 1).drop(count))
    repeated = broadcast_if_small(repeated)
    same = docs["doc_id"].eqNullSafe(repeated[own_id]) & (text_hash(docs) == repeated[own_hash])
    one = docs.join(repeated, same).dropDuplicates([own_id, own_hash]).drop(own_id, own_hash)
    return docs.join(repeated, same, "left_anti").union(one)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality measures and the trained classifier."""
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    (verdict,) = free_names(docs.columns, "verdict")
    return quality.judge(docs, model, verdict=verdict).where(F.col(verdict)["kept"]).drop(verdict)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    return exact.drop_copies(drop_repeated_rows(docs), exact.build_index(docs, scratch_dir(spark, "exact")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    found = simhash.near_duplicates(docs, scratch_dir(spark, "simhash"))
    other, own_hash = free_names(docs.columns, "other", "hash")
    others = broadcast_if_small(found.where(~F.col("kept")).select(F.col("doc_id").alias(other), F.col("tag").alias(own_hash)))
    rows = drop_repeated_rows(docs)
    return rows.join(others, rows["doc_id"].eqNullSafe(others[other]) & (text_hash(rows) == others[own_hash]), "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that disclose it replaced by labels."""
    (spans,) = free_names(docs.columns, "spans")
    safe = privacy.protect(docs, scratch_dir(spark, "privacy"), spans_column=spans).drop(spans)
    return safe.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else safe


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 2048 tokens."""
    packed = packing.pack_documents(docs, bpe.tokenizer_file(bpe.WORD_FILE))
    return packed.withColumn("ids_crc32", F.crc32("tokens"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
