"""The corpus jobs over the ``documents`` table, with their production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, centroids, chat, exact, fill_middle, language, packing, privacy, quality, repeats, sharding, simhash, token_files
from strata.session import scratch_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's number of word-level BPE ids, with digests of the ids and of the text they decode to."""
    encoded = bpe.encode_documents(documents(spark, data_dir), bpe.tokenizer_file(bpe.WORD_FILE), decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def write_and_read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as token files in document order, and what the files hold for each document."""
    folder = scratch_dir(spark, "token-files")
    files = token_files.write_token_files(documents(spark, data_dir), bpe.tokenizer_file(token_files.BYTE_FILE), folder)
    return token_files.read_token_files(files, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    packed = packing.pack_documents(documents(spark, data_dir), bpe.tokenizer_file(bpe.WORD_FILE))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's measures and whether it is good enough to train on."""
    docs = documents(spark, data_dir)
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.judge(docs.select("doc_id", "text"), model).select(
        "doc_id", *[f"verdict.{m}" for m in quality.MEASURES], "verdict.base_failed", "verdict.kept", "verdict.probability")


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without the 200-byte strings that the corpus holds more than once."""
    return repeats.remove_repeats(documents(spark, data_dir), scratch_dir(spark, "repeats")).select(
        "doc_id", "n_bytes", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and its slot there; shards have nearly equal bytes and equal texts stay together."""
    return sharding.deal_shards(documents(spark, data_dir), scratch_dir(spark, "shards")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and the document that stays of it."""
    docs = documents(spark, data_dir)
    return exact.find_copies(docs, exact.build_index(docs, scratch_dir(spark, "exact")))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's personal data: matches per kind, and all spans with the terms that disclose them."""
    found = privacy.protect(documents(spark, data_dir).select("doc_id", "text"), scratch_dir(spark, "privacy"))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def number_of(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number_of(kind) for kind in privacy.LABELS if kind != "term"]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document of its near-duplicate group."""
    found = simhash.near_duplicates(documents(spark, data_dir), scratch_dir(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's language, learned from two thirds of the labelled documents."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.where(~held_out), scratch_dir(spark, "language"))
    return language.identify(docs, model, keep=[held_out.alias("held_out")])


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text as an example with its middle last, and the text rebuilt from it."""
    made = fill_middle.make_examples(documents(spark, data_dir))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def read_formatted(conversations: DataFrame) -> DataFrame:
    """Every conversation in chat format, and its turns and learned texts read back from there."""
    found = chat.format_conversations(conversations.select("conv_id", "turn", "role", "text")).withColumn("formatted", chat.joined(F.col("parts")))
    turns = chat.read_turns(F.col("formatted"))
    learned = F.transform(F.filter("parts", lambda p: p["learned"]), lambda p: chat.unescape(p["text"]))
    return found.select("conv_id", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster, its distance to the centroid there, and the inertia of the cluster and of all."""
    found = centroids.cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), scratch_dir(spark, "clusters"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))
