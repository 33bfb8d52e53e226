"""Corpus operators applied to the whole `documents` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, packing, pitman_yor, quality, repeats, search, shards, simhash, surrogates, winnowing
from salesmart.llm.tokens import tokenizer_file
from salesmart.workspace import scratch_dir

ORDER_KEY = 20240229
KEY_CONF = "salesmart.surrogate.key"


def surrogate_key(spark: SparkSession) -> bytes:
    """The secret that surrogates are drawn with, from the session; without one they can be recomputed by anybody."""
    return spark.conf.get(KEY_CONF, "not secret").encode()


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowing fingerprints of every document beside those of an edited text and of the next document."""
    return winnowing.compare_with_edits(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document and digests of its ids and of the text decoded from them."""
    encoded = bpe.encode_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, with surrogates in the place of personal data."""
    return surrogates.replace_personal_data(documents(spark, data_dir), surrogate_key(spark))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality of every document; a third of all doc_ids, `held_out`, takes no part in the training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = quality.with_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 20 words that start earlier in the corpus."""
    left = repeats.without_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as binary shards in a random training order, to a new folder, and returns where each sequence is."""
    folder = scratch_dir(spark, "training-order")
    return shards.write_training_order(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), folder, ORDER_KEY).withColumn("folder", F.lit(folder))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best BM25 matches, among all documents, of every document whose doc_id is divisible by 50."""
    docs = documents(spark, data_dir)
    return search.search(docs, docs.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a Pitman-Yor model; a seventh of all doc_ids, `held_out`, takes no part in the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = documents(spark, data_dir)
    return pitman_yor.score_documents(docs, docs.where(~held_out)).withColumn("held_out", held_out)
