"""From raw documents to packed training sequences.

Drops documents of poor quality and near-duplicates, removes passages that
repeat, replaces personal data and packs what is left.  Each stage takes and,
but for the last, returns the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import packing, quality, repeats, simhash, surrogates
from salesmart.llm.queries import documents, surrogate_key
from salesmart.llm.tokens import tokenizer_file
from salesmart.workspace import materialize


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than poor, judged by a network trained on the labelled ones."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_quality(docs, model, "__score").where("__score >= 0.5").drop("__score")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of 20 words that start earlier; texts without any stay as they are."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    judged = repeats.without_repeats(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("row")))
    shortened = F.col("n_removed") > 0
    columns = {"doc_id": F.col("doc_id"), "text": F.when(shortened, F.col("kept_text")).otherwise(F.col("text"))} | {c: F.col("row")[c] for c in others}
    if "n_chars" in others:
        columns["n_chars"] = F.when(shortened, F.length("kept_text")).otherwise(columns["n_chars"])
    return judged.select(*[columns[c].alias(c) for c in docs.columns])


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with surrogates in the place of personal data."""
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document piece in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("good_quality", good_quality),
    ("distinct_documents", distinct_documents),
    ("distinct_passages", distinct_passages),
    ("without_personal_data", without_personal_data),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the `documents` of a folder; each result is stored before the next stage reads it."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
