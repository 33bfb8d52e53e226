"""Similarity join of name keys that differ by a single typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(items: Column, at: Column) -> Column:
    """An array without its element at a place counted from 0."""
    return F.concat(F.slice(items, F.lit(1), at), F.slice(items, at + 2, F.size(items)))


def _variants(keys: DataFrame, key: str) -> DataFrame:
    """(key, rest, word, variant): each word of a key as it is and with each of its characters left out, beside the other words.

    Two words within one edit of each other always share a variant.
    """
    words = F.split(F.col(key), " ")
    by_word = keys.where(F.col(key) != "").select(key, words.alias("_words")).select(key, "_words", F.posexplode("_words").alias("_at", "_word"))
    by_word = by_word.dropDuplicates([key, "_word"]).select(key, F.array_join(_without(F.col("_words"), F.col("_at")), " ").alias("_rest"), "_word")
    cuts = F.transform(
        F.sequence(F.lit(1), F.length("_word")),
        lambda i: F.concat(F.substring("_word", F.lit(1), i - 1), F.substring("_word", i + 1, F.length("_word"))),
    )
    return by_word.select(key, "_rest", "_word", F.explode(F.array_distinct(F.array_append(cuts, F.col("_word")))).alias("_variant"))


def one_error_apart(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (typed_key, known_key) whose words are the same but for one, which differs by one character added, dropped or replaced.

    Keys are words in code point order, joined by a space.  Candidates meet by
    an equi-join on the other words and a shared variant, so nothing is
    compared with everything; the edit distance then decides.  Variants take far
    more room than the keys that Spark judges their size by, so neither side of
    them is broadcast.
    """
    a = _variants(typed.select("typed_key").distinct(), "typed_key").withColumnRenamed("_word", "_typed")
    b = _variants(known.select("known_key").distinct(), "known_key").withColumnRenamed("_word", "_known")
    near = a.join(b.hint("merge"), ["_rest", "_variant"]).where(F.levenshtein("_typed", "_known") == 1)
    return near.select("typed_key", "known_key").distinct()
