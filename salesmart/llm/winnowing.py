"""Document fingerprints by winnowing.

Every k characters are hashed, and each window of w neighbouring hashes keeps
its smallest, the rightmost among equals.  Two texts that share w + k - 1
characters in a row therefore share a kept hash; positions tell where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 16, 48
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
LOW = np.uint64(0xFFFFFFFF)
NO_ID = -(1 << 63)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def gram_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """64-bit hash of every k neighbouring codes; one hash of all codes if they are fewer."""
    k = min(k, len(codes))
    hashes, width, doubled = np.zeros(len(codes) + 1, np.uint64), 0, (codes + np.uint64(1)) * MIX
    size, power = 1, BASE
    with np.errstate(over="ignore"):
        while k:  # a gram is put together from grams of 1, 2, 4 ... codes
            if k & 1:
                n = len(codes) - width - size + 1
                hashes = hashes[:n] * power + doubled[width : width + n]
                width += size
            k >>= 1
            if k:
                doubled = doubled[:-size] * power + doubled[size:]
                size, power = 2 * size, power * power
        return (hashes ^ (hashes >> np.uint64(32))) * MIX


def winnow(text: str, k: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """Kept hashes in order of position, as hash << 32 | position; an empty text has none.

    A window is at most an eighth of the text's hashes, so short texts keep several too.
    """
    if not text:
        return np.zeros(0, np.uint64)
    hashes = gram_hashes(code_points(text), k) >> np.uint64(32)
    window = min(window, max(1, len(hashes) // 8))  # a smaller window keeps the same hashes and more
    least = (hashes << np.uint64(32)) | (LOW - np.arange(len(hashes), dtype=np.uint64))
    size = 1
    while 2 * size <= window:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < window:
        least = np.minimum(least[: size - window], least[window - size :])
    kept = least[np.append(True, least[1:] != least[:-1])]
    return kept ^ LOW


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of the distinct hashes of two fingerprints; two empty ones are alike."""
    a, b = (set((x >> np.uint64(32)).tolist()) for x in (a, b))
    return len(a & b) / len(a | b) if a or b else 1.0


def fingerprint_hex(kept: np.ndarray) -> str:
    """16 hex digits for each kept hash: 8 of the hash, then 8 of its position."""
    return kept.astype(">u8").tobytes().hex()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and `fingerprint` of every document, as `fingerprint_hex` writes it; empty for NULL and empty texts."""

    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": [fingerprint_hex(winnow(t or "")) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(fingerprints, "doc_id long, fingerprint string")


def _range_number(key: Column, cuts: list[int], first: int = 0) -> Column:
    """Number of the range that `key` lies in, from the highest down, by halving the sorted descending `cuts`."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(key > cuts[middle], _range_number(key, cuts[:middle], first)).otherwise(_range_number(key, cuts[middle + 1 :], first + middle + 1))


def beside_next(docs: DataFrame) -> DataFrame:
    """Deals documents so that each lies beside the next one in descending doc_id; the first follows the last.

    Returns doc_id, text ("" for NULL) and `guest`, sorted within partitions.  A
    partition holds ranges of documents, each closed by guests: copies of the
    next range's first document.  So texts are shuffled once, and a task that
    reads in order needs two of them at a time.  Rows without doc_id come last.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(NO_ID)).alias("_key"))
    cuts = rows.approxQuantile("_key", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    rows = rows.withColumn("_range", _range_number(F.col("_key"), sorted({int(c) for c in cuts}, reverse=True))).withColumn("_hash", F.xxhash64("text"))
    heads = rows.groupBy("_range").agg(F.max(F.struct("_key", "_hash")).alias("head")).orderBy("_range").collect()  # a row for each range
    if not heads:
        return rows.select("doc_id", "text", F.lit(False).alias("guest"))
    before = {h["_range"]: heads[i - 1]["_range"] for i, h in enumerate(heads)}
    is_head = F.create_map(*[F.lit(x) for h in heads for x in (h["_range"], f"{h['head']['_key']} {h['head']['_hash']}")])[F.col("_range")] == F.concat_ws(" ", "_key", "_hash")
    own = F.struct("_range", F.lit(False).alias("guest"))
    ahead = F.struct(F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("_range")].alias("_range"), F.lit(True).alias("guest"))
    return (
        rows.withColumn("_place", F.explode(F.when(is_head, F.array(own, ahead)).otherwise(F.array(own))))
        .select("doc_id", "text", "_key", "_hash", "_place.*")
        .repartition("_range")
        .sortWithinPartitions("_range", "guest", F.desc("_key"), F.desc("_hash"))
        .select("doc_id", "text", "guest")
    )


def edited(text: str, following: str) -> str:
    """`text` with its last half replaced by as many characters from the start of `following`, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its text after an edit, and how alike they are.

    The edit puts the start of the next document, in descending doc_id, in the
    place of the last half.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (likeness to the
    next document).  NULL texts are empty, repeated rows are neighbours of each
    other, an empty table gives no rows, other columns are ignored.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, guest in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["guest"], strict=True):
                if guest and last is None:
                    continue
                kept = winnow(text)
                if last is not None:
                    other = edited(last[1], text)
                    changed = winnow(other)
                    rows.append((last[0], len(last[1]), hashlib.sha256(other.encode()).hexdigest(), fingerprint_hex(last[2]), fingerprint_hex(changed), likeness(last[2], changed), likeness(last[2], kept)))
                last = None if guest else (doc_id, text, kept)
            yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]).astype({"doc_id": "Int64"})

    return beside_next(docs).mapInPandas(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
