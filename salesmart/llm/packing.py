"""Best-two-fit packing of tokenised documents into training sequences.

Lengths are whole numbers up to the sequence length, so the packing is planned
on their histogram, which has the same size for any corpus: one planned pattern
of lengths stands for as many sequences as the remaining documents can fill.
Spark counts the lengths, numbers the pieces of each length and looks up their
places; no piece passes through the driver.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tokens import byte_tokens
from salesmart.workspace import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
END_ID = 0
RANK_BITS = 40


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones, but for a shorter first one if the length asks for it."""
    first = n_ids % capacity or min(n_ids, capacity)
    return [(0, first)] + [(s, capacity) for s in range(first, n_ids, capacity)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Pieces of every document: its ids, then id 0; only documents over `capacity` are cut.  NULL texts are empty."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = byte_tokens(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = np.append(tokens.encode(text), np.uint32(END_ID)).astype("<u4")
                rows += [(doc_id, i, s, n, zlib.crc32(ids[s : s + n])) for i, (s, n) in enumerate(cut(len(ids), capacity))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(pieces, PIECES)


def _fill(left: np.ndarray, capacity: int) -> list[int]:
    """Lengths of the next sequence: filled greedily, then its smallest exchanged for two that fit the widened gap more tightly."""
    left, room, taken = left.copy(), capacity, []
    while (fits := np.flatnonzero(left[: room + 1])).size:
        taken.append(int(fits[-1]))
        left[taken[-1]] -= 1
        room -= taken[-1]
    smallest, gap = taken[-1], room + taken[-1]
    if room and gap > 1:
        lengths = np.arange(gap + 1)
        nearest = np.maximum.accumulate(np.where(left[: gap + 1] > 0, lengths, 0))  # largest unpacked length up to each
        one = lengths[1:gap][left[1:gap] > 0]
        other = nearest[gap - one]
        other = np.where((other == one) & (left[one] < 2), nearest[one - 1], other)
        both = np.where(other > 0, one + other, 0)
        if both.size and both.max() > smallest:
            best = int(both.argmax())
            taken[-1:] = [int(one[best]), int(other[best])]
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Runs of places as rows (length, rank of the run's first piece, its sequence, offset), sorted.

    Each planned pattern is repeated while enough pieces of its lengths remain,
    so there are about as many patterns as distinct lengths, whatever the number of documents.
    """
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    placed, runs, sequence = np.zeros(capacity + 1, np.int64), [], 0
    while left.any():
        pattern = _fill(left, capacity)
        times = min(int(left[n]) // k for n, k in Counter(pattern).items())
        offset = 0
        for n in pattern:
            runs.append((n, int(placed[n]), sequence, offset))
            placed[n] += times
            left[n] -= times
            offset += n
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def numbered_by_length(pieces: DataFrame) -> DataFrame:
    """Adds `rank`, the 0-based number of each piece among those of its length.

    Each length is dealt into shares that are numbered on their own, so that a
    length held by a third of all pieces is spread over all tasks.
    """
    shares = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    sizes = dealt.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_share").orderBy("doc_id", "piece", "start", "ids_crc32")
    return dealt.withColumn("_row", F.row_number().over(within)).join(sizes, ["length", "_share"]).withColumn("rank", F.col("_before") + F.col("_row") - 1).drop("_share", "_row", "_before")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Place of every document piece: `sequence_id` and `offset`, gapless from 0 in each sequence.

    NULL and empty texts hold the end id alone; repeated rows and ids are packed
    as often as they occur; an empty table gives no rows; other columns are ignored.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    runs = plan_sequences(counts, capacity)
    first = (runs[:, 0] << RANK_BITS) + runs[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(first, (batch["length"].to_numpy() << RANK_BITS) + batch["rank"].to_numpy(), "right") - 1
            yield batch.drop(columns="rank").assign(doc_id=batch["doc_id"].astype("Int64"), sequence_id=runs[at, 2] + batch["rank"].to_numpy() - runs[at, 1], offset=runs[at, 3])

    return numbered_by_length(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInPandas(place, f"{PIECES}, sequence_id long, offset long")
