"""Writes token sequences to binary shards in training order.

A keyed permutation of 0 .. n - 1 gives every sequence a place of its own in a
random order that is never stored: a Feistel network on the smallest even
number of bits that covers n, walked on until the result is below n.  All
records have the same size, so a reader finds step s at a known byte of a known
shard, and resumes there.

Texts are tokenised twice: to number their sequences, which takes a few bytes
for each, and to write them.  Ids are never stored between the two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tokens import byte_tokens
from salesmart.llm.winnowing import MIX
from salesmart.workspace import materialize

LENGTH, RECORDS = 512, 32_768
ROUNDS = 6
PAD = 0xFFFF  # beyond the ids of a vocabulary that fits 16 bits
END = "\n"  # Spark's text writer puts it after each record


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given by URI or local path, and its path there."""
    folder = folder.replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(folder if "/" not in folder.split(":")[0] else f"file://{folder}")


def feistel(index: np.ndarray, bits: int, key: int) -> np.ndarray:
    """A permutation of the numbers below 2^bits, for even `bits`."""
    half, mask = np.uint64(bits // 2), np.uint64((1 << bits // 2) - 1)
    left, right = index >> half, index & mask
    for turn in range(ROUNDS):
        mixed = (right + np.uint64((key + turn * 0x9E3779B97F4A7C15) % (1 << 64))) * MIX
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX
        left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
    return (left << half) | right


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Places of the given numbers in a keyed order of 0 .. n - 1."""
    bits = max(2, (n - 1).bit_length() + (n - 1).bit_length() % 2)
    place = feistel(index.astype(np.uint64), bits, key)
    while (outside := place >= np.uint64(n)).any():
        place[outside] = feistel(place[outside], bits, key)
    return place.astype(np.int64)


def sequences(batches: Iterator[pd.DataFrame], tokenizer: str, length: int) -> Iterator[list[tuple]]:
    """(doc_id, piece, ids) of the documents of each batch, with at most `length` unsigned 16-bit ids each."""
    tokens = byte_tokens(tokenizer)
    if tokens.size > PAD:
        raise ValueError(f"{tokenizer} has {tokens.size} ids, which do not fit 16 bits")
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
            ids = tokens.encode(text).astype("<u2")
            rows += [(doc_id, i, ids[s : s + length].tobytes()) for i, s in enumerate(range(0, len(ids), length))]
        yield rows


def write_training_order(docs: DataFrame, tokenizer: str, folder: str, key: int, length: int = LENGTH, records: int = RECORDS) -> DataFrame:
    """Writes all sequences of `docs` to the new `folder` and returns where each is.

    The folder `shard=<i>` has one file with slots i * records up to the next
    shard's; each takes 2 * length bytes, padded with PAD, and a line end.  Returns
    slot, doc_id, piece, n_tokens, ids_crc32 (of the unpadded ids), shard and
    byte_offset.  NULL and empty texts give no sequences, repeated rows give
    theirs again, and an empty table gives no shards.  `docs` is read twice and
    must come in the same partitions, as a stored table does; else the job fails.
    """
    texts = docs.select("doc_id", "text")

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, part = 0, TaskContext.get().partitionId()
        for rows in sequences(batches, tokenizer, length):
            table = pd.DataFrame([(d, i, len(ids) // 2, zlib.crc32(ids)) for d, i, ids in rows], columns=["doc_id", "piece", "n_tokens", "ids_crc32"])
            yield table.astype({"doc_id": "Int64"}).assign(part=part, place=np.arange(at, at + len(rows)))
            at += len(rows)

    pieces = materialize(texts.mapInPandas(listed, "doc_id long, piece int, n_tokens int, ids_crc32 long, part int, place long"))
    counts = dict(pieces.groupBy("part").agg(F.count("*")).collect())  # a row for each task
    sizes = np.array([counts.get(p, 0) for p in range(max(counts, default=-1) + 1)], np.int64)
    first, n = np.cumsum(sizes) - sizes, int(sizes.sum())

    def slotted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, part = 0, TaskContext.get().partitionId()
        for rows in sequences(batches, tokenizer, length):
            if rows:
                slots = permuted(first[part : part + 1].sum() + np.arange(at, at + len(rows)), n, key)
                yield pd.DataFrame({"shard": slots // records, "slot": slots, "ids": [ids for *_, ids in rows]})
            at += len(rows)
        if at != sizes[part : part + 1].sum():
            raise ValueError("the documents came in other partitions than before; store them first")

    shards = max(1, -(-n // records))
    ordered = texts.mapInPandas(slotted, "shard int, slot long, ids binary").repartitionById(shards, "shard").sortWithinPartitions("shard", "slot")
    padded = F.rpad(F.col("ids"), 2 * length, F.lit(b"\xff"))
    ordered.select("shard", padded.cast("string").alias("record")).write.partitionBy("shard").option("lineSep", END).text(folder)

    @F.pandas_udf("long")
    def slot(parts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series(permuted(first[parts.to_numpy()] + places.to_numpy(), n, key))

    shard = F.floor(F.col("slot") / records)
    return pieces.withColumn("slot", slot("part", "place")).select(
        "slot", "doc_id", "piece", "n_tokens", "ids_crc32", F.concat(F.lit("shard="), shard).alias("shard"), (F.col("slot") % records * (2 * length + len(END))).alias("byte_offset")
    )


def read_slots(folder: str, first: int, count: int, length: int = LENGTH, records: int = RECORDS) -> Iterator[np.ndarray]:
    """Ids of `count` sequences from slot `first` on, one after another."""
    store, path = opened(folder)
    stride = 2 * length + len(END)
    while count > 0:
        own = [f.path for f in store.get_file_info(fs.FileSelector(f"{path}/shard={first // records}")) if f.base_name.startswith("part-")]
        with store.open_input_file(own[0]) as file:
            file.seek(first % records * stride)
            n = min(count, records - first % records)
            for _ in range(n):
                ids = np.frombuffer(file.read(stride), "<u2", length)
                yield ids[ids != PAD]
            first, count = first + n, count - n
