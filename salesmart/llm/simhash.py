"""Near-duplicates by SimHash: 64-bit fingerprints that differ in few bits.

Candidates come from the pigeonring principle.  Cut the ring of 64 bits into
five segments; if two fingerprints differ in at most four bits, some segment
starts a chain whose first l segments together differ in at most l * 4 / 5 bits
for every l: none in the first, at most one in the first two, two in three,
three in four.  The first two links of the chain are a join key, the others are
checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.workspace import materialize

SHINGLE, DISTANCE, SEED = 4, 4, 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of the word shingles: a bit is set if it is in over half of their hashes; 0 without words.

    Bytes split and lower-case exactly the ASCII white space and letters.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(words[i : i + shingle]), SEED) for i in range(n)), "<u8", n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, a hash `text_hash` and the fingerprint `bits` (signed) of every whole text."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([simhash(t, shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"], "bits": bits})

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(hashed, "doc_id long, text_hash long, bits long")


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of distance + 1 segments that make up the 64 bits."""
    edges = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def chain_keys(bits: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(segment, key, fingerprint): fingerprints with a common chain of two links share a key.

    The key is the exact first segment and a value of the second.  Values with
    an odd number of bits also go to each value that is one bit away, so two
    values that are one bit apart, one odd and one even, meet there.
    """
    ring = segments(distance)
    for i, (at, width) in enumerate(ring):
        after, wide = ring[(i + 1) % len(ring)]
        first = (bits >> np.uint64(at)) & np.uint64((1 << width) - 1)
        second = (bits >> np.uint64(after)) & np.uint64((1 << wide) - 1)
        key = (first << np.uint64(32)) | second
        yield i, key, bits
        odd = np.bitwise_count(second) % 2 == 1
        for bit in range(wide):
            yield i, key[odd] ^ np.uint64(1 << bit), bits[odd]


def near(one: np.uint64, others: np.ndarray, start: int, distance: int) -> np.ndarray:
    """Which of `others` keep every budget of the chain that begins at segment `start`, the last being the full distance."""
    ring = segments(distance)
    apart, total = others ^ one, np.zeros(len(others), np.uint8)
    kept = np.arange(len(others))
    for length in range(1, len(ring) + 1):
        at, width = ring[(start + length - 1) % len(ring)]
        total = total + np.bitwise_count((apart >> np.uint64(at)) & np.uint64((1 << width) - 1))
        inside = total * len(ring) <= length * distance
        kept, apart, total = kept[inside], apart[inside], total[inside]
    return kept


def spanning_links(group: np.ndarray, start: int, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever the pairs of a group connect, at most one for each member."""
    links, rest = [], group
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            found = near(one, rest, start, distance)
            reached += list(rest[found])
            links += [(one, other) for other in rest[found]]
            rest = np.delete(rest, found)
    return links


def near_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `bits` at most `distance` apart; a group of g gives at most g - 1 links."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, key, bits in chain_keys(batch["bits"].to_numpy().view(np.uint64), distance):
                yield pd.DataFrame({"segment": np.full(len(key), i, np.int32), "key": key.view(np.int64), "bits": bits.view(np.int64)})

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"segment": [], "key": [], "bits": []}, dtype=np.int64)
        for batch in chain(batches, [None]):
            rows = held if batch is None else pd.concat([held, batch], ignore_index=True)
            segment, key, bits = (rows[c].to_numpy() for c in ("segment", "key", "bits"))
            starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (segment[1:] != segment[:-1]))) if len(rows) else np.zeros(0, int)
            ends = np.append(starts[1:], len(rows))
            if batch is not None and len(starts):  # the last group may go on
                held, starts, ends = rows[starts[-1] :], starts[:-1], ends[:-1]
            links = []
            for a, b in zip(starts[several := ends - starts > 1], ends[several], strict=True):
                links += spanning_links(np.unique(bits[a:b].view(np.uint64)), int(segment[a]), distance)
            yield pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    rows = distinct.select("bits").mapInPandas(keyed, "segment int, key long, bits long")
    return rows.repartition("segment", "key").sortWithinPartitions("segment", "key").mapInPandas(linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, text_hash, `bits` and `component_id`, the smallest doc_id reachable over links of at most `distance` bits.

    `component` identifies the group by itself.  Documents without words share
    fingerprint 0.  NULL texts are empty; rows without doc_id link like others
    but name their group only if none has a doc_id (then NULL); repeated rows
    stay; an empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, shingle))
    least = prints.groupBy("bits").agg(F.min("doc_id").alias("least"))
    groups = connected_components(near_links(least, distance)).withColumnRenamed("node", "bits")
    named = least.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(named.join(smallest, "component").select("bits", "component", "component_id"), "bits")


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """`docs` with one document of each near-duplicate group: the one with the smallest doc_id, and one of its repeated rows."""
    groups = materialize(near_duplicate_groups(docs, shingle, distance))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    stay = groups.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.doc_id").alias("__stays"), F.col("first.text_hash").alias("__text_hash"))
    found = docs.withColumn("__text_hash", F.xxhash64("text")).join(stay, "__text_hash").where(F.col("doc_id").eqNullSafe(F.col("__stays")))
    repeated = Window.partitionBy("__text_hash", "__stays").orderBy(F.lit(0))
    return found.withColumn("__row", F.row_number().over(repeated)).where("__row = 1").select(docs.columns)
