"""Removes passages that repeat an earlier one, found by fixed-block anchors.

Each text is cut into neighbouring blocks of ten words, and these are indexed.
Every ten words in a row, at any place, probe the index.  A passage of twenty
words holds a whole block wherever the cut falls, so each repeated one is hit.
Around the hits, passages are compared and joined to maximal repeats.

Words travel as hashes, packed into one binary value for each batch of
documents and part of the hash range.  What a batch can settle itself, such as
a line in all of its documents, is sent once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.winnowing import BASE, MIX, gram_hashes
from salesmart.workspace import materialize

PASSAGE = 20
ADDED = ("kept_text", "n_words", "n_removed")
WORDS_AT_ONCE = 1_500_000
LAST_ID = (1 << 63) - 1
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PROBE = np.dtype([("hash", "<u4"), ("document", "<u4"), ("indexed", "?")])
WINDOW = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("document", "<u8"), ("start", "<u4")])
NOBODY = 0  # marks a probe that needs no answer
LOW = np.uint64(0xFFFFFFFF)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class Powers:
    """Powers of a number modulo 2^64, as many as have been asked for."""

    def __init__(self, base: np.uint64):
        self._base, self._known = base, np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        while len(self._known) < n:
            step = np.uint64(pow(int(self._base), len(self._known), 1 << 64))
            self._known = np.append(self._known, self._known * step)
        return self._known[:n]


UP, DOWN = Powers(BASE), Powers(INVERSE)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each run of bytes without ASCII white space."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * UP.first(len(data)), dtype=np.uint64))
    hashes = (sums[ends] - sums[starts]) * DOWN.first(len(data) + 1)[starts]
    return (hashes ^ (hashes >> np.uint64(29))) * MIX


def packed(rows: np.ndarray, part: np.ndarray) -> pd.DataFrame:
    """A row for each part, with its records column by column in one binary value, which compresses better."""
    order = np.argsort(part, kind="stable")
    rows, part = rows[order], part[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    blocks = [b"".join(rows[name][a:b].tobytes() for name in rows.dtype.names) for a, b in zip(starts, [*starts, len(rows)][1:], strict=True)]
    return pd.DataFrame({"part": part[starts], "records": blocks})


def unpacked(blocks: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """The records of all blocks."""
    blocks = list(blocks)
    sizes = [len(b) // dtype.itemsize for b in blocks]
    rows, at = np.empty(sum(sizes), dtype), 0
    for block, n in zip(blocks, sizes, strict=True):
        offset = 0
        for name in dtype.names:
            rows[name][at : at + n] = np.frombuffer(block, dtype[name], n, offset)
            offset += n * dtype[name].itemsize
        at += n
    return rows


def exchange(batches: DataFrame, send: Callable, settle: Callable, dtype: np.dtype, parts: int) -> DataFrame:
    """Sends records to the task of their part and what is found there back to documents.

    `send` maps batches of rows to (records to send, their parts, answers found at once) and
    `settle` all records of a part to answers.  Answers are records with a field `document`.
    On their way back they are packed by the part that their document belongs to.  They return
    as one row (document, records) for each document, where document is its low 32 bits.
    """

    def documents(answers: np.ndarray) -> np.ndarray:
        return (answers["document"] & answers["document"].dtype.type(0xFFFFFFFF)).astype(np.int64)

    def outgoing(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for records, part, answers in send(rows):
            yield packed(records, part).assign(answer=False)
            yield packed(answers, documents(answers) % parts).assign(answer=True)

    def incoming(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: list[bytes] = []
        for batch in rows:
            blocks += batch["records"][~batch["answer"]].tolist()
            yield batch.loc[batch["answer"], ["part", "records"]]
        answers = settle(unpacked(blocks, dtype))
        yield packed(answers, documents(answers) % parts)

    def returned(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        answers = unpacked([block for batch in rows for block in batch["records"]], dtype)
        yield packed(answers, documents(answers)).rename(columns={"part": "document"})

    sent = batches.mapInPandas(outgoing, "part int, records binary, answer boolean")
    answered = sent.repartitionById(parts, "part").mapInPandas(incoming, "part int, records binary")
    return answered.repartitionById(parts, "part").mapInPandas(returned, "document long, records binary")


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and the number of the run that each place is in."""
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    return np.flatnonzero(new), np.cumsum(new) - 1


def hits_of(hashes: np.ndarray, indexed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of probes sorted by hash: which have an indexed block at another place, and which come first of their hash."""
    starts, run = runs(hashes)
    if not len(starts):
        return np.zeros(0, bool), np.zeros(0, bool)
    found = np.logical_or.reduceat(indexed, starts) & (np.diff(starts, append=len(hashes)) > 1)
    return found[run], np.diff(run, prepend=-1) > 0


def anchor_hits(docs: DataFrame, block: int, parts: int) -> DataFrame:
    """Hashes of the word blocks that each document has in common with the index, as PROBE records."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for texts, documents in gathered(batches):
            grams = [gram_hashes(w, block) if len(w) >= 2 * block else w[:0] for w in texts]
            counts = np.array([len(g) for g in grams])
            every, rows = np.concatenate(grams), np.empty(counts.sum(), PROBE)
            place = np.arange(len(every)) - np.repeat(np.cumsum(counts) - counts, counts)
            rows["hash"], rows["document"], rows["indexed"] = every & LOW, np.repeat(documents & LOW, counts), place % block == 0
            order = np.argsort(every, kind="stable")
            found, first = np.zeros((2, len(rows)), bool)
            found[order], first[order] = hits_of(every[order], rows["indexed"][order])
            answers = rows[found]
            rows["document"][found] = NOBODY
            rows["indexed"] |= found
            sent = first | ~found
            yield rows[sent], ((every[sent] >> np.uint64(32)) % np.uint64(parts)).astype(np.int64), answers

    def settle(rows: np.ndarray) -> np.ndarray:
        rows = rows[np.argsort(rows["hash"], kind="stable")]
        return rows[hits_of(rows["hash"], rows["indexed"])[0] & (rows["document"] != NOBODY)]

    return exchange(docs, send, settle, PROBE, parts)


def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Word hashes and keys of documents, about WORDS_AT_ONCE words at a time."""
    words, documents, size = [], [], 0
    for batch in batches:
        for text, document in zip(batch["text"], batch["document"], strict=True):
            words.append(word_hashes(text))
            documents.append(document)
            size += len(words[-1])
            if size >= WORDS_AT_ONCE:
                yield words, np.array(documents, np.int64).view(np.uint64)
                words, documents, size = [], [], 0
    if words:
        yield words, np.array(documents, np.int64).view(np.uint64)


def later(rows: np.ndarray) -> np.ndarray:
    """Which windows repeat one that starts earlier: in a smaller doc_id, or before it in the same document.  `rows` is sorted."""
    starts, run = runs(rows["hash"])
    same = np.ones(len(rows), bool)
    for name in ("doc_id", "document", "start"):
        same &= rows[name] == rows[name][starts][run]
    return ~same


def in_order(rows: np.ndarray) -> np.ndarray:
    return rows[np.lexsort((rows["start"], rows["document"], rows["doc_id"], rows["hash"]))]


def repeated_windows(hit_docs: DataFrame, passage: int, parts: int) -> DataFrame:
    """Windows around the hits of each document that repeat an earlier one, as WINDOW records."""
    block = passage // 2

    def windows(text: str | None, found: list[bytes], doc_id: int, document: int) -> np.ndarray:
        words = word_hashes(text)
        known = np.isin(gram_hashes(words, block) & LOW, unpacked(found, PROBE)["hash"])
        upto = np.append(0, np.cumsum(known))
        start = np.flatnonzero(upto[block + 1 :] > upto[: -block - 1])  # some block within the passage is hit
        start = start[start <= len(words) - passage]
        rows = np.empty(len(start), WINDOW)
        rows["hash"], rows["doc_id"], rows["document"], rows["start"] = gram_hashes(words, passage)[start], doc_id, document, start
        return rows

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                ids = batch["doc_id"].astype("Int64").fillna(LAST_ID)
                for text, found, doc_id, document in zip(batch["text"], batch["found"], ids, batch["document"].to_numpy().view(np.uint64), strict=True):
                    held.append(windows(text, found, doc_id, document))
                    size += len(held[-1])
            if size >= WORDS_AT_ONCE or batch is None and held:
                rows = in_order(np.concatenate(held))
                repeats = later(rows)
                first = np.diff(runs(rows["hash"])[1], prepend=-1) > 0
                part = (rows["hash"][first] * MIX >> np.uint64(32)) % np.uint64(parts)
                yield rows[first], part.astype(np.int64), rows[repeats]
                held, size = [], 0

    return exchange(hit_docs, send, lambda rows: (rows := in_order(rows))[later(rows)], WINDOW, parts)


def without_repeats(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Adds `kept_text`, `n_words` and `n_removed` to `docs`: words in a passage that also starts earlier are removed.

    Words are runs without ASCII white space, a passage is `passage` (even) of
    them in a row; passages are judged on the input, not on what is left.  Kept
    words are joined by one space.  NULL texts have no words; rows without
    doc_id count as last; rows that repeat both doc_id and text count as one
    document and stay alike; an empty table stays empty.  Other columns are kept,
    but for those with the names of the added ones, which are replaced.
    """
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    others = {c: f"other_{n}" for n, c in enumerate(docs.columns) if c not in ("doc_id", "text", *ADDED)}
    row = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(name) for c, name in others.items()])
    keyed = docs.select("doc_id", "text", row.alias("row"), F.xxhash64("doc_id", "text").alias("document"))
    keyed = keyed.withColumn("low", F.col("document").bitwiseAND(0xFFFFFFFF))
    answers = lambda rows, name: rows.select(F.col("document").alias("low"), F.array("records").alias(name))
    found = materialize(anchor_hits(docs.select("text", F.xxhash64("doc_id", "text").alias("document")), passage // 2, parts))
    repeats = repeated_windows(keyed.join(answers(found, "found"), "low"), passage, parts)

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def removed(texts: pd.Series, ids: pd.Series, documents: pd.Series, blocks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, doc_id, document, own in zip(texts, ids.astype("Int64").fillna(LAST_ID), documents.to_numpy().view(np.uint64), blocks, strict=True):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            gone = np.zeros(len(words) + passage, np.int64)
            if own is not None:
                windows = unpacked(own, WINDOW)
                start = np.unique(windows["start"][(windows["doc_id"] == doc_id) & (windows["document"] == document)])
                gone[start] += 1
                gone[start + passage] -= 1
            kept = [w for w, covered in zip(words, np.cumsum(gone).tolist(), strict=False) if not covered]
            rows.append((b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["kept_text", "n_words", "n_removed"])

    judged = keyed.join(answers(repeats, "repeats"), "low", "left").withColumn("judged", removed("text", "doc_id", "document", "repeats"))
    kept = [F.col("row")[others[c]].alias(c) if c in others else F.col(c) for c in docs.columns if c not in ADDED]
    return judged.select(*kept, "judged.*")
