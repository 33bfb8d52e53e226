"""Byte-pair encoding and decoding with word ends.

Merges run over a doubly linked list of symbols.  A heap holds the mergeable
neighbours by rank; entries whose symbols have changed since are skipped.
Decoding puts the vocabulary strings together again.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame

from salesmart.llm.tokens import byte_characters

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 100


def merge(symbols: list[int], ranks: dict[int, int], merged: list[int], size: int) -> list[int]:
    """Applies merges in order of rank, leftmost first among equals, until none is left.

    A pair (a, b) is known as a * size + b, a heap entry as rank * len(symbols) + position.
    An entry is stale when the pair now at its position has another rank.
    """
    n = len(symbols)
    last = n - 1
    after, before = list(range(1, last + 2)), list(range(-1, last))
    heap = [rank * n + i for i in range(last) if (rank := ranks.get(symbols[i] * size + symbols[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        rank, i = divmod(heapq.heappop(heap), n)
        j = after[i]
        if j > last or symbols[i] < 0 or ranks.get(symbols[i] * size + symbols[j]) != rank:
            continue
        symbols[i], symbols[j] = merged[rank], -1
        after[i] = k = after[j]
        if k <= last:
            before[k] = i
            if (rank := ranks.get(symbols[i] * size + symbols[k])) is not None:
                heapq.heappush(heap, rank * n + i)
        if (h := before[i]) >= 0 and (rank := ranks.get(symbols[h] * size + symbols[i])) is not None:
            heapq.heappush(heap, rank * n + h)
    return [s for s in symbols if s >= 0]


class WordBpe(dict):
    """Maps a chunk without spaces to its ids, as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._size = len(vocab)
        self._ranks = {vocab[a] * self._size + vocab[b]: i for i, (a, b) in enumerate(pairs)}
        self._merged = [vocab[a + b] for a, b in pairs]
        self._inner, self._last = ({b: vocab[c + tail] for c, b in byte_characters().items()} for tail in ("", end))
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = regex.compile("|".join(f"({regex.escape(s)})" for s in self._special) or "(?!)")
        self._words: dict[str, bytes] = {}
        self.strings = {i: t for t, i in (vocab | self._special).items()}

    def _word(self, word: str) -> bytes:
        if (ids := self._words.get(word)) is None:
            *inner, last = word.encode()
            symbols = [*map(self._inner.__getitem__, inner), self._last[last]]
            ids = array("I", merge(symbols, self._ranks, self._merged, self._size)).tobytes()
            if len(self._words) >= REMEMBERED:
                self._words.clear()
            self._words[word] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        """Ids of text without special tokens: composed, in lower case, white space dropped."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        text = text.lower() if "Σ" not in text else "".join(c.lower() for c in text)  # lower() alone treats a final sigma differently
        return b"".join(map(self._word, WORD.findall(text)))

    def __missing__(self, chunk: str) -> bytes:
        parts = [p for p in self._cut.split(chunk) if p] if "<" in chunk else [chunk]
        ids = b"".join(array("I", [self._special[p]]).tobytes() if p in self._special else self._plain(p) for p in parts)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(chunk) <= LONGEST_REMEMBERED:
            self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, text.split(" "))) if text else b""

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings, joined by spaces as the vocabulary names no decoder."""
        return " ".join(map(self.strings.__getitem__, memoryview(ids).cast("I")))


@functools.cache
def word_bpe(path: str) -> WordBpe:
    """One encoder for all tasks of a Python worker, so that they share the remembered words."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Ids of every document as little-endian unsigned 32-bit `ids`, and the text `decoded` from them; NULL texts are empty.

    Returns doc_id, ids and decoded, one row per input row.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = word_bpe(tokenizer)
        for batch in batches:
            ids = [bpe.encode(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": ids, "decoded": [bpe.decode(i) for i in ids]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, decoded string")
