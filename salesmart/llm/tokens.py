"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import functools
import json
import os

import numpy as np

PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, as character -> byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokens:
    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = byte_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @property
    def size(self) -> int:
        """Number of ids, special ones included."""
        return self._bpe.n_vocab

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; the strings of special tokens in it are these tokens."""
        return self._bpe.encode_to_numpy(text or "", allowed_special="all")


@functools.cache
def byte_tokens(path: str) -> ByteTokens:
    """One encoder for all tasks of a Python worker, which spares each task reading the vocabulary."""
    return ByteTokens(path)
