"""A byte-level BPE tokenizer read from a rank file, for use inside tasks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer:
    """Encodes ordinary text; ids from ``size`` upwards are free for control tokens."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytes = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.bytes[rank] = token
        self.size = len(self.bytes)
        self._bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        # The batch function starts a thread per text, which takes longer than encoding a short one.
        return [self._bpe.encode_ordinary(text) for text in texts]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8")


@lru_cache(maxsize=2)
def load(ranks: bytes) -> Tokenizer:
    """The tokenizer of a rank file's content, built once per process."""
    return Tokenizer(ranks)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file from ``folder`` (default: the environment's ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()
