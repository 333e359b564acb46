"""Byte-level token ids of any text, from the fast tokenizer wherever it can take the text."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass, field
from functools import lru_cache

RANKS_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"
# How the byte-level tokenizer splits texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


@dataclass(frozen=True)
class ByteVocabulary:
    """The contents of the two files that describe the same vocabulary, to be sent to the tasks."""
    ranks: bytes = field(repr=False)
    description: bytes = field(repr=False)

    @classmethod
    def read(cls, tokenizer_dir: str | None = None) -> ByteVocabulary:
        """From ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
        contents = []
        for name in (RANKS_FILE, VOCABULARY_FILE):
            with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
                contents.append(f.read())
        return cls(*contents)


@lru_cache(maxsize=1)
def token_table(vocabulary: ByteVocabulary) -> dict[bytes, int]:
    """Token ids by their bytes."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}


@lru_cache(maxsize=1)
def _fast(vocabulary: ByteVocabulary):
    from tiktoken import Encoding
    merges = token_table(vocabulary)
    return Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)})


@lru_cache(maxsize=2)
def _thorough(vocabulary: ByteVocabulary, plain: bool):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(vocabulary.description.decode())
    tokenizer.encode_special_tokens = plain
    return tokenizer


def byte_token_ids(text: str, vocabulary: ByteVocabulary, plain: bool = False) -> list[int]:
    """The ids of ``text`` without added ones.  ``plain``: the special token's string is ordinary text.

    The fast tokenizer refuses runs of some hundred thousand blanks; such texts go to the other one.
    """
    try:
        fast = _fast(vocabulary)
        return fast.encode_ordinary(text) if plain else fast.encode(text, allowed_special="all")
    except ValueError:
        return _thorough(vocabulary, plain).encode(text, add_special_tokens=False).ids
