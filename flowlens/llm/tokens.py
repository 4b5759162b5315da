"""Token ids of texts under a stored byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

NAME = "byte_bpe_50k"
# How the vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, f"{NAME}.json"))


@lru_cache(maxsize=2)
def fast_encoding(folder: str) -> tiktoken.Encoding:
    """The same vocabulary in a library that is several times faster."""
    with open(os.path.join(folder, f"{NAME}.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(NAME, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(texts: pa.Array, folder: str) -> Iterator[np.ndarray]:
    """The ids of each text, without added special tokens; none for a missing text.

    Texts that spell a special token, and those too long for the fast
    library's splitter, take the slower one.
    """
    special = [t.content for t in tokenizer(folder).get_added_tokens_decoder().values()]
    fast = fast_encoding(folder)
    for text in texts:
        text = text.as_py() or ""
        if not any(s in text for s in special):
            try:
                yield np.array(fast.encode_ordinary(text), np.uint32)
                continue
            except ValueError:
                pass
        yield np.array(tokenizer(folder).encode(text, add_special_tokens=False).ids, np.uint32)
