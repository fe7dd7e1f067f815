"""Byte-level BPE with tiktoken and a local rank file: token ids of texts and bytes of ids."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the rank files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # what \\s means in the split pattern
_SAFE = re.compile(f"[{_SPACES}](?=[^{_SPACES}])")
#: A run of white space that is one match of the split pattern, but too long for its backtracking.
_LONG_RUN = re.compile(f"([{_SPACES}]{{10000,}}(?=[{_SPACES}]|\\Z))")


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (lines of base64 token and rank), without special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text into pieces of about ``size`` characters that encode as the whole does.

    A cut falls before the last white space ahead of a word. No match of the split pattern reaches over it:
    white space before it is a match of its own, and it can only start the next one. A text without white
    space stays whole.
    """
    at = 0
    while len(text) - at > size and (cut := _SAFE.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def encode(text: str, path: str) -> np.ndarray:
    """Token ids of a whole text; strings of special tokens are ordinary text."""
    encoding, ids = load_encoding(path), array("I")
    for i, part in enumerate(_LONG_RUN.split(text)):
        if i % 2:  # every second one is a run
            ids.extend(load_encoding(path, "(?s:.+)").encode_ordinary(part))
        else:
            for piece in safe_pieces(part):
                ids.extend(encoding.encode_ordinary(piece))
    return np.array(ids, np.uint32)


def token_ids(text: Column, path: str | None = None) -> Column:
    """Token ids of each text as an ``array<int>`` column; null and empty texts have none."""
    path = path or rank_file()

    def of(texts: pa.Array) -> pa.Array:
        rows = [encode(x.as_py() or "", path).astype(np.int32) for x in texts]
        ends = np.cumsum([0, *map(len, rows)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))
    return F.arrow_udf(of, "array<int>")(text)


def decoded(ids: Column, path: str | None = None) -> Column:
    """The raw bytes that each array of ids stands for; a cut character stays cut, null gives no bytes."""
    path = path or rank_file()

    def of(rows: pa.Array) -> pa.Array:
        encoding = load_encoding(path)
        return pa.array((encoding.decode_bytes(x.values.to_numpy().tolist()) if x.is_valid else b"" for x in rows), pa.binary())
    return F.arrow_udf(of, "binary")(ids)
