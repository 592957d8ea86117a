"""Token ids of whole texts, in bounded memory.

The byte-level BPE vocabulary is read from its rank file. Ids are those of the same
vocabulary in any tokenizer library, with the end-of-text marker as one id where a text
holds it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: The rank file read where a caller names none, in the folder that TOKENIZER_DIR names.
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"

#: How the vocabulary splits a text before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLOCK = 1 << 20
#: White space so long that the pattern above, which looks back through it, is spared it.
_LONG_SPACE = regex.compile(r"\p{White_Space}{1000,}")


def _space_encoding(tokenizer: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same vocabulary for white space alone, made at its first use."""
    if not hasattr(tokenizer, "space"):
        ranks = {token: tokenizer.encode_single_token(token) for token in tokenizer.token_byte_values()}
        tokenizer.space = tiktoken.Encoding(f"{tokenizer.name}-space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
    return tokenizer.space


def _text_ids(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text without end markers. The last character of white space stays
    with the word after it, as the pattern has it."""
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += tokenizer.encode_ordinary(text[at:run.start()]) + _space_encoding(tokenizer).encode_ordinary(text[run.start():end])
        at = end
    return ids + tokenizer.encode_ordinary(text[at:])


def encoding(path: str | None = None) -> tiktoken.Encoding:
    """The tokenizer of a rank file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte-bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def shared_encoding(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer for use in executors, which need no file of their own."""
    return spark.sparkContext.broadcast(encoding(path))


def _cut(text: str, at: int) -> int:
    """A place from ``at`` on where white space follows a word, which no token spans."""
    while at < len(text) and not (text[at] == " " and text[at - 1].isalnum()):
        at += 1
    return at


def id_blocks(tokenizer: tiktoken.Encoding, text: str | None) -> Iterator[list[int]]:
    """The ids of a whole text in blocks; nothing for NULL and empty texts."""
    at = 0
    while text and at < len(text):
        upto = _cut(text, at + _BLOCK)
        first, *others = text[at:upto].split(END_OF_TEXT)
        yield _text_ids(tokenizer, first)
        for part in others:
            yield [tokenizer.eot_token, *_text_ids(tokenizer, part)]
        at = upto


def id_bytes(tokenizer: tiktoken.Encoding, text: str | None) -> bytes:
    """The ids as little-endian unsigned 32-bit numbers."""
    return b"".join(np.array(ids, "<u4").tobytes() for ids in id_blocks(tokenizer, text))
