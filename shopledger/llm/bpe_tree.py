"""Byte-level BPE encoding and decoding as a reduction over a tree of text halves.

A text is halved until a part is short, each part is encoded alone, and neighbours are joined.
Joining two encoded parts is associative, with the empty text as its unit, so any tree gives the
same tokens. Only tokens near the seam can differ from those of the joined text. A seam is mended
by encoding a window around it again. The window grows on either side until its edge is a place
where the split pattern always cuts, whatever stands around it: after a non-space character that
a space follows, or after a letter that a digit or punctuation follows. Tokens never reach over such a cut,
so all tokens outside the window stand.

Token ids are kept as bytes: little-endian unsigned 32-bit integers, four bytes a token. A null
or empty text gives an empty value. Decoding returns the exact bytes.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files of the tokenizers.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 1 << 14

# Cuts that hold in any context. Only long-established characters are named, so that the
# cuts don't depend on the Unicode version of a library.
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏͱ-ͳΑ-ΡΣ-ώА-яぁ-ゖァ-ヺ一-鿋가-힣"
_CUT = regex.compile(rf"(?<=[!-~{_LETTER}])(?=[ \t\n\r])|(?<=[{_LETTER}])(?=[0-9!-/:-@、。，！？「」])")


class Encoder:
    """Encodes and decodes with the ranks of one .tiktoken file."""

    def __init__(self, ranks_path: str, leaf: int = LEAF):
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.leaf = leaf
        self.plain = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.plain.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self.join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of text[start:end] from those of its parts before and after `middle`."""
        a, b = self._cut_before(text, start, middle), self._cut_after(text, middle, end)
        keep = len(left) - self._tokens_over(reversed(left), text[a:middle])
        drop = self._tokens_over(right, text[middle:b])
        return left[:keep] + self.plain.encode_ordinary(text[a:b]) + right[drop:]

    @staticmethod
    def _cut_before(text: str, start: int, middle: int) -> int:
        width = 64
        while middle - width > start:
            # One more character on each side is in view, and the cut lies inside the left part.
            cuts = [m.start() for m in _CUT.finditer(text, middle - width, middle - 1)]
            if cuts:
                return cuts[-1]
            width *= 2
        return start

    @staticmethod
    def _cut_after(text: str, middle: int, end: int) -> int:
        width = 64
        while middle + width < end:
            if found := _CUT.search(text, middle + 1, middle + width):
                return found.start()
            width *= 2
        return end

    def _tokens_over(self, tokens, text: str) -> int:
        """How many of `tokens` make up `text`."""
        left, n = len(text.encode()), 0
        for t in tokens:
            if left <= 0:
                break
            left -= len(self.bytes_of[t])
            n += 1
        return n

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join([self.bytes_of[i] for i in ids.tolist()])
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@functools.lru_cache(maxsize=2)
def encoder(ranks_path: str) -> Encoder:
    """One encoder for each rank file and Python worker."""
    return Encoder(ranks_path)


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids of each whole text, as bytes. `ranks_path` is readable on every worker."""

    def run(texts: pa.Array) -> pa.Array:
        tool = encoder(ranks_path)
        return pa.array((np.asarray(tool.encode(x.as_py() or ""), dtype="<u4").tobytes() for x in texts), type=pa.binary())

    return F.arrow_udf(run, "binary")(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for; a null stands for no tokens."""

    def run(values: pa.Array) -> pa.Array:
        tool = encoder(ranks_path)
        return pa.array((tool.decode(np.frombuffer(x.as_py() or b"", dtype="<u4")) for x in values), type=pa.binary())

    return F.arrow_udf(run, "binary")(ids)


def n_tokens(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
