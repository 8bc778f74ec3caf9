"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. A token's row in an incidence matrix marks the bytes it covers, its last byte, or its
group; the product of one tokenizer's matrix with the other's transpose then holds a link for each pair of
tokens that share a column. Matrices are kept by rows (CSR), and products are summed row by row (Gustavson).

Groups are the smallest runs of tokens that cover the same bytes in both tokenizers: they end wherever a token of both ends.

The first tokenizer is a file of byte-level BPE ranks and reads a space in front of the text; the second is a SentencePiece
model, which adds that space itself. Special tokens are plain text to both.

Defined results: a null or empty text has no tokens, nor has one that the second tokenizer changes, so that its bytes
differ. Repeated rows have equal results.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shopledger.llm.bpe_tree import encoder
from shopledger.session import run_dir

CHUNK = 1 << 18  # bytes of text aligned at once
LOOKUPS = 1 << 19  # links whose counts are looked up at once
KINDS = ("end", "overlap", "group")
OUT = "n_a long, n_b long, n_groups long, groups string, links struct<a:array<int>,b:array<int>>"


class Rows(NamedTuple):
    """A matrix of zeros and ones: the columns of row i are columns[starts[i] : starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray


def incidence(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> Rows:
    """The matrix with a one at each (row, column)."""
    starts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n_rows))])
    return Rows(starts, columns[np.argsort(rows, kind="stable")])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[i], starts[i] + 1, ... for `sizes[i]` numbers, for all i in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def product(x: Rows, y: Rows, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of x times y, where y has `width` columns: each row of x sums the rows of y that it names."""
    sizes = y.starts[x.columns + 1] - y.starts[x.columns]
    rows = np.repeat(np.repeat(np.arange(len(x.starts) - 1), np.diff(x.starts)), sizes)
    cells, values = np.unique(rows * width + y.columns[_ranges(y.starts[x.columns], sizes)], return_counts=True)
    return cells // width, cells % width, values


def linked(a_ends: np.ndarray, b_ends: np.ndarray, kind: str = "end") -> tuple[np.ndarray, np.ndarray]:
    """Places of the linked tokens in both sequences, which cover the same bytes and end at the given offsets.

    A link joins tokens that end together (`end`), share a byte (`overlap`), or stand in one group (`group`).
    """
    n_bytes = int(a_ends[-1]) if len(a_ends) else 0

    def columns(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.arange(len(ends))
        if kind == "end":
            return at, ends - 1
        if kind == "group":
            return at, np.searchsorted(np.intersect1d(a_ends, b_ends, assume_unique=True), ends)
        return np.repeat(at, np.diff(ends, prepend=0)), np.arange(n_bytes)

    (a_rows, a_columns), (b_rows, b_columns) = columns(a_ends), columns(b_ends)
    rows, found, _ = product(incidence(a_rows, a_columns, len(a_ends)), incidence(b_columns, b_rows, n_bytes), max(len(b_ends), 1))
    return rows, found


@functools.cache
def _pieces(model: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The second tokenizer and the bytes of each of its tokens."""
    loaded = sentencepiece.SentencePieceProcessor(model_file=model)
    names = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
    single = re.compile("<0x([0-9A-F]{2})>")
    return loaded, [bytes.fromhex(single.fullmatch(p)[1]) if loaded.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]


@functools.cache
def _tables(ranks: str, model: str) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Byte lengths of both tokenizers' tokens, and the text of each id with the mark that follows it."""
    a, b = (np.array([len(p) for p in pieces]) for pieces in (encoder(ranks).bytes_of, _pieces(model)[1]))
    marked = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(a), len(b)))]
    return a, b, marked


def _aligned(texts: list[str | None], ranks: str, model: str, kind: str) -> list[pa.Array]:
    coder, (splitter, pieces) = encoder(ranks).plain, _pieces(model)
    a_sizes, b_sizes, marked = _tables(ranks, model)
    a_all, b_all = [], []
    for text, b in zip(texts, splitter.encode([t or "" for t in texts], num_threads=1)):
        same = text and b"".join(map(pieces.__getitem__, b)) == b" " + text.encode()
        a_all.append(coder.encode_ordinary(" " + text) if same else [])
        b_all.append(b if same else [])
    n_a, n_b = np.array([len(x) for x in a_all]), np.array([len(x) for x in b_all])
    a = np.fromiter((i for x in a_all for i in x), np.int64, n_a.sum())
    b = np.fromiter((i for x in b_all for i in x), np.int64, n_b.sum())
    # A text has the same number of bytes in both, so the texts may stand in a row.
    a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    # Each group's tokens of the first tokenizer, then those of the second; the last of a group has another mark.
    step = len(marked) // 3
    named = np.concatenate([a + step * np.isin(a_ends, cuts, assume_unique=True), b + 2 * step * np.isin(b_ends, cuts, assume_unique=True)])
    named = named[np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")].tolist()
    rows, found = linked(a_ends, b_ends, kind)
    a_stops, b_stops = np.cumsum(n_a), np.cumsum(n_b)
    link_stops = np.searchsorted(rows, a_stops)
    last = np.concatenate([[-1], a_group])[a_stops]  # group of each text's last token, or of an earlier text's
    stops = (a_stops + b_stops).tolist()
    groups = ["".join(map(marked.__getitem__, named[i:j]))[:-1] for i, j in zip([0, *stops], stops)]
    stops_of_links = pa.array(np.concatenate([[0], link_stops]), pa.int32())
    sides = [pa.ListArray.from_arrays(stops_of_links, pa.array(ids, pa.int32())) for ids in (a[rows], b[found])]
    return [
        pa.array(n_a, pa.int64()),
        pa.array(n_b, pa.int64()),
        pa.array(np.diff(last, prepend=-1), pa.int64()),
        pa.array(groups, pa.string()),
        pa.StructArray.from_arrays(sides, ["a", "b"]),
    ]


def align(docs: DataFrame, ranks: str, model: str, doc_id: str = "doc_id", text: str = "text", kind: str = "end") -> DataFrame:
    """One row for each row of `docs`: id, n_a, n_b, n_groups, groups and links.

    `groups` lists the ids of both tokenizers, as in `a1,a2|b1;a3|b2,b3`; `links` holds the ids of each link of
    the given kind, in text order: those of the first tokenizer in `a`, those of the second in `b`.
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Texts are aligned in stretches of bounded length, a very long one alone.
            stretch = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0)) // CHUNK
            stops = [*(np.flatnonzero(np.diff(stretch)) + 1).tolist(), batch.num_rows]
            for i, j in zip([0, *stops], stops):
                ids, texts = (c.slice(i, j - i) for c in batch.columns)
                columns = [ids, *_aligned(texts.to_pylist(), ranks, model, kind)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "groups", "links"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = StructType([StructField("id", rows.schema["id"].dataType), *StructType.fromDDL(OUT).fields])
    return rows.mapInArrow(run, schema)


def with_counts(aligned: DataFrame) -> DataFrame:
    """`aligned`, whose `links` join tokens that end together, without them but with n_links, n_best and count_sum.

    A link's count is how often its two ids are linked in all rows. `count_sum` adds the counts of a row's links, and
    `n_best` tells how many of them have the highest count of their second id.

    Of two tokens that end together, one ends with the other. So the number of different pairs is at most the number of
    bytes in both vocabularies, whatever the number of texts, and every task can hold all counts.
    """
    spark, path = aligned.sparkSession, run_dir(aligned.sparkSession, "alignment")
    aligned.write.parquet(path)
    rows = spark.read.parquet(path)
    pairs = rows.select(F.explode(F.arrays_zip("links.a", "links.b")).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n")).toArrow()
    codes = (pairs["a"].to_numpy().astype(np.int64) << 32) | pairs["b"].to_numpy()
    order = np.argsort(codes)
    codes, counts = codes[order], pairs["n"].to_numpy()[order]
    highest = np.zeros(int((codes & 0xFFFFFFFF).max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, codes & 0xFFFFFFFF, counts)
    best = counts == highest[codes & 0xFFFFFFFF]

    def sums(a: pa.ListArray, b: pa.ListArray) -> list[np.ndarray]:
        at = np.searchsorted(codes, (a.flatten().to_numpy().astype(np.int64) << 32) | b.flatten().to_numpy())
        stops = np.cumsum(a.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        return [np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[stops], prepend=0) for x in (best, counts)]

    def look_up(links: pa.Array) -> pa.Array:
        a, b = links.field("a"), links.field("b")
        # Rows are taken in stretches, so that memory follows the links of a stretch and not those of a batch.
        stretch = np.cumsum(a.value_lengths().to_numpy(zero_copy_only=False)) // LOOKUPS
        stops = [*(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(a)]
        parts = [sums(a.slice(i, j - i), b.slice(i, j - i)) for i, j in zip([0, *stops], stops)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts)], ["n_best", "count_sum"])

    found = F.arrow_udf(look_up, "n_best long, count_sum long")("links").alias("found")
    kept = [c for c in rows.columns if c != "links"]
    return rows.select(*kept, F.size("links.a").cast("long").alias("n_links"), found).select(*kept, "n_links", "found.*")
