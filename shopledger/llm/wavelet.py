"""Token files as wavelet matrices: one compressed file a shard, searchable without decoding.

A shard holds the token ids of consecutive documents. Their bits are stored plane by plane, highest
bit first; after each plane, tokens with a 0 there move in front of those with a 1. Counting the ones up
to a place (rank) or finding the k-th (select) then gives the token at a place, the count of a token in
a range, and its occurrences, each in 16 steps.

File layout, little-endian: `WVM1`, tokens and documents (two u64), the length of each of the blocks that
follow (18 u64), then zstd blocks: document ids (i64; the least value stands for null), document ends (u64),
and 16 bit planes. What follows is ignored.

Defined results: a null or empty text holds only the end token. Documents are in ascending order of id,
nulls last; rows of equal id are in order of their texts' digests. An empty table writes no shard.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.bpe_tree import encoder
from shopledger.session import run_dir

MAGIC = b"WVM1"
PLANES = 16
SHARD_BYTES = 16 << 20
NULL_ID = np.iinfo(np.int64).min
HEAD = f"<4s2Q{PLANES + 2}Q"
HEAD_BYTES = struct.calcsize(HEAD)


def build(tokens: np.ndarray, doc_ids: np.ndarray, ends: np.ndarray) -> bytes:
    """The file of one shard."""
    packer = zstandard.ZstdCompressor(level=1)
    blocks = [packer.compress(doc_ids.astype("<i8").tobytes()), packer.compress(ends.astype("<u8").tobytes())]
    now = tokens.astype(np.uint16)
    for bit in range(PLANES - 1, -1, -1):
        ones = (now & np.uint16(1 << bit)) != 0
        blocks.append(packer.compress(np.packbits(ones).tobytes()))
        now = np.concatenate([now[~ones], now[ones]])
    return b"".join([struct.pack(HEAD, MAGIC, len(tokens), len(doc_ids), *map(len, blocks)), *blocks])


class Shard:
    """One file, opened from its bytes. Planes are unpacked when first used."""

    def __init__(self, data: bytes):
        magic, self.n_tokens, n_docs, *sizes = struct.unpack_from(HEAD, data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = np.cumsum([HEAD_BYTES, *sizes])
        self._blocks = [data[a:b] for a, b in zip(at[:-1], at[1:])]
        self.doc_ids = np.frombuffer(self._unpack(0), dtype="<i8")
        self.ends = np.frombuffer(self._unpack(1), dtype="<u8").astype(np.int64)

    def _unpack(self, block: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self._blocks[block])

    def _bits(self, bit: int) -> np.ndarray:
        """Plane of a bit, as booleans."""
        plane = np.frombuffer(self._unpack(PLANES + 1 - bit), dtype=np.uint8)
        return np.unpackbits(plane, count=self.n_tokens).view(bool)

    @functools.cached_property
    def _ranks(self) -> list[np.ndarray]:
        """For each bit from the highest, the number of ones before every place."""
        return [np.r_[0, np.cumsum(self._bits(b), dtype=np.int32)] for b in range(PLANES - 1, -1, -1)]

    def token(self, place: int) -> int:
        value = 0
        for ranks in self._ranks:
            one = ranks[place + 1] - ranks[place]
            place = int(self.n_tokens - ranks[-1] + ranks[place] if one else place - ranks[place])
            value = value * 2 + int(one)
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        for bit, ranks in zip(range(PLANES - 1, -1, -1), self._ranks):
            if token >> bit & 1:
                zeros = self.n_tokens - int(ranks[-1])
                start, end = zeros + int(ranks[start]), zeros + int(ranks[end])
            else:
                start, end = start - int(ranks[start]), end - int(ranks[end])
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token in places [start, end)."""
        a, b = self._range(token, start, self.n_tokens if end is None else end)
        return b - a

    def places(self, token: int) -> np.ndarray:
        """All places of a token, in order."""
        at = np.arange(*self._range(token, 0, self.n_tokens))
        for bit, ranks in zip(range(PLANES), reversed(self._ranks)):
            zeros = self.n_tokens - int(ranks[-1])
            ones = token >> bit & 1
            counts = ranks if ones else np.arange(self.n_tokens + 1) - ranks
            at = np.searchsorted(counts, at - zeros * ones + 1) - 1  # select
        return at

    def tokens(self) -> np.ndarray:
        """All tokens: the planes are undone from the lowest."""
        now = np.zeros(self.n_tokens, dtype=np.uint16)
        for bit in range(PLANES):
            ones = self._bits(bit)
            before = np.empty_like(now)
            zeros = self.n_tokens - int(np.count_nonzero(ones))
            before[~ones] = now[:zeros]
            before[ones] = now[zeros:] | np.uint16(1 << bit)
            now = before
        return now


def encode_all(texts: pa.Array, ranks_path: str, end_token: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts, each with the end token behind it, and where each text ends.

    Texts are cut in front of each space, and each different piece is encoded once. Such a cut never
    splits a token, unless white space stands before it; texts with that are encoded whole.
    """
    plain = encoder(ranks_path).plain
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    whole = pc.match_substring_regex(texts, r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}] ").to_numpy(zero_copy_only=False)
    pieces = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
    flat, cuts = pieces.flatten().dictionary_encode(), pieces.offsets.to_numpy()
    first = np.zeros(len(flat), dtype=bool)
    first[cuts[:-1]] = True
    code = flat.indices.to_numpy().astype(np.int64)
    words = flat.dictionary.to_pylist()
    heads = [texts[i].as_py() if w else words[code[cuts[i]]] for i, w in enumerate(whole)]
    used = np.zeros(len(words), dtype=bool)
    used[code[~first]] = True
    coded = [plain.encode_ordinary(f" {w}") if u else [] for w, u in zip(words, used)] + [plain.encode_ordinary(h) for h in heads] + [[end_token]]
    sizes = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
    table = np.fromiter((t for c in coded for t in c), dtype=np.uint16, count=int(sizes.sum()))
    begins = np.cumsum(sizes) - sizes
    code[first] = len(words) + np.arange(len(texts))
    code = np.insert(code, cuts[1:], len(coded) - 1)
    n = sizes[code]
    ends = np.cumsum(n)
    tokens = table[np.arange(int(n.sum())) + np.repeat(begins[code] - (ends - n), n)]
    return tokens, ends[cuts[1:] + np.arange(len(texts))]


def write(docs: DataFrame, path: str, ranks_path: str, end_token: int, doc_id: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> None:
    """Writes all documents as shards into the new folder `path`; file names follow the order of ids."""
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    shards = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tokens, ends = [], [], [np.zeros(1, dtype=np.int64)]
        for batch in batches:
            if batch.num_rows:
                some, end = encode_all(batch["text"], ranks_path, end_token)
                ids.append(pc.fill_null(batch["id"], int(NULL_ID)).to_numpy())
                tokens.append(some)
                ends.append(end + ends[-1][-1])
        if ids:
            yield pa.RecordBatch.from_pydict({"data": pa.array([build(np.concatenate(tokens), np.concatenate(ids), np.concatenate(ends[1:]))], pa.binary())})

    # Spark samples what it ranges by, so that is a digest of the text and not the text itself.
    order = [F.col("id").asc_nulls_last(), F.xxhash64("text").asc()]
    files = rows.repartitionByRange(shards, *order).sortWithinPartitions(*order).mapInArrow(run, "data binary")
    files.select(F.col("data").cast("string").alias("value")).write.text(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of all shards: doc_id, start (tokens of all documents before it), n_tokens, ids (u32, as bytes)."""
    files = spark.read.format("binaryFile").load(path).where("length > 1").select(F.col("path").alias("file"), "content")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"file": batch["file"], "n": pa.array([struct.unpack(HEAD, x.as_py())[1] for x in batch["head"]], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch["file"], batch["content"]):
                shard = Shard(data.as_py())
                tokens = shard.tokens().astype("<u4")
                starts = np.r_[0, shard.ends[:-1]]
                for a in range(0, len(starts), 5000):
                    s, e = starts[a : a + 5000], shard.ends[a : a + 5000]
                    ids = shard.doc_ids[a : a + 5000]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "file": pa.array([file.as_py()] * len(s)),
                            "doc_id": pa.array(ids, pa.int64(), mask=ids == NULL_ID),
                            "at": pa.array(s, pa.int64()),
                            "n_tokens": pa.array(e - s, pa.int64()),
                            "ids": pa.array([tokens[x:y].tobytes() for x, y in zip(s, e)], pa.binary()),
                        }
                    )

    # One row a shard: the tokens before it are a sum over the shards' heads.
    sizes = files.select("file", F.substring("content", 1, HEAD_BYTES).alias("head")).mapInArrow(heads, "file string, n long")
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    # Written first, so that its size is known and a small table goes to the tokens, not the tokens to it.
    heads_path = run_dir(spark, "token-file-starts")
    sizes.select("file", F.coalesce(before, F.lit(0)).alias("before")).write.parquet(heads_path)
    offsets = spark.read.parquet(heads_path)
    rows = files.mapInArrow(run, "file string, doc_id long, at long, n_tokens long, ids binary")
    return rows.join(offsets, "file").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")


