"""Substring dedup: removes words of passages that also start earlier in the corpus.

A window is `LENGTH` consecutive words of one document. A word goes if some window over it has
the same words as a window that starts earlier: in a document of smaller id, or earlier in the
same document. All windows are judged on the input, not on what is left of it.

Equal windows are found by ranking the suffixes of the corpus, in parts that fit into memory. No suffix tree is
built: as all windows have one length, equal ranks at that length say all that its nodes would. A suffix is dealt to a part by a key made of its first `LENGTH` words: the hash of
their least run of `GRAM` words. Suffixes that start next to each other mostly share that run, so they
travel as one segment of text. Three steps find the windows:

1. Every document is cut into segments, and only keys that occur twice or more go on.
2. Segments of those keys travel to their part with their words. A key with more than `limit`
   segments is dealt by whole windows instead, a longer prefix that splits it.
3. Each part ranks its suffixes by their first 1, 2, 4, 8, 16 and 20 words.
   Suffixes of equal rank at the last step start with equal windows; all but the earliest are removed.

Before each shuffle, rows that are known to be repeats of a row in the same batch are settled
there, so that a passage held by a third of all documents sends one row a batch.

Defined results: a null or empty text has no words. A null id comes after all others. Rows that
share an id count as one document: windows of equal id and start are not earlier than each other,
so repeated rows keep or lose the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.columns import fresh
from shopledger.session import run_dir

LENGTH = 20
GRAM = 6
PART_SEGMENTS = 40_000
LAST = np.iinfo(np.int64).max  # stands for a null id
_MIX = np.random.default_rng(20).integers(1, 2**63, GRAM, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def segments(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last start of each run of windows that share their least gram."""
    if len(words) < LENGTH:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - GRAM + 1
    grams = _mixed(sum(hashes[i : i + n] * _MIX[i] for i in range(GRAM)))
    inner = LENGTH - GRAM + 1
    least = np.lib.stride_tricks.sliding_window_view(grams, inner).argmin(axis=1) + np.arange(n - inner + 1)
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return grams[least[first]].view(np.int64), first, np.r_[first[1:], len(least)] - 1


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each segment. Keys met twice in a batch are surely repeated: their rows are dealt
    at random, and one more row without a number stands for them under the key."""
    for batch in batches:
        keys, ids, numbers = [], [], []
        for doc, text in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary())):
            key, _, _ = segments((text.as_py() or b"").split())
            keys.append(key)
            ids.append(np.full(len(key), doc, dtype=np.int64))
            numbers.append(np.arange(len(key), dtype=np.int32))
        if not keys:
            continue
        key, doc, number = np.concatenate(keys), np.concatenate(ids), np.concatenate(numbers)
        different, inverse, uses = np.unique(key, return_inverse=True, return_counts=True)
        sure = uses[inverse] > 1
        apart = _mixed(doc.view(np.uint64) * np.uint64(31) + number.astype(np.uint64)).view(np.int64)
        marks = different[uses > 1]
        none = np.zeros(len(marks), dtype=np.int64)
        yield pa.RecordBatch.from_pydict(
            {
                "deal": np.r_[np.where(sure, apart, key), marks],
                "key": np.r_[key, marks],
                "id": np.r_[doc, none],
                "number": pa.array(np.r_[number, none].astype(np.int32), mask=np.r_[np.zeros(len(key), bool), np.ones(len(marks), bool)]),
                "sure": np.r_[sure, np.zeros(len(marks), bool)],
            }
        )


def _ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each repeated segment, or of each of its windows if its key is crowded.
    Of equal texts in a batch only the earliest travels; the others' windows are surely removed."""
    for batch in batches:
        rows: dict[bytes, tuple] = {}
        out = []
        for doc, digest, text, chosen in zip(*(batch[c].to_pylist() if c != "text" else batch[c].cast(pa.binary()) for c in ("id", "digest", "text", "chosen"))):
            words = (text.as_py() or b"").split()
            keys, first, last = segments(words)
            for x in chosen:
                k = x["number"]
                if k >= len(keys):  # of another row with the same id
                    continue
                a, b = int(first[k]), int(last[k])
                spans = [(s, s) for s in range(a, b + 1)] if x["crowded"] else [(a, b)]
                for a, b in spans:
                    passage = b" ".join(words[a : b + LENGTH])
                    deal = xxhash.xxh3_64_intdigest(passage) if x["crowded"] else int(keys[k])
                    row = (doc, a, digest, b, deal)
                    best = rows.get(passage)
                    if best is None:
                        rows[passage] = row
                    elif row[:2] < best[:2]:
                        rows[passage] = row
                        out.append((best, None))
                    else:
                        out.append((row, None if row[:2] > best[:2] else passage))
        # Settled segments that follow each other in a document travel as one run.
        settled: list[tuple] = []
        for row, _ in sorted((x for x in out if x[1] is None), key=lambda x: (x[0][0], x[0][2], x[0][1])):
            last = settled[-1] if settled else None
            if last and (last[0], last[2]) == (row[0], row[2]) and row[1] <= last[3] + 1:
                settled[-1] = (*last[:3], max(last[3], row[3]), last[4])
            else:
                settled.append(row)
        out = [(row, None) for row in settled] + [x for x in out if x[1] is not None]
        out += [(row, passage) for passage, row in rows.items()]
        if out:
            yield pa.RecordBatch.from_pydict(
                {
                    "deal": pa.array([(r[4] if p is not None else r[0] * 31 + r[1]) & 0x7FFFFFFFFFFFFFFF for r, p in out], pa.int64()),
                    "id": pa.array([r[0] for r, _ in out], pa.int64()),
                    "digest": pa.array([r[2] for r, _ in out], pa.int64()),
                    "first": pa.array([r[1] for r, _ in out], pa.int32()),
                    "last": pa.array([r[3] for r, _ in out], pa.int32()),
                    "passage": pa.array([p for _, p in out], pa.binary()),
                }
            )


def node_of_each_window(words: np.ndarray) -> np.ndarray:
    """Rank of every window of `LENGTH` word ids among all; equal windows have equal ranks."""
    rank, width = words, 1
    while width < LENGTH:
        step = min(width, LENGTH - width)
        _, rank = np.unique(rank[:-step] * np.int64(len(words) + 1) + rank[step:], return_inverse=True)
        width += step
    return rank


def _tree(part: pa.Table) -> pa.Table:
    """Runs of words to remove, from the suffix tree of one part."""
    doc, first, last = (part[c].to_numpy().astype(np.int64) for c in ("id", "first", "last"))
    digest = part["digest"].to_numpy()
    known = part["passage"].is_null().to_numpy()
    index: dict[bytes, int] = {}
    texts = [p.as_py().split() for p in part["passage"].filter(pa.array(~known))]
    runs = [(digest[known], doc[known], first[known], last[known] + LENGTH)]
    if texts:
        words = np.fromiter((index.setdefault(w, len(index)) for t in texts for w in t), dtype=np.int64)
        begins = np.cumsum([0] + [len(t) for t in texts[:-1]])
        doc, first, last, digest = (x[~known] for x in (doc, first, last, digest))
        n = last - first + 1
        row = np.repeat(np.arange(len(n)), n)
        step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        node = node_of_each_window(words)[begins[row] + step]
        start = first[row] + step
        order = np.lexsort((start, doc[row], node))
        new = np.r_[True, node[order][1:] != node[order][:-1]]
        head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        later = order[(doc[row[head]] != doc[row[order]]) | (start[head] != start[order])]
        runs.append((digest[row[later]], doc[row[later]], start[later], start[later] + LENGTH))
    digest, doc, start, end = (np.concatenate(x) for x in zip(*runs))
    order = np.lexsort((start, digest, doc))
    digest, doc, start, end = (x[order] for x in (digest, doc, start, end))
    new = np.r_[True, (doc[1:] != doc[:-1]) | (digest[1:] != digest[:-1]) | (start[1:] > start[:-1] + LENGTH)] if len(doc) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    return pa.table({"id": doc[at], "digest": digest[at], "start": start[at].astype(np.int32), "end": (np.maximum.reduceat(end, at) if len(at) else end).astype(np.int32)})


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", limit: int = 1_000_000) -> DataFrame:
    """Runs of words [start, end) that repeat earlier text: id, digest (of the text), start, end.

    A run may lie in several rows that overlap. The keys found repeated are written to the shared folder.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(int(LAST))).alias("id"), F.col(text).alias("text"))
    cut = docs.mapInArrow(_cut, "deal long, key long, id long, number int, sure boolean")
    uses = F.count(F.lit(1)).over(Window.partitionBy("deal"))
    path = run_dir(spark, "repeated-keys")
    cut.withColumn("uses", uses).where("(sure or uses > 1) and number is not null").select("key", "id", "number").write.parquet(path)
    found = spark.read.parquet(path)
    parts = max(1, found.count() // PART_SEGMENTS)
    # Written first, so that Spark knows how small it is and doesn't deal out all keys anew for it.
    found.groupBy("key").count().where(F.col("count") > limit).select("key", F.lit(True).alias("crowded")).write.parquet(f"{path}-crowded")
    chosen = found.join(spark.read.parquet(f"{path}-crowded"), "key", "left").groupBy("id").agg(F.collect_list(F.struct("number", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("chosen"))
    shipped = docs.join(chosen, "id").withColumn("digest", F.xxhash64("text")).mapInArrow(
        _ship, "deal long, id long, digest long, first int, last int, passage binary"
    )
    return shipped.groupBy(F.pmod("deal", F.lit(parts))).applyInArrow(_tree, "id long, digest long, start int, end int")


def _kept(texts: pa.Array, runs: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(texts.cast(pa.binary()), runs):
        words = (text.as_py() or b"").split()
        spans = spans.as_py()
        n = len(words)
        if spans:
            keep = np.ones(n, dtype=bool)
            for s in spans:
                keep[s["start"] : s["end"]] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        rows.append({"n_words": n, "n_removed": n - len(words), "text": b" ".join(words).decode()})
    return pa.array(rows, type=pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", out: str = "kept", limit: int = 1_000_000) -> DataFrame:
    """`docs` with a struct column `out`: n_words, n_removed, and text, the kept words joined by one space."""
    runs = repeated_runs(docs, doc_id, text, limit).groupBy("id", "digest").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    i, d, r = fresh(docs, "run_id"), fresh(docs, "run_digest"), fresh(docs, "runs")
    runs = runs.select(F.col("id").alias(i), F.col("digest").alias(d), F.col("runs").alias(r))
    keyed = docs.withColumn(i, F.coalesce(F.col(doc_id).cast("long"), F.lit(int(LAST)))).withColumn(d, F.xxhash64(text))
    kept = F.arrow_udf(_kept, "n_words long, n_removed long, text string")
    return keyed.join(runs, [i, d], "left").withColumn(out, kept(F.col(text), F.col(r))).drop(i, d, r)
