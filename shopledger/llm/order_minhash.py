"""Near-duplicate detection by order MinHash, verified by banded alignment.

A text is a sequence of shingles: runs of `SHINGLE` words, each labelled with how often it has
occurred before. Each of `SKETCHES` hash functions picks the `PICKS` least labelled shingles; kept in
text order they are one sketch. Two texts share a sketch only if they hold the same picks in the
same order, so a sketch follows edits, not only word sets. At a similarity of 0.8, texts miss all
sketches with a probability of about 1 in 100,000.

Texts that share a sketch form a bucket. They are not all paired with each other: each is paired with
the bucket's most central text (the one that shares the most sketches overall, mostly the original
of a family of copies). Pairs are verified by aligning their shingles within a band. The similarity is
aligned / (all of both - aligned), and links of `threshold` or more make classes: a class is a
connected component.

A bucket whose texts are not all in one class by then is open: two of its texts may be alike though both
are far from the centre, as in a family that shares a template. Each text of an open bucket lists its shingles, rare ones
first. Two texts that reach the threshold leave few shingles unshared, so the first shingle they share stands near the
start of both lists, where a template's shingles are not. Texts with a common entry form a group, in which
each meets a fixed number of others. Small groups are compared in full that way; larger ones take another turn, in
another order and with more others each. Most of a family is one class by then. What
large groups still hold in different classes is compared in full, block by block: each text has a fingerprint that
tells how many shingles two texts differ by at least, and only pairs that can reach the threshold leave a block.

Defined results: exact copies are one text from the start. A null text or one without words is
alone in its class. Texts of fewer than `SHINGLE` words have one shingle, the whole text. The class id is the
smallest document id in the class, null only if all of them are.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm import bitmap
from shopledger.llm.columns import fresh
from shopledger.llm.components import components
from shopledger.session import run_dir

SHINGLE = 5
PICKS = 3
SKETCHES = 16
NEAR = 8  # texts of a shingle's group that each text meets in the first turn, and how many times more in the next
TURNS = 2  # turns before the rest is compared in full
PART = 1000  # texts of a large group that are ordered together
BLOCK = 5000  # texts of a large group on either side of a block that is compared in full
PRINT_BITS = 1024
SLOT_SHIFT = np.uint64(44)  # the upper 20 bits of a shingle's hash are its slot
_RNG = np.random.default_rng(10)
_MIX = _RNG.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_SEEDS = _RNG.integers(1, 2**63, SKETCHES, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes) -> np.ndarray:
    """Hash of every shingle, in text order."""
    words = text.split()
    size = min(SHINGLE, len(words))
    if not size:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(words) - size + 1
    return _mixed(sum(hashes[i : i + n] * _MIX[i] for i in range(size)))


def labelled(grams: np.ndarray) -> np.ndarray:
    """Hash of every shingle with the number of its earlier occurrences."""
    order = np.argsort(grams, kind="stable")
    same = np.r_[False, grams[order][1:] == grams[order][:-1]]
    at = np.arange(len(grams))
    label = np.empty(len(grams), dtype=np.uint64)
    label[order] = at - np.maximum.accumulate(np.where(same, 0, at))
    return _mixed(grams + label * np.uint64(0xD1B54A32D192ED03))


def sketch(text: bytes) -> list[int]:
    grams = shingles(text)
    if not len(grams):
        return []
    grams = labelled(grams)
    out = []
    for seed in _SEEDS:
        values = _mixed(grams ^ seed)
        picks = np.argpartition(values, PICKS)[:PICKS] if len(values) > PICKS else np.arange(len(values))
        out.append(xxhash.xxh3_64_intdigest(grams[np.sort(picks)].tobytes()) - 2**63)
    return out


def similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Share of shingles that align in order, or 0.0 where it is surely below `threshold`.

    The band follows from the threshold: texts that reach it leave too few shingles unaligned to drift further.
    The alignment handles a whole row of the band's matches at once, as bits of one integer.
    """
    needed = int(np.ceil(threshold * (len(a) + len(b)) / (1 + threshold) - 1e-9))
    if not len(a) or not len(b) or needed > min(len(a), len(b)):
        return 0.0
    if len(a) == len(b) and (a == b).all():
        return 1.0
    a, b = a.tolist(), b.tolist()
    if (Counter(a) & Counter(b)).total() < needed:
        return 0.0
    band = max(len(a), len(b)) - needed
    places: dict[int, list[int]] = {}
    for j, x in enumerate(b):
        places.setdefault(x, []).append(j)
    full = (1 << len(b)) - 1
    row = full
    for i, x in enumerate(a):
        match = 0
        for j in places.get(x, ()):
            if abs(i - j) <= band:
                match |= 1 << j
        if match:
            hit = row & match
            row = ((row + hit) | (row - hit)) & full
    aligned = len(b) - row.bit_count()
    return aligned / (len(a) + len(b) - aligned)


def _buckets(nodes: DataFrame) -> DataFrame:
    """One row (bucket, node, size) for each sketch that a node shares with another."""
    spark, path = nodes.sparkSession, run_dir(nodes.sparkSession, "buckets")
    rows = nodes.select("node", F.posexplode("sketch").alias("i", "key")).select("node", F.xxhash64("i", "key").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    rows.join(shared, "bucket").write.parquet(path)
    return spark.read.parquet(path)


def _stars(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of every node with the centre of each of its buckets."""
    rows = buckets.join(buckets.groupBy("node").agg(F.sum("size").alias("weight")), "node")
    centre = rows.groupBy("bucket").agg(F.max(F.struct("weight", "node")).node.alias("other"))
    pairs = rows.join(centre, "bucket").where("node <> other")
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _open(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Nodes of buckets that hold uncompared nodes of different roots; in a bucket of two, both were compared."""
    rows = buckets.where("size > 2").join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    mixed = rows.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    return rows.join(mixed, "bucket", "left_semi").select("node").distinct()


def _listed(texts: DataFrame, threshold: float) -> DataFrame:
    """The first shingles (node, size, at, gram) of each of `texts` (node, text), rare ones first: as many as two texts
    that reach the threshold need to share one."""

    def slots(texts: pa.Array) -> pa.Array:
        return pa.array([(labelled(shingles(x.as_py())) >> SLOT_SHIFT).astype(np.int32) for x in texts.cast(pa.binary())], pa.list_(pa.int32()))

    # Shingles are counted by slot, in a table of fixed size. The order of the lists may be any, as long as all texts
    # use the same; slots that several shingles share only make it a little less selective.
    counts = texts.select(F.explode(F.arrow_udf(slots, "array<int>")("text")).alias("slot")).groupBy("slot").agg(F.count(F.lit(1)).alias("n")).toArrow()
    common = np.zeros(1 << (64 - int(SLOT_SHIFT)), dtype=np.uint32)
    common[counts["slot"].to_numpy()] = np.minimum(counts["n"].to_numpy(), np.iinfo(np.uint32).max)

    def starts(texts: pa.Array) -> pa.Array:
        rows = []
        for x in texts.cast(pa.binary()):
            grams = labelled(shingles(x.as_py()))
            uses = common[grams >> SLOT_SHIFT]
            order = np.lexsort((grams, uses))[: len(grams) - int(np.ceil(threshold * len(grams) - 1e-9)) + 1]
            # A shingle that is used once is in no other text, but keeps its place.
            rows.append([{"size": len(grams), "at": int(k), "gram": int(grams[order[k]].view(np.int64))} for k in np.flatnonzero(uses[order] > 1)])
        return pa.array(rows, pa.list_(pa.struct([("size", pa.int32()), ("at", pa.int32()), ("gram", pa.int64())])))

    listed = F.arrow_udf(starts, "array<struct<size:int,at:int,gram:long>>")
    return texts.select("node", F.explode(listed("text")).alias("s")).select("node", "s.*")


def _shared(listed: DataFrame) -> DataFrame:
    """`listed` without the shingles that only one text lists."""
    uses = listed.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    return listed.join(uses.where("n > 1"), "gram", "left_semi")


def _near(turn: int) -> int:
    """How many texts of its group each text meets in a turn: at most all others of its part."""
    return min(NEAR ** (turn + 1), PART - 1)


def _apart(listed: DataFrame, roots: DataFrame, met: int) -> DataFrame:
    """`listed` with each text's root and the size n of its group, for groups of different roots whose texts have met
    only `met` others."""
    rows = listed.select("node", "size", "at", "gram").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = rows.groupBy("gram").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count(F.lit(1)).alias("n"))
    return rows.join(groups.where((F.col("least") != F.col("most")) & (F.col("n") > met + 1)).select("gram", "n"), "gram")


def _neighbours(apart: DataFrame, turn: int, threshold: float) -> DataFrame:
    """Pairs (a, b) of texts that share a listed shingle, have different roots and can reach the threshold.

    Each text meets the next ones of its group in an order that changes with `turn`. Where those were all others, the
    group is done. Large groups are dealt into parts, so none gathers in one task.
    """
    part = F.pmod(F.xxhash64("node", F.lit(turn)), F.ceil(F.col("n") / PART))
    following = Window.partitionBy("gram", part).orderBy(F.xxhash64("node", F.lit(-1 - turn))).rowsBetween(1, _near(turn))

    def able(other: Column) -> Column:
        needed = F.ceil(threshold * (F.col("size") + other["size"]) / (1 + threshold) - 1e-9)
        # Nothing in front of the first shared shingle is shared, so what follows must be enough on both sides.
        enough = F.least(F.col("size") - F.col("at"), other["size"] - other["at"]) >= needed
        return (F.col("root") != other["root"]) & enough

    rows = apart.withColumn("others", F.collect_list(F.struct("node", "root", "size", "at")).over(following))
    pairs = rows.select("node", F.explode(F.filter("others", able)).alias("other"))
    return pairs.select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct()


def fingerprint(grams: np.ndarray) -> bytes:
    """Bits that tell whether an odd number of labelled shingles falls on them; two texts differ by at least as many
    shingles as their fingerprints do by bits."""
    places = (grams % np.uint64(PRINT_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=PRINT_BITS) & 1).tobytes()


def _remaining(texts: DataFrame, apart: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) with different roots that can reach the threshold, from the groups of `apart`.

    A group's texts are dealt into parts, and every two parts make a block, so no task holds more than a block.
    """

    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(labelled(shingles(x.as_py()))) for x in texts.cast(pa.binary())], pa.binary())

    def run(block: pa.Table) -> pa.Table:
        nodes, own = block["node"].to_pylist(), block["part"].to_numpy()
        root = np.unique(np.array([x.hex() for x in block["root"].to_pylist()]), return_inverse=True)[1]
        size, at = block["size"].to_numpy().astype(np.int64), block["at"].to_numpy()
        bits = np.frombuffer(b"".join(block["print"].to_pylist()), dtype=np.uint64).reshape(len(nodes), -1)
        low, high = own.min(), own.max()
        inside = block["low"][0].as_py() == block["high"][0].as_py()
        pairs = []
        for i in np.flatnonzero(own == low) if inside or low != high else ():
            others = np.arange(i + 1, len(nodes)) if inside else np.flatnonzero(own == high)
            needed = np.ceil(threshold * (size[i] + size[others]) / (1 + threshold) - 1e-9)
            able = (root[others] != root[i]) & (np.minimum(size[i] - at[i], size[others] - at[others]) >= needed)
            others, needed = others[able], needed[able]
            apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
            pairs += [sorted((nodes[i], nodes[j])) for j in others[apart <= size[i] + size[others] - 2 * needed]]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.binary()), "b": pa.array([p[1] for p in pairs], pa.binary())})

    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = apart.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    marked = texts.join(rows.select("node").distinct(), "node", "left_semi").select("node", F.arrow_udf(prints, "binary")("text").alias("print"))
    blocks = rows.join(marked, "node").withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    return blocks.groupBy("gram", "low", "high").applyInArrow(run, "a binary, b binary").distinct()


def links(texts: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The `pairs` (a, b) of nodes whose `texts` (node, text) reach the threshold, with their similarity."""
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    both = sides.join(texts, "node").groupBy("a", "b").agg(
        F.max(F.when(F.col("node") == F.col("a"), F.col("text"))).alias("x"), F.max(F.when(F.col("node") == F.col("b"), F.col("text"))).alias("y")
    )

    def run(xs: pa.Array, ys: pa.Array) -> pa.Array:
        sides = zip(xs.cast(pa.binary()), ys.cast(pa.binary()))
        return pa.array([similarity(shingles(x.as_py()), shingles(y.as_py()), threshold) for x, y in sides], pa.float64())

    # Declared so that the filter isn't moved below the alignment, which would run twice.
    aligned = F.arrow_udf(run, "double").asNondeterministic()
    return both.select("a", "b", aligned("x", "y").alias("similarity")).where(F.col("similarity") >= threshold)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row for each row of `docs`: id, node (digest of the text, null without words) and class_id."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "sketches")

    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for x in texts.cast(pa.binary()):
            whole = x.as_py() or b""
            rows.append({"n": len(whole.split()), "sketch": sketch(whole)})
        return pa.array(rows, pa.struct([("n", pa.int64()), ("sketch", pa.list_(pa.int64()))]))

    rows = docs.select(F.col(doc_id).alias("id"), F.unhex(F.md5(text)).alias("node"), F.arrow_udf(run, "n long, sketch array<long>")(text).alias("s"))
    rows.select("id", F.when(F.col("s.n") > 0, F.col("node")).alias("node"), "s.*").write.parquet(path)
    rows = spark.read.parquet(path)
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    buckets, path = _buckets(nodes), run_dir(spark, "near")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    # Only texts that share a sketch are ever compared; they are picked once.
    pairs = kept(_stars(buckets), "pairs")
    paired = kept(buckets.select("node").distinct().join(nodes.select("node", "id"), "node"), "nodes")
    texts = docs.select(F.unhex(F.md5(text)).alias("node"), F.col(text).alias("text"), F.col(doc_id).alias("id"))
    texts = bitmap.split(texts, paired, ["node"])[0].join(paired.withColumnRenamed("id", "first"), "node")
    texts = kept(texts.where(F.col("id").eqNullSafe(F.col("first"))).dropDuplicates(["node"]).select("node", "text"), "texts")
    roots = components(links(texts, pairs, threshold))
    listed = kept(_listed(texts.join(_open(buckets, roots), "node", "left_semi"), threshold), "listed")

    def joined(more: DataFrame) -> DataFrame:
        return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more.select("a", "b")))

    # Groups that are done or all in one class stay out of what follows.
    apart = kept(_apart(kept(_shared(listed), "shared"), roots, 0), "apart")
    for turn in range(TURNS):
        more = kept(links(texts, _neighbours(apart, turn, threshold), threshold), f"links-{turn}")
        if not more.isEmpty():
            roots = joined(more)
        apart = kept(_apart(apart, roots, _near(turn)), f"apart-{turn}")
    more = kept(links(texts, _remaining(texts, apart, threshold), threshold), "links-rest")
    if not more.isEmpty():
        roots = joined(more)
    roots = nodes.select("node", "id").join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    classes = roots.join(roots.groupBy("root").agg(F.min("id").alias("class_id")), "root").select("node", "class_id")
    alone = rows.where("node is null").select("id", "node", F.col("id").alias("class_id"))
    return rows.where("node is not null").select("id", "node").join(classes, "node").select("id", "node", "class_id").union(alone)


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """`docs` with one row of each class of near duplicates: that of the smallest id. Rows without words all stay, and of
    rows without an id one of each text."""
    row, path = fresh(docs, "class_row"), run_dir(docs.sparkSession, "classes")
    near_duplicates(docs, doc_id, text, threshold).where("node is not null").write.parquet(path)
    own = F.when(F.col("class_id").isNull(), F.col("node")).alias("own")
    classes = docs.sparkSession.read.parquet(path).select("class_id", own, F.struct("id", "node").alias(row))
    sizes = classes.groupBy("class_id", "own").agg(F.min(F.struct(F.col(f"{row}.id").isNull(), row)).alias("x"), F.count(F.lit(1)).alias("n"))
    first = sizes.where("n > 1").select(F.col(f"x.{row}").alias(row))
    crowded = classes.alias("c").join(sizes.where("n > 1").alias("s"), F.col("c.class_id").eqNullSafe(F.col("s.class_id")) & F.col("c.own").eqNullSafe(F.col("s.own")), "left_semi")
    worded = F.coalesce(F.regexp_like(F.col(text), F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))
    keyed = docs.where(worded).withColumn(row, F.struct(F.col(doc_id).alias("id"), F.unhex(F.md5(text)).alias("node")))
    # Texts that are alone in their class stay where they are; only the others are shuffled.
    shared, alone = bitmap.split(keyed, crowded, [row])
    others = crowded.select(row).distinct().join(first, row, "left_anti")
    kept = shared.join(others, row, "left_anti").dropDuplicates([row])
    return kept.select(*docs.columns).union(alone.select(*docs.columns)).union(docs.where(~worded))
