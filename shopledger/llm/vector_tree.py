"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample: k-means splits the sample into `BRANCHES` parts, and each part again,
down to leaves of about `leaf_size`. Every vector is then put into a leaf by walking down to the nearest centre.
A query visits leaves best bin first: a priority queue holds all branches passed by, and the
nearest is opened next. How many leaves a query visits is calibrated on the sample, where true neighbours are
known: the least number that finds the share `recall` of them. More vectors in the
same leaves only bring neighbours nearer, so the calibration is on the safe side.

Vectors and visiting queries meet by leaf. A leaf with many vectors is cut into chunks, and its
queries go to each of them, so no task holds a whole crowded leaf.

Defined results: nearness is the cosine in double precision; ties go to the smaller id. Vectors that are null,
zero, or hold a null or non-finite component take no part, nor do rows without an id or vectors of
another length than most. Of rows that share an id, the least vector counts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.session import run_dir

BRANCHES = 8
CHUNK = 20_000


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _kmeans(x: np.ndarray, k: int, rng: np.random.Generator, steps: int = 8) -> np.ndarray:
    """Centres (unit length) of at most `k` parts of unit vectors."""
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(steps):
        part = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, part, x)
        centres = _unit(sums[np.linalg.norm(sums, axis=1) > 1e-9])
    return centres


class Tree:
    """`centres[node]` are the centres of a node's children, `children[node]` their numbers; a leaf is -1 - its number."""

    def __init__(self, sample: np.ndarray, leaf_size: int, seed: int = 8):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.n_leaves = 0
        self.root = self._grow(_unit(sample), leaf_size, np.random.default_rng(seed))

    def _grow(self, x: np.ndarray, leaf_size: int, rng: np.random.Generator) -> int:
        if len(x) > leaf_size:
            centres = _kmeans(x, min(BRANCHES, len(x)), rng)
            part = (x @ centres.T).argmax(axis=1)
            sizes = np.bincount(part, minlength=len(centres))
            if sizes.max() < len(x):  # else all are alike
                centres, kept = centres[sizes > 0], np.flatnonzero(sizes)
                node = len(self.centres)
                self.centres.append(centres)
                self.children.append([])
                self.children[node] = [self._grow(x[part == p], leaf_size, rng) for p in kept]
                return node
        self.n_leaves += 1
        return -self.n_leaves

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector."""
        out = np.empty(len(x), dtype=np.int64)
        todo = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -1 - node
            elif len(rows):
                part = (x[rows] @ self.centres[node].T).argmax(axis=1)
                todo += [(child, rows[part == p]) for p, child in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves for a unit vector, best bin first."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
            else:
                for far, child in zip((-(self.centres[node] @ query)).tolist(), self.children[node]):
                    heapq.heappush(queue, (far, child))


def calibrate(tree: Tree, sample: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """The least number of leaf visits that finds the share `recall` of the sample's true neighbours."""
    x = _unit(sample)
    leaf = tree.leaves(x)
    needed = []
    for i in range(0, len(x), max(1, len(x) // queries)):
        near = x @ x[i]
        near[i] = -2
        turn = np.empty(tree.n_leaves, dtype=np.int64)
        turn[list(tree.visits(x[i]))] = np.arange(tree.n_leaves)
        needed += (turn[leaf[np.argsort(-near)[: min(k, len(x) - 1)]]] + 1).tolist()
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(v: Column) -> Column:
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
    sample_size: int = 20_000, leaf_size: int = 100, recall: float = 0.97, chunk: int = CHUNK,
) -> DataFrame:
    """The `k` nearest rows of `vectors` to each of its rows that match `is_query` (on `vec_id`).

    Columns: query_id, rank (from 1), vec_id, score. Fewer than `k` only if there are fewer candidates.
    """
    spark, root = vectors.sparkSession, run_dir(vectors.sparkSession, "vector-tree")
    rows = vectors.where(F.col(vec_id).isNotNull() & _usable(F.col(vector))).groupBy(F.col(vec_id).alias("vec_id")).agg(F.min(F.col(vector).cast("array<double>")).alias("v"))
    rows.write.parquet(f"{root}/vectors")
    rows = spark.read.parquet(f"{root}/vectors")
    result = "query_id long, vec_id long, score double"
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == length["n"])
    # At most `sample_size` vectors, the same in every run, reach the driver.
    sample = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).select("v").toArrow()["v"])
    tree = Tree(sample, leaf_size)
    visits = calibrate(tree, sample, k, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_pydict({"vec_id": b["vec_id"], "v": b["v"], "leaf": tree.leaves(_unit(_matrix(b["v"])))})

    rows.select("vec_id", "v").mapInArrow(place, "vec_id long, v array<double>, leaf long").write.parquet(f"{root}/leaves")
    placed = spark.read.parquet(f"{root}/leaves")
    held = dict(placed.groupBy("leaf").count().collect())  # one row a leaf, so bounded by the sample

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at, leaves, chunks = [], [], []
            for i, q in enumerate(_unit(_matrix(b["v"])) if b.num_rows else ()):
                seen = 0
                for n, leaf in enumerate(tree.visits(q)):
                    if n >= visits and seen > k:
                        break
                    seen += held.get(leaf, 0)
                    for c in range(-(-held.get(leaf, 0) // chunk)):
                        at.append(i)
                        leaves.append(leaf)
                        chunks.append(c)
            yield pa.RecordBatch.from_pydict({"query_id": b["vec_id"].take(pa.array(at, pa.int64())), "q": b["v"].take(pa.array(at, pa.int64())), "leaf": pa.array(leaves, pa.int64()), "chunk": pa.array(chunks, pa.int64())})

    def compare(found: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if len(found) and len(asked):
            ids, v, q = found["vec_id"].to_numpy(), _matrix(found["v"]), _matrix(asked["q"])
            unit, norms = _unit(v), np.sqrt((v * v).sum(axis=1))
            for query, x in zip(asked["query_id"].to_numpy(), q):
                # Products of matrices may differ in the last bits for equal vectors; the score doesn't.
                near = np.round(unit @ (x / np.linalg.norm(x)), 12)
                near[ids == query] = -2
                best = np.flatnonzero(near >= np.partition(near, -k)[-k]) if len(near) > k else np.arange(len(near))
                best = best[np.lexsort((ids[best], -near[best]))][:k]
                score = (v[best] * x).sum(axis=1) / (norms[best] * np.sqrt((x * x).sum()))
                out += [(query, i, s) for i, s in zip(ids[best].tolist(), score.tolist()) if i != query]
        return pa.table({"query_id": pa.array([r[0] for r in out], pa.int64()), "vec_id": pa.array([r[1] for r in out], pa.int64()), "score": pa.array([r[2] for r in out], pa.float64())})

    asked = placed.where(is_query).select("vec_id", "v").mapInArrow(spread, "query_id long, q array<double>, leaf long, chunk long")
    parts = F.create_map(*[F.lit(int(x)) for leaf, n in held.items() for x in (leaf, -(-n // chunk))])
    found = placed.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), parts[F.col("leaf").cast("int")]))
    pairs = found.groupBy("leaf", "chunk").cogroup(asked.groupBy("leaf", "chunk")).applyInArrow(compare, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
