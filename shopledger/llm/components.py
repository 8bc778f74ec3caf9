"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.session import run_dir


def components(links: DataFrame) -> DataFrame:
    """`links` (a, b) to rows (node, root): the least node of each component that has a link.

    Each round hangs every node's larger neighbours on its least neighbour, then its smaller ones, which
    about halves the depth. Minima are combined before the shuffle and joined back, so a node with very
    many links is no group. Rounds are written to the shared folder. Null and self links are ignored.
    """
    spark, root = links.sparkSession, run_dir(links.sparkSession, "components")
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        now.write.parquet(f"{root}/{step}")
        now = spark.read.parquet(f"{root}/{step}")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        before, step = state, step + 1
        # Large star: every node's larger neighbours take its least neighbour (or itself).
        both = now.union(now.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: every node's smaller neighbours, and the node itself, take the least of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
        now = small.select(F.col("x.a").alias("a"), F.col("x.m").alias("b")).where("a <> b").distinct()
