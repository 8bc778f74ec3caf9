"""Arrival order of change rows, and rows that arrived after a later change of their product.

A feed's arrival order is the order its rows are stored: file by file in path order, then
by row position inside the file (Parquet's `_metadata.row_index`). A row arrives at its
feed's high-water mark, the highest seq stored up to it, so rows of the two feeds interleave
as the single seq-ordered stream they were cut from, with delayed rows placed where they
actually showed up. The high-water mark is a distributed prefix maximum: a running max per
chunk of consecutive rows, plus the max of all earlier chunks from a small per-chunk table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk of the prefix maximum. The per-chunk table that is broadcast back holds
# one row per chunk: about 100,000 rows for 10^11 stored rows.
CHUNK_ROWS = 1 << 20


def stored_order(scan: DataFrame) -> DataFrame:
    """`scan` (a direct Parquet read) with `_file` and `_pos`, its stored position."""
    return scan.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos"))


def high_water_mark(rows: DataFrame) -> DataFrame:
    """Adds `_hwm`: the highest seq stored at or before each row (columns `_file`, `_pos`, `seq`)."""
    files = rows.select("_file").distinct().withColumn("_file_no", F.dense_rank().over(Window.orderBy("_file")))
    chunked = rows.join(F.broadcast(files), "_file").withColumn("_chunk", F.floor(F.col("_pos") / CHUNK_ROWS))
    per_chunk = chunked.groupBy("_file_no", "_chunk").agg(F.max("seq").alias("_chunk_max"))
    before = per_chunk.withColumn(
        "_prev_max",
        F.max("_chunk_max").over(Window.orderBy("_file_no", "_chunk").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_file_no", "_chunk", "_prev_max")
    within = Window.partitionBy("_file_no", "_chunk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    return (
        chunked.withColumn("_run_max", F.max("seq").over(within))
        .join(F.broadcast(before), ["_file_no", "_chunk"])
        .withColumn("_hwm", F.greatest("_run_max", F.coalesce("_prev_max", "_run_max")))
        .drop("_run_max", "_prev_max", "_chunk")
    )


def first_occurrences(rows: DataFrame) -> DataFrame:
    """Each seq at its first stored position (replays dropped)."""
    w = Window.partitionBy("seq").orderBy("_file_no", "_pos")
    return rows.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def late_rows(price_rows: DataFrame, line_rows: DataFrame) -> DataFrame:
    """Rows that arrived after a higher-seq change of the same product, from either feed.

    Both inputs carry seq, product_id and the columns of `high_water_mark`, taken over all rows
    of the feed before any were filtered. Returns feed, seq, product_id and max_seen_seq, the
    highest seq of that product that had arrived before the row.
    """
    def prep(df: DataFrame, feed: str, rank: int) -> DataFrame:
        marked = first_occurrences(df)
        return marked.select(
            F.lit(feed).alias("feed"), F.lit(rank).alias("_feed_no"), "seq", "product_id", "_hwm", "_file_no", "_pos"
        )

    both = prep(price_rows, "price", 0).unionByName(prep(line_rows, "line", 1))
    w = Window.partitionBy("product_id").orderBy("_hwm", "_feed_no", "_file_no", "_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seen = both.withColumn("max_seen_seq", F.max("seq").over(w))
    return seen.filter(F.col("max_seen_seq") > F.col("seq")).select("feed", "seq", "product_id", "max_seen_seq")
