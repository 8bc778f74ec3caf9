"""Loading the point of sale's text files into staging tables, with a profile of what arrived."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.plans.model import Model
from shopledger.session import run_dir
from shopledger.sinks.tables import materialize
from shopledger.sources import delimited, feeds

FEEDS = ["raw_customers", "raw_products", "raw_orders", "raw_order_lines"]


def profile(table: DataFrame, feed: str) -> DataFrame:
    """Rows, NULLs, empty texts, different texts and the greatest length of every column.

    Equal values are counted first, so a frequent one travels once per task.
    """
    values = table.unpivot([], table.columns, "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).alias("empties"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )
    # A feed without rows still has its columns.
    names = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("rows", "nulls", "empties", "distinct_values")]
    return names.join(found, "column_name", "left").select(F.lit(feed).alias("feed"), "column_name", *counts, "max_length")


def load_files(spark: SparkSession, files: str, store: str) -> DataFrame:
    """Load the four feeds from the folders of text files under `files` into staging tables under `store`."""
    load = lambda feed: materialize(spark, feeds.load_staging_csv(spark, os.path.join(files, feed), feed), os.path.join(store, feed))
    return reduce(DataFrame.union, [profile(load(feed), feed) for feed in FEEDS])


def feed_files_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write the four feeds as the text files that the point of sale exports, load these, and profile the loaded rows."""
    files = run_dir(spark, "feed_files")
    given = Model(spark, data_dir).feeds
    for feed in FEEDS:
        delimited.write(given.get(feed), os.path.join(files, feed))
    return load_files(spark, files, store or os.path.join(files, "staging"))
