"""Reading feeds with their declared schemas.

Raw feeds bind by position to an all-string schema: CSV files skip their header line and are
never type-inferred; Parquet exports are read with the same declared schema so every scan is
pruned to the columns a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopledger import schemas
from shopledger.sinks import fs
from shopledger.sources import delimited


def _is_csv(path: str) -> bool:
    p = path.rstrip("/").lower()
    return p.endswith(".csv") or p.endswith(".csv.gz") or p.endswith(".txt")


def load_staging_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A comma-separated, double-quoted raw feed with a header line, as all-string columns.

    `""` inside quotes is an embedded quote, a line break inside quotes belongs to the value, and `\\N` without quotes stands
    for NULL. Columns bind by position, never by header name.
    """
    return delimited.read(spark, path, schemas.RAW_FEEDS[feed].names)


def load_tax_csv(spark: SparkSession, path: str) -> DataFrame:
    """The nine-column sales-tax file: comma-separated with no quote handling, header skipped."""
    return (
        spark.read.schema(schemas.RAW_TAX_RATES)
        .option("header", True)
        .option("quote", "\u0000")
        .option("nullValue", r"\N")
        .option("enforceSchema", True)
        .csv(path)
    )


def read_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """One raw feed from CSV or Parquet, with its declared all-string schema."""
    if _is_csv(path):
        if feed == "tax_rates":
            return load_tax_csv(spark, path)
        return load_staging_csv(spark, path, feed)
    return spark.read.schema(schemas.RAW_FEEDS[feed]).parquet(path)


def read_change_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A typed change feed (price_updates, line_changes) or the email lookup list, from Parquet."""
    return spark.read.schema(schemas.CHANGE_FEEDS[feed]).parquet(path)


class Feeds:
    """Lazy access to every input table in one folder (`<name>.parquet` or `<name>.csv`)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        for ext in (".parquet", ".csv"):
            p = os.path.join(self.data_dir, name + ext)
            if fs.exists(self.spark, p):
                return p
        return os.path.join(self.data_dir, name + ".parquet")

    def size(self, name: str) -> int:
        """Bytes of a feed as stored; 0 if it isn't there."""
        path = self.path(name)
        return fs.size(self.spark, path) if fs.exists(self.spark, path) else 0

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in schemas.RAW_FEEDS:
                df = read_feed(self.spark, self.path(name), name)
            else:
                df = read_change_feed(self.spark, self.path(name), name)
            self._cache[name] = df
        return self._cache[name]

    raw_customers = property(lambda self: self.get("raw_customers"))
    raw_products = property(lambda self: self.get("raw_products"))
    raw_orders = property(lambda self: self.get("raw_orders"))
    raw_order_lines = property(lambda self: self.get("raw_order_lines"))
    tax_rates = property(lambda self: self.get("tax_rates"))
    price_updates = property(lambda self: self.get("price_updates"))
    line_changes = property(lambda self: self.get("line_changes"))
    raw_line_prices = property(lambda self: self.get("raw_line_prices"))
    customer_updates = property(lambda self: self.get("customer_updates"))
    order_updates = property(lambda self: self.get("order_updates"))
    tax_rate_updates = property(lambda self: self.get("tax_rate_updates"))
    email_lookups = property(lambda self: self.get("email_lookups"))
