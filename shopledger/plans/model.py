"""The typed data model, built lazily from one folder of feeds.

Each property is a DataFrame plan over the raw feeds; nothing runs until a job acts on it.
When a job uses the same table twice, Spark reuses the shuffle (ReusedExchange).
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import cleanse
from shopledger.session import fit_shuffles
from shopledger.sinks.tables import materialize
from shopledger.sources.feeds import Feeds

BASE_TABLES = ["customers", "cities", "tax_rates", "products", "orders", "line_totals"]


class Model:
    """Typed tables (customer, city, product, orders, order_line, tax_rate) over the raw feeds."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.feeds = Feeds(spark, data_dir)
        self.parts = fit_shuffles(spark, self.feeds.size("raw_order_lines"))  # by far the longest feed

    def persist_to(self, out_dir: str, names: list[str] = BASE_TABLES) -> "Model":
        """Write the typed tables under `out_dir` in dependency order and use the written copies.

        Customers are written before the orders that check them, and orders and products
        before the lines that check both, so every table is built once and later jobs
        read files instead of re-cleaning the raw feeds.
        """
        for name in [n for n in BASE_TABLES if n in names]:
            table = getattr(self, name)
            self.__dict__[name] = materialize(self.spark, table, os.path.join(out_dir, name))
        self.__dict__.pop("order_lines", None)
        return self

    @cached_property
    def customers(self) -> DataFrame:
        return cleanse.build_customers(self.feeds.raw_customers)

    @cached_property
    def cities(self) -> DataFrame:
        return cleanse.build_cities(self.feeds.raw_customers)

    @cached_property
    def products(self) -> DataFrame:
        return cleanse.build_products(self.feeds.raw_products)

    @cached_property
    def orders(self) -> DataFrame:
        return cleanse.build_orders(self.feeds.raw_orders, self.customers)

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.line_totals.select("order_id", "product_id", "quantity")

    @cached_property
    def tax_rates(self) -> DataFrame:
        return cleanse.build_tax_rates(self.feeds.tax_rates)

    @cached_property
    def line_totals(self) -> DataFrame:
        """Loaded lines priced at the product's current price (loaded lines carry no price)."""
        return cleanse.priced_order_lines(self.feeds.raw_order_lines, self.orders, self.products, self.parts)

    @cached_property
    def price_updates(self) -> DataFrame:
        return self.feeds.price_updates

    @cached_property
    def line_changes(self) -> DataFrame:
        return self.feeds.line_changes
