"""Jobs over the change feeds: validation, prices, decisions and the state after one pass.

A single pass applies every valid change of both feeds, in seq order, to the loaded tables.
The decisions of the sequential fold are written once to the run folder and read back, so
every later step (lines, stock, totals, reports) reuses them instead of re-running the fold.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import arrival, billing, changes, documents, pricing, refresh, reports
from shopledger.plans import cascade
from shopledger.plans.model import Model
from shopledger.session import run_dir
from shopledger.sinks.tables import materialize

DECISION_COLUMNS = ["seq", "op", "order_id", "product_id", "quantity", "status", "old_quantity", "stock_after"]


class SinglePass:
    """Both change feeds applied in one pass to the loaded tables."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str, guard: str = "whole"):
        self.spark = spark
        self.dir = run_dir(spark, job)
        # The tables every later step reads again are written once; cities and tax rates
        # are small and read once, so they stay lazy.
        self.model = Model(spark, data_dir).persist_to(
            os.path.join(self.dir, "loaded"), ["customers", "products", "orders", "line_totals"]
        )
        self.guard = guard

    def table(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(self.spark, df, os.path.join(self.dir, name))

    @cached_property
    def prices(self) -> DataFrame:
        return changes.valid_prices(self.model.price_updates, self.model.products)

    @cached_property
    def lines(self) -> DataFrame:
        return changes.valid_lines(self.model.line_changes)

    @cached_property
    def decisions(self) -> DataFrame:
        m = self.model
        decided = changes.decide(self.lines, self.prices, m.products, m.orders, m.line_totals, guard=self.guard)
        return self.table(decided, "decisions")

    @cached_property
    def lines_after(self) -> DataFrame:
        return changes.apply_line_changes(self.model.line_totals, self.decisions)


def change_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse replays and flag unusable change rows, which are written whole, with their reason, beside the result."""
    m = Model(spark, data_dir)
    v = changes.change_feed_validation(m.price_updates, m.line_changes, m.products)
    root = run_dir(spark, "change_feed_validation")
    prices = changes.validate_price_updates(m.price_updates, m.products).withColumn("feed", F.lit("price"))
    lines = changes.validate_line_changes(m.line_changes).withColumn("feed", F.lit("line"))
    rejected = prices.unionByName(lines, allowMissingColumns=True).filter(F.col("status") != "valid")
    rejected.write.parquet(os.path.join(root, "quarantine"))
    return materialize(spark, v, os.path.join(root, "validation"))


def price_history_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every real price change, appended to the price history table."""
    m = Model(spark, data_dir)
    hist = changes.price_history(m.products, changes.valid_prices(m.price_updates, m.products))
    path = os.path.join(run_dir(spark, "price_history_log"), "price_history")
    hist.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table upserted with each product's latest price."""
    m = Model(spark, data_dir)
    upd = changes.apply_price_updates(m.products, changes.valid_prices(m.price_updates, m.products))
    return materialize(spark, upd, os.path.join(run_dir(spark, "current_prices"), "products"))


def prices_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Every product's price at one instant."""
    m = Model(spark, data_dir)
    return changes.prices_as_of(m.products, changes.valid_prices(m.price_updates, m.products), at)


def insert_price_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid insert with the price in force at its seq."""
    m = Model(spark, data_dir)
    return changes.insert_price_capture(
        changes.valid_lines(m.line_changes), changes.valid_prices(m.price_updates, m.products), m.products
    )


def quantity_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid inserts and updates with missing quantities defaulted to 1."""
    return changes.quantity_defaults(changes.valid_lines(Model(spark, data_dir).line_changes))


def insert_stock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock rule over the valid inserts alone."""
    m = Model(spark, data_dir)
    return changes.insert_stock_guard(changes.valid_lines(m.line_changes), m.products)


def change_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid line change decided in seq order."""
    return SinglePass(spark, data_dir, "change_decisions").decisions.select(*DECISION_COLUMNS)


def change_decisions_delta_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions with the update guard checking only the increase in quantity."""
    return SinglePass(spark, data_dir, "change_decisions_delta_guard", guard="delta").decisions.select(*DECISION_COLUMNS)


def order_lines_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line table after the accepted changes, written as the new line table."""
    run = SinglePass(spark, data_dir, "order_lines_after_changes")
    return run.table(run.lines_after, "order_line")


def stock_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product stock after the accepted changes, written as the new product table."""
    run = SinglePass(spark, data_dir, "stock_after_changes")
    products = changes.maintain_stock(run.model.products, run.decisions)
    return run.table(products, "product").select("product_id", "qty_on_hand")


def subtotals_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order subtotals over the changed lines, with the touched flag."""
    run = SinglePass(spark, data_dir, "subtotals_after_changes")
    return changes.subtotals_after(run.model.orders, run.lines_after, run.decisions)


def sales_tax_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax and totals recomputed for touched orders; the orders table upserted."""
    run = SinglePass(spark, data_dir, "sales_tax_after_changes")
    m = run.model
    billed = billing.evolve_orders(m.orders, m.line_totals)
    subtotals = changes.subtotals_after(m.orders, run.lines_after, run.decisions)
    rates = billing.order_tax_rates(m.orders, m.customers, m.tax_rates)
    orders = changes.retax_touched(billed, rates, subtotals)
    written = run.table(orders, "orders")
    return written.select("order_id", "subtotal", "sales_tax", "order_total")


def customer_purchases_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored purchases copy with touched customers' rows replaced."""
    run = SinglePass(spark, data_dir, "customer_purchases_refresh")
    m = run.model
    stored = run.table(reports.customer_purchases(m.customers, m.orders, m.order_lines, m.products), "stored_before")
    fresh = refresh.refresh_customer_purchases(stored, run.decisions, m.customers, m.orders, run.lines_after, m.products)
    return run.table(fresh, "customer_purchases")


def product_buyers_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored buyers copy with touched products' rows replaced."""
    run = SinglePass(spark, data_dir, "product_buyers_refresh")
    m = run.model
    stored = run.table(reports.product_buyers(m.products, m.order_lines, m.orders, m.customers), "stored_before")
    fresh = refresh.refresh_product_buyers(stored, run.decisions, m.products, run.lines_after, m.orders, m.customers)
    return run.table(fresh, "product_buyers")


def customer_documents_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer documents with touched customers rewritten from the changed lines."""
    run = SinglePass(spark, data_dir, "customer_documents_after_changes")
    m = run.model
    stored = run.table(documents.customer_documents(m.customers, m.cities, m.orders, m.line_totals, m.products), "docs_before")
    fresh = refresh.refresh_customer_documents(stored, run.decisions, m.customers, m.cities, m.orders, run.lines_after, m.products)
    return run.table(fresh, "customer_documents")


def product_documents_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product documents with touched products rewritten from the changed lines."""
    run = SinglePass(spark, data_dir, "product_documents_after_changes")
    m = run.model
    stored = run.table(documents.product_documents(m.products, m.order_lines, m.orders, m.customers), "docs_before")
    fresh = refresh.refresh_product_documents(stored, run.decisions, m.products, run.lines_after, m.orders, m.customers)
    return run.table(fresh, "product_documents")


def change_batch_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds applied as one batch to the loaded tables; returns every line change's decision."""
    return cascade.change_batch_apply(spark, data_dir, run_dir(spark, "change_batch_apply"))


def batched_change_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds applied as twelve monthly batches; returns the final stock."""
    return cascade.replay_monthly(spark, data_dir, run_dir(spark, "batched_change_replay"))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows that arrived after a later change of the same product."""
    m = Model(spark, data_dir)
    prices = arrival.high_water_mark(arrival.stored_order(m.price_updates).select("seq", "product_id", "_file", "_pos"))
    lines = arrival.high_water_mark(arrival.stored_order(m.line_changes).select("seq", "product_id", "op", "_file", "_pos"))
    known = m.products.select("product_id")
    valid_p = prices.join(known, "product_id", "left_semi")
    valid_l = lines.filter(changes.normalised_op().isin(*changes.OPS))
    return arrival.late_rows(valid_p, valid_l)


def reorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of stock cover per product with demand in the last 30 days of changes."""
    run = SinglePass(spark, data_dir, "reorder_report")
    products = changes.maintain_stock(run.model.products, run.decisions)
    return changes.reorder_report(products, run.decisions)


def sales_per_price(
    spark: SparkSession,
    data_dir: str,
    since: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
    until: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """How well every product sold at each price it has had."""
    p = SinglePass(spark, data_dir, "sales_per_price")
    starts = p.table(pricing.price_starts(p.model.products, p.prices), "price_starts")
    return pricing.sales_per_price(p.model.products, starts, p.decisions, since, until)
