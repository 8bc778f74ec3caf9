"""Jobs for documents, stored reports, analytics and the nightly load."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger import schemas
from shopledger.operators import analytics, billing, documents, forecast, quality, reports, segments
from shopledger.plans import load
from shopledger.plans.model import Model
from shopledger.session import run_dir
from shopledger.sinks import tables as sinks

# --- documents -----------------------------------------------------------------------------


def export_customer_documents(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write one JSON document per customer and return the documents as read back."""
    m = Model(spark, data_dir)
    docs = documents.customer_documents(m.customers, m.cities, m.orders, m.line_totals, m.products)
    sinks.export_documents(docs, out_dir)
    return sinks.read_documents(spark, out_dir, schemas.CUSTOMER_DOCUMENT)


def export_product_documents(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write one JSON document per product and return the documents as read back."""
    m = Model(spark, data_dir)
    docs = documents.product_documents(m.products, m.order_lines, m.orders, m.customers)
    sinks.export_documents(docs, out_dir)
    return sinks.read_documents(spark, out_dir, schemas.PRODUCT_DOCUMENT)


def customer_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer documents with orders and lines, exported as JSON Lines."""
    return export_customer_documents(spark, data_dir, os.path.join(run_dir(spark, "customer_document_export"), "docs"))


def product_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product documents with their distinct buyers, exported as JSON Lines."""
    return export_product_documents(spark, data_dir, os.path.join(run_dir(spark, "product_document_export"), "docs"))


def _customer_documents(spark: SparkSession, data_dir: str, docs_dir: str | None) -> DataFrame:
    if docs_dir is None:
        return customer_document_export(spark, data_dir)
    return sinks.read_documents(spark, docs_dir, schemas.CUSTOMER_DOCUMENT)


def orders_of_customer_from_documents(spark: SparkSession, data_dir: str, customer_id: int = 100000, docs_dir: str | None = None) -> DataFrame:
    """One customer's orders read back from the customer documents in `docs_dir`, or from a new export."""
    docs = _customer_documents(spark, data_dir, docs_dir)
    return documents.orders_of_customer(docs, customer_id)


def products_in_city_from_documents(spark: SparkSession, data_dir: str, city: str = "Port Averly", docs_dir: str | None = None) -> DataFrame:
    """Distinct products bought in one city, read from the customer documents in `docs_dir`, or from a new export."""
    docs = _customer_documents(spark, data_dir, docs_dir)
    return documents.products_in_city(docs, city)


def products_with_buyers_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with each buyer, flattened from the exported product documents."""
    docs = product_document_export(spark, data_dir)
    return documents.products_with_buyers(docs)


# --- stored reports --------------------------------------------------------------------------

def stored_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both stored report copies, register them and the four report views for SQL."""
    out = run_dir(spark, "stored_reports_refresh")
    # Both reports and the views read the written tables, so the raw feeds are cleaned once.
    m = Model(spark, data_dir).persist_to(os.path.join(out, "loaded"), ["customers", "cities", "products", "orders", "line_totals"])
    pb = sinks.materialize(
        spark, reports.product_buyers(m.products, m.order_lines, m.orders, m.customers), os.path.join(out, "product_buyers")
    )
    cp = sinks.materialize(
        spark, reports.customer_purchases(m.customers, m.orders, m.order_lines, m.products), os.path.join(out, "customer_purchases")
    )
    register_views(m, pb, cp)
    return pb.select(
        F.lit("product_buyers").alias("report"), F.col("product_id").alias("entity_id"),
        F.col("product_name").alias("entity_name"), F.col("customers").alias("list"),
    ).unionByName(cp.select(
        F.lit("customer_purchases").alias("report"), F.col("customer_id").alias("entity_id"),
        F.concat("first_name", F.lit(" "), "last_name").alias("entity_name"), F.col("products").alias("list"),
    ))


def register_views(m: Model, stored_buyers: DataFrame, stored_purchases: DataFrame) -> None:
    """Make the reports queryable by name from Spark SQL."""
    reports.customer_names(m.customers).createOrReplaceTempView("v_customer_names")
    reports.customer_addresses(m.customers, m.cities).createOrReplaceTempView("v_customers")
    reports.product_buyers(m.products, m.order_lines, m.orders, m.customers).createOrReplaceTempView("v_product_buyers")
    reports.customer_purchases(m.customers, m.orders, m.order_lines, m.products).createOrReplaceTempView("v_customer_purchases")
    stored_buyers.createOrReplaceTempView("mv_product_buyers")
    stored_purchases.createOrReplaceTempView("mv_customer_purchases")


# --- analytics -----------------------------------------------------------------------------

def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-tax revenue, units and orders per product."""
    m = Model(spark, data_dir)
    return analytics.revenue_by_product(m.products, m.line_totals)


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-tax revenue, units and orders per customer city."""
    m = Model(spark, data_dir)
    return analytics.revenue_by_place(m.line_totals, m.orders, m.customers, m.cities, ["city", "state"])


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-tax revenue, units and orders per customer state."""
    m = Model(spark, data_dir)
    return analytics.revenue_by_place(m.line_totals, m.orders, m.customers, m.cities, ["state"])


def monthly_sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month placed with change and running total."""
    m = Model(spark, data_dir)
    return analytics.sales_trends(m.line_totals, m.orders, "month")


def daily_sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day placed with change and running total."""
    m = Model(spark, data_dir)
    return analytics.sales_trends(m.line_totals, m.orders, "day")


def sales_forecast(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Units every product will sell in the three months from `start` on, and how the three before would have been forecast."""
    m = Model(spark, data_dir)
    return forecast.sales_forecast(m.products, m.orders, m.order_lines, start)


def customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spend, average order value, products and order dates per customer."""
    m = Model(spark, data_dir)
    return analytics.customer_behavior(m.customers, m.orders, m.line_totals)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segments learned with k-means over recency, frequency and spend."""
    m = Model(spark, data_dir)
    behavior = sinks.materialize(
        spark, analytics.customer_behavior(m.customers, m.orders, m.line_totals),
        os.path.join(run_dir(spark, "customer_segments"), "behavior"),
    )
    return segments.customer_segments(behavior)


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct buyers per product."""
    m = Model(spark, data_dir)
    return analytics.approx_buyers_per_product(m.products, m.order_lines, m.orders)


def approx_customers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct ordering customers per city."""
    m = Model(spark, data_dir)
    return analytics.approx_customers_per_city(m.customers, m.orders, m.cities)


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order subtotals."""
    m = Model(spark, data_dir)
    return analytics.order_value_quantiles(billing.order_subtotals(m.orders, m.line_totals))


# --- load and integrity ------------------------------------------------------------------------

def nightly_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five base tables from the raw feeds; returns rows written per table."""
    m = Model(spark, data_dir)
    return load.nightly_full_load(spark, m.feeds, os.path.join(run_dir(spark, "nightly_full_load"), "tables"))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and conflicting keys in the raw feeds."""
    f = Model(spark, data_dir).feeds
    return quality.key_violations(f.raw_customers, f.raw_products, f.raw_orders, f.raw_order_lines, f.tax_rates)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose foreign key names no parent."""
    m = Model(spark, data_dir)
    f = m.feeds
    return quality.orphan_rows(f.raw_orders, f.raw_order_lines, f.raw_customers, m.customers, m.cities, m.orders, m.products, m.price_updates)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values too long, out of range or unparseable."""
    f = Model(spark, data_dir).feeds
    return quality.domain_violations(f.raw_customers, f.raw_products, f.raw_orders, f.raw_order_lines, f.tax_rates)
