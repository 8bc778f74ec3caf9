"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job builds its plan from the raw feeds in `data_dir`, so its work grows with them.
Jobs that persist results write under a fresh run folder inside the shared folder named by
`spark.checkpoint.dir`, and return a DataFrame for the caller to act on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import billing, reports
from shopledger.plans.model import Model
from shopledger.session import run_dir
from shopledger.sinks import tables as sinks


# --- typed tables --------------------------------------------------------------------------

def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customers: one row per valid, unambiguous id."""
    return Model(spark, data_dir).customers


def city_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zip-to-city dimension carried on customer records."""
    return Model(spark, data_dir).cities


def product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed products with exact prices and stock."""
    return Model(spark, data_dir).products


def order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders; cancelled orders kept with a NULL ship date."""
    return Model(spark, data_dir).orders


def order_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines counted from one raw row per unit sold."""
    return Model(spark, data_dir).order_lines


def tax_rate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales-tax file into one exact rate per zip and write the tax_rate table."""
    m = Model(spark, data_dir)
    return sinks.materialize(spark, m.tax_rates, os.path.join(run_dir(spark, "tax_rate_load"), "tax_rate"))


# --- reports -------------------------------------------------------------------------------

def product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers of every product as one ordered, comma-joined list."""
    m = Model(spark, data_dir)
    return reports.product_buyers(m.products, m.order_lines, m.orders, m.customers)


def customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products of every customer as one ordered, pipe-joined list."""
    m = Model(spark, data_dir)
    return reports.customer_purchases(m.customers, m.orders, m.order_lines, m.products)


def product_buyer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unaggregated product-to-buyer chain."""
    m = Model(spark, data_dir)
    return reports.product_buyer_rows(m.products, m.order_lines, m.orders, m.customers)


def customer_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unaggregated customer-to-product chain."""
    m = Model(spark, data_dir)
    return reports.customer_product_rows(m.customers, m.orders, m.order_lines, m.products)


def customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names in last-name, first-name order."""
    return reports.customer_names(Model(spark, data_dir).customers)


def customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with street lines, city, state and zip."""
    m = Model(spark, data_dir)
    return reports.customer_addresses(m.customers, m.cities)


def customers_with_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with the city and state of their zip."""
    m = Model(spark, data_dir)
    return reports.customers_with_cities(m.customers, m.cities)


def customers_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers matching each email of the lookup list."""
    m = Model(spark, data_dir)
    return reports.customers_by_email(m.customers, m.feeds.email_lookups)


def products_by_name_prefix(spark: SparkSession, data_dir: str, prefix: str = "Steel ") -> DataFrame:
    """Products whose name starts with `prefix`."""
    return reports.products_by_name(Model(spark, data_dir).products, prefix)


def products_of_customer(spark: SparkSession, data_dir: str, customer_id: int = 100000) -> DataFrame:
    """Distinct products bought by one customer."""
    m = Model(spark, data_dir)
    return reports.products_of_customer(customer_id, m.orders, m.order_lines, m.products)


def mailing_label_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mailing labels, exported as escaped tab-separated text; returns the labels."""
    m = Model(spark, data_dir)
    labels = reports.mailing_labels(reports.customer_addresses(m.customers, m.cities))
    sinks.export_delimited(labels, os.path.join(run_dir(spark, "mailing_label_export"), "labels"))
    return labels


# --- billing -------------------------------------------------------------------------------

def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded lines priced at the product's current price."""
    return Model(spark, data_dir).line_totals


def order_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order sums of line totals, NULL for orders with no priced line."""
    m = Model(spark, data_dir)
    return billing.order_subtotals(m.orders, m.line_totals)


def order_tax_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's sales-tax rate through its customer's zip."""
    m = Model(spark, data_dir)
    return billing.order_tax_rates(m.orders, m.customers, m.tax_rates)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill every order and write the billed orders table."""
    m = Model(spark, data_dir)
    totals = billing.order_totals(m.orders, m.line_totals, m.customers, m.tax_rates)
    return sinks.materialize(spark, totals, os.path.join(run_dir(spark, "order_totals"), "billed_orders"))


def order_table_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded orders with subtotal, zero tax and total added."""
    m = Model(spark, data_dir)
    return billing.evolve_orders(m.orders, m.line_totals)


def orders_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with subtotal, total and ship date."""
    m = Model(spark, data_dir)
    totals = billing.order_totals(m.orders, m.line_totals, m.customers, m.tax_rates)
    return billing.orders_with_totals(totals, m.orders)


def sales_tax_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales tax billed per customer zip and month placed."""
    m = Model(spark, data_dir)
    totals = billing.order_totals(m.orders, m.line_totals, m.customers, m.tax_rates)
    return billing.sales_tax_by_zip(totals, m.orders, m.customers)
