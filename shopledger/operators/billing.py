"""Billing: line totals, order subtotals, tax rates and order totals, in exact decimals.

The tax-rate table has one row per five-digit zip, so it can never exceed 100,000 rows;
that key domain is the size bound behind broadcasting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.keys import digits_id
from shopledger.functions.money import AMOUNT_TYPE, line_total, parse_price, sales_tax
from shopledger.operators.cleanse import typed_sql


def zip_keyed(df: DataFrame) -> DataFrame:
    """Broadcast hint for a table keyed by five-digit zip (at most 100,000 rows by its key)."""
    return F.broadcast(df)


def line_totals(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each loaded line priced at its product's current price; line_total = quantity x price."""
    prices = products.select("product_id", F.col("current_price").alias("unit_price"))
    return order_lines.join(prices, "product_id", "left").select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        line_total("quantity", "unit_price").alias("line_total"),
    )


def subtotals_by_order(lines: DataFrame) -> DataFrame:
    """Sum of non-NULL line totals per order that has lines (NULL when none is priced)."""
    return lines.groupBy("order_id").agg(F.sum("line_total").cast(AMOUNT_TYPE).alias("subtotal"))


def order_subtotals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order: the sum of its line totals, NULL (not 0) when it has no priced line."""
    return orders.select("order_id").join(subtotals_by_order(lines), "order_id", "left")


def order_tax_rates(orders: DataFrame, customers: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """Order -> customer -> zip -> rate; NULL wherever a hop is missing."""
    zips = customers.select("customer_id", "zip")
    with_zip = orders.select("order_id", "customer_id").join(zips, "customer_id", "left")
    return with_zip.join(zip_keyed(tax_rates), "zip", "left").select("order_id", "customer_id", "zip", "rate")


def order_totals(orders: DataFrame, lines: DataFrame, customers: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """Bill every order: subtotal, tax rounded once per order to cents, and total.

    Tax and total are NULL when the subtotal or the rate is; 0 is never a stand-in.
    """
    rated = order_tax_rates(orders, customers, tax_rates)
    billed = rated.join(subtotals_by_order(lines), "order_id", "left")
    tax = sales_tax("subtotal", "rate")
    return billed.select(
        "order_id",
        "customer_id",
        "subtotal",
        tax.alias("sales_tax"),
        (F.col("subtotal") + tax).cast(AMOUNT_TYPE).alias("order_total"),
    )


def evolve_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with billing columns added: subtotal from the lines, tax 0.00, total derived.

    History loaded before tax was tracked stays untaxed until one of its lines changes.
    """
    with_sub = orders.join(subtotals_by_order(lines), "order_id", "left")
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return with_sub.select(
        "order_id",
        "date_placed",
        "date_shipped",
        "customer_id",
        "subtotal",
        zero.alias("sales_tax"),
        (F.col("subtotal") + zero).cast(AMOUNT_TYPE).alias("order_total"),
    )


def sales_tax_by_zip(totals: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Tax billed per customer zip and month placed: what a store remits per jurisdiction.

    Only orders with a computed tax count. Aggregated per order first, so the result has one
    row per (zip, month) however many lines the orders had.
    """
    taxed = totals.filter(F.col("sales_tax").isNotNull()).select("order_id", "customer_id", "subtotal", "sales_tax")
    placed = taxed.join(orders.select("order_id", F.trunc("date_placed", "month").alias("month")), "order_id")
    zipped = placed.join(customers.select("customer_id", "zip"), "customer_id")
    return zipped.groupBy("zip", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("subtotal").cast(AMOUNT_TYPE).alias("taxable_subtotal"),
        F.sum("sales_tax").cast(AMOUNT_TYPE).alias("sales_tax"),
    )


def recorded_prices(raw_line_prices: DataFrame) -> DataFrame:
    """The price recorded for each order line; lines with two or more different prices have none."""
    rows = raw_line_prices.select(digits_id("order_id").alias("order_id"), digits_id("product_id").alias("product_id"), parse_price("unit_price").alias("price"))
    per_line = rows.dropna().groupBy("order_id", "product_id").agg(F.min("price").alias("recorded"), F.max("price").alias("other"))
    return per_line.where("recorded = other").drop("other")


def historical_lines(lines: DataFrame, recorded: DataFrame) -> DataFrame:
    """Lines at the price they were sold for, or else at the product's current price; `price_source` tells which."""
    source = F.when(F.col("recorded").isNotNull(), "recorded").when(F.col("unit_price").isNotNull(), "filled").otherwise("unpriced")
    price = F.coalesce("recorded", "unit_price")
    return lines.join(recorded, ["order_id", "product_id"], "left").select(
        "order_id", "product_id", "quantity", price.alias("unit_price"), line_total("quantity", price).alias("line_total"), source.alias("price_source")
    )


def historical_billing(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's subtotal over its `historical_lines`, NULL if none has a price, and its lines by price source."""
    kinds = ["recorded", "filled", "unpriced"]
    per_order = lines.groupBy("order_id").agg(
        *[F.count_if(F.col("price_source") == k).alias(k) for k in kinds], F.sum("line_total").cast(AMOUNT_TYPE).alias("subtotal")
    )
    counts = [F.coalesce(k, F.lit(0)).cast("long").alias(f"{k}_lines") for k in kinds]
    return orders.select("order_id").join(per_order, "order_id", "left").select("order_id", *counts, "subtotal")


def orders_with_totals(totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Every billed order with its subtotal, total and ship date."""
    return totals.join(orders.select("order_id", "date_shipped"), "order_id", "left").select(
        "order_id", "subtotal", "order_total", "date_shipped"
    )


# --- the same results in DuckDB SQL (over the raw feeds; see cleanse.TYPED_TABLES_SQL) -----


_RATED = """
, t_rated AS (
  SELECT o.order_id, o.customer_id, c.zip, t.rate
  FROM t_orders o LEFT JOIN t_customer c USING (customer_id) LEFT JOIN t_tax_rate t ON t.zip = c.zip),
t_sub AS (
  SELECT o.order_id, CAST(sum(l.line_total) AS DECIMAL(18,2)) AS subtotal
  FROM t_orders o LEFT JOIN t_line_totals l USING (order_id) GROUP BY o.order_id),
t_billed AS (
  SELECT r.order_id, r.customer_id, s.subtotal,
         CAST(round(CAST(s.subtotal AS DECIMAL(18,2)) * r.rate, 2) AS DECIMAL(18,2)) AS sales_tax
  FROM t_rated r JOIN t_sub s USING (order_id))
"""

LINE_TOTALS_SQL = typed_sql("SELECT * FROM t_line_totals")

ORDER_SUBTOTALS_SQL = typed_sql(_RATED + "SELECT order_id, subtotal FROM t_sub")

ORDER_TAX_RATES_SQL = typed_sql(_RATED + "SELECT order_id, customer_id, zip, rate FROM t_rated")

ORDER_TOTALS_SQL = typed_sql(_RATED + """
SELECT order_id, customer_id, subtotal, sales_tax, CAST(subtotal + sales_tax AS DECIMAL(18,2)) AS order_total FROM t_billed
""")

ORDER_TABLE_EVOLUTION_SQL = typed_sql(_RATED + """
SELECT o.order_id, o.date_placed, o.date_shipped, o.customer_id, s.subtotal,
       CAST(0 AS DECIMAL(18,2)) AS sales_tax, CAST(s.subtotal AS DECIMAL(18,2)) AS order_total
FROM t_orders o JOIN t_sub s USING (order_id)
""")

ORDERS_WITH_TOTALS_SQL = typed_sql(_RATED + """
SELECT b.order_id, b.subtotal, CAST(b.subtotal + b.sales_tax AS DECIMAL(18,2)) AS order_total, o.date_shipped
FROM t_billed b JOIN t_orders o USING (order_id)
""")

SALES_TAX_BY_ZIP_SQL = typed_sql(_RATED + """
SELECT c.zip, CAST(date_trunc('month', o.date_placed) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(b.subtotal) AS DECIMAL(18,2)) AS taxable_subtotal, CAST(sum(b.sales_tax) AS DECIMAL(18,2)) AS sales_tax
FROM t_billed b JOIN t_orders o USING (order_id) JOIN t_customer c ON c.customer_id = o.customer_id
WHERE b.sales_tax IS NOT NULL
GROUP BY c.zip, month
"""
)

HISTORICAL_BILLING_SQL = typed_sql(r"""
, t_recorded AS (
  SELECT order_id, product_id, any_value(price) AS price FROM (
    SELECT DISTINCT TRY_CAST(trim(order_id) AS BIGINT) AS order_id, TRY_CAST(trim(product_id) AS BIGINT) AS product_id,
           CASE WHEN regexp_full_match(trim(replace(replace(unit_price, '$', ''), ',', '')), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})')
                THEN TRY_CAST(trim(replace(replace(unit_price, '$', ''), ',', '')) AS DECIMAL(6,2)) END AS price
    FROM raw_line_prices)
  WHERE price IS NOT NULL GROUP BY order_id, product_id HAVING count(*) = 1),
t_sold AS (
  SELECT l.order_id, l.quantity, r.price AS recorded, coalesce(r.price, l.unit_price) AS price
  FROM t_line_totals l LEFT JOIN t_recorded r USING (order_id, product_id))
SELECT o.order_id, count(s.recorded) AS recorded_lines, count(s.price) - count(s.recorded) AS filled_lines,
       count(s.order_id) - count(s.price) AS unpriced_lines, CAST(sum(s.quantity * s.price) AS DECIMAL(18,2)) AS subtotal
FROM t_orders o LEFT JOIN t_sold s USING (order_id) GROUP BY o.order_id
""")
