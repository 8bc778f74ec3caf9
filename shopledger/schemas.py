"""Declared schemas: raw feeds (all strings, bound by position), change feeds and typed tables."""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# Raw feeds, in file column order. Every column arrives as nullable text.
RAW_CUSTOMERS = _strings(
    "customer_id", "first_name", "last_name", "city", "state", "zip",
    "address1", "address2", "email", "birthdate",
)
RAW_PRODUCTS = _strings("product_id", "name", "price", "qty_on_hand")
RAW_ORDERS = _strings("order_id", "customer_id", "date_placed", "date_shipped")
RAW_ORDER_LINES = _strings("order_id", "product_id")
RAW_LINE_PRICES = _strings("order_id", "product_id", "unit_price")
RAW_TAX_RATES = _strings(
    "state", "zip", "region_name", "combined_rate", "state_rate", "county_rate",
    "city_rate", "special_rate", "risk_level",
)

RAW_FEEDS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_order_lines": RAW_ORDER_LINES,
    "raw_line_prices": RAW_LINE_PRICES,
    "tax_rates": RAW_TAX_RATES,
}

# Typed change feeds: statement order is `seq`, unique across both feeds.
PRICE_UPDATES = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("new_price", T.DecimalType(6, 2), True),
])
LINE_CHANGES = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("op", T.StringType(), True),
    T.StructField("order_id", T.LongType(), True),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("quantity", T.IntegerType(), True),
])
# Edits carry the whole new values of their row, NULLs included.
CUSTOMER_UPDATES = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("address1", T.StringType(), True),
    T.StructField("address2", T.StringType(), True),
    T.StructField("zip", T.StringType(), True),
])
ORDER_UPDATES = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("order_id", T.LongType(), True),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("date_shipped", T.DateType(), True),
])
TAX_RATE_UPDATES = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("zip", T.StringType(), True),
    T.StructField("rate", T.DecimalType(7, 6), True),
])
EMAIL_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType(), True),
    T.StructField("email", T.StringType(), True),
])

CHANGE_FEEDS = {
    "price_updates": PRICE_UPDATES,
    "line_changes": LINE_CHANGES,
    "customer_updates": CUSTOMER_UPDATES,
    "order_updates": ORDER_UPDATES,
    "tax_rate_updates": TAX_RATE_UPDATES,
    "email_lookups": EMAIL_LOOKUPS,
}

# A line-change decision, as every change job emits it.
DECISION = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("op", T.StringType(), True),
    T.StructField("order_id", T.LongType(), True),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("old_quantity", T.IntegerType(), True),
    T.StructField("stock_after", T.IntegerType(), True),
])
DECISION_COLUMNS = [f.name for f in DECISION.fields]

LINE_ELEMENT = T.StructType([
    T.StructField("product_id", T.LongType(), True),
    T.StructField("product_name", T.StringType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("unit_price", T.DecimalType(6, 2), True),
    T.StructField("line_total", T.DecimalType(18, 2), True),
])
ORDER_ELEMENT = T.StructType([
    T.StructField("order_id", T.LongType(), True),
    T.StructField("date_placed", T.DateType(), True),
    T.StructField("date_shipped", T.DateType(), True),
    T.StructField("lines", T.ArrayType(LINE_ELEMENT, True), True),
])
CUSTOMER_DOCUMENT = T.StructType([
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("first_name", T.StringType(), True),
    T.StructField("last_name", T.StringType(), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("address1", T.StringType(), True),
    T.StructField("address2", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("zip", T.StringType(), True),
    T.StructField("orders", T.ArrayType(ORDER_ELEMENT, True), True),
])
BUYER_ELEMENT = T.StructType([
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("first_name", T.StringType(), True),
    T.StructField("last_name", T.StringType(), True),
])
PRODUCT_DOCUMENT = T.StructType([
    T.StructField("product_id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("current_price", T.DecimalType(6, 2), True),
    T.StructField("buyers", T.ArrayType(BUYER_ELEMENT, True), True),
])
