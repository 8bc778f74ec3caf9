"""Cleaning the raw feeds into the typed base tables.

Every table is one lazy plan: a projection that normalises keys and parses values, then one
keyed aggregation that keeps each key only when all of its rows agree. Keys sent with two
different versions are dropped, never resolved by picking a row; `quality` reports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import is_cancelled, parse_mdy, parse_ymd
from shopledger.functions.keys import blank_to_null, digits_id, short_id, tax_zip, zip5
from shopledger.functions.money import line_total, parse_price, parse_quantity, parse_rate


def single_version(df: DataFrame, key: str, cols: list[str], repeated: bool = False) -> DataFrame:
    """Rows of `df` whose key carries exactly one distinct version of `cols`.

    Exact repeats collapse; a key with two or more different versions disappears. One
    shuffle on the key: the min and max of the version struct agree only when every row of
    the key is equal. Rows travel once, as they are; where keys are `repeated` on many rows,
    min and max are taken map-side first.
    """
    version = F.struct(*[F.col(c) for c in cols])
    rows = df.filter(F.col(key).isNotNull())
    agg = (
        (rows if repeated else rows.repartition(key))
        .groupBy(key)
        .agg(F.min(version).alias("_lo"), F.max(version).alias("_hi"))
        .filter(F.col("_lo").eqNullSafe(F.col("_hi")))
    )
    return agg.select(key, *[F.col("_lo")[c].alias(c) for c in cols])


# --- customers and cities ---------------------------------------------------------------

CUSTOMER_RAW_COLUMNS = ["first_name", "last_name", "city", "state", "zip", "address1", "address2", "email", "birthdate"]


def build_customers(raw_customers: DataFrame) -> DataFrame:
    """The typed customer table: one row per valid, unambiguous customer id.

    Valid ids are 1-18 digits once trimmed. Birthdates parse as M/d/yyyy, blank second
    address lines become NULL, zips are zero-padded to five digits, phone is always NULL,
    and city and state move to the city table.
    """
    keyed = raw_customers.select(short_id("customer_id").alias("customer_id"), *CUSTOMER_RAW_COLUMNS)
    one = single_version(keyed, "customer_id", CUSTOMER_RAW_COLUMNS)
    return one.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "address1",
        blank_to_null("address2").alias("address2"),
        F.lit(None).cast("string").alias("phone"),
        parse_mdy("birthdate").alias("birthdate"),
        zip5("zip").alias("zip"),
    )


def build_cities(raw_customers: DataFrame) -> DataFrame:
    """The zip-to-city dimension from every customer row carrying a valid zip.

    A zip spelled with two different (city, state) pairs is a key conflict and is left out.
    """
    keyed = raw_customers.select(zip5("zip").alias("zip"), "city", "state")
    return single_version(keyed, "zip", ["city", "state"], repeated=True)


# --- products -----------------------------------------------------------------------------

PRODUCT_RAW_COLUMNS = ["name", "price", "qty_on_hand"]


def build_products(raw_products: DataFrame) -> DataFrame:
    """The typed product table: prices stripped of '$' and ',' as decimal(6,2), stock as int."""
    keyed = raw_products.select(short_id("product_id").alias("product_id"), *PRODUCT_RAW_COLUMNS)
    one = single_version(keyed, "product_id", PRODUCT_RAW_COLUMNS)
    return one.select(
        "product_id",
        "name",
        parse_price("price").alias("current_price"),
        parse_quantity("qty_on_hand").alias("qty_on_hand"),
    )


# --- orders -------------------------------------------------------------------------------

ORDER_RAW_COLUMNS = ["customer_id", "date_placed", "date_shipped"]


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with valid, unambiguous ids and typed columns, before the customer check."""
    keyed = raw_orders.select(digits_id("order_id").alias("order_id"), *ORDER_RAW_COLUMNS)
    one = single_version(keyed, "order_id", ORDER_RAW_COLUMNS)
    cancelled = F.coalesce(is_cancelled("date_shipped"), F.lit(False))
    return one.select(
        "order_id",
        parse_ymd("date_placed").alias("date_placed"),
        F.when(~cancelled, parse_ymd("date_shipped")).alias("date_shipped"),
        digits_id("customer_id").alias("customer_id"),
        cancelled.alias("cancelled"),
    )


def keep_known_parent(child: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """Rows of `child` whose `key` is NULL or present in `parent_keys` (a unique key column)."""
    marked = parent_keys.select(F.col(key), F.lit(True).alias("_parent"))
    return child.join(marked, key, "left").filter(F.col(key).isNull() | F.col("_parent")).drop("_parent")


def build_orders(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Typed orders: cancelled ship dates cleared but the order kept; unknown customers rejected."""
    return orders_with_outcome(raw_orders, customers).select("order_id", "date_placed", "date_shipped", "customer_id")


def orders_with_outcome(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The typed orders, and whether each was cancelled."""
    return keep_known_parent(typed_orders(raw_orders), customers.select("customer_id"), "customer_id")


# --- order lines --------------------------------------------------------------------------

def raw_line_pairs(raw_order_lines: DataFrame) -> DataFrame:
    """Each raw row with both ids trimmed to digits: one row per unit sold."""
    return raw_order_lines.select(
        digits_id("order_id").alias("order_id"), digits_id("product_id").alias("product_id")
    ).filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())


def priced_order_lines(raw_order_lines: DataFrame, orders: DataFrame, products: DataFrame, parts: int | None = None) -> DataFrame:
    """Order lines with the product's current price and line total attached.

    Units travel once, to the part that holds their order, and are counted there, so the joins
    see one row per line rather than one per unit. No task holds counts of more than its own part;
    `parts` should follow the size of the feed. The join that checks the product also brings its
    price. Pairs naming an order or product that is not loaded are left out.
    """
    units = raw_line_pairs(raw_order_lines)
    dealt = units.repartition(parts, "order_id") if parts else units.repartition("order_id")
    counted = dealt.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).cast("int").alias("quantity"))
    prices = products.select("product_id", F.col("current_price").alias("unit_price"))
    # Order ids are unique, so this only drops lines. Spark would move a semi join below the count, to the units.
    kept = counted.join(orders.select("order_id"), "order_id").join(prices, "product_id")
    return kept.select(
        "order_id", "product_id", "quantity", "unit_price", line_total("quantity", "unit_price").alias("line_total")
    )


def build_order_lines(raw_order_lines: DataFrame, orders: DataFrame, products: DataFrame, parts: int | None = None) -> DataFrame:
    """Order lines: quantity is the number of raw unit rows per (order, product)."""
    return priced_order_lines(raw_order_lines, orders, products, parts).select("order_id", "product_id", "quantity")


# --- tax rates ----------------------------------------------------------------------------

def build_tax_rates(raw_tax: DataFrame) -> DataFrame:
    """One exact rate per five-digit zip; header lines and unparseable rates dropped.

    Zips with two different rates are left out; `quality.key_violations` reports them.
    """
    rows = raw_tax.select(
        tax_zip("zip").alias("zip"),
        parse_rate("combined_rate").alias("rate"),
    ).filter(F.col("zip").isNotNull() & F.col("rate").isNotNull())
    return single_version(rows, "zip", ["rate"], repeated=True)


# --- the same results in DuckDB SQL -------------------------------------------------------
# The typed tables written as plain DuckDB SQL over the raw feeds (registered as views under
# their own names). Tests run each job against a statement built on these common table
# expressions; the `t_` prefix keeps them apart from other views of the same name.

TYPED_TABLES_SQL = r"""
t_cust_keyed AS (
  SELECT CASE WHEN regexp_full_match(trim(customer_id), '[0-9]{1,18}')
              THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id,
         first_name, last_name, city, state, zip, address1, address2, email, birthdate
  FROM raw_customers),
t_cust_one AS (SELECT DISTINCT * FROM t_cust_keyed WHERE customer_id IS NOT NULL),
t_customer AS (
  SELECT customer_id, first_name, last_name, email, address1,
         CASE WHEN trim(address2) <> '' THEN address2 END AS address2,
         CAST(NULL AS VARCHAR) AS phone,
         CASE WHEN regexp_full_match(trim(birthdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(split_part(trim(birthdate), '/', 3) || '-'
                        || lpad(split_part(trim(birthdate), '/', 1), 2, '0') || '-'
                        || lpad(split_part(trim(birthdate), '/', 2), 2, '0'), '%Y-%m-%d') AS DATE) END AS birthdate,
         CASE WHEN regexp_full_match(trim(zip), '[0-9]{1,5}') THEN lpad(trim(zip), 5, '0') END AS zip
  FROM t_cust_one
  WHERE customer_id IN (SELECT customer_id FROM t_cust_one GROUP BY customer_id HAVING count(*) = 1)),
t_city_rows AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(zip), '[0-9]{1,5}') THEN lpad(trim(zip), 5, '0') END AS zip,
         city, state
  FROM raw_customers),
t_city AS (
  SELECT zip, city, state FROM t_city_rows
  WHERE zip IN (SELECT zip FROM t_city_rows WHERE zip IS NOT NULL GROUP BY zip HAVING count(*) = 1)),
t_prod_keyed AS (
  SELECT CASE WHEN regexp_full_match(trim(product_id), '[0-9]{1,18}')
              THEN TRY_CAST(trim(product_id) AS BIGINT) END AS product_id,
         name, price, qty_on_hand
  FROM raw_products),
t_prod_one AS (SELECT DISTINCT * FROM t_prod_keyed WHERE product_id IS NOT NULL),
t_product AS (
  SELECT product_id, name,
         CASE WHEN regexp_full_match(trim(replace(replace(price, '$', ''), ',', '')), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})')
              THEN TRY_CAST(trim(replace(replace(price, '$', ''), ',', '')) AS DECIMAL(6,2)) END AS current_price,
         CASE WHEN regexp_full_match(trim(qty_on_hand), '-?[0-9]+')
              THEN TRY_CAST(trim(qty_on_hand) AS INTEGER) END AS qty_on_hand
  FROM t_prod_one
  WHERE product_id IN (SELECT product_id FROM t_prod_one GROUP BY product_id HAVING count(*) = 1)),
t_ord_keyed AS (
  SELECT CASE WHEN regexp_full_match(trim(order_id), '[0-9]+') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_id,
         customer_id, date_placed, date_shipped
  FROM raw_orders),
t_ord_one AS (SELECT DISTINCT * FROM t_ord_keyed WHERE order_id IS NOT NULL),
t_ord_typed AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(trim(date_placed), '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
              THEN CAST(try_strptime(replace(trim(date_placed), '/', '-'), '%Y-%m-%d') AS DATE) END AS date_placed,
         CASE WHEN lower(trim(date_shipped)) = 'cancelled' THEN NULL
              WHEN regexp_full_match(trim(date_shipped), '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
              THEN CAST(try_strptime(replace(trim(date_shipped), '/', '-'), '%Y-%m-%d') AS DATE) END AS date_shipped,
         CASE WHEN regexp_full_match(trim(customer_id), '[0-9]+') THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS customer_id
  FROM t_ord_one
  WHERE order_id IN (SELECT order_id FROM t_ord_one GROUP BY order_id HAVING count(*) = 1)),
t_orders AS (
  SELECT order_id, date_placed, date_shipped, customer_id FROM t_ord_typed
  WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM t_customer)),
t_line_units AS (
  SELECT CASE WHEN regexp_full_match(trim(order_id), '[0-9]+') THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_id,
         CASE WHEN regexp_full_match(trim(product_id), '[0-9]+') THEN TRY_CAST(trim(product_id) AS BIGINT) END AS product_id
  FROM raw_order_lines),
t_order_line AS (
  SELECT order_id, product_id, CAST(count(*) AS INTEGER) AS quantity FROM t_line_units
  WHERE order_id IN (SELECT order_id FROM t_orders) AND product_id IN (SELECT product_id FROM t_product)
  GROUP BY order_id, product_id),
t_tax_rows AS (
  SELECT DISTINCT lpad(trim(zip), 5, '0') AS zip, TRY_CAST(trim(combined_rate) AS DECIMAL(7,6)) AS rate
  FROM tax_rates
  WHERE regexp_full_match(trim(zip), '[0-9]{1,5}') AND TRY_CAST(trim(zip) AS INTEGER) > 0
    AND TRY_CAST(trim(combined_rate) AS DECIMAL(7,6)) = TRY_CAST(trim(combined_rate) AS DECIMAL(38,18))),
t_tax_rate AS (
  SELECT zip, rate FROM t_tax_rows WHERE zip IN (SELECT zip FROM t_tax_rows GROUP BY zip HAVING count(*) = 1)),
t_line_totals AS (
  SELECT l.order_id, l.product_id, l.quantity, p.current_price AS unit_price,
         CAST(l.quantity * p.current_price AS DECIMAL(18,2)) AS line_total
  FROM t_order_line l LEFT JOIN t_product p USING (product_id))
"""


def typed_sql(select: str) -> str:
    """A full DuckDB statement: the typed-table expressions followed by `select`."""
    return "WITH " + TYPED_TABLES_SQL.strip() + "\n" + select.strip()


CUSTOMER_TABLE_SQL = typed_sql("SELECT * FROM t_customer")
CITY_TABLE_SQL = typed_sql("SELECT * FROM t_city")
PRODUCT_TABLE_SQL = typed_sql("SELECT * FROM t_product")
ORDER_TABLE_SQL = typed_sql("SELECT * FROM t_orders")
ORDER_LINE_TABLE_SQL = typed_sql("SELECT * FROM t_order_line")
TAX_RATE_SQL = typed_sql("SELECT * FROM t_tax_rate")
