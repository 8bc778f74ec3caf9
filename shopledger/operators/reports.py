"""Purchase reports: who bought each product, what each customer bought, and lookups.

The list reports deduplicate (product, customer) pairs on both keys before any label is
built, so a best seller's units collapse to one row per buyer early; the one list per key
that remains is the report's own output value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.cleanse import typed_sql

from shopledger.functions.text import joined, ordered_list


def zip_keyed(df: DataFrame) -> DataFrame:
    """Broadcast hint for the city table: one row per five-digit zip, at most 100,000 rows."""
    return F.broadcast(df)


def buyer_pairs(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (product_id, customer_id) pairs behind the lines; orders without customer drop."""
    owners = orders.select("order_id", "customer_id").filter(F.col("customer_id").isNotNull())
    return order_lines.select("order_id", "product_id").join(owners, "order_id").select("product_id", "customer_id").distinct()


def product_buyers(products: DataFrame, order_lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per product, its distinct buyers as `id first last` joined by ',' in numeric id order.

    NULL when the product has no buyer with both names; unsold products are kept.
    """
    labels = customers.select("customer_id", joined("customer_id", "first_name", "last_name").alias("label"))
    lists = (
        buyer_pairs(order_lines, orders)
        .join(labels, "customer_id")
        .groupBy("product_id")
        .agg(ordered_list("customer_id", "label", ",").alias("customers"))
    )
    return products.select("product_id", F.col("name").alias("product_name")).join(lists, "product_id", "left")


def customer_purchases(customers: DataFrame, orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer, the distinct products bought as `id name` joined by '|' in numeric id order."""
    # Products travel to their customer as plain rows, where equal names are neighbours; labels are built there.
    lists = (
        buyer_pairs(order_lines, orders)
        .join(products.select("product_id", "name"), "product_id")
        .repartition("customer_id")
        .groupBy("customer_id")
        .agg(ordered_list("product_id", joined("product_id", "name"), "|").alias("products"))
    )
    return customers.select("customer_id", "first_name", "last_name").join(lists, "customer_id", "left")


def product_buyer_rows(products: DataFrame, order_lines: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Unaggregated product -> line -> order -> customer chain; unsold products get one NULL row.

    Lines meet products in an inner join (which adaptive execution can split for a hot
    product) and unsold products are added by an anti join, instead of one outer join
    whose preserved side could not be split.
    """
    names = customers.select("customer_id", "first_name", "last_name")
    sold = (
        order_lines.select("order_id", "product_id", "quantity")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .join(names, "customer_id", "left")
    )
    prod = products.select("product_id", F.col("name").alias("product_name"))
    cols = ["product_id", "product_name", "order_id", "quantity", "customer_id", "first_name", "last_name"]
    with_product = sold.join(prod, "product_id").select(*cols)
    unsold = prod.join(order_lines.select("product_id"), "product_id", "left_anti").select(
        "product_id",
        "product_name",
        F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("long").alias("customer_id"),
        F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name"),
    )
    return with_product.unionByName(unsold)


def customer_product_rows(customers: DataFrame, orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Unaggregated customer -> order -> line chain, keeping customers with no order and orders with no line."""
    names = products.select("product_id", F.col("name").alias("product_name"))
    lines = order_lines.select("order_id", "product_id", "quantity").join(names, "product_id", "left")
    owned = orders.select("order_id", "customer_id").filter(F.col("customer_id").isNotNull())
    order_rows = owned.join(lines, "order_id", "left")
    people = customers.select("customer_id", "first_name", "last_name")
    cols = ["customer_id", "first_name", "last_name", "order_id", "product_id", "product_name", "quantity"]
    with_orders = order_rows.join(people, "customer_id").select(*cols)
    without = people.join(owned.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id",
        "first_name",
        "last_name",
        F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("long").alias("product_id"),
        F.lit(None).cast("string").alias("product_name"),
        F.lit(None).cast("int").alias("quantity"),
    )
    return with_orders.unionByName(without)


def customer_names(customers: DataFrame) -> DataFrame:
    """Last and first names of every customer, duplicates kept, in name order.

    Ordered case-insensitively ignoring trailing blanks, NULLs first, ties by exact text.
    """
    return customers.select("last_name", "first_name").orderBy(
        F.lower(F.rtrim("last_name")).asc_nulls_first(),
        F.lower(F.rtrim("first_name")).asc_nulls_first(),
        F.col("last_name").asc_nulls_first(),
        F.col("first_name").asc_nulls_first(),
    )


def customer_addresses(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Customers with street lines, city, state and zip; a zip without a city drops the customer."""
    return customers.join(zip_keyed(cities), "zip").select(
        F.col("customer_id").alias("customer_number"),
        "first_name",
        "last_name",
        F.col("address1").alias("street1"),
        F.col("address2").alias("street2"),
        "city",
        F.col("state").alias("st"),
        F.col("zip").alias("zip_code"),
    )


def customers_with_cities(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Every customer with the city and state of their zip (NULL when the zip has none)."""
    return customers.join(zip_keyed(cities), "zip", "left").select(
        "customer_id", "first_name", "last_name", "zip", "city", "state"
    )


def mailing_labels(addresses: DataFrame) -> DataFrame:
    """A label per customer: `first last` and the address lines joined by newlines.

    The second street line is included only when present; any other missing part makes
    the whole block NULL.
    """
    street2 = F.coalesce(F.concat(F.lit("\n"), F.col("street2")), F.lit(""))
    block = F.concat(
        F.col("street1"), street2, F.lit("\n"), F.col("city"), F.lit("\n"), F.col("st"), F.lit("\n"), F.col("zip_code")
    )
    return addresses.select(
        F.col("customer_number").alias("customer_id"),
        joined("first_name", "last_name").alias("customer_name"),
        block.alias("address_info"),
    )


def customers_by_email(customers: DataFrame, lookups: DataFrame) -> DataFrame:
    """Customers matching each lookup email exactly (case and blanks matter); shared emails repeat."""
    return lookups.select("lookup_id", "email").join(customers.select("customer_id", "email"), "email").select(
        "lookup_id", "customer_id", "email"
    )


def products_by_name(products: DataFrame, prefix: str) -> DataFrame:
    """Products whose name starts with exactly `prefix` (case-sensitive)."""
    return products.filter(F.col("name").startswith(prefix)).select("product_id", "name", "current_price", "qty_on_hand")


def products_of_customer(customer_id: int, orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct products one customer bought, cancelled orders included."""
    theirs = orders.filter(F.col("customer_id") == F.lit(customer_id)).select("order_id")
    bought = order_lines.join(theirs, "order_id").select("product_id")  # a semi join would move below the count, to the units
    return products.join(bought, "product_id", "left_semi").select("product_id", "name", "current_price")


# --- the same results in DuckDB SQL (over the raw feeds; see cleanse.TYPED_TABLES_SQL) -----


_PAIRS = """
, t_pairs AS (
  SELECT DISTINCT l.product_id, o.customer_id
  FROM t_order_line l JOIN t_orders o USING (order_id) WHERE o.customer_id IS NOT NULL)
"""

PRODUCT_BUYERS_SQL = typed_sql(_PAIRS + """
, t_lists AS (
  SELECT pr.product_id,
         string_agg(c.customer_id || ' ' || c.first_name || ' ' || c.last_name, ',' ORDER BY c.customer_id) AS customers
  FROM t_pairs pr JOIN t_customer c USING (customer_id)
  WHERE c.first_name IS NOT NULL AND c.last_name IS NOT NULL
  GROUP BY pr.product_id)
SELECT p.product_id, p.name AS product_name, l.customers
FROM t_product p LEFT JOIN t_lists l USING (product_id)
""")

CUSTOMER_PURCHASES_SQL = typed_sql(_PAIRS + """
, t_lists AS (
  SELECT pr.customer_id, string_agg(p.product_id || ' ' || p.name, '|' ORDER BY p.product_id) AS products
  FROM t_pairs pr JOIN t_product p USING (product_id)
  WHERE p.name IS NOT NULL
  GROUP BY pr.customer_id)
SELECT c.customer_id, c.first_name, c.last_name, l.products
FROM t_customer c LEFT JOIN t_lists l USING (customer_id)
""")

PRODUCT_BUYER_ROWS_SQL = typed_sql("""
SELECT p.product_id, p.name AS product_name, l.order_id, l.quantity, c.customer_id, c.first_name, c.last_name
FROM t_product p
LEFT JOIN t_order_line l ON l.product_id = p.product_id
LEFT JOIN t_orders o ON o.order_id = l.order_id
LEFT JOIN t_customer c ON c.customer_id = o.customer_id
""")

CUSTOMER_PRODUCT_ROWS_SQL = typed_sql("""
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, l.product_id, p.name AS product_name, l.quantity
FROM t_customer c
LEFT JOIN t_orders o ON o.customer_id = c.customer_id
LEFT JOIN t_order_line l ON l.order_id = o.order_id
LEFT JOIN t_product p ON p.product_id = l.product_id
""")

CUSTOMER_NAMES_SQL = typed_sql("""
SELECT last_name, first_name FROM t_customer
ORDER BY lower(rtrim(last_name)) NULLS FIRST, lower(rtrim(first_name)) NULLS FIRST,
         last_name NULLS FIRST, first_name NULLS FIRST
""")

CUSTOMER_ADDRESSES_SQL = typed_sql("""
SELECT c.customer_id AS customer_number, c.first_name, c.last_name, c.address1 AS street1, c.address2 AS street2,
       ci.city, ci.state AS st, c.zip AS zip_code
FROM t_customer c JOIN t_city ci USING (zip)
""")

CUSTOMERS_WITH_CITIES_SQL = typed_sql("""
SELECT c.customer_id, c.first_name, c.last_name, c.zip, ci.city, ci.state
FROM t_customer c LEFT JOIN t_city ci USING (zip)
""")

MAILING_LABELS_SQL = typed_sql("""
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       c.address1 || coalesce(chr(10) || c.address2, '') || chr(10) || ci.city || chr(10) || ci.state || chr(10) || c.zip
         AS address_info
FROM t_customer c JOIN t_city ci USING (zip)
""")

CUSTOMERS_BY_EMAIL_SQL = typed_sql("""
SELECT e.lookup_id, c.customer_id, c.email FROM email_lookups e JOIN t_customer c ON c.email = e.email
""")

PRODUCTS_BY_NAME_PREFIX_SQL = typed_sql("""
SELECT product_id, name, current_price, qty_on_hand FROM t_product WHERE starts_with(name, 'Steel ')
""")

PRODUCTS_OF_CUSTOMER_SQL = typed_sql("""
SELECT product_id, name, current_price FROM t_product
WHERE product_id IN (SELECT l.product_id FROM t_order_line l JOIN t_orders o USING (order_id) WHERE o.customer_id = 100000)
""")
