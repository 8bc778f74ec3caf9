"""Integrity reports standing in for the keys and column types a database would enforce.

Each report is a grouped scan of the raw feeds that returns the offending keys or values
with row counts; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import MDY_PATTERN, is_cancelled, parse_mdy, parse_ymd
from shopledger.functions.keys import digits_id, short_id, zip5
from shopledger.functions.money import parse_price, parse_quantity, parse_rate
from shopledger.operators.cleanse import raw_line_pairs

KEY_COLUMNS = ["table_name", "key_value", "reason", "rows"]


def _key_report(table: str, key, versions: list[str], df: DataFrame, null_check: bool = True) -> DataFrame:
    """'null' rows for missing keys and 'conflict' rows for keys with several distinct versions."""
    k = df.select(key.alias("_key"), *versions)
    blank = k.filter(F.col("_key").isNull() | (F.trim(F.col("_key")) == ""))
    nulls = blank.groupBy().agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 0).select(
        F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("key_value"), F.lit("null").alias("reason"), "rows"
    )
    present = k.filter(F.col("_key").isNotNull() & (F.trim(F.col("_key")) != ""))
    conflicts = (
        present.groupBy("_key")
        .agg(F.count_distinct(F.struct(*versions)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), F.col("_key").alias("key_value"), F.lit("conflict").alias("reason"), "rows")
    )
    return conflicts.unionByName(nulls) if null_check else conflicts


def key_violations(
    raw_customers: DataFrame, raw_products: DataFrame, raw_orders: DataFrame, raw_order_lines: DataFrame, raw_tax: DataFrame
) -> DataFrame:
    """Missing keys and keys sent with different contents, per raw feed.

    Ids are compared trimmed, zips trimmed and zero-padded; exact repeats are not
    violations. City keys come from customer rows carrying a valid zip and compare (city,
    state); tax keys compare the parsed rate and skip the recurring header lines.
    """
    def t(c):
        return F.trim(F.col(c))

    customers = _key_report(
        "customers", t("customer_id"),
        ["first_name", "last_name", "city", "state", "zip", "address1", "address2", "email", "birthdate"], raw_customers,
    )
    products = _key_report("products", t("product_id"), ["name", "price", "qty_on_hand"], raw_products)
    orders = _key_report("orders", t("order_id"), ["customer_id", "date_placed", "date_shipped"], raw_orders)
    cities = _key_report(
        "cities", zip5("zip"), ["city", "state"], raw_customers.filter(zip5("zip").isNotNull()), null_check=False
    )
    z = F.trim(F.col("zip"))
    header = ~z.rlike(r"^[0-9]*\z") & z.isNotNull() & (z != "")
    tax_rows = raw_tax.filter(~F.coalesce(header, F.lit(False))).select(
        F.when(z.rlike(r"^[0-9]{1,5}\z") & (z.try_cast("int") > 0), F.lpad(z, 5, "0")).otherwise(F.col("zip")).alias("zip"),
        parse_rate("combined_rate").alias("rate"),
    )
    tax_nulls = _key_report("tax", F.col("zip"), ["rate"], tax_rows)
    tax = tax_nulls.filter(F.col("reason") == "null").unionByName(
        _key_report("tax", F.col("zip"), ["rate"], tax_rows.filter(F.col("rate").isNotNull()), null_check=False)
    )
    missing_line = F.col("order_id").isNull() | (F.trim("order_id") == "") | F.col("product_id").isNull() | (
        F.trim("product_id") == ""
    )
    lines = (
        raw_order_lines.filter(missing_line)
        .groupBy()
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 0)
        .select(F.lit("lines").alias("table_name"), F.lit(None).cast("string").alias("key_value"), F.lit("null").alias("reason"), "rows")
    )
    return reduce(DataFrame.unionByName, [customers, products, orders, cities, tax, lines]).select(*KEY_COLUMNS)


def orphan_rows(
    raw_orders: DataFrame,
    raw_order_lines: DataFrame,
    raw_customers: DataFrame,
    customers: DataFrame,
    cities: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    price_updates: DataFrame | None = None,
) -> DataFrame:
    """Rows whose non-NULL foreign key names no parent; price updates are checked where given.

    `rows` counts raw rows behind each (child, parent) pair: units for order lines, copies for price updates.
    """
    cust_rows = raw_customers.select(short_id("customer_id").alias("customer_id")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    customer_city = (
        customers.filter(F.col("zip").isNotNull())
        .join(F.broadcast(cities.select("zip")), "zip", "left_anti")
        .join(cust_rows, "customer_id")
        .select(
            F.lit("customer_city").alias("relationship"), F.col("customer_id").cast("string").alias("child_key"),
            F.col("zip").alias("parent_key"), "rows",
        )
    )
    ord_rows = raw_orders.select(digits_id("order_id").alias("order_id"), digits_id("customer_id").alias("customer_id")).filter(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
    )
    order_customer = (
        ord_rows.join(customers.select("customer_id"), "customer_id", "left_anti")
        .groupBy("order_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit("order_customer").alias("relationship"), F.col("order_id").cast("string").alias("child_key"),
            F.col("customer_id").cast("string").alias("parent_key"), "rows",
        )
    )
    units = raw_line_pairs(raw_order_lines).groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("rows"))
    child = F.concat_ws(",", F.col("order_id").cast("string"), F.col("product_id").cast("string"))
    line_order = units.join(orders.select("order_id"), "order_id", "left_anti").select(
        F.lit("line_order").alias("relationship"), child.alias("child_key"), F.col("order_id").cast("string").alias("parent_key"), "rows"
    )
    line_product = units.join(products.select("product_id"), "product_id", "left_anti").select(
        F.lit("line_product").alias("relationship"), child.alias("child_key"), F.col("product_id").cast("string").alias("parent_key"), "rows"
    )
    found = [customer_city, order_customer, line_order, line_product]
    if price_updates is not None:
        unknown = price_updates.filter(F.col("product_id").isNotNull()).join(products.select("product_id"), "product_id", "left_anti")
        found.append(
            unknown.groupBy("seq", "product_id").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit("price_product").alias("relationship"), F.col("seq").cast("string").alias("child_key"),
                F.col("product_id").cast("string").alias("parent_key"), "rows",
            )
        )
    return reduce(DataFrame.unionByName, found)


def _checks(feed: str, df: DataFrame, checks: list) -> DataFrame:
    """Explode (column, value, reason) for each failing check, then count per distinct triple."""
    items = F.array(*[
        F.when(bad, F.struct(
            F.lit(col).alias("column_name"),
            value.cast("string").alias("value"),
            (F.lit(reason) if isinstance(reason, str) else reason).alias("reason"),
        ))
        for col, value, bad, reason in checks
    ])
    return (
        df.select(F.explode(F.filter(items, lambda x: x.isNotNull())).alias("v"))
        .groupBy(F.col("v.column_name").alias("column_name"), F.col("v.value").alias("value"), F.col("v.reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(feed).alias("feed"), "column_name", "value", "reason", "rows")
    )


def domain_violations(
    raw_customers: DataFrame, raw_products: DataFrame, raw_orders: DataFrame, raw_order_lines: DataFrame, raw_tax: DataFrame
) -> DataFrame:
    """Raw values too long, out of range or unparseable for their declared column.

    Placeholders the cleaning handles on purpose are exempt: blank or zero birthdates,
    blank second address lines, cancelled ship dates and the recurring tax header.
    One row per (feed, column, value, reason) with the number of raw rows.
    """
    def present(c):
        return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")

    def too_long(c, n):
        return (c, F.col(c), F.length(F.col(c)) > n, f"longer than {n}")

    bd = F.trim(F.col("birthdate"))
    zero_date = bd.rlike(r"^0{1,2}/0{1,2}/0{4}\z")
    cust = _checks("raw_customers", raw_customers, [
        ("customer_id", F.col("customer_id"), present("customer_id") & short_id("customer_id").isNull(), "not an id"),
        too_long("first_name", 32), too_long("last_name", 32), too_long("city", 32), too_long("state", 4),
        too_long("address1", 128), too_long("address2", 128), too_long("email", 128),
        ("zip", F.col("zip"), present("zip") & zip5("zip").isNull(), "not a zip"),
        ("birthdate", F.col("birthdate"), present("birthdate") & ~zero_date & parse_mdy("birthdate").isNull(),
         F.when(bd.rlike(MDY_PATTERN), F.lit("impossible date"))
         .when(bd.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"), F.lit("two-digit year"))
         .otherwise(F.lit("unparseable date"))),
    ])
    prod = _checks("raw_products", raw_products, [
        ("product_id", F.col("product_id"), present("product_id") & short_id("product_id").isNull(), "not an id"),
        too_long("name", 128),
        ("price", F.col("price"), present("price") & parse_price("price").isNull(), "unparseable or out of range"),
        ("price", F.col("price"), parse_price("price") < 0, "negative"),
        ("qty_on_hand", F.col("qty_on_hand"), present("qty_on_hand") & parse_quantity("qty_on_hand").isNull(), "not a whole number"),
        ("qty_on_hand", F.col("qty_on_hand"), parse_quantity("qty_on_hand") < 0, "negative"),
    ])
    ords = _checks("raw_orders", raw_orders, [
        ("order_id", F.col("order_id"), present("order_id") & digits_id("order_id").isNull(), "not an id or out of range"),
        ("customer_id", F.col("customer_id"), present("customer_id") & digits_id("customer_id").isNull(), "not an id"),
        ("date_placed", F.col("date_placed"), present("date_placed") & parse_ymd("date_placed").isNull(), "unparseable date"),
        ("date_shipped", F.col("date_shipped"),
         present("date_shipped") & ~F.coalesce(is_cancelled("date_shipped"), F.lit(False)) & parse_ymd("date_shipped").isNull(),
         "unparseable date"),
        ("date_shipped", F.col("date_shipped"), parse_ymd("date_shipped") < parse_ymd("date_placed"), "before date placed"),
    ])
    lines = _checks("raw_order_lines", raw_order_lines, [
        ("order_id", F.col("order_id"), present("order_id") & digits_id("order_id").isNull(), "not an id"),
        ("product_id", F.col("product_id"), present("product_id") & digits_id("product_id").isNull(), "not an id"),
    ])
    z = F.trim(F.col("zip"))
    header = ~z.rlike(r"^[0-9]*\z") & present("zip") & ~F.trim(F.col("combined_rate")).rlike(r"^[0-9.eE+-]+\z")
    tax = _checks("tax_rates", raw_tax.filter(~F.coalesce(header, F.lit(False))), [
        ("zip", F.col("zip"), present("zip") & ~(z.rlike(r"^[0-9]{1,5}\z") & (z.try_cast("int") > 0)), "not a zip"),
        too_long("state", 5), too_long("region_name", 10),
        ("combined_rate", F.col("combined_rate"), present("combined_rate") & parse_rate("combined_rate").isNull(), "unparseable rate"),
    ])
    return reduce(DataFrame.unionByName, [cust, prod, ords, lines, tax])
