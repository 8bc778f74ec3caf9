"""What price changes did to sales: each product's time cut into stretches of one unbroken price."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators import changes
from shopledger.operators.sequence import carry_forward, numbered


def price_starts(products: DataFrame, prices: DataFrame) -> DataFrame:
    """The updates that start a new price: seq, product_id, stretch (from 2), price and valid_from.

    The first stretch is that of the loaded price. An update that repeats the price in force starts none; NULL is a
    price of its own.
    """
    changed = changes.with_old_price(products, prices).filter(~F.col("old_price").eqNullSafe(F.col("new_price")))
    return numbered(changed, "_number").select(
        "seq", "product_id", (F.col("_number") + 1).alias("stretch"), F.col("new_price").alias("price"), F.col("ts").alias("valid_from")
    )


def sales_per_price(products: DataFrame, starts: DataFrame, decisions: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """One row per product and stretch: when its price held, and what accepted inserts sold meanwhile.

    `starts` comes from `price_starts`. `since` and `until` stand for the open ends of the first and last stretch in
    `units_per_day`, which is NULL where that leaves no time.
    """
    inserts = changes.accepted(decisions).filter(F.col("op") == "insert").select("seq", "product_id", "quantity")
    merged = carry_forward(inserts.unionByName(starts.select("seq", "product_id", "stretch"), allowMissingColumns=True), "stretch", "_in_force")
    sold = (
        merged.filter(F.col("stretch").isNull())
        .groupBy("product_id", F.coalesce("_in_force", F.lit(1)).alias("stretch"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"))
    )
    first = products.select(
        "product_id", F.lit(1).cast("long").alias("stretch"), F.col("current_price").alias("price"), F.lit(None).cast("timestamp").alias("valid_from")
    )
    following = starts.select("product_id", (F.col("stretch") - 1).alias("stretch"), F.col("valid_from").alias("valid_to"))
    keys = ["product_id", "stretch"]
    rows = first.unionByName(starts.drop("seq")).join(following, keys, "left").join(sold, keys, "left")
    units = F.coalesce("units", F.lit(0))
    micros = F.unix_micros(F.coalesce("valid_to", F.lit(until))) - F.unix_micros(F.coalesce("valid_from", F.lit(since)))
    return rows.select(
        "product_id", F.col("stretch").cast("int").alias("stretch"), "price", "valid_from", "valid_to",
        F.coalesce("sales", F.lit(0)).alias("sales"), units.alias("units"),
        F.when(micros > 0, units / (micros / 86_400_000_000)).alias("units_per_day"),
    )
