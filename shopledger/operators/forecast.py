"""Monthly unit forecasts per product, with the last known months forecast the same way.

A product's forecast is the weighted mean of its last twelve months, in which every month
weighs less than the one after it by a fixed share, the fade. Twelve months hold each season
once. The fade is not fitted by hand: the last three months before the forecast are forecast
from those before them with every candidate, and the one with the least error over all
products is taken. Fade 0 is the plain mean of the year, fade 1 repeats the last month.

All months that matter to a product are summed in one aggregate, so lines are shuffled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AHEAD = 3
YEAR = 12
FADES = (0.0, 0.1, 0.2, 0.4, 0.6, 0.8, 1.0)


def units_by_age(orders: DataFrame, lines: DataFrame, start: dt.date, months: int) -> DataFrame:
    """Per product sold in the last `months` months before `start`: `past`, the units of each, latest first."""
    age = (start.year - F.year("date_placed")) * 12 + start.month - F.month("date_placed")
    dated = orders.select("order_id", age.alias("_age")).filter(F.col("_age").between(1, months))
    sums = [F.coalesce(F.sum(F.when(F.col("_age") == n, F.col("quantity"))), F.lit(0)).cast("long") for n in range(1, months + 1)]
    return lines.join(dated, "order_id").groupBy("product_id").agg(F.array(*sums).alias("past"))


def _level(origin: int, fade: float) -> Column:
    """Weighted mean of the year that ends `origin` months before the first month of `past`."""
    oldest_first = F.reverse(F.slice("past", origin + 1, YEAR))
    total = F.aggregate(oldest_first, F.lit(0.0), lambda sum_, units: sum_ * (1 - fade) + units)
    weight = F.aggregate(oldest_first, F.lit(0.0), lambda sum_, _: sum_ * (1 - fade) + 1)
    return total / weight


def _best_fade(past: DataFrame, origin: int) -> Column:
    """Position in `FADES` of the fade that would have forecast the `AHEAD` months before `origin` best; the smallest of equals."""

    def tried(position: int) -> Column:
        level = _level(origin + AHEAD, FADES[position])
        error = F.aggregate(F.slice("past", origin + 1, AHEAD), F.lit(0.0), lambda sum_, units: sum_ + F.abs(level - units))
        # Decimals add up to the same sum in any order, so that reruns choose the same fade.
        return F.struct(F.coalesce(F.sum(error.cast("decimal(28,6)")), F.lit(0)).alias("error"), F.lit(position).alias("position"))

    return past.select(F.array_min(F.array(*map(tried, range(len(FADES)))))["position"]).scalar()


def sales_forecast(products: DataFrame, orders: DataFrame, lines: DataFrame, start: dt.date) -> DataFrame:
    """Units of every product in the three months before `start` and the three from it on.

    product_id, month (its first day), actual_units (0 when none were sold, NULL from `start`
    on) and forecast_units. Months before `start` are forecast only from orders placed before
    all three of them, later months only from orders placed before `start`. Cancelled orders
    count; orders without a date don't. Products never sold get 0.
    """
    if start.day != 1:
        raise ValueError("start must be the first day of a month")
    months = 2 * AHEAD + YEAR
    past = units_by_age(orders, lines, start, months)
    known, coming = (
        F.get(F.array(*[_level(origin, fade) for fade in FADES]), _best_fade(past, origin)) for origin in (AHEAD, 0)
    )
    unsold = F.array(*[F.lit(0).cast("long")] * months)
    levels = products.select("product_id").join(past, "product_id", "left").withColumn("past", F.coalesce("past", unsold)).select(
        "product_id", "past", known.alias("_known"), coming.alias("_coming")
    )
    rows = [
        F.struct(
            F.add_months(F.lit(start), n).alias("month"),
            (F.col("past")[-n - 1] if n < 0 else F.lit(None).cast("long")).alias("actual_units"),
            F.col("_known" if n < 0 else "_coming").alias("forecast_units"),
        )
        for n in range(-AHEAD, AHEAD)
    ]
    return levels.select("product_id", F.inline(F.array(*rows)))
