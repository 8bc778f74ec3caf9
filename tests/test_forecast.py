"""Unit forecasts, compared with a plain version and held against the months they forecast."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from shopledger.operators import forecast
from shopledger.plans import report_jobs
from shopledger.plans.model import Model

START = dt.date(2025, 1, 1)


def plain_forecast(products, sales):
    """`sales` maps (product, months before START, from 1) to units."""

    def level(product, origin, fade):
        weights = [(1 - fade) ** i for i in range(12)]
        return sum(w * sales[product, origin + 1 + i] for i, w in enumerate(weights)) / sum(weights)

    def error(origin, fade):
        return sum(abs(level(p, origin + 3, fade) - sales[p, origin + n]) for p in products for n in (1, 2, 3))

    rows = {}
    for origin, months in ((3, ("2024-10-01", "2024-11-01", "2024-12-01")), (0, ("2025-01-01", "2025-02-01", "2025-03-01"))):
        fade = min(forecast.FADES, key=lambda f: (round(error(origin, f), 5), f))
        for n, month in enumerate(months):
            for p in products:
                rows[p, month] = (sales[p, 3 - n] if origin else None, pytest.approx(level(p, origin, fade)))
    return rows


def as_map(df):
    rows = df.collect()
    found = {(r["product_id"], r["month"].isoformat()): (r["actual_units"], r["forecast_units"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_plain_version(spark, data_root, odd_dir, folder):
    data_dir = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    model = Model(spark, data_dir)
    placed = {r["order_id"]: r["date_placed"] for r in model.orders.collect()}
    sales = Counter()
    for r in model.order_lines.collect():
        day = placed[r["order_id"]]
        if day is not None:
            sales[r["product_id"], (2025 - day.year) * 12 + 1 - day.month] += r["quantity"]
    products = [r["product_id"] for r in model.products.collect()]
    assert as_map(report_jobs.sales_forecast(spark, data_dir)) == plain_forecast(products, sales)


def test_no_worse_than_repeating_the_last_month(spark, sf001):
    rows = report_jobs.sales_forecast(spark, sf001).filter("month < '2025-01-01'").collect()
    model = Model(spark, sf001)
    september = model.orders.filter("date_placed >= '2024-09-01' AND date_placed < '2024-10-01'").select("order_id")
    last = {r[0]: r[1] for r in model.order_lines.join(september, "order_id").groupBy("product_id").sum("quantity").collect()}
    error = sum(abs(r["forecast_units"] - r["actual_units"]) for r in rows)
    assert 0 < error <= sum(abs(last.get(r["product_id"], 0) - r["actual_units"]) for r in rows)


def small_tables(spark, sales):
    """Orders of one line each: (product, day placed or None, quantity)."""
    orders = [(i, day) for i, (_, day, _) in enumerate(sales)]
    lines = [(i, product, quantity) for i, (product, _, quantity) in enumerate(sales)]
    return (
        spark.createDataFrame([(1,), (2,), (3,)], "product_id long"),
        spark.createDataFrame(orders, "order_id long, date_placed date"),
        spark.createDataFrame(lines, "order_id long, product_id long, quantity int"),
    )


def test_later_orders_leave_earlier_forecasts_alone(spark):
    early = [(1, dt.date(2024, m, 5), m) for m in range(1, 10)] + [(2, dt.date(2023, 12, 31), 4), (2, None, 9)]
    late = [(1, dt.date(2024, 10, 1), 500), (2, dt.date(2024, 12, 31), 70), (3, dt.date(2025, 1, 1), 80)]
    before = as_map(forecast.sales_forecast(*small_tables(spark, early), START))
    after = as_map(forecast.sales_forecast(*small_tables(spark, early + late), START))
    known = [key for key in before if key[1] < "2025"]
    assert len(before) == 18 and len(known) == 9
    assert all(before[key][1] == after[key][1] for key in known)
    assert after[1, "2024-10-01"][0] == 500 and after[2, "2024-12-01"][0] == 70
    assert after[3, "2025-01-01"] == (None, 0.0)


def test_no_orders_and_no_products(spark):
    products, orders, lines = small_tables(spark, [(1, None, 2)])
    assert set(as_map(forecast.sales_forecast(products, orders, lines, START)).values()) == {(0, 0.0), (None, 0.0)}
    assert forecast.sales_forecast(products.limit(0), orders.limit(0), lines.limit(0), START).count() == 0
    with pytest.raises(ValueError):
        forecast.sales_forecast(products, orders, lines, dt.date(2025, 1, 2))
