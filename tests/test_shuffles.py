"""How often rows travel between tasks while typed tables and documents are built."""

from __future__ import annotations

import re

import pytest

from shopledger.operators import cleanse, reports


@pytest.fixture
def large(spark):
    """Plans as for tables that are too large to be broadcast."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def plan(df) -> list[str]:
    """The operators of the physical plan, from the result down."""
    return re.findall(r"^[\s:+*()\-\d]*([A-Z]\w+.*)$", df._jdf.queryExecution().executedPlan().toString(), re.M)


def test_versions_travel_once(large):
    rows = large.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, None), (None, "a")], "k long, v string")
    one = cleanse.single_version(rows, "k", ["v"])
    assert sorted(map(tuple, one.collect())) == [(1, "a"), (3, None)]
    steps = plan(one)
    assert [x.split("(")[0] for x in steps if x.startswith("Exchange")] == ["Exchange hashpartitioning"]
    assert not any("Aggregate" in x for x in steps[next(i for i, x in enumerate(steps) if x.startswith("Exchange")) :])


def base_tables(spark):
    units = spark.createDataFrame([("10", "7"), (" 10", "7"), ("10", "8"), ("11", "9"), ("12", "7"), (None, "7")], "order_id string, product_id string")
    orders = spark.createDataFrame([(10, 1), (11, 1), (13, 2)], "order_id long, customer_id long")
    products = spark.createDataFrame([(7, "seven"), (8, None)], "product_id long, name string").selectExpr("*", "cast(2.5 as decimal(6,2)) current_price")
    return units, orders, products


def test_units_are_counted_where_their_order_is(large):
    units, orders, products = base_tables(large)
    lines = cleanse.priced_order_lines(units, orders, products, 9)
    assert sorted((r.order_id, r.product_id, r.quantity, float(r.line_total)) for r in lines.collect()) == [(10, 7, 2, 5.0), (10, 8, 1, 2.5)]
    steps = plan(lines)
    dealt = next(i for i, x in enumerate(steps) if x.startswith("Exchange hashpartitioning(order_id") and ", 9" in x)
    units_read = next(i for i, x in enumerate(steps) if i > dealt and "Scan" in x)
    assert not any("Aggregate" in x or x.startswith("Exchange") for x in steps[dealt + 1 : units_read])


def test_one_customers_lines_are_counted_in_parts_too(large):
    units, orders, products = base_tables(large)
    bought = reports.products_of_customer(1, orders, cleanse.priced_order_lines(units, orders, products, 9), products)
    assert sorted(r.product_id for r in bought.collect()) == [7, 8]
    steps = plan(bought)
    dealt = next(i for i, x in enumerate(steps) if x.startswith("Exchange hashpartitioning(order_id") and ", 9" in x)
    units_read = next(i for i, x in enumerate(steps) if i > dealt and "Scan" in x)
    assert not any("Join" in x for x in steps[dealt + 1 : units_read])


def test_products_travel_to_their_customer_as_plain_rows(large):
    units, orders, products = base_tables(large)
    customers = large.createDataFrame([(1, "A", "B"), (2, "C", "D")], "customer_id long, first_name string, last_name string")
    lists = reports.customer_purchases(customers, orders, cleanse.priced_order_lines(units, orders, products), products)
    assert sorted(map(tuple, lists.collect())) == [(1, "A", "B", "7 seven"), (2, "C", "D", None)]
    steps = plan(lists)
    built = [i for i, x in enumerate(steps) if "collect_list" in x]
    assert not any(x.startswith("Exchange") for x in steps[built[0] : built[-1]])
