"""Results that must not depend on how Spark splits work or how a feed is stored."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from shopledger.operators import quality
from shopledger.plans import change_jobs
from shopledger.sources.feeds import Feeds
from shopledger.streaming import prices

# Broadcasts off and thresholds low, so that even small partitions count as skewed and are split.
SPLIT_ALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("job", ["change_decisions", "change_decisions_delta_guard", "insert_stock_guard"])
def test_split_products_keep_their_stock(spark, sf001, job):
    run = getattr(change_jobs, job)
    want = sorted(map(str, run(spark, sf001).collect()))
    with settings(spark, SPLIT_ALL):
        assert sorted(map(str, run(spark, sf001).collect())) == want


def test_feed_stored_as_many_files(spark, sf0001, tmp_path):
    whole = prices.stream_price_history(spark, sf0001, sf0001, str(tmp_path / "whole"))
    feed = spark.read.parquet(os.path.join(sf0001, "price_updates.parquet"))
    feed.repartition(100).write.parquet(str(tmp_path / "feeds" / "price_updates.parquet"))
    parts = prices.stream_price_history(spark, sf0001, str(tmp_path / "feeds"), str(tmp_path / "parts"))
    got = sorted(map(str, parts.collect()))
    assert got == sorted(map(str, whole.collect())) and got
    assert len(got) == change_jobs.price_history_log(spark, sf0001).count()


def test_csv_feeds_by_uri_and_null_marks(spark, tmp_path):
    (tmp_path / "raw_products.csv").write_text('product_id,name,price,qty_on_hand\n7,\\N,$2.50,3\n8,"a ""b""",,\n')
    for folder in (str(tmp_path), f"file:{tmp_path}"):
        rows = Feeds(spark, folder).raw_products.orderBy("product_id").collect()
        assert [tuple(r) for r in rows] == [("7", None, "$2.50", "3"), ("8", 'a "b"', None, None)]


def test_declared_lengths_and_tax_header(spark):
    def rows(columns, *values):
        return spark.createDataFrame(list(values), ", ".join(f"{c} string" for c in columns.split()))

    customers = rows("customer_id first_name last_name city state zip address1 address2 email birthdate", ("1", "a", "b", "c", "Ohio", "501", "x", None, "e", None), ("2", "a", "b", "c", "Texas", "501", "x", None, "e", None))
    products = rows("product_id name price qty_on_hand", ("1", "a", "$1.00", "1"))
    orders = rows("order_id customer_id date_placed date_shipped", ("1", "1", "2023-01-01", None))
    lines = rows("order_id product_id", ("1", "1"))
    tax = rows("state zip region_name combined_rate state_rate county_rate city_rate special_rate risk_level", ("State", "ZipCode", "r", "EstimatedCombinedRate", "", "", "", "", ""), ("NY", "ABC", "r", None, "", "", "", "", ""))
    found = {(r["feed"], r["column_name"], r["value"]) for r in quality.domain_violations(customers, products, orders, lines, tax).collect()}
    assert found == {("raw_customers", "state", "Texas"), ("tax_rates", "zip", "ABC")}
