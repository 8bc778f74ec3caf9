"""Values of reports read from written documents and views, and replays across batches."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from shopledger.plans import change_jobs, jobs, report_jobs
from shopledger.plans.model import Model
from tests.compare import canon


def rows(df):
    return Counter(map(canon, df.collect()))


def test_reports_from_existing_documents(spark, sf0001, tmp_path):
    folder = str(tmp_path / "docs")
    report_jobs.export_customer_documents(spark, sf0001, folder)
    m = Model(spark, sf0001)
    busiest = m.orders.where("customer_id is not null").groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").first()[0]
    per_order = m.order_lines.groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("line_count"))
    want = m.orders.where(F.col("customer_id") == busiest).join(per_order, "order_id", "left")
    want = want.select("order_id", "date_placed", "date_shipped", F.coalesce("line_count", F.lit(0)).alias("line_count"))
    assert rows(report_jobs.orders_of_customer_from_documents(spark, sf0001, busiest, folder)) == rows(want)

    there = m.customers.join(m.cities.where("city = 'Port Averly'"), "zip").select("customer_id")
    bought = m.order_lines.join(m.orders.join(there, "customer_id"), "order_id").join(m.products, "product_id")
    want = bought.select("product_id", "name").distinct()
    got = rows(report_jobs.products_in_city_from_documents(spark, sf0001, docs_dir=folder))
    assert got and got == rows(want)


def test_stored_reports_and_views(spark, sf0001):
    stored = report_jobs.stored_reports_refresh(spark, sf0001)
    buyers, purchases = jobs.product_buyers(spark, sf0001), jobs.customer_purchases(spark, sf0001)
    assert stored.count() == buyers.count() + purchases.count()
    for view, want in {
        "mv_product_buyers": buyers,
        "v_product_buyers": buyers,
        "mv_customer_purchases": purchases,
        "v_customer_purchases": purchases,
        "v_customer_names": jobs.customer_names(spark, sf0001),
        "v_customers": jobs.customer_addresses(spark, sf0001),
    }.items():
        assert rows(spark.sql(f"select * from {view}")) == rows(want), view


def test_rejected_changes_are_kept_whole(spark, sf0001, monkeypatch, tmp_path):
    monkeypatch.setattr(change_jobs, "run_dir", lambda spark, job: str(tmp_path / job))
    checked = change_jobs.change_feed_validation(spark, sf0001).where("status <> 'valid'")
    kept = spark.read.parquet(os.path.join(tmp_path, "change_feed_validation", "quarantine"))
    assert rows(kept.select("feed", "seq", "copies", "status")) == rows(checked)
    assert {"op", "order_id", "product_id", "quantity", "new_price", "ts"} <= set(kept.columns)
    assert kept.where("product_id is not null").count() > 0
