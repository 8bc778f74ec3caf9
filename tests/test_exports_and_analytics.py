"""Exports read back exactly; sketches and quantiles stay within their stated error."""

from __future__ import annotations

import gzip
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from shopledger.operators import billing
from shopledger.plans import report_jobs
from shopledger.plans.model import Model
from shopledger.sinks import tables as sinks
from tests.compare import canon


def test_delimited_export_round_trip_and_refuses_existing_target(spark):
    # Made-up labels with embedded tabs, newlines and backslashes.
    rows = [(1, "Ann\tLee", "1 Main St\nApt 4\\B\nHouston"), (2, None, "plain"), (3, "back\\slash\\", "\\N")]
    df = spark.createDataFrame(rows, "customer_id long, customer_name string, address_info string")
    path = os.path.join(tempfile.mkdtemp(prefix="tsv-"), "labels")
    sinks.export_delimited(df, path)
    back = sinks.read_delimited(spark, path, df.columns)
    got = sorted((int(r.customer_id), r.customer_name, r.address_info) for r in back.collect())
    assert got == sorted(rows)
    with pytest.raises(Exception):
        sinks.export_delimited(df, path)


def test_documents_are_stored_compressed(spark, tmp_path):
    docs = spark.createDataFrame([(1, None), (2, "two")], "id long, name string")
    sinks.export_documents(docs, str(tmp_path))
    files = [p for p in tmp_path.rglob("part-*") if not p.name.startswith(".")]
    assert files and all(p.name.endswith(".json.gz") for p in files)
    lines = sorted(line for p in files for line in gzip.decompress(p.read_bytes()).decode().splitlines())
    assert lines == ['{"id":1,"name":null}', '{"id":2,"name":"two"}']
    assert sorted(map(tuple, sinks.read_documents(spark, str(tmp_path), docs.schema).collect())) == [(1, None), (2, "two")]


def test_unsold_product_document_is_empty_list(spark, tmp_path):
    from tests.fixtures import write_golden

    folder = write_golden(str(tmp_path))
    docs = {r.product_id: r.buyers for r in report_jobs.product_document_export(spark, folder).collect()}
    assert docs[11] == []
    assert [b.customer_id for b in docs[10]] == [2, 10]


def test_buyer_estimates_within_five_percent(spark, sf001):
    m = Model(spark, sf001)
    exact = {
        r.product_id: r.n
        for r in m.order_lines.join(m.orders.filter(F.col("customer_id").isNotNull()), "order_id")
        .groupBy("product_id").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    for r in report_jobs.approx_buyers_per_product(spark, sf001).collect():
        n = exact.get(r.product_id, 0)
        if n == 0:
            assert r.buyers_estimate == 0
        else:
            assert abs(r.buyers_estimate - n) <= 0.05 * n, (r.product_id, n, r.buyers_estimate)


def test_city_estimates_within_five_percent(spark, sf001):
    m = Model(spark, sf001)
    placed = m.orders.select("customer_id").join(m.customers.select("customer_id", "zip"), "customer_id").join(m.cities, "zip")
    exact = {(r.city, r.state): r.n for r in placed.groupBy("city", "state").agg(F.countDistinct("customer_id").alias("n")).collect()}
    got = {(r.city, r.state): r.customers_estimate for r in report_jobs.approx_customers_per_city(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(spark, sf001):
    m = Model(spark, sf001)
    subs = sorted(float(r.subtotal) for r in billing.order_subtotals(m.orders, m.line_totals).collect() if r.subtotal is not None)
    n = len(subs)
    for r in report_jobs.order_value_quantiles(spark, sf001).collect():
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(subs) if abs(v - r.value) < 1e-9]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r.p, r.value)


def test_segments_cover_every_customer_once(spark, sf001):
    seg = report_jobs.customer_segments(spark, sf001).collect()
    ids = [r.customer_id for r in seg]
    assert len(ids) == len(set(ids)) == Model(spark, sf001).customers.count()
    means = {}
    for r in seg:
        means.setdefault(r.segment, []).append(r.spend)
    avg = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert avg == sorted(avg)


def test_mailing_label_file_holds_the_returned_rows(spark, sf001):
    from shopledger.operators import reports

    m = Model(spark, sf001)
    labels = reports.mailing_labels(reports.customer_addresses(m.customers, m.cities))
    path = os.path.join(tempfile.mkdtemp(prefix="labels-"), "labels")
    sinks.export_delimited(labels, path)
    back = sinks.read_delimited(spark, path, labels.columns).select(
        F.col("customer_id").cast("long").alias("customer_id"), "customer_name", "address_info"
    )
    assert Counter(map(canon, back.collect())) == Counter(map(canon, labels.collect()))
    assert any("\n" in (r.address_info or "") for r in labels.collect())
