"""The change engine against a plain sequential model and against its own laws."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopledger.operators import changes, reports
from shopledger.plans import change_jobs
from shopledger.plans.model import Model
from shopledger.sinks.tables import read_batches
from shopledger.streaming import prices as price_stream
from shopledger.streaming import stock as stock_stream
from tests.compare import canon


def sequential_model(model: Model, guard: str = "whole"):
    """Decide every valid line change one at a time, in seq order, over plain dicts."""
    stock = {r.product_id: r.qty_on_hand for r in model.products.collect()}
    price = {r.product_id: r.current_price for r in model.products.collect()}
    orders = {r.order_id for r in model.orders.collect()}
    lines = {(r.order_id, r.product_id): r.quantity for r in model.order_lines.collect()}
    price_rows = changes.valid_prices(model.price_updates, model.products).collect()
    line_rows = changes.valid_lines(model.line_changes).collect()
    events = sorted([("p", r) for r in price_rows] + [("l", r) for r in line_rows], key=lambda e: e[1].seq)
    out = {}
    for kind, r in events:
        if kind == "p":
            price[r.product_id] = r.new_price
            continue
        key = (r.order_id, r.product_id)
        q = r.quantity if r.op == "delete" or r.quantity is not None else 1
        old = lines.get(key)
        s = stock.get(r.product_id)
        if r.op in ("update", "delete") and old is None:
            status = "no_such_line"
        elif r.op == "insert" and s is not None and q > s:
            status = "insufficient_stock"
        elif r.op == "update" and s is not None and (q if guard == "whole" else q - old) > s:
            status = "insufficient_stock"
        elif r.op == "insert" and old is not None:
            status = "duplicate_key"
        elif r.op == "insert" and (r.order_id not in orders or r.product_id not in stock):
            status = "orphan"
        else:
            status = "accepted"
            if r.op == "insert":
                lines[key] = q
                delta = -q
            elif r.op == "update":
                lines[key] = q
                delta = old - q
            else:
                del lines[key]
                delta = old
            if s is not None:
                stock[r.product_id] = s + delta
        out[r.seq] = (r.op, r.order_id, r.product_id, q, status, old, stock.get(r.product_id))
    return out, stock


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


@pytest.mark.parametrize("guard", ["whole", "delta"])
def test_decisions_match_sequential_model(spark, data_dir, guard):
    expected, _ = sequential_model(Model(spark, data_dir), guard)
    job = change_jobs.change_decisions if guard == "whole" else change_jobs.change_decisions_delta_guard
    got = {r.seq: tuple(r)[1:] for r in job(spark, data_dir).collect()}
    assert len(got) == len(expected)
    bad = [(s, got[s], expected[s]) for s in expected if got.get(s) != expected[s]]
    assert not bad, bad[:5]


def test_stock_after_changes_matches_model(spark, data_dir):
    _, stock = sequential_model(Model(spark, data_dir))
    got = {r.product_id: r.qty_on_hand for r in change_jobs.stock_after_changes(spark, data_dir).collect()}
    assert got == stock


def test_insert_guard_is_running_fold_not_running_sum(spark, data_dir):
    rows = change_jobs.insert_stock_guard(spark, data_dir).collect()
    m = Model(spark, data_dir)
    stock = {r.product_id: r.qty_on_hand for r in m.products.collect()}
    for r in sorted(rows, key=lambda r: r.seq):
        s = stock.get(r.product_id)
        ok = s is None or r.quantity <= s
        assert r.status == ("accepted" if ok else "insufficient_stock"), r
        if ok and s is not None:
            stock[r.product_id] = s - r.quantity
        assert r.stock_after == stock.get(r.product_id), r


def test_price_capture_matches_fold(spark, data_dir):
    window = {r.seq: r.unit_price for r in change_jobs.insert_price_capture(spark, data_dir).collect()}
    run = change_jobs.SinglePass(spark, data_dir, "test_capture")
    fold = {r.seq: r.unit_price for r in run.decisions.filter(F.col("op") == "insert").collect()}
    assert window == fold


def test_incremental_refresh_equals_full(spark, data_dir):
    run = change_jobs.SinglePass(spark, data_dir, "test_refresh")
    m = run.model
    full_cp = reports.customer_purchases(m.customers, m.orders, run.lines_after, m.products)
    full_pb = reports.product_buyers(m.products, run.lines_after, m.orders, m.customers)
    assert Counter(map(canon, change_jobs.customer_purchases_refresh(spark, data_dir).collect())) == Counter(
        map(canon, full_cp.collect())
    )
    assert Counter(map(canon, change_jobs.product_buyers_refresh(spark, data_dir).collect())) == Counter(
        map(canon, full_pb.collect())
    )


def test_stock_plus_changed_units_is_constant(spark, data_dir):
    run = change_jobs.SinglePass(spark, data_dir, "test_law")
    m = run.model
    before = {r.product_id: r.quantity for r in m.order_lines.groupBy("product_id").agg(F.sum("quantity").alias("quantity")).collect()}
    after = {r.product_id: r.quantity for r in run.lines_after.groupBy("product_id").agg(F.sum("quantity").alias("quantity")).collect()}
    stock0 = {r.product_id: r.qty_on_hand for r in m.products.collect()}
    stock1 = {r.product_id: r.qty_on_hand for r in changes.maintain_stock(m.products, run.decisions).collect()}
    for pid, s0 in stock0.items():
        if s0 is None:
            continue
        assert s0 + before.get(pid, 0) == stock1[pid] + after.get(pid, 0), pid


def _split_feed(src: str, dst: str, name: str, parts: int, replay_last: bool) -> list[str]:
    """Split a feed by seq into `parts` files; optionally repeat the first file's rows at the end."""
    table = pq.read_table(os.path.join(src, name + ".parquet")).sort_by("seq")
    n = table.num_rows
    paths = []
    for i in range(parts):
        p = os.path.join(dst, f"{name}-{i:02d}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    if replay_last:
        p = os.path.join(dst, f"{name}-{parts:02d}.parquet")
        pq.write_table(table.slice(0, max(1, n // parts)), p)
        paths.append(p)
    return paths


def test_streams_equal_batch_across_restart(spark, data_dir):
    feeds = tempfile.mkdtemp(prefix="feeds-")
    staged = tempfile.mkdtemp(prefix="staged-")
    out_p = tempfile.mkdtemp(prefix="out-p-")
    out_s = tempfile.mkdtemp(prefix="out-s-")
    p_files = _split_feed(data_dir, staged, "price_updates", 3, replay_last=True)
    l_files = _split_feed(data_dir, staged, "line_changes", 3, replay_last=True)
    # First run sees two files of each feed, the restart sees the rest, replays included.
    for path in p_files[:2] + l_files[:2]:
        os.link(path, os.path.join(feeds, os.path.basename(path)))
    price_stream.stream_price_history(spark, data_dir, feeds, out_p, files_per_trigger=1).collect()
    stock_stream.stream_stock_guard(spark, data_dir, feeds, out_s, files_per_trigger=1).collect()
    for path in p_files[2:] + l_files[2:]:
        os.link(path, os.path.join(feeds, os.path.basename(path)))
    hist = price_stream.stream_price_history(spark, data_dir, feeds, out_p, files_per_trigger=1)
    guard = stock_stream.stream_stock_guard(spark, data_dir, feeds, out_s, files_per_trigger=1)
    assert Counter(map(canon, hist.collect())) == Counter(map(canon, change_jobs.price_history_log(spark, data_dir).collect()))
    assert Counter(map(canon, guard.collect())) == Counter(map(canon, change_jobs.insert_stock_guard(spark, data_dir).collect()))
    late = read_batches(spark, os.path.join(out_p, "late")).count()
    assert late > 0


def test_fold_state_carries_across_arrow_batches(spark, data_root):
    """Tiny Arrow batches split every product's rows across many batches of one partition."""
    path = os.path.join(data_root, "sf0.001")
    expected, _ = sequential_model(Model(spark, path))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        got = {r.seq: tuple(r)[1:] for r in change_jobs.change_decisions(spark, path).collect()}
    finally:
        spark.conf.set(key, before)
    assert got == expected
