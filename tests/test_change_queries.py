"""Change-feed queries against brute-force pandas versions over the same files."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from shopledger.plans import change_jobs
from shopledger.plans.model import Model


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setup(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    m = Model(spark, path)
    products = {r.product_id: r for r in m.products.collect()}
    prices = pq.read_table(os.path.join(path, "price_updates.parquet")).to_pandas()
    lines = pq.read_table(os.path.join(path, "line_changes.parquet")).to_pandas()
    return path, products, prices, lines


def valid_prices(prices, products):
    p = prices.drop_duplicates("seq")
    return p[p["product_id"].isin(products.keys())].sort_values("seq")


def test_validation(spark, setup):
    path, products, prices, lines = setup
    got = {(r.feed, r.seq): (r.copies, r.status) for r in change_jobs.change_feed_validation(spark, path).collect()}
    want = {}
    for seq, g in prices.groupby("seq"):
        want[("price", seq)] = (len(g), "valid" if g["product_id"].iloc[0] in products else "unknown_product")
    for seq, g in lines.groupby("seq"):
        op = g["op"].iloc[0]
        ok = isinstance(op, str) and op.strip().lower() in ("insert", "update", "delete")
        want[("line", seq)] = (len(g), "valid" if ok else "bad_op")
    assert got == want


def test_price_history(spark, setup):
    path, products, prices, _ = setup
    want = []
    current = {pid: p.current_price for pid, p in products.items()}
    for r in valid_prices(prices, products).itertuples():
        old, new = current[r.product_id], (None if pd.isna(r.new_price) else r.new_price)
        if old is not None and new is not None and old != new:
            want.append((r.seq, r.product_id, old, new))
        current[r.product_id] = new
    got = sorted((r.change_id, r.product_id, r.old_price, r.new_price) for r in change_jobs.price_history_log(spark, path).collect())
    assert got == sorted(want)


def test_current_prices_and_as_of(spark, setup):
    path, products, prices, _ = setup
    vp = valid_prices(prices, products)
    last = {r.product_id: (None if pd.isna(r.new_price) else r.new_price) for r in vp.itertuples()}
    got = {r.product_id: r.current_price for r in change_jobs.current_prices(spark, path).collect()}
    assert got == {pid: last.get(pid, p.current_price) if pid in last else p.current_price for pid, p in products.items()}
    at = pd.Timestamp(dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc))
    before = vp[vp["ts"] < at]
    last_before = {r.product_id: (r.seq, None if pd.isna(r.new_price) else r.new_price) for r in before.itertuples()}
    got_at = {r.product_id: (r.last_seq, r.price) for r in change_jobs.prices_as_of(spark, path).collect()}
    want_at = {pid: last_before.get(pid, (None, p.current_price)) for pid, p in products.items()}
    assert got_at == want_at


def test_quantity_defaults(spark, setup):
    path, _, _, lines = setup
    ln = lines.drop_duplicates("seq").copy()
    ln["op"] = ln["op"].str.strip().str.lower()
    ln = ln[ln["op"].isin(["insert", "update"])]
    want = {r.seq: (r.op, r.order_id, r.product_id, 1 if pd.isna(r.quantity) else int(r.quantity)) for r in ln.itertuples()}
    got = {r.seq: (r.op, r.order_id, r.product_id, r.quantity) for r in change_jobs.quantity_defaults(spark, path).collect()}
    assert got == want


def test_reorder_report_against_model(spark, setup):
    path, products, _, _ = setup
    from tests.test_changes import sequential_model

    run = change_jobs.SinglePass(spark, path, "test_reorder")
    rows = [r for r in run.decisions.collect() if r.status == "accepted"]
    _, stock = sequential_model(Model(spark, path))
    if not rows:
        assert change_jobs.reorder_report(spark, path).count() == 0
        return
    end = max(r.ts for r in rows)
    demand = {}
    for r in rows:
        if r.ts > end - dt.timedelta(days=30):
            u = r.quantity if r.op == "insert" else (r.quantity - r.old_quantity if r.op == "update" else -r.old_quantity)
            demand[r.product_id] = demand.get(r.product_id, 0) + u
    want = {
        pid: (stock[pid], u, stock[pid] / (u / 30.0) < 30.0)
        for pid, u in demand.items() if stock.get(pid) is not None and u > 0
    }
    got = {r.product_id: (r.qty_on_hand, r.units_last_window, r.reorder) for r in change_jobs.reorder_report(spark, path).collect()}
    assert got == want and want
