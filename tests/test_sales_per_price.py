"""Sales by stretch of one price, compared with one plain pass over each product's changes."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from shopledger.plans import change_jobs
from shopledger.plans.model import Model

DAY = dt.timedelta(days=1)
# Collected times are in the machine's time zone.
SINCE, UNTIL = (dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc).astimezone().replace(tzinfo=None) for y in (2025, 2026))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_plain_pass(spark, data_root, odd_dir, folder):
    data_dir = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    model = Model(spark, data_dir)
    start = {r["product_id"]: r["current_price"] for r in model.products.collect()}
    events = defaultdict(list)
    for r in model.price_updates.distinct().collect():
        events[r["product_id"]].append((r["seq"], "price", r["new_price"], r["ts"]))
    for r in change_jobs.change_decisions(spark, data_dir).filter("op = 'insert' AND status = 'accepted'").collect():
        events[r["product_id"]].append((r["seq"], "sale", r["quantity"], None))
    expected = {}
    for product, price in start.items():
        stretches = [[price, None, None, 0, 0]]
        for _, kind, value, ts in sorted(events[product], key=lambda e: e[0]):
            now = stretches[-1]
            if kind == "sale":
                now[3] += 1
                now[4] += value
            elif value != now[0]:
                now[2] = ts
                stretches.append([value, ts, None, 0, 0])
        for i, s in enumerate(stretches):
            days = ((s[2] or UNTIL) - (s[1] or SINCE)) / DAY
            expected[product, i + 1] = (*s, pytest.approx(s[4] / days) if days > 0 else None)
    rows = change_jobs.sales_per_price(spark, data_dir).collect()
    got = {(r["product_id"], r["stretch"]): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) == len(expected) and max(n for _, n in got) > 1
    assert got == expected
