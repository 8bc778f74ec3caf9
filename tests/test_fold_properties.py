"""Random change feeds: the per-product fold agrees with one global, statement-by-statement model."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from shopledger.operators.fold import FOLD_INPUT, decide_rows

PRODUCTS = [1, 2, 3]
ORDERS = [10, 11, 12]

changes_strategy = st.lists(
    st.tuples(
        st.sampled_from(["insert", "update", "delete", "price"]),
        st.sampled_from(ORDERS + [99]),
        st.sampled_from(PRODUCTS + [7]),
        st.one_of(st.none(), st.integers(min_value=-2, max_value=6)),
    ),
    max_size=40,
)


@settings(max_examples=300, deadline=None)
@given(
    stocks=st.lists(st.one_of(st.none(), st.integers(min_value=-1, max_value=8)), min_size=3, max_size=3),
    loaded=st.dictionaries(st.tuples(st.sampled_from(ORDERS), st.sampled_from(PRODUCTS)), st.integers(1, 4), max_size=5),
    feed=changes_strategy,
    guard=st.sampled_from(["whole", "delta"]),
)
def test_fold_equals_global_model(stocks, loaded, feed, guard):
    stock0 = dict(zip(PRODUCTS, stocks))
    price0 = {p: 100 * p for p in PRODUCTS}
    seqs = list(range(1, len(feed) + 1))

    # The global model: one dict of lines, one of stock and one of prices, in seq order.
    stock, price, lines = dict(stock0), dict(price0), {k: (q, price0[k[1]]) for k, q in loaded.items()}
    expected = {}
    for seq, (op, oid, pid, q) in zip(seqs, feed):
        if op == "price":
            if pid in price:
                price[pid] = None if q is None else 100 * q
            continue
        qty = q if op == "delete" else (1 if q is None else q)
        line = lines.get((oid, pid))
        old = line[0] if line else None
        s = stock.get(pid)
        unit = price.get(pid) if op == "insert" else (line[1] if line else None)
        if op != "insert" and line is None:
            status = "no_such_line"
        elif op == "insert" and s is not None and qty > s:
            status = "insufficient_stock"
        elif op == "update" and s is not None and (qty if guard == "whole" else qty - old) > s:
            status = "insufficient_stock"
        elif op == "insert" and line is not None:
            status = "duplicate_key"
        elif op == "insert" and (oid not in ORDERS or pid not in PRODUCTS):
            status = "orphan"
        else:
            status = "accepted"
            if op == "insert":
                delta = -qty
                lines[(oid, pid)] = (qty, unit)
            elif op == "update":
                delta = old - qty
                lines[(oid, pid)] = (qty, unit)
            else:
                delta = old
                del lines[(oid, pid)]
            if s is not None:
                stock[pid] = s + delta
        expected[seq] = (status, old, stock.get(pid), unit, qty)

    # The fold's input: one row per change with the state before the batch, sorted by (product, seq).
    rows = []
    for seq, (op, oid, pid, q) in zip(seqs, feed):
        if op == "price" and pid not in PRODUCTS:
            continue
        row = {
            "product_id": pid, "seq": seq, "ts_us": seq * 1000, "kind": "price" if op == "price" else "line",
            "op": None if op == "price" else op, "order_id": None if op == "price" else oid,
            "quantity": None if op == "price" else (q if op == "delete" else (1 if q is None else q)),
            "new_cents": (None if q is None else 100 * q) if op == "price" else None,
            "order_known": oid in ORDERS, "product_known": pid in PRODUCTS,
            "start_stock": stock0.get(pid), "start_cents": price0.get(pid),
            "line_qty0": loaded.get((oid, pid)), "line_cents0": price0.get(pid) if (oid, pid) in loaded else None,
        }
        rows.append(tuple(row[c] for c in FOLD_INPUT))
    rows.sort(key=lambda r: (r[0], r[1]))
    line = [(r[0], r[FOLD_INPUT.index("order_id")]) for r in rows]
    place = [1 + sum(r[0] == rows[i][0] for r in rows[:i]) for i in range(len(rows))]
    rows = [(*r, place[i], line[i] in line[i + 1 :]) for i, r in enumerate(rows)]
    got = {d[0]: (d[5], d[6], d[7], d[8], d[4]) for d in decide_rows(iter(rows), guard=guard)}
    assert got == expected
