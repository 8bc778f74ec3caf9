"""The hand-made dataset end to end: load, reports, billing, and the change script."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from shopledger.plans import change_jobs, jobs, report_jobs
from tests.fixtures import EXPECTED_STATUS, write_golden


@pytest.fixture(scope="module")
def golden():
    return write_golden(tempfile.mkdtemp(prefix="golden-"))


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_load_counts(spark, golden):
    counts = {r.table_name: r.row_count for r in report_jobs.nightly_full_load(spark, golden).collect()}
    assert counts == {"city": 3, "customer": 5, "product": 4, "orders": 6, "order_line": 7}
    assert {r.zip: r.rate for r in jobs.tax_rate_load(spark, golden).collect()} == {
        "77002": Decimal("0.082500"), "00501": Decimal("0.072500")
    }


def test_customer_cleaning(spark, golden):
    c = by_key(jobs.customer_table(spark, golden), "customer_id")
    assert c[2].birthdate is None and c[11].birthdate is None
    assert c[1].birthdate == dt.date(1990, 1, 5) and c[10].birthdate == dt.date(1985, 7, 4)
    assert c[2].zip == "00501" and c[10].address1 == "3 Elm St, Rear" and c[1].address2 is None
    lines = by_key(jobs.order_line_table(spark, golden), "order_id")
    assert lines[100].quantity in (1, 2)
    q = {(r.order_id, r.product_id): r.quantity for r in jobs.order_line_table(spark, golden).collect()}
    assert q[(100, 1)] == 2


def test_names_in_order(spark, golden):
    assert [r.first_name for r in jobs.customer_names(spark, golden).collect()] == ["Ed", "Bo", "Ann", "Cy", "Di"]


def test_reports(spark, golden):
    pb = {r.product_id: r.customers for r in jobs.product_buyers(spark, golden).collect()}
    assert pb == {1: "1 Ann Lee,10 Cy Lee,12 Ed de Wit", 2: "1 Ann Lee", 10: "2 Bo Diaz,10 Cy Lee", 11: None}
    cp = {r.customer_id: r.products for r in jobs.customer_purchases(spark, golden).collect()}
    assert cp == {1: "1 Pen|2 Desk", 2: "10 Lamp", 10: "1 Pen|10 Lamp", 11: None, 12: "1 Pen"}
    labels = by_key(jobs.mailing_label_export(spark, golden), "customer_id")
    assert labels[2].address_info == "2 Oak Ave\nApt 4\nHoltsville\nNY\n00501"
    found = {(r.lookup_id, r.customer_id) for r in jobs.customers_by_email(spark, golden).collect()}
    assert found == {(1, 1)}


def test_order_totals(spark, golden):
    t = by_key(jobs.order_totals(spark, golden), "order_id")
    expect = {
        100: ("1205.00", "99.41", "1304.41"),
        101: ("10.00", "0.73", "10.73"),
        102: ("12.50", "1.03", "13.53"),
        103: ("2.50", "0.21", "2.71"),
        104: (None, None, None),
        105: ("2.50", None, None),
    }
    for oid, (sub, tax, total) in expect.items():
        got = (t[oid].subtotal, t[oid].sales_tax, t[oid].order_total)
        assert got == tuple(None if v is None else Decimal(v) for v in (sub, tax, total)), oid


def test_change_script(spark, golden):
    d = by_key(change_jobs.change_decisions(spark, golden), "seq")
    assert {s: r.status for s, r in d.items()} == EXPECTED_STATUS
    assert d[3].quantity == 1
    stock = {r.product_id: r.qty_on_hand for r in change_jobs.stock_after_changes(spark, golden).collect()}
    assert stock == {1: 4, 2: 3, 10: 1, 11: 0}
    hist = change_jobs.price_history_log(spark, golden).collect()
    assert [(h.change_id, h.old_price, h.new_price) for h in hist] == [(6, Decimal("2.50"), Decimal("3.00"))]
    lines = {(r.order_id, r.product_id): r for r in change_jobs.order_lines_after_changes(spark, golden).collect()}
    assert lines[(104, 1)].unit_price == Decimal("3.00") and lines[(102, 1)].unit_price == Decimal("2.50")
    assert (101, 10) not in lines


def test_taxes_after_changes(spark, golden):
    t = by_key(change_jobs.sales_tax_after_changes(spark, golden), "order_id")
    def dec(*v):
        return tuple(None if x is None else Decimal(x) for x in v)

    assert (t[100].subtotal, t[100].sales_tax, t[100].order_total) == dec("1245.00", "102.71", "1347.71")
    assert (t[103].subtotal, t[103].sales_tax, t[103].order_total) == dec("2.50", "0.00", "2.50")
    assert (t[104].subtotal, t[104].sales_tax, t[104].order_total) == dec("16.00", "1.16", "17.16")
    assert (t[101].subtotal, t[101].sales_tax, t[101].order_total) == dec(None, None, None)
    assert (t[102].subtotal, t[102].sales_tax, t[102].order_total) == dec("20.00", "1.65", "21.65")
    assert (t[105].subtotal, t[105].sales_tax, t[105].order_total) == dec("5.00", None, None)


def test_refreshed_reports(spark, golden):
    pb = {r.product_id: r.customers for r in change_jobs.product_buyers_refresh(spark, golden).collect()}
    assert pb[10] == "1 Ann Lee,2 Bo Diaz,10 Cy Lee"
    assert len(pb) == 4
    cp = change_jobs.customer_purchases_refresh(spark, golden).collect()
    assert len(cp) == 5


def test_batch_apply_matches(spark, golden):
    d = {r.seq: r.status for r in change_jobs.change_batch_apply(spark, golden).collect()}
    assert d == EXPECTED_STATUS
