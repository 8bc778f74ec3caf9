"""Each job against a DuckDB statement of the same result, on sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import pytest

from shopledger.operators import  reports
from shopledger.plans import jobs
from tests.compare import assert_same


def test_customer_names_order(spark, sf001):
    assert_same(jobs.customer_names(spark, sf001), sf001, reports.CUSTOMER_NAMES_SQL, ordered=True)
