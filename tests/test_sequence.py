"""Values carried along long sequences of changes, compared with one plain pass over each product's rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopledger.operators import changes


@pytest.fixture(scope="module")
def feed():
    """Made up for the test: (product_id, seq, price) with one product that has a third of all changes."""
    rng = random.Random(4)
    seqs = rng.sample(range(-50, 5000), 900)
    return [(rng.choice([1, rng.randint(2, 90), rng.randint(2, 90)]), seq, rng.choice([None, 1, 2, 3])) for seq in seqs]


def test_updates_to_null_and_repeated_prices(spark):
    products = spark.createDataFrame([(1, "5.00"), (2, None)], "product_id long, p string").select("product_id", F.col("p").cast("decimal(6,2)").alias("current_price"))
    updates = [(1, 1, "5.00"), (2, 1, None), (3, 1, "6.00"), (4, 1, "7.00"), (5, 2, "1.00"), (6, 2, "2.00")]
    prices = spark.createDataFrame(updates, "seq long, product_id long, p string").select("seq", F.lit(None).cast("timestamp").alias("ts"), "product_id", F.col("p").cast("decimal(6,2)").alias("new_price"))
    got = {(r["change_id"], str(r["old_price"]), str(r["new_price"])) for r in changes.price_history(products, prices).collect()}
    assert got == {(4, "6.00", "7.00"), (6, "1.00", "2.00")}
