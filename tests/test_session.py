"""Steps that run at the same time, and shuffles that follow the size of the tables."""

from __future__ import annotations

import threading

import pytest

from shopledger.session import TASK_BYTES, fit_shuffles, side_by_side


def test_steps_run_together_and_keep_their_order(spark):
    met = threading.Barrier(2, timeout=60)  # passed only by two steps at once

    def step(n: int) -> int:
        met.wait()
        return spark.range(n).count()

    assert side_by_side(spark, lambda: step(3), lambda: step(5)) == [3, 5]


def test_a_failed_step_fails_the_call(spark):
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda: 1, lambda: 1 // 0)


def test_more_data_makes_more_parts_not_larger_ones(spark):
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    try:
        spark.conf.set(key, "4")
        assert fit_shuffles(spark, 0) == fit_shuffles(spark, 4 * TASK_BYTES) == 4
        assert fit_shuffles(spark, 40 * TASK_BYTES + 1) == 41
        assert fit_shuffles(spark, TASK_BYTES) == 41 == int(spark.conf.get(key))
    finally:
        spark.conf.set(key, old)
