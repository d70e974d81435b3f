"""Test concurrent execution of Spark actions."""

import time
from functools import partial

import pytest

from pledgecast.concurrency import run_concurrently


def test_preserves_result_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext

    def get_owner_after(delay):
        time.sleep(delay)
        return delay, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "me")
    try:
        results = run_concurrently(
            spark, [partial(get_owner_after, 0.2), partial(get_owner_after, 0)]
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(0.2, "me"), (0, "me")]


def test_failure_cancels_pending_actions(spark):
    started = []

    def run_slow_action():
        started.append(True)
        time.sleep(0.2)

    with pytest.raises(ValueError):
        run_concurrently(
            spark, [partial(int, "junk"), *[run_slow_action] * 20], at_most=1
        )
    assert len(started) < 20
