"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Any]],
    at_most: int | None = None,
) -> list[Any]:
    """Run ``actions`` in threads that inherit the caller's job group and return results in order.

    After a failure, actions that have not started yet are cancelled.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=at_most or len(actions)) as pool:
        return list(pool.map(lambda action: action(), thread_targets))
