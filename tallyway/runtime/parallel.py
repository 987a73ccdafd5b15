"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 16


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions in a thread pool and return their results in submission order.

    Waits for all actions to finish before raising the first failure, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
