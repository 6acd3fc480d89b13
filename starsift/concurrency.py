"""Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""

import functools
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 6


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to all items, in the caller's job group, and return the results in order.

    If any action fails, the others still finish before the first exception is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent zero-argument actions with :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize ``action`` across threads: the first caller runs it while the others block."""
    lock = threading.Lock()
    cached_action = functools.cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result
