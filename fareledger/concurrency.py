"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent actions concurrently so that straggler tasks do not leave executors idle.

    Actions inherit the caller's job group and scheduler pool. A failure is raised only after all
    actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def memoize_action(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe memoized action. The first caller runs it while the others block."""
    lock, cached_action = Lock(), cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result
