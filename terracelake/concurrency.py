"""Helpers for submitting independent Spark jobs concurrently, so small stages do not leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently in the caller's job group and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def prefetch(spark: SparkSession, results: Iterator[Any]) -> Iterator[Any]:
    """Yield ``results`` in order, prefetching the next in a background thread. Stops at the first ``None``."""
    with ThreadPoolExecutor(1) as pool:
        fetch_next = inheritable_thread_target(spark)(lambda: next(results, None))
        future = pool.submit(fetch_next)
        while (result := future.result()) is not None:
            future = pool.submit(fetch_next)
            yield result


def thread_safe_cache(func: Callable[..., Any]) -> Callable[..., Any]:
    """Memoize ``func`` under a lock, so concurrent calls with the same arguments compute it only once."""
    cached_func, lock = cache(func), Lock()

    def wrapper(*args: Any) -> Any:
        with lock:
            return cached_func(*args)

    return wrapper
