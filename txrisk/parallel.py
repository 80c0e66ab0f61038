"""Utilities for running independent Spark jobs concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `work` to each item in a thread pool and return the results in input order.

    Jobs for folds, learners and seeds alternate between cluster work and short waits, so overlapping them keeps the
    executors busy. The threads inherit the caller's job group, scheduler pool and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def in_background(
    spark: SparkSession, work: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run `work` in a background thread and wait for it on exit. Job properties are inherited as in `map_concurrently`."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(work))


class WeightedSemaphore:
    """Semaphore that limits the total weight of concurrently running jobs."""

    def __init__(self) -> None:
        self._taken = 0
        self._freed = threading.Condition()

    @contextmanager
    def take(self, weight: int, capacity: int) -> Iterator[None]:
        """Block until `weight` fits in the remaining capacity. A job that exceeds the total `capacity` runs alone."""
        with self._freed:
            self._freed.wait_for(
                lambda: self._taken == 0 or self._taken + weight <= capacity
            )
            self._taken += weight
        try:
            yield
        finally:
            with self._freed:
                self._taken -= weight
                self._freed.notify_all()
