"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CONCURRENT_ACTIONS = "spark.touchline.concurrentActions"


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run actions in a thread pool so that each can use executors the others leave idle.

    Results are returned in input order. The threads inherit the caller's job group and context.
    """
    num_threads = int(spark.conf.get(CONCURRENT_ACTIONS, "8"))
    with ThreadPoolExecutor(min(num_threads, max_workers or num_threads)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
