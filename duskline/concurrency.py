"""Submit independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 6


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item and return the results in input order. Jobs inherit the caller's job group and tags."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Each thread needs its own copy of the caller's local properties: Spark writes the execution id into them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
