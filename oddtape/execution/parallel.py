"""Run independent jobs concurrently within one Spark application."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Return the jobs' results in order. All jobs run to completion, even if one fails."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
