"""Run independent Spark actions concurrently, so one job's straggler tasks overlap other jobs."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_background(spark: SparkSession, action: Callable[[], Any]) -> Future:
    """Start ``action`` on a thread that inherits the caller's job group and scratch scope."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently and return results in order. Errors are raised after all finish."""
    futures = [run_in_background(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]
