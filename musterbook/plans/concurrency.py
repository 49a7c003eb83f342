"""Concurrent execution of a job's independent steps."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def meanwhile(
    spark: SparkSession, *steps: Callable[[], object]
) -> Iterator[list[Future]]:
    """Run ``steps`` concurrently with the block so straggler tasks do not leave the cluster idle.

    Yields their futures. On exit, waits for all steps to finish and raises if any of them failed.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        yield futures
        for future in futures:
            future.result()
