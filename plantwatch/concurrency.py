"""Concurrent submission of independent Spark jobs to improve executor utilization."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark import InheritableThread
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps concurrently and return their results. Errors are raised after all finish.

    The threads inherit the caller's job group, so stopping a stream cancels their jobs too.
    """
    futures = [Future() for _ in steps]
    threads = [
        InheritableThread(_run_step, args=(step, future), session=spark)
        for step, future in zip(steps, futures, strict=True)
    ]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    return [future.result() for future in futures]


def _run_step(step: Callable[[], object], outcome: Future) -> None:
    try:
        outcome.set_result(step())
    except BaseException as error:
        outcome.set_exception(error)
