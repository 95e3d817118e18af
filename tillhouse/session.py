"""SparkSession setup for the CLI, and helpers for job timeouts and concurrent execution."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event, Thread
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

JOBS_IN_FLIGHT = 8

# Tuning only: every job produces the same result with Spark's default configuration.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with this library's defaults, overridden by ``settings``."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tillhouse").config(map=options).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that aren't already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def time_limit(spark: SparkSession, seconds: float, what: str) -> Iterator[None]:
    """Cancel this thread's Spark jobs and raise ``TimeoutError`` if the block runs longer than ``seconds``.

    Unlike failed tasks, cancelled tasks aren't retried.
    """
    sc = spark.sparkContext
    job_tag = f"time-limit-{uuid4().hex}"
    finished = Event()
    timed_out = Event()

    def cancel_on_timeout() -> None:
        while not finished.wait(0.5 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as exc:
        if timed_out.is_set():
            raise TimeoutError(f"{what} took more than {seconds:g} seconds") from exc
        raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``func`` concurrently on independent items, such as tables, so small jobs don't leave the cluster idle.

    Every item runs to completion even if another fails. The first exception is then raised and the rest are logged.
    """
    with ThreadPoolExecutor(JOBS_IN_FLIGHT) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    for exc in [future.exception() for future in futures if future.exception()][1:]:
        log.error("another step failed as well", exc_info=exc)
    return [future.result() for future in futures]
