"""Spark session configuration, and helpers for caching and running actions concurrently."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. An unset ``master`` is left to spark-submit."""
    builder = SparkSession.builder.appName("parcelpledge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC. Stored timestamps are UTC, so every reader calls this."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent actions concurrently, so straggler tasks do not leave executors idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    thread_targets = map(inheritable_thread_target(spark), actions)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
