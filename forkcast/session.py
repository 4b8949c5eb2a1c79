"""Spark session setup and library-specific tuning settings."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import forkcast

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTING_DEFAULTS = {
    # A key with fewer rows than this is never split across tasks.
    "spark.forkcast.minSliceRows": 1_000,
    # Broadcast threshold: the maximum measured size of a lookup table to broadcast.
    "spark.forkcast.broadcastBytes": 32 * 1024 * 1024,
}


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for ``spark.forkcast.<name>``, or its default."""
    key = f"spark.forkcast.{name}"
    return int(spark.conf.get(key, str(SETTING_DEFAULTS[key])))


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Jobs can run in any session, as their results do not depend on these settings."""
    builder = SparkSession.builder.appName("forkcast").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
            # Streams keep one state row per restaurant or request. With RocksDB, that state need not fit in memory.
            "spark.sql.streaming.stateStore.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
            ),
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently, each inheriting the caller's job group and scratch scope.

    If one fails, those that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    return map_concurrently(spark, lambda task: task(), tasks)


def register_pickle_by_value() -> None:
    """Pickle this package by value so that its UDFs run on executors where it is not installed."""
    cloudpickle.register_pickle_by_value(forkcast)
