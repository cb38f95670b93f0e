"""Spark session configuration and helpers for running independent jobs concurrently."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")

# These settings do not affect results; the jobs run on any session.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("shelfcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def defaults_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a task count that uses the available cores, given min and max rows per task."""
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_rows)
    )
    return max(1, target_parallelism, math.ceil(n_rows / max_rows))


def run_concurrently(
    spark: SparkSession, *funcs: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent callables in a thread pool, so short Spark stages can use idle cores.

    The threads inherit the caller's job group, tags and context. Results are in input order.
    If set, ``at_once`` limits how many callables run concurrently.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(len(funcs), 1)) as pool:
        thread_targets = (inheritable_thread_target(spark)(func) for func in funcs)
        futures = [pool.submit(copy_context().run, func) for func in thread_targets]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    keys: Iterable[K],
    func: Callable[[K], V],
    at_once: int | None = None,
) -> dict[K, V]:
    """Apply ``func`` to each key using ``run_concurrently``, and return the results by key."""
    funcs = {key: partial(func, key) for key in keys}
    return dict(
        zip(
            funcs,
            run_concurrently(spark, *funcs.values(), at_once=at_once),
            strict=True,
        )
    )
