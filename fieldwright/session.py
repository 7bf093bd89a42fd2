"""Spark session setup, and helpers for running work on a session."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import fieldwright

T = TypeVar("T")

# The jobs run on any session, and these settings suit them: a stream builds the same few hundred
# expressions and generated classes for every batch, and looks up short lists of keys page by page.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.parquet.pushdown.inFilterThreshold": "100",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "fieldwright") -> SparkSession:
    """Open a session for the command line. Master and sizing come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Submit independent Spark actions at once, so that none waits for another's last task."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def shared_property(compute: Callable[[Any], T]) -> property:
    """A cached property for actions that run together: one computes it while the others wait."""
    name = compute.__name__

    def get(instance: Any) -> T:
        state = vars(instance)
        with state.setdefault(f"_{name}_lock", Lock()):
            if name not in state:
                state[name] = compute(instance)
        return state[name]

    return property(get, doc=compute.__doc__)


def register_pickle_by_value() -> None:
    """Send this package's task functions by value, so that executors need not install it."""
    cloudpickle.register_pickle_by_value(fieldwright)
