"""Run independent Spark actions concurrently, so that small writes don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from leadfunnel.sources.folders import Folder

_MAX_CONCURRENT_ACTIONS = 8

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions in a thread pool and return their results in order.

    If one fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def write_together(
    folder: Folder, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write the named datasets concurrently, and return the written DataFrames by name."""

    def write(name: str) -> DataFrame:
        return folder.write(name, builders[name]())

    return dict(
        zip(
            builders,
            run_concurrently(
                folder.spark, *(partial(write, name) for name in builders)
            ),
        )
    )
