"""Expose every report and job as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` contains the input tables; see `leadfunnel.sources.tables`. A job called this way writes to a new folder
under `spark.checkpoint.dir`. To choose the folder, or to resume a run, call the job in `leadfunnel.plans`,
`leadfunnel.streaming` or `leadfunnel.models` instead.

Where a result can be expressed in plain SQL, a `<NAME>_SQL` constant next to the function holds a simple,
unoptimized DuckDB reference query. The tests compare the two results; the library never runs the reference SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.queries import (
    channels,
    cleaning,
    estimates,
    funnel,
    journeys,
    loading,
    maintenance,
    quality,
    reporting,
    response,
    segments,
    streams,
    trends,
    views,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    cleaning,
    loading,
    quality,
    channels,
    response,
    funnel,
    journeys,
    trends,
    segments,
    views,
    reporting,
    maintenance,
    streams,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
