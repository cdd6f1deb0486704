"""SparkSession helpers and the configuration the jobs are tuned for. The library also works with any other session."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The tables take only a few bytes per row, so even small files are worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Lets a task hold a few years of daily sketches (8 KB each) in memory before falling back to sort aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # A job runs dozens of small queries, so cache their generated code and disable per-column call site capture.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("leadfunnel").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate the partition count needed to keep each partition at or below roughly `ROWS_PER_TASK` rows.

    Spark sizes partitions by compressed bytes, but narrow rows take twenty times that space in a sort or hash table.
    This triggers a count of each DataFrame, so the inputs should be materialized or cheap to compute.
    """
    row_count = sum(df.count() for df in dfs)
    return max(
        math.ceil(row_count / ROWS_PER_TASK),
        dfs[0].sparkSession.sparkContext.defaultParallelism,
    )


def run_templated_sql(query: str, **tables: DataFrame) -> DataFrame:
    """Run a SQL query, binding each `{name}` placeholder to the DataFrame passed under that name."""
    spark = next(iter(tables.values())).sparkSession
    # Spark uncaches the plans passed here. A no-op filter makes them distinct from the caller's cached plans.
    return spark.sql(query, **{name: df.filter("true") for name, df in tables.items()})
