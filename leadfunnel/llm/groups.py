"""Skew-tolerant aggregates for groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.operators.joins import find_hot_keys


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add the named per-key aggregates to each row. `key` must be non-null, and `df` is scanned twice.

    Hot keys are aggregated separately and broadcast, so that their rows can be salted on the `salt_by` column and
    distributed across many tasks. All other keys are aggregated with a window function.
    """
    hot_keys = find_hot_keys(
        df,
        [key],
        *(agg_expr.alias(f"_hot_{name}") for name, agg_expr in aggregates.items()),
    )
    salted_df = df.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), "_salts")
    )
    window = Window.partitionBy(key, "_salt")
    agg_cols = [
        F.when(F.isnull("_salt"), agg_expr.over(window))
        .otherwise(F.col(f"_hot_{name}"))
        .alias(name)
        for name, agg_expr in aggregates.items()
    ]
    return salted_df.select(*df.columns, *agg_cols)
