"""Exact ranking and cumulative counts without sorting a whole table or large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.session import estimate_num_partitions
from leadfunnel.sources.folders import Folder

_AMOUNTS_PER_BLOCK = 1_000_000


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    *,
    work: Folder,
    after: int = 0,
) -> DataFrame:
    """Add consecutive row numbers starting at `after` + 1, in ascending `order_by` order.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the preceding
    partitions. Range boundaries are sampled, so the sorted rows are first materialized in `work`:
    recomputing the sort could move rows between partitions.
    `order_by` should be a unique key, since tied rows all go to one partition. The partition count is derived
    from the row count, so `df` is read more than once.
    """
    sorted_df = df.repartitionByRange(
        estimate_num_partitions(df), *order_by
    ).sortWithinPartitions(*order_by)
    materialized_df = work.write(
        f"sorted_for_{output_col}",
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _partition",
            "monotonically_increasing_id() AS _serial",
        ),
    )
    offsets_df = (
        materialized_df.groupBy("_partition")
        .agg(F.count("*").alias("size"), F.max("_serial").alias("last_serial"))
        .selectExpr(
            "_partition", "sum(size) OVER (ORDER BY _partition) - last_serial AS _shift"
        )
    )
    # The offsets are small enough to broadcast: one row per shuffle partition.
    return materialized_df.join(F.broadcast(offsets_df), "_partition").select(
        F.expr(f"_serial + _shift + {after}L").alias(output_col), *df.columns
    )


def compute_cumulative_counts(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Return the count `n`, inclusive cumulative count `n_up_to` and group total `n_all` per group and value.

    Null values get a row with a zero count, so no group is dropped. Rows are aggregated before the shuffle, so
    each window partition holds only the group's distinct values. Use this when cardinality is bounded by the data
    type or the calendar, as with response hours and day counts.
    """
    counts_df = df.groupBy(group_col, value_col).agg(F.count(value_col).alias("n"))
    return counts_df.selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY {group_col} ORDER BY {value_col}) AS n_up_to",
        f"sum(n) OVER (PARTITION BY {group_col}) AS n_all",
    )


def compute_cumulative_amount_counts(
    df: DataFrame, group_col: str, amount_col: str
) -> DataFrame:
    """Like `compute_cumulative_counts`, for integer amounts (up to 12 digits) with too many values for one window.

    Amounts are bucketed into blocks of one million, which bounds both the block size and the blocks per group.
    """
    block_sql = f"struct({group_col} AS of_group, {amount_col} DIV {_AMOUNTS_PER_BLOCK} AS number) AS block"
    counts_df = (
        df.groupBy(group_col, amount_col)
        .agg(F.count(amount_col).alias("n"))
        .selectExpr("*", block_sql)
    )
    block_offsets_df = (
        counts_df.groupBy("block")
        .agg(F.sum("n").alias("size"))
        .selectExpr(
            "block",
            "sum(size) OVER (PARTITION BY block.of_group ORDER BY block.number) - size AS n_before",
            "sum(size) OVER (PARTITION BY block.of_group) AS n_all",
        )
    )
    return counts_df.join(block_offsets_df, "block").selectExpr(
        group_col,
        amount_col,
        "n",
        f"n_before + sum(n) OVER (PARTITION BY block ORDER BY {amount_col}) AS n_up_to",
        "n_all",
    )


def value_at_rank_sql(value_col: str, rank_sql: str) -> str:
    """Return a SQL aggregate over `compute_cumulative_counts` output for the value at a 1-based ascending rank."""
    return f"min(if(n_up_to >= {rank_sql}, {value_col}, NULL))"


def doubled_median_sql(value_col: str) -> str:
    """Return a SQL aggregate over `compute_cumulative_counts` output that sums the two (possibly same) middle values."""
    return f"({value_at_rank_sql(value_col, '(n_all + 1) DIV 2')} + {value_at_rank_sql(value_col, 'n_all DIV 2 + 1')})"


def running_total(
    counts_df: DataFrame, value_col: str, weight_col: str, block: Column
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `weight_col` ordered by `value_col`.

    Expects one row per value and handles more values than fit in one task. `block` buckets the values into
    contiguous ranges. It must be non-decreasing in the value and should produce at most about a million ranges.
    """
    bucketed_df = counts_df.withColumn("_block", block)
    block_offsets_df = (
        bucketed_df.groupBy("_block")
        .agg(F.sum(weight_col).alias("size"))
        .selectExpr("_block", "sum(size) OVER (ORDER BY _block) - size AS _earlier")
    )
    block_running_total = F.sum(weight_col).over(
        Window.partitionBy("_block").orderBy(value_col)
    )
    return bucketed_df.join(block_offsets_df, "_block").select(
        *counts_df.columns,
        (F.col("_earlier") + block_running_total).alias("running_total"),
    )
