"""Strategies for large joins: shuffle joins on lead id, and broadcast or salted lookup joins for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from leadfunnel.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Any key outside the top 1,000 holds at most 0.1% of the rows, which adaptive query execution can balance.
_SALTED_KEYS = 1000
_MIN_ROWS_PER_SALT = 200
_BYTES_PER_FIELD = 16


def shuffle_join_by_lead(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables on `lead_id`. Both should have few rows per lead.

    Both sides grow with the data, and they compress so well that Spark, estimating from file size, would
    otherwise broadcast millions of leads.
    """
    return left.join(right.hint("merge"), "lead_id", how)


class LookupTable:
    """A flat lookup table whose size is estimated once to choose between a broadcast join and a salted join.

    The table is read more than once, so it should be persisted or checkpointed. Unless it is small enough to
    broadcast, its join keys should be unique.
    """

    def __init__(self, table: DataFrame, *keys: str):
        self.table = table
        self.keys = list(keys)
        self.is_small = is_broadcastable(table)

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join `rows` with the table; `how` is left, inner, left_semi or left_anti.

        A small table is broadcast to avoid shuffling `rows`. Otherwise the join is salted.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.keys, how)
        with_partition_id = rows.withColumn("_origin", F.spark_partition_id())
        return salted_join(
            with_partition_id, self.table, self.keys, F.col("_origin"), how
        ).drop("_origin")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_source: Column,
    how: str = "inner",
) -> DataFrame:
    """Join rows whose keys may be skewed with a table that has few rows per key. `rows` is read twice.

    Rows with hot keys are salted using the integer column `salt_source`, and only the table rows for those keys
    are replicated. `how` is left, inner, left_semi or left_anti.
    """
    # Equal keys must have the same hash even if one side uses a narrower type.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType.simpleString()) for key in keys)
    )
    hot_keys = find_hot_keys(rows.select(key_hash.alias("_frequent")), ["_frequent"])

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, key_hash == F.col("_frequent"), "left")
        return joined.withColumn("_salt", salt).drop("_frequent", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = add_salt(rows, F.pmod(salt_source, num_salts))
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return up to 1,000 hot keys with their `aggregates` and salt count (`_salts`), marked for broadcast."""
    num_salts = f"least(ceil(_rows / {_MIN_ROWS_PER_SALT}), {get_shuffle_partitions(rows.sparkSession)}) AS _salts"
    return F.broadcast(
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), *aggregates)
        .filter(F.col("_rows") > _MIN_ROWS_PER_SALT)
        .orderBy(F.desc("_rows"), *keys)
        .limit(_SALTED_KEYS)
        .selectExpr("* EXCEPT (_rows)", num_salts)
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether a table of scalars, strings and numeric arrays is estimated to fit in `MAX_BROADCAST_BYTES`."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(table.columns)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += F.zeroifnull(F.array_size(field.name)).cast("bigint") * 8
    return (table.select(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
