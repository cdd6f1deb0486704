"""Catalog registration for stored tables, so that SQL consumers can query them by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from leadfunnel.schema import TableSpec
from leadfunnel.session import get_shuffle_partitions
from leadfunnel.sources.folders import Folder


def quote_identifier(*name_parts: str) -> str:
    """Escape and backtick-quote each part, and join the parts into a qualified SQL identifier."""
    return ".".join("`{}`".format(part.replace("`", "``")) for part in name_parts)


def create_namespace(folder: Folder, namespace: str) -> None:
    """Create the namespace if it does not exist, at a location separate from the tables' data files."""
    location = _quote_literal(folder.path("_namespace"))
    folder.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {location}"
    )


def register_table(folder: Folder, spec: TableSpec, namespace: str) -> str:
    """Register the table's dataset in `folder` as an external table, and return its quoted, qualified name.

    An existing table has its location updated instead of being dropped, as dropping a managed table deletes its files.
    """
    spark = folder.spark
    table_name = quote_identifier(namespace, spec.name)
    location = _quote_literal(folder.location(spec.dataset))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({spec.ddl}) USING parquet LOCATION {location}"
    )
    spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location}")
    spark.catalog.refreshTable(table_name)
    folder.retire_earlier(spec.dataset)
    return table_name


def write_bucketed(
    work_folder: Folder, name: str, df: DataFrame, key: str, namespace: str
) -> DataFrame:
    """Write `df` as a new dataset bucketed by `key` and read it back, so joins and aggregations on `key` avoid a shuffle.

    `df` should already be hash-partitioned by `key`; otherwise every task writes a file for every bucket. Bucketing
    requires a catalog entry in `namespace`, but only until the DataFrame is resolved. The table is external, so
    dropping it keeps its files.
    """
    spark = work_folder.spark
    table_name = quote_identifier(namespace, f"{name}_{uuid.uuid4().hex}")
    try:
        df.write.bucketBy(get_shuffle_partitions(spark), key).saveAsTable(
            table_name, "parquet", path=work_folder.path(name)
        )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
