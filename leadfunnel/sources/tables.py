"""Readers for the input tables in a data folder, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.schema import EVENTS, HISTORY, LEADS, RAW_LEADS, TableSpec
from leadfunnel.sources.catalog import quote_identifier
from leadfunnel.sources.folders import Folder


def get_table_path(spark: SparkSession, data_dir: str, spec: TableSpec) -> str:
    """Return the path of a table's current files in a data folder."""
    return Folder(spark, data_dir).location(spec.dataset)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(spec.ddl).parquet(get_table_path(spark, data_dir, spec))


def read_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the leads table, which has one row per lead."""
    return read_table(spark, data_dir, LEADS)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stage history, which has one row for each time a lead entered a stage."""
    return read_table(spark, data_dir, HISTORY)


def read_raw_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw exports of new and updated leads."""
    return read_table(spark, data_dir, RAW_LEADS)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stage change events received so far."""
    return read_table(spark, data_dir, EVENTS)


def stream_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a table's files as they arrive. A backlog is split into micro-batches, each checkpointed separately."""
    # By default, the file source skips files over a week older than the newest one, such as an export copied in late.
    reader = spark.readStream.schema(spec.ddl).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file source rejects a direct path to a single file, but accepts a glob that matches it.
    return reader.parquet(posixpath.join(data_dir, f"{{{spec.dataset}}}"))


def list_table_files(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """List the path, size and modification time of a table's files without reading their contents."""
    files_df = spark.read.format("binaryFile").load(
        get_table_path(spark, data_dir, spec)
    )
    return files_df.selectExpr("path", "length", "modificationTime AS modified_at")


def get_table_sql_reference(spark: SparkSession, data_dir: str, spec: TableSpec) -> str:
    """Return the Spark SQL identifier for querying a table by path, without a catalog entry."""
    return quote_identifier("parquet", get_table_path(spark, data_dir, spec))
