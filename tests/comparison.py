"""Helpers for exact comparison of Spark results with DuckDB queries, including column names and types."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from leadfunnel.queries import Query


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL defined in the query's module, if any."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def bag(rows: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, for order-independent comparison."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def collect_tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in rows.collect()]


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: str | Path
) -> None:
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = bag(actual)
    expected_rows = bag(expected)
    extra_rows = list(actual_rows - expected_rows)
    missing_rows = list(expected_rows - actual_rows)
    assert (
        not extra_rows and not missing_rows
    ), f"surplus {extra_rows[:3]}, missing {missing_rows[:3]}"


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every dataset written in the block, including intermediate datasets."""
    plans, original_save = [], DataFrameWriter.save

    def record_and_save(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "save", record_and_save)
        yield plans
