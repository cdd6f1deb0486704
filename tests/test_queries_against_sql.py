"""Tests that every query with reference SQL matches DuckDB exactly on sample, edge-case and empty tables.

No query may use a cross join or a Python UDF, either in its result plan or in the plans of its writes.
"""

from __future__ import annotations

import re

import pytest

from leadfunnel.queries import all_queries
from tests.comparison import assert_matches_sql, get_reference_sql, written_plans

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, plan_of, name, tables):
    data_dir = str(request.getfixturevalue(tables))
    with written_plans() as plans:
        result_df = QUERIES_WITH_SQL[name](spark, data_dir)
    assert_matches_sql(result_df, get_reference_sql(QUERIES_WITH_SQL[name]), data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        "".join([*plans, plan_of(result_df)]),
    )
