"""Test each named query against its reference SQL, if any, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from siteatlas.operators import ranking
from siteatlas.plans.catalog import named_queries, sql_statement
from tests.comparing import assert_matches_sql

QUERIES = named_queries()
QUERY_NAMES_WITH_SQL = [name for name, query in QUERIES.items() if sql_statement(query)]
CASES = [
    (name, dir_fixture)
    for dir_fixture in ("sample_dir", "odd_dir")
    for name in QUERY_NAMES_WITH_SQL
]
CASES += [(name, "empty_dir") for name in QUERIES]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(rows):
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def checked_writer(rows):
    """Check the physical plan for unscalable operators, then return a DataFrameWriter.

    Most of a job's work is in the plans of the tables it writes, rather than the one it returns.
    """
    assert_scalable(rows)
    return DataFrameWriter(rows)


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if name in QUERY_NAMES_WITH_SQL:
        assert_matches_sql(result_df, sql_statement(QUERIES[name]), data_dir)
    else:
        assert result_df.collect() == []
    assert_scalable(result_df)


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected cases concurrently and yield their futures, since a query on tiny tables uses only one core."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        dir_fixture: request.getfixturevalue(dir_fixture)
        for _, dir_fixture in selected_cases
    }
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(ranking, "MIN_ROWS_PER_RANGE", 10)
        patch.setattr(type(spark.range(0)), "write", property(checked_writer))
        yield {
            (name, dir_fixture): pool.submit(check, spark, name, data_dirs[dir_fixture])
            for name, dir_fixture in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(checks, case):
    checks[case].result()
