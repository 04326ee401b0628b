"""Check that every query with a reference SQL statement returns the same result as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from gantrywatch.cli import get_predefined_queries
from tests.comparison import assert_matches_sql

QUERIES = get_predefined_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def assert_scalable(df) -> None:
    """Assert that the physical plan has no Cartesian products, nested loop joins or Python UDF evaluation."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]


def compare(spark, folder: str, name: str) -> int:
    result_df = QUERIES[name](spark, folder)
    assert_scalable(result_df)
    return assert_matches_sql(result_df, STATEMENTS[name], folder)


@pytest.fixture(scope="module")
def stored_plans_checked(spark):
    """Run ``assert_scalable`` on every DataFrame before it is checkpointed or written to Parquet."""

    def with_plan_check(original_method, get_df):
        def wrapper(self, *args, **kwargs):
            assert_scalable(get_df(self))
            return original_method(self, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            with_plan_check(dataframe_cls.checkpoint, lambda df: df),
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, strained_spark, city, stored_plans_checked):
    """Run the selected tests' comparisons concurrently, since small queries mostly wait for Spark's scheduler."""
    inputs_by_test = {
        test_on_the_sample_data: (spark, small_data),
        test_on_awkward_data: (strained_spark, city),
    }
    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(
            compare, *inputs_by_test[item.function], item.callspec.params["name"]
        )
        for item in request.session.items
        if item.function in inputs_by_test
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_on_the_sample_data(comparisons, request, name):
    comparisons[request.node].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_on_awkward_data(comparisons, request, name):
    """Compare results on edge-case data, using the query plans Spark would choose for large datasets."""
    assert comparisons[request.node].result() > 0
