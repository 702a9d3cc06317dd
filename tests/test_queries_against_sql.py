"""Compare each query with its reference SQL, if any, on the smallest dataset plus edge-case rows."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from starmart.plans.catalogue import all_queries
from starmart.plans.sql import statements
from tests.awkward_rows import write_with_edge_case_rows
from tests.comparison import assert_matches_sql
from tests.frames import get_physical_plan

SQL_STATEMENTS = statements()
APPROXIMATE_QUERIES = (
    "approx_distinct_customers approx_heavy_keys approx_numeric_summary category_error_bars "
    "customer_lapse_model defect_rate_model defect_root_causes revenue_forecast revenue_outlook "
    "sampled_revenue_estimate"
).split()


def assert_scalable_plan(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
    )


@pytest.fixture(scope="module")
def guarded_plans():
    """Check the plans of checkpointed or written DataFrames, which final query plans omit."""

    def with_plan_check(method, get_df):
        def check_and_call(self, *args, **kwargs):
            assert_scalable_plan(get_df(self))
            return method(self, *args, **kwargs)

        return check_and_call

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            with_plan_check(DataFrame.checkpoint, lambda df: df),
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory, guarded_plans):
    """Run the selected comparisons concurrently, since no single query saturates the machine."""
    input_dir = tmp_path_factory.mktemp("landed")
    write_with_edge_case_rows(data_root / "sf0.001", input_dir)

    def check_query(name):
        result_df = all_queries()[name](spark, str(input_dir))
        if name in SQL_STATEMENTS:
            assert_matches_sql(name, result_df, SQL_STATEMENTS[name], str(input_dir))
        else:
            assert result_df.collect()
        assert_scalable_plan(result_df)

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check_query, name)
        for name in (item.callspec.params["name"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_runs_on_edge_case_rows(comparisons, name):
    comparisons[name].result()
