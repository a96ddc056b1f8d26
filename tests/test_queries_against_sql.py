"""Check that every query with reference SQL returns the same rows and types as that SQL in DuckDB.

Each query runs on three datasets: sample tables, skewed and dirty tables with cluster-like settings,
and tables with nulls in every nullable column.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clinicmart.catalog import discover_queries
from clinicmart.session import session_settings
from clinicmart.sqltext import has_sql, load_sql
from tests.awkward_tables import make_null_tables
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    get_executed_plan,
    store_tables,
)

QUERIES = {name: query for name, query in discover_queries().items() if has_sql(name)}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

pytestmark = pytest.mark.filterwarnings(
    "ignore::clinicmart.operators.columns.MissingColumnWarning"
)


def compare(spark, name, folder, settings):
    with session_settings(spark, settings):
        result = QUERIES[name](spark, folder)
        assert_matches_sql(result, load_sql(name), folder)
    plan = get_executed_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir, tmp_path_factory):
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""
    nulls_dir = store_tables(tmp_path_factory.mktemp("blank"), make_null_tables())
    inputs = {
        "sample": (data_dir, {}),
        "awkward": (awkward_dir, CLUSTER_LIKE_SETTINGS),
        "blank": (nulls_dir, {}),
    }
    # Run one stream up front: PySpark's initialization on the first stream is not thread-safe.
    QUERIES["stream_cohort_activity"](spark, nulls_dir)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(compare, spark.newSession(), name, *inputs[tables])
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "blank"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
