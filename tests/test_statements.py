"""Compare each query with its reference SQL on the supplied, messy and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from slidetally.operators import skew
from slidetally.queries import QUERIES
from slidetally.statements import get_query_sql
from tests.support import assert_matches_sql, run_duckdb_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
FORCE_HOT_KEY_SETTINGS = {"_SAMPLED_SHARE": 1.0, "_HOT_KEY_ROWS": 2}


def compare(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert_matches_sql(
        result_df, QUERIES[name], folder, name == "renderer_revision_comparison"
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", params=["small", "messy", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset and yield their futures by query name.

    Comparisons run in a thread pool because each spends most of its time waiting. The messy
    dataset is forced onto the large-table code paths: salted joins and sorts split into blocks.
    """
    folder = request.getfixturevalue(request.param)
    session = spark.newSession()
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "messy":
            session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
            for setting, value in FORCE_HOT_KEY_SETTINGS.items():
                patch.setattr(skew, setting, value)
        yield {
            name: pool.submit(compare, session, name, folder) for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_for_messy_tables(messy, name):
    assert run_duckdb_sql(messy, get_query_sql(QUERIES[name])).num_rows > 0


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty, name
):
    assert QUERIES[name](spark, empty).collect() == []
