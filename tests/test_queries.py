"""Run each catalog query on sample, edge-case and empty data and compare with any reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from offerlens.plans import catalog, reference_sql
from tests.comparison import assert_same_rows, run_sql

QUERIES = catalog()

# Plan nodes that compare every pair of rows or serialize rows to Python workers.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def run(spark, name, folder):
    result = QUERIES[name](spark, folder)
    return result.toArrow(), result._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["dataset"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (dataset, name): pool.submit(
            run, spark, name, request.getfixturevalue(f"{dataset}_folder")
        )
        for dataset, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["odd", "empty", "sample"])
def test_query(request, outcomes, dataset, name):
    result, plan = outcomes[dataset, name].result()
    assert not [node for node in UNSCALABLE_OPERATORS if node in plan]
    assert result.num_rows or dataset == "empty"
    if statement := reference_sql(QUERIES[name]):
        assert_same_rows(
            result, run_sql(statement, request.getfixturevalue(f"{dataset}_folder"))
        )
