"""Check that each catalog query with reference SQL matches its result and avoids operators that do not scale."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_same_table, get_physical_plan, run_sql
from tillwise.plans import sql
from tillwise.plans.catalog import QUERIES

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def outcomes(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since a single query on small inputs leaves most cores idle."""
    sessions = {"sample_dir": spark, "awkward_dir": spark.newSession()}
    for setting in LARGE_DATA_CONF.items():
        sessions["awkward_dir"].conf.set(*setting)
    input_dirs = {inputs: request.getfixturevalue(inputs) for inputs in sessions}

    def run_query(name: str, inputs: str):
        result_df = QUERIES[name](sessions[inputs], input_dirs[inputs])
        return get_physical_plan(result_df), result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["inputs"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql.names()])
@pytest.mark.parametrize("inputs", ["awkward_dir", "sample_dir"])
def test_query_matches_reference_sql(request, outcomes, name, inputs):
    plan, result = outcomes[name, inputs].result()
    assert_same_table(
        result, run_sql(sql.build_statement(name), request.getfixturevalue(inputs))
    )
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
