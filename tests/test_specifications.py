"""Test that each query with a SQL specification returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    SMALL_TASK_SETTINGS,
    assert_same_table,
    physical_plan,
    run_sql,
    settings,
)
from tillbook.catalog import all_queries
from tillbook.specs import has_specification, load_specification

QUERIES = all_queries()
QUERIES_WITH_SPECS = [name for name in QUERIES if has_specification(name)]
SORTED_REPORTS = {
    "sales_by_store_holiday",
    "sales_by_temperature_year",
    "sales_by_temperature_band",
    "sales_by_store_size",
    "sales_by_type_month",
    "markdowns_by_year_store",
    "sales_by_store_type",
    "fuel_price_by_year",
    "sales_by_date",
    "sales_by_cpi",
    "sales_by_department",
}
GROUP_SPLITTING_QUERIES = [
    "allocate_markdowns",
    "check_version_intervals",
    "compact_history",
    "department_week_index",
    "pair_abc_classes",
    "sales_by_markdown_decile",
    "sales_by_store_type",
    "sales_outliers",
    "sales_with_store_as_of",
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in physical_plan(result_df)
    ]
    actual = result_df.toArrow()
    if name in QUERIES_WITH_SPECS:
        expected = run_sql(data_dir, load_specification(name))
        assert_same_table(actual, expected, ordered=name in SORTED_REPORTS)


@pytest.fixture(scope="class")
def outcomes(request, spark):
    """Run the selected checks concurrently, since each is mostly idle on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


class TestEveryQuery:
    @pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
    @pytest.mark.parametrize("name", QUERIES)
    def test_runs_and_matches_specification(self, outcomes, name, tables):
        outcomes[name, tables].result()


class TestGroupsThatOutgrowATask:
    @pytest.fixture(scope="class", autouse=True)
    @classmethod
    def tiny_tasks(cls, spark):
        with settings(spark, SMALL_TASK_SETTINGS):
            yield

    @pytest.mark.parametrize("tables", ["odd_dir"])
    @pytest.mark.parametrize("name", GROUP_SPLITTING_QUERIES)
    def test_splitting_groups_across_tasks_preserves_results(
        self, outcomes, name, tables
    ):
        outcomes[name, tables].result()
