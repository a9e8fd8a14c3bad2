import json
from bisect import bisect_left, bisect_right
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from tests.golden import FEATURES, SALES, STORES
from tests.support import row_multiset, create_df, rows, run_sql
from tillbook.quality import queries, sketches
from tillbook.sources.tables import Table
from tillbook.specs import load_specification


def failures(results_df) -> dict[str, int]:
    return {
        f"{row.model}.{row.test}": row.failures
        for row in results_df.collect()
        if not row.passed
    }


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_column_profile_is_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profile = queries.approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 20
    for table, column, row_count, null_count, estimate in profile:
        sql = f'SELECT count(*), count("{column}"), count(DISTINCT "{column}") FROM {table}'
        total, non_null, distinct = run_sql(data_dir, sql).to_pylist()[0].values()
        assert (row_count, null_count) == (total, total - non_null)
        assert is_close_count(estimate, distinct) and (estimate == 0) == (distinct == 0)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_active_pairs_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = run_sql(data_dir, load_specification("exact_active_pairs")).to_pylist()
    result = queries.approx_active_pairs(spark, data_dir).collect()
    estimates = {row.store_date: row for row in result}
    assert set(estimates) == {row["store_date"] for row in exact_rows}
    for row in exact_rows:
        for column in ("active_stores", "active_pairs"):
            assert is_close_count(estimates[row["store_date"]][column], row[column])


def test_quantiles_are_observed_group_values_within_rank_tolerance(spark):
    large_group_df = spark.range(100_000, numPartitions=4).selectExpr(
        "id AS store",
        "1L AS dept",
        "DATE'2021-01-01' AS date",
        "id * 7919 % 30011 - 500 AS amount",
    )
    small_group_rows = [
        (1, 2, "2021-01-01", amount, None)
        for amount in ("9999999999999999.99", "-0.01", None)
    ]
    sales_df = create_df(spark, "raw_sales", *small_group_rows).unionByName(
        large_group_df.withColumn(
            "weekly_sales", F.col("amount").cast("decimal(18,2)")
        ),
        True,
    )
    amounts_df = sales_df.groupBy("dept").agg(
        F.sort_array(F.collect_list("weekly_sales"))
    )
    amounts_by_dept = dict(amounts_df.collect())
    quantiles = sketches.sales_quantiles(sales_df).collect()
    assert len(quantiles) == 10
    for row in quantiles:
        dept_amounts = amounts_by_dept[row.dept]
        min_rank = bisect_left(dept_amounts, row.amount) + 1
        max_rank = bisect_right(dept_amounts, row.amount)
        target_rank = len(dept_amounts) * row.pct / 100
        tolerance = len(dept_amounts) / 200 + 1
        assert row.row_count == len(dept_amounts)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def collect_violations(
    spark, output_dir: str, model: str, test_name: str, *columns: str
):
    violations_df = (
        Table(spark, f"{output_dir}/violations/{model}")
        .read()
        .filter(F.col("test") == test_name)
    )
    violations = (
        (json.loads(row.violation), row.failures) for row in violations_df.collect()
    )
    return row_multiset(
        *(
            (*(record[name] for name in columns), failure_count)
            for record, failure_count in violations
        )
    )
