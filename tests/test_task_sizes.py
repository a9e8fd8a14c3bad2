"""Test that task count scales with input size, even with few configured shuffle partitions."""

from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    row_multiset,
    get_peak_task_memory,
    get_max_task_shuffle_rows,
    rows,
    settings,
    write_tables,
)
from tillbook.catalog import all_queries
from tillbook.operators.groups import MAX_GROUP_ROWS_SETTING
from tillbook.operators.screening import (
    accepted,
    get_duplicate_keys,
    validate_keys,
    write_key_validation,
)
from tillbook.sizing import TASK_BYTES_SETTING, sized_for, repartition_large_splits

STORES, DEPARTMENTS = range(40), range(5)
WEEKS = [date(2021, 1, 1) + timedelta(weeks=n) for n in range(30)]
FACT_ROW_COUNT = len(STORES) * len(DEPARTMENTS) * len(WEEKS)
PAIR_QUERIES = ["holiday_lift", "recommend_departments", "smoothed_sales_forecast"]


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory) -> str:
    """Write a synthetic retail dataset with sales for every store, department and week."""
    ts = datetime(2022, 1, 1)
    date_ids = {week: f"{week:%Y%m%d}" for week in WEEKS}
    sales = list(enumerate(product(STORES, DEPARTMENTS, WEEKS), 1))
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        raw_stores=[(store, "A", 10) for store in STORES],
        raw_sales=[(*key, amount, False) for amount, key in sales],
        raw_features=[(*key, *[1] * 9, False) for key in product(STORES, WEEKS)],
        mart_date_dim=[
            (date_ids[week], week, "NY"[week.day == 5], ts, ts) for week in WEEKS
        ],
        mart_store_dim=[
            (*pair, "A", 10, ts, ts) for pair in product(STORES, DEPARTMENTS)
        ],
        mart_fact_history=[
            (
                store,
                dept,
                date_ids[week],
                10,
                amount,
                *[1] * 9,
                ts,
                ts,
                ts,
                "9999-12-31",
            )
            for amount, (store, dept, week) in sales
        ],
    )


def single_partition_settings(data_dir: str, tasks: int = 6) -> dict[str, str]:
    """Return settings with one shuffle partition and a task size of 1/`tasks` of the sales file."""
    return {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        TASK_BYTES_SETTING: str(
            Path(data_dir, "raw_sales.parquet").stat().st_size // tasks
        ),
    }


@pytest.mark.parametrize("name", ["close_audit_repair", "rollback_last_run"])
def test_history_rewrite_sorts_in_small_partitions(
    spark, chain_dir, tmp_path, out, name
):
    history = pq.read_table(f"{chain_dir}/mart_fact_history.parquet")
    start_dates = [datetime(2022, 1, 1)] * (FACT_ROW_COUNT - 1) + [datetime(2022, 1, 2)]
    history = history.drop_columns("vrsn_start_date").append_column(
        "vrsn_start_date", [start_dates]
    )
    pq.write_table(history, tmp_path / "mart_fact_history.parquet", row_group_size=300)
    with settings(spark, single_partition_settings(chain_dir, tasks=16)):
        all_queries()[name](spark, str(tmp_path), out)
    files = Path(out, "mart_fact_history").rglob("*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert (
        sum(row_counts) >= FACT_ROW_COUNT - 1 and max(row_counts) < FACT_ROW_COUNT / 6
    )


def test_aqe_does_not_coalesce_sized_partitions(spark):
    keys_df = spark.range(0, 120_000, 1, 1)
    coalesce_settings = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        TASK_BYTES_SETTING: str(10_000 * 8),
    }
    with settings(spark, coalesce_settings), sized_for(keys_df):
        counts_df = (
            keys_df.selectExpr("id + 1 AS k").repartition("k").groupBy("k").count()
        )
        run_query = counts_df.write.format("noop").mode("append").save
        assert 0 < get_max_task_shuffle_rows(spark, run_query) < 25_000


def test_key_validation_bounds_task_memory_for_large_row_group(spark, tmp_path, out):
    path = tmp_path / "keys.parquet"
    row_count = 6_000_000
    column = pa.chunked_array([pa.array(range(row_count)), [7, None, None]])
    pq.write_table(
        pa.table({"k": column, "v": column}), path, row_group_size=2 * row_count
    )
    raw_df = spark.read.parquet(str(path))
    results = []

    def run_validation() -> None:
        with sized_for(raw_df):
            results.append(write_key_validation(validate_keys(raw_df, ["k"]), out))

    assert 0 < get_peak_task_memory(spark, run_validation) < 40 * row_count
    assert rows(get_duplicate_keys(results[0], ["k"])) == row_multiset(
        (7, 2), (None, 2)
    )
    assert accepted(results[0]).count() == row_count


def test_small_row_groups_are_not_shuffled(spark, tmp_path):
    path = tmp_path / "keys.parquet"
    pq.write_table(pa.table({"k": range(FACT_ROW_COUNT)}), path, row_group_size=300)
    keys_df = spark.read.parquet(str(path))
    with settings(spark, {TASK_BYTES_SETTING: str(path.stat().st_size // 16)}):
        assert repartition_large_splits(keys_df, "k") is keys_df
        assert repartition_large_splits(keys_df.filter("k < 0"), "k").isEmpty()


@pytest.mark.parametrize("name", PAIR_QUERIES)
def test_tasks_stay_small_when_group_exceeds_row_limit(spark, chain_dir, name):
    def run_query() -> None:
        all_queries()[name](spark, chain_dir).write.format("noop").mode("append").save()

    with settings(
        spark,
        single_partition_settings(chain_dir)
        | {MAX_GROUP_ROWS_SETTING: str(len(WEEKS) - 1)},
    ):
        assert 0 < get_max_task_shuffle_rows(spark, run_query) < FACT_ROW_COUNT / 2


def written_file_sizes(
    spark, data_dir: str, query_name: str, output_dir: str
) -> list[int]:
    """Run a job and return the row count of each history file. Each file is sorted by one task."""
    input_bytes = Path(data_dir, "mart_fact_history.parquet").stat().st_size
    with settings(spark, {TASK_BYTES_SETTING: str(input_bytes // 12)}):
        all_queries()[query_name](spark, data_dir, output_dir)
    files = Path(output_dir, "mart_fact_history").rglob("*.parquet")
    return [pq.read_metadata(file).num_rows for file in files]


@pytest.fixture(scope="module")
def one_row_group_dir(tmp_path_factory) -> str:
    """Write a synthetic history of one week, with a new version per run, in a single row group."""
    run_times = [datetime(2022, 1, 1) + timedelta(days=n) for n in range(len(WEEKS))]
    intervals = zip(run_times, [*run_times[1:], "9999-12-31"], strict=True)
    return write_tables(
        tmp_path_factory.mktemp("one_row_group"),
        raw_stores=[],
        raw_sales=[],
        raw_features=[],
        mart_fact_history=[
            (store, dept, 20210101, 10, amount, *[1] * 9, start, start, start, end)
            for amount, (store, dept, (start, end)) in enumerate(
                product(STORES, DEPARTMENTS, intervals)
            )
        ],
    )


@pytest.mark.parametrize("name", ["close_audit_repair", "rollback_last_run"])
def test_large_row_group_is_rewritten_as_multiple_files(
    spark, one_row_group_dir, out, name
):
    removed_count = len(STORES) * len(DEPARTMENTS) if name == "rollback_last_run" else 0
    row_counts = written_file_sizes(spark, one_row_group_dir, name, out)
    assert (
        sum(row_counts) == FACT_ROW_COUNT - removed_count
        and max(row_counts) < FACT_ROW_COUNT / 6
    )


def test_rollback_retry_compares_removed_versions_in_small_tasks(spark, chain_dir, out):
    def run_rollback() -> None:
        all_queries()["rollback_last_run"](spark, chain_dir, out)

    with settings(spark, single_partition_settings(chain_dir)):
        run_rollback()
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            assert (
                0 < get_max_task_shuffle_rows(spark, run_rollback) < FACT_ROW_COUNT / 2
            )
