"""Test that a hot key with a third of all rows is spread across tasks without AQE skew handling."""

from datetime import datetime, timedelta

import pytest

from tests.golden import FEATURES
from tests.support import get_max_task_shuffle_rows, settings, write_tables
from tillbook.catalog import all_queries
from tillbook.operators.groups import MAX_GROUP_ROWS_SETTING

ROWS, HOT_ROWS, STORES = 18_000, 6_000, 300
NO_SKEW_HANDLING_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
    MAX_GROUP_ROWS_SETTING: "1000",
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Write skewed input tables and return their directory.

    Store 0 has a third of the sales rows, and one of its keys has a third of the fact
    versions and feed messages.
    """
    sales, history, feed = [], [], []
    for n in range(ROWS):
        store, dept = (0, 0) if n < HOT_ROWS else (1 + n % STORES, n // STORES)
        ts = datetime(2022, 1, 1) + timedelta(seconds=n)
        sales.append((store, dept or n, "2010-12-31", 1, True))
        history.append(
            (store, dept, 20101231, 1, n, *[None] * 9, ts, ts, ts, "9999-12-31")
        )
        feed.append((n, store, dept, "2010-12-31", n, True, ts, ts))
    audit_timestamps = datetime(2022, 1, 1), datetime(2022, 1, 1)
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        raw_stores=[(store, "A", 1) for store in range(STORES + 1)],
        raw_sales=sales,
        raw_features=FEATURES,
        mart_date_dim=[(20101231, "2010-12-31", "Y", *audit_timestamps)],
        mart_store_dim=[
            (*pair, "A", 1, *audit_timestamps) for pair in {row[:2] for row in history}
        ],
        mart_fact_history=history,
        sales_feed=feed,
    )


@pytest.mark.parametrize("name", ["fact_source"])
def test_hot_key_is_distributed_across_tasks(spark, skewed_dir, name):
    def run_query() -> None:
        all_queries()[name](spark, skewed_dir).write.format("noop").mode(
            "append"
        ).save()

    with settings(spark, NO_SKEW_HANDLING_SETTINGS):
        assert 0 < get_max_task_shuffle_rows(spark, run_query) < 0.6 * HOT_ROWS
