from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from tests.golden import SALES, STORES
from tests.support import rows
from tillbook.history import queries, upkeep
from tillbook.operators.scd import current_versions
from tillbook.plans.staging import read_staged
from tillbook.plans.star import Mart, read_history
from tillbook.quality.mart_audits import check_fact_orphans, check_version_intervals
from tillbook.schemas import FACT_KEY
from tillbook.sources.tables import Table, scan_source


def test_audit_date_repair_is_idempotent(spark, odd_dir, out):
    assert not queries.close_audit_repair(spark, odd_dir, out).isEmpty()
    assert queries.close_audit_repair(spark, out, out).isEmpty()
    before_df, after_df = (
        read_history(spark, path).drop("update_date") for path in (odd_dir, out)
    )
    assert rows(after_df) == rows(before_df)


def test_compacted_history_has_valid_schema_and_no_gaps_or_overlaps(
    spark, odd_dir, out
):
    merged_count = (
        queries.compact_history(spark, odd_dir, out)
        .agg(F.sum("merged_versions"))
        .first()[0]
    )
    assert merged_count == read_history(spark, odd_dir).count()
    compacted_df = scan_source(spark, out, "mart_fact_history", verify=True)
    assert (
        check_version_intervals(compacted_df, FACT_KEY)
        .filter("problem != 'not_positive'")
        .isEmpty()
    )


def test_rollback_archives_removed_versions_exactly_once(spark, odd_dir, out):
    queries.rollback_last_run(spark, odd_dir, out)
    with patch.object(Table, "replace", side_effect=OSError), pytest.raises(OSError):
        queries.rollback_last_run(spark, out, out)
    queries.rollback_last_run(spark, out, out)
    removed_df = Table(spark, f"{out}/rolled_back").read()
    key = [*FACT_KEY, "vrsn_start_date"]
    assert len(rows(removed_df, "vrsn_start_date")) == 2
    remaining_rows = rows(read_history(spark, out), *key)
    assert remaining_rows + rows(removed_df, *key) == rows(
        read_history(spark, odd_dir), *key
    )


def test_soft_delete_missing_keys_is_idempotent(spark, odd_dir, out):
    sales = read_staged(spark, odd_dir, "sales").filter("dept_id != 5")
    tables = scan_source(spark, odd_dir, "mart_store_dim"), read_history(spark, odd_dir)
    snapshots, closed_counts = [], []
    for day in (1, 2):
        deleted_df = upkeep.soft_delete_missing_keys(
            *tables, sales, out, datetime(2024, 1, day)
        )
        tables = Table(spark, f"{out}/store_dim_flagged").read(), read_history(
            spark, out
        )
        snapshots.append([rows(table) for table in tables])
        closed_counts.append(deleted_df.agg(F.sum("facts_closed")).first()[0])
    assert snapshots[0] == snapshots[1]
    assert closed_counts[0] > 0 and closed_counts[1] == 0
    assert {row.dept_id for row in tables[0].filter("is_deleted").collect()} == {5}
    assert tables[1].count() == read_history(spark, odd_dir).count()


def test_split_store_dim_writes_departments_table(spark, odd_dir, out):
    queries.split_store_dim(spark, odd_dir, out)
    expected_df = (
        scan_source(spark, odd_dir, "mart_store_dim").groupBy("dept_id").count()
    )
    assert rows(Table(spark, f"{out}/departments").read(), "dept_id", "stores") == rows(
        expected_df
    )


def test_store_week_refresh_matches_full_rebuild(spark, odd_dir, out):
    history = read_history(spark, odd_dir)
    table = upkeep.store_week_table(spark, out)
    upkeep.refresh_store_weeks(table, history.filter("store_id != 1"))
    facts = current_versions(history).filter("store_id != 2")
    changes = upkeep.refresh_store_weeks(table, facts)
    assert {row.action for row in changes.collect()} == {"insert", "update", "delete"}
    rebuilt_df = facts.groupBy("store_id", "date_id").agg(
        F.count("*"), F.sum("store_weekly_sales")
    )
    assert rows(table.read()) == rows(rebuilt_df)
