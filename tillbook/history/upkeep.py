"""Maintenance jobs that repair or restructure stored tables and write results under `output`."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import date_id, parse_date_key
from tillbook.operators import versions
from tillbook.operators.joins import union_with_label
from tillbook.operators.scd import (
    START,
    has_stale_audit,
    is_current,
    scd2_close_audit,
    with_audit_columns,
)
from tillbook.plans.star import Mart, department_block
from tillbook.plans.warehouse import Warehouse
from tillbook.schemas import FACT_KEY, FACT_VALUES, PAIR_KEY, STORE_WEEK_ID_KEY
from tillbook.session import run_in_parallel
from tillbook.sizing import sized_for, repartition_large_splits
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table, write_table


def repair_close_audit(history: DataFrame, output: str) -> DataFrame:
    """Write the history with stale `update_date` values fixed and return the repaired versions."""
    stale_date = F.when(has_stale_audit(), F.col("update_date"))
    repaired = scd2_close_audit(history.withColumn("_stale_date", stale_date))
    return (
        _write_history(_partition_for_write(repaired), output)
        .filter(F.col("_stale_date").isNotNull())
        .select(
            *FACT_KEY,
            START,
            F.col("_stale_date").alias("old_update_date"),
            "update_date",
        )
    )


def compact_history(history: DataFrame, output: str) -> DataFrame:
    """Write the history without no-op versions and return it with a `merged_versions` column."""
    written = _write_history(versions.compact(history, FACT_KEY, FACT_VALUES), output)
    return written.withColumnRenamed("_merged_versions", "merged_versions")


def roll_back_last_run(history: DataFrame, output: str) -> DataFrame:
    """Write the history with its latest run rolled back and return it with a `reopened` flag.

    Removed versions are appended to `rolled_back` first, so that a failure cannot lose them.
    Versions already in that table are skipped, so a retry creates no duplicates.
    """
    restored, removed = versions.roll_back(history)
    archive = Table(history.sparkSession, f"{output}/rolled_back")
    with sized_for(history):
        archive.append(
            removed.subtract(archive.read()) if archive.exists() else removed
        )
    written = _write_history(_partition_for_write(restored), output)
    return written.withColumnRenamed("_reopened", "reopened")


def soft_delete_missing_keys(
    store_dim: DataFrame,
    history: DataFrame,
    sales: DataFrame,
    output: str,
    run_time: datetime,
    in_place: bool = False,
) -> DataFrame:
    """Soft-delete store-department pairs and close facts that are missing from staged `sales`.

    Builds retain missing keys so that an incomplete extract cannot empty the reports. Run this job
    only on an extract known to be complete. Returns each pair's flag and closed fact totals.

    Flags are stored in `store_dim_flagged` because builds reject a dimension with extra columns.
    Later runs start from these flags, so `update_date` changes only when a flag does. Set
    `in_place` if `history` is the table stored under `output`, to write only the closed versions.
    """
    flags_table = Table(history.sparkSession, f"{output}/store_dim_flagged")
    if flags_table.exists():
        store_dim = _with_stored_flags(store_dim, flags_table.read())
    source = sales.withColumn("date_id", date_id("store_date"))
    flagged = versions.flag_vanished(store_dim, source, PAIR_KEY, run_time)
    closed = versions.close_vanished(history, source, FACT_KEY, run_time)
    pairs, facts = run_in_parallel(
        history.sparkSession,
        partial(flags_table.replace, flagged),
        partial(
            _write_history, closed, output, F.col("_retired") if in_place else None
        ),
    )
    closed_totals = (
        facts.filter("_retired")
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("facts_closed"),
            F.sum("store_weekly_sales").alias("sales_closed"),
        )
    )
    return (
        pairs.select(*PAIR_KEY, "is_deleted", "update_date")
        .join(closed_totals, list(PAIR_KEY), "left")
        .fillna(0, ["facts_closed", "sales_closed"])
    )


def infer_missing_members(mart: Mart, output: str, run_time: datetime) -> DataFrame:
    """Write the store and date dimensions with inferred members for orphaned fact keys.

    An inferred store-department pair takes the maximum type and size of its store's other rows,
    and an inferred date is a non-holiday week. A later build overwrites either once it appears in
    the extract. Returns the inferred members with their current fact counts and sales.
    """

    def find_orphans(dimension: DataFrame, keys: list[str]) -> DataFrame:
        fact_totals = mart.fact_history.groupBy(*keys).agg(
            F.count_if(is_current()).alias("current_facts"),
            F.sum(F.when(is_current(), F.col("store_weekly_sales"))).alias(
                "current_sales"
            ),
        )
        return materialize(fact_totals.join(dimension, keys, "left_anti"))

    stores = mart.store_dim.groupBy("store_id").agg(
        F.max("store_type").alias("store_type"), F.max("store_size").alias("store_size")
    )
    date_cols = {"store_date": parse_date_key("date_id"), "isholiday": F.lit("N")}
    inferred = {
        "date_dim": find_orphans(mart.date_dim, ["date_id"])
        .withColumns(date_cols)
        .dropna(subset=list(date_cols)),
        "store_dim": find_orphans(mart.store_dim, list(PAIR_KEY)).join(
            stores, "store_id", "left"
        ),
    }
    for name, members in inferred.items():
        dimension = getattr(mart, name)
        placeholders = with_audit_columns(members, run_time).select(*dimension.columns)
        write_table(dimension.unionByName(placeholders), f"{output}/mart_{name}")
    return union_with_label(inferred).select(
        "table_name", *FACT_KEY, "current_facts", "current_sales"
    )


def split_store_dim(store_dim: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write and return separate `stores` and `departments` dimensions.

    A store's type and size come from its last updated row, with ties broken by lowest `dept_id`.
    """
    attributes = F.struct("store_type", "store_size")
    recency = F.struct("update_date", F.bitwise_not("dept_id"))
    audit = [
        F.min("insert_date").alias("insert_date"),
        F.max("update_date").alias("update_date"),
    ]
    stores = store_dim.groupBy("store_id").agg(
        *(
            F.max_by(attributes, recency)[name].alias(name)
            for name in ("store_type", "store_size")
        ),
        F.count("*").alias("departments"),
        *audit,
        (F.min(attributes) != F.max(attributes)).alias("rows_disagree"),
    )
    departments = store_dim.groupBy("dept_id").agg(F.count("*").alias("stores"), *audit)
    written = run_in_parallel(
        store_dim.sparkSession,
        partial(write_table, stores, f"{output}/stores"),
        partial(write_table, departments, f"{output}/departments"),
    )
    return tuple(written)


def store_week_table(spark: SparkSession, output: str) -> Table:
    """Return the aggregate table of fact row counts and sales per store and week."""
    return Table(spark, f"{output}/store_weeks", STORE_WEEK_ID_KEY)


def refresh_store_weeks(table: Table, facts: DataFrame) -> DataFrame:
    """Refresh a `store_week_table` from the given fact versions, writing only the changes.

    Returns the inserted, updated and deleted store-weeks with their old and new values.
    """
    keys = list(STORE_WEEK_ID_KEY)
    totals = facts.groupBy(*keys).agg(
        F.count("*").alias("fact_rows"),
        F.sum("store_weekly_sales").alias("weekly_sales"),
    )
    if not table.exists():
        written = table.replace(totals)
        return _diff_store_weeks(written.limit(0), written)

    changes = materialize(_diff_store_weeks(table.read(), totals))
    if not changes.isEmpty():
        is_deleted = F.col("action") == "delete"
        upserts = changes.filter(~is_deleted).select(*keys, "new_rows", "new_sales")
        table.upsert(
            upserts.toDF(*totals.columns), delete_keys=changes.filter(is_deleted)
        )
    return changes


def _partition_for_write(history: DataFrame) -> DataFrame:
    """Repartition large input splits of directly scanned history before the sorted write."""
    return repartition_large_splits(history, "store_id", department_block(), START)


def _write_history(
    history: DataFrame, output: str, changed: Column | None = None
) -> DataFrame:
    """Overwrite the history, or upsert only the `changed` versions, and return the rows written."""
    table = Warehouse(history.sparkSession, output).table("fact_history")
    with sized_for(history):
        return (
            table.replace(history)
            if changed is None
            else table.upsert(history.filter(changed))
        )


def _with_stored_flags(store_dim: DataFrame, flagged: DataFrame) -> DataFrame:
    """Join the stored soft-delete flags, preserving any newer `update_date` from a later build."""
    flags = flagged.select(
        *PAIR_KEY, "is_deleted", F.col("update_date").alias("flagged_at")
    )
    return (
        store_dim.drop("is_deleted")
        .join(flags, list(PAIR_KEY), "left")
        .withColumn("update_date", F.greatest("update_date", "flagged_at"))
        .drop("flagged_at")
        .fillna({"is_deleted": False})
    )


def _diff_store_weeks(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    keys = list(STORE_WEEK_ID_KEY)
    old_cols = ["old_rows", "old_sales"]
    new_cols = ["new_rows", "new_sales"]
    action = (
        F.when(F.isnull("old_rows"), "insert")
        .when(F.isnull("new_rows"), "delete")
        .when(F.struct(*old_cols) != F.struct(*new_cols), "update")
    )
    return (
        old_totals.toDF(*keys, *old_cols)
        .join(new_totals.toDF(*keys, *new_cols), keys, "full")
        .select(*keys, action.alias("action"), *old_cols, *new_cols)
        .filter(F.col("action").isNotNull())
    )
