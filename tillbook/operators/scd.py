"""Slowly changing dimensions (SCD): Type 1 overwrites a key's row, Type 2 keeps every version.

Sources must have one row per key, no nulls in key columns (see `screening`) and no audit columns.
Tracked columns are compared directly with null-safe equality, because a row hash would miss a
value that moves to an adjacent null column. Keys missing from the source are retained.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import timestamp_ntz_literal, format_timestamp
from tillbook.functions.values import all_of
from tillbook.operators.groups import (
    Groups,
    SmallGroups,
    apply_by_group_size,
    groups_fit_tasks,
    max_group_rows,
)
from tillbook.operators.joins import join_null_safe
from tillbook.sizing import repartition_large_splits

START, END = "vrsn_start_date", "vrsn_end_date"
# Sentinel end date for a version that is still current.
OPEN_END = datetime(9999, 12, 31)

# Column holding each key's merge outcome, set on exactly one row per key.
OUTCOME = "_outcome"
OUTCOMES = ("inserted", "changed", "unchanged", "kept")
# True for rows of a merge result that are new or modified relative to the stored table.
DIFFERS = "_differs"


def with_audit_columns(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set `insert_date` and `update_date` to the run time."""
    return df.withColumns(
        {
            "insert_date": timestamp_ntz_literal(run_time),
            "update_date": timestamp_ntz_literal(run_time),
        }
    )


def is_current() -> Column:
    """True for a version that has not been closed."""
    return F.col(END) == timestamp_ntz_literal(OPEN_END)


def current_versions(history: DataFrame) -> DataFrame:
    """Return the versions that have not been closed."""
    return history.where(is_current())


def key_versions_fit_tasks(history: DataFrame) -> bool:
    """Return whether each key's versions are guaranteed to fit in a task, without per-key counts.

    A key has at most one version per start time, and batch runs produce few distinct start times.
    """
    return history.select(START).distinct().count() <= max_group_rows(
        history.sparkSession
    )


def has_stale_audit() -> Column:
    """True for a closed version whose `update_date` is earlier than its end date."""
    return (F.col(END) < timestamp_ntz_literal(OPEN_END)) & (
        F.col("update_date") < F.col(END)
    )


def with_end_as_text(history: DataFrame) -> DataFrame:
    """Format the end date as a string, since pandas timestamps cannot represent `OPEN_END`."""
    return history.withColumn(END, format_timestamp(END))


def outcome_counts() -> list[Column]:
    """Return aggregates counting a merge result's keys by outcome and its rows as `rows_after`."""
    counts = [F.count_if(F.col(OUTCOME) == name).alias(name) for name in OUTCOMES]
    return [*counts, F.count("*").alias("rows_after")]


def scd1_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the source rows that a Type 1 merge would insert or update."""
    return join_null_safe(source, target, [*keys, *tracked_cols], "left_anti")


def scd1_merge(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Upsert `source` into a dimension and return all its rows, with `OUTCOME` and `DIFFERS`.

    A changed row takes the source's values and the run time as `update_date`, and keeps its
    `insert_date`. Without a target every row is inserted.
    """
    if target is None:
        return _mark_all_inserted(with_audit_columns(source, run_time))

    value_cols = [name for name in source.columns if name not in keys]
    stored = target.withColumn("_stored", F.lit(True))
    incoming = source.select(*keys, F.struct(*value_cols).alias("_new"))
    outcome = _outcome(
        is_stored=F.col("_stored").isNotNull(),
        in_source=F.col("_new").isNotNull(),
        is_same=all_of(
            F.col(name).eqNullSafe(F.col("_new")[name]) for name in tracked_cols
        ),
    )
    is_inserted = F.col(OUTCOME) == "inserted"
    is_upserted = F.col(OUTCOME).isin("inserted", "changed")
    run_timestamp = timestamp_ntz_literal(run_time)

    def update_when(name: str, condition: Column, value: Column) -> Column:
        return F.when(condition, value).otherwise(F.col(name)).alias(name)

    return (
        stored.join(incoming, list(keys), "full")
        .withColumn(OUTCOME, outcome)
        .select(
            *keys,
            *(
                update_when(name, is_upserted, F.col("_new")[name])
                for name in value_cols
            ),
            update_when("insert_date", is_inserted, run_timestamp),
            update_when("update_date", is_upserted, run_timestamp),
            OUTCOME,
            is_upserted.alias(DIFFERS),
        )
    )


def scd2_initial(source: DataFrame, run_time: datetime) -> DataFrame:
    """Open a version for every source row."""
    validity = {
        START: timestamp_ntz_literal(run_time),
        END: timestamp_ntz_literal(OPEN_END),
    }
    return with_audit_columns(source, run_time).withColumns(validity)


def scd2_snapshot(
    history: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    run_time: datetime,
    cluster_key: Column | None = None,
) -> DataFrame:
    """Merge a snapshot into a Type 2 history and return all versions, with `OUTCOME` and `DIFFERS`.

    A source row opens a version unless its key has current versions that all match it. Opening
    one closes all the key's current versions, which also repairs a key that had several.

    Current versions and source rows are compared in a single shuffle. Closed versions are not
    shuffled unless their row groups are too large for a task. `cluster_key`, an expression over
    the keys, determines which keys are co-located in that shuffle and therefore in the output
    files. If a cluster is too large for a task, rows are partitioned by key instead.
    """
    new_versions = scd2_initial(source, run_time)
    cluster_key = F.xxhash64(*keys) if cluster_key is None else cluster_key
    if history is None:
        return _mark_all_inserted(
            _repartition_by_cluster(new_versions, cluster_key).drop("_cluster")
        )

    is_incoming = F.col("_incoming")
    outcome = F.col(OUTCOME)
    tracked_values = F.struct(*tracked_cols)

    def classify_changes(df: DataFrame, groups: Groups) -> DataFrame:
        with_key_stats = groups.totals(
            df,
            _first_start=F.min(F.when(~is_incoming, F.col(START))),
            _in_source=F.max(is_incoming),
            _least=F.min(tracked_values),
            _greatest=F.max(tracked_values),
        )
        is_same = F.col("_least") == F.col("_greatest")
        key_outcome = _outcome(
            F.isnotnull("_first_start"), F.col("_in_source"), is_same
        )
        return with_key_stats.withColumn(OUTCOME, key_outcome)

    current = current_versions(history).withColumn("_incoming", F.lit(False))
    combined = current.unionByName(new_versions.withColumn("_incoming", F.lit(True)))
    if groups_fit_tasks(current, cluster_key):
        classified = classify_changes(
            _repartition_by_cluster(combined, cluster_key),
            SmallGroups("_cluster", *keys),
        )
    else:
        classified = apply_by_group_size(combined, keys, classify_changes)

    should_close = ~is_incoming & (outcome == "changed")
    is_outcome_row = is_incoming | (
        ~should_close & (F.col(START) == F.col("_first_start"))
    )
    is_redundant = is_incoming & (outcome == "unchanged")
    # A corrected rerun at the same run time replaces its own version to keep start dates unique.
    is_replaced = should_close & (F.col(START) == timestamp_ntz_literal(run_time))
    merged = (
        classified.where(~is_redundant & ~is_replaced)
        .withColumn(
            END,
            F.when(should_close, timestamp_ntz_literal(run_time)).otherwise(F.col(END)),
        )
        .withColumns(
            {
                OUTCOME: F.when(is_outcome_row, outcome),
                DIFFERS: is_incoming | should_close,
            }
        )
        .select(*new_versions.columns, OUTCOME, DIFFERS)
    )
    closed = repartition_large_splits(history.where(~is_current()), cluster_key, START)
    previously_closed = closed.withColumn(DIFFERS, has_stale_audit())
    return scd2_close_audit(
        merged.unionByName(previously_closed, allowMissingColumns=True)
    )


def scd2_close_audit(history: DataFrame) -> DataFrame:
    """Advance each closed version's stale `update_date` to its end date. This is idempotent."""
    update_date = F.when(has_stale_audit(), F.col(END)).otherwise(F.col("update_date"))
    return history.withColumn("update_date", update_date)


def _mark_all_inserted(df: DataFrame) -> DataFrame:
    return df.withColumns({OUTCOME: F.lit("inserted"), DIFFERS: F.lit(True)})


def _repartition_by_cluster(df: DataFrame, cluster_key: Column) -> DataFrame:
    return df.withColumn("_cluster", cluster_key).repartition("_cluster")


def _outcome(is_stored: Column, in_source: Column, is_same: Column) -> Column:
    return (
        F.when(~is_stored, "inserted")
        .when(~in_source, "kept")
        .when(is_same, "unchanged")
        .otherwise("changed")
    )
