"""Validate keys and deduplicate a table to one row per key, as a merge requires."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.values import all_of, any_null, is_constant
from tillbook.operators.groups import split_duplicate_candidates
from tillbook.operators.joins import is_broadcastable, join_salted, split_by_key_bitmap
from tillbook.sizing import task_count
from tillbook.sources.parquet import read_parquet
from tillbook.sources.scratch import materialize

NULL_KEY = "null_key"
CONFLICTING_ROWS = "conflicting_rows"

_AGREED = "_agreed"
_ROWS = "_rows"
_REPEATED = "_repeated"


def validate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, flagged as valid if the key has no nulls and its rows are identical.

    `accepted` and `get_rejected_rows` read the result; materialize it first if both are needed.
    Validation is a single aggregation, so a hot key's rows are combined before the shuffle. In a
    large table, rows whose key is known to be unique bypass the aggregation.
    """
    if is_broadcastable(df):
        return _compare_duplicates(df, keys)
    unique_rows, duplicate_candidates = split_duplicate_candidates(df, keys)
    validation_cols = {
        _AGREED: ~any_null(keys),
        _ROWS: F.lit(1).cast("bigint"),
        _REPEATED: F.lit(False),
    }
    return unique_rows.withColumns(validation_cols).unionByName(
        _compare_duplicates(duplicate_candidates, keys)
    )


def _compare_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            (~any_null(keys) & all_of(is_constant(name) for name in value_cols)).alias(
                _AGREED
            ),
            *(F.max(name).alias(name) for name in value_cols),
            F.count("*").alias(_ROWS),
        )
        .select(*df.columns, _AGREED, _ROWS, (F.col(_ROWS) > 1).alias(_REPEATED))
    )


def write_key_validation(validation_df: DataFrame, path: str) -> DataFrame:
    """Write validation results with duplicate keys in their own partition, for partition pruning.

    A partitioned write sorts all rows of a split, so a large table is written one partition at a
    time.
    """
    if task_count(validation_df) <= 1:
        validation_df.write.partitionBy(_REPEATED).parquet(path)
    else:
        for partition in (f"{_REPEATED}=false", f"{_REPEATED}=true"):
            validation_df.filter(partition).drop(_REPEATED).write.parquet(
                f"{path}/{partition}"
            )
    return read_parquet(validation_df.sparkSession, path, schema=validation_df.schema)


def accepted(validation_df: DataFrame) -> DataFrame:
    """Return one row per valid key. Conflicting rows are dropped, as the correct one is unknown."""
    return validation_df.filter(_AGREED).drop(_AGREED, _ROWS, _REPEATED)


def get_duplicate_keys(validation_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their `row_count`. Nulls are grouped together."""
    return validation_df.filter(_REPEATED).select(
        *keys, F.col(_ROWS).alias("row_count")
    )


def summarize_key_validation(
    validation_df: DataFrame, *column_sets: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute each column set's distinct accepted values and the input `row_count` in one pass.

    A row for one grouping set has nulls in the columns of the others.
    """
    grouping_sets = [[_AGREED, *columns] for columns in column_sets]
    grouping_cols = dict.fromkeys(name for columns in grouping_sets for name in columns)
    summary = materialize(
        validation_df.groupingSets(grouping_sets, *grouping_cols).agg(
            F.sum(_ROWS).alias(_ROWS)
        )
    )
    row_count = F.expr(f"sum({_ROWS}) DIV {len(grouping_sets)}").alias("row_count")
    return accepted(summary), summary.agg(row_count)


def get_rejected_rows(
    df: DataFrame, keys: Sequence[str], validation_df: DataFrame
) -> DataFrame:
    """Return the rows of `df` with a null key or conflicting duplicates, along with a `reason`."""
    # Conflicts are usually few. Materializing gives Spark their size, so it can avoid shuffling
    # `df` a second time.
    conflicts = materialize(
        validation_df.filter(F.col(_REPEATED) & ~F.col(_AGREED)).select(*keys, _ROWS)
    )
    if not is_broadcastable(conflicts):
        # Shuffle only the rows that have a possible conflict or a null key.
        unmatched, candidates = split_by_key_bitmap(df, conflicts, keys)
        df = candidates.unionByName(unmatched.filter(any_null(keys)))
    joined = join_salted(df, conflicts, keys, F.struct(*df.columns), "left")
    reason = F.when(any_null(keys), NULL_KEY).when(F.isnotnull(_ROWS), CONFLICTING_ROWS)
    return joined.select(*df.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by `order_cols`. Also works on streaming DataFrames."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
