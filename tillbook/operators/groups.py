"""Window calculations that stay distributed when group sizes are heavily skewed.

A window function processes each group in a single task, which is what `SmallGroups` does.
`LargeGroups` returns the same results for groups of any size: it range-partitions the rows,
computes within each partition, and carries one summary row across each partition boundary.
`apply_by_group_size` counts the rows per group and routes each to the cheaper implementation.

Every `order` must be a total ordering within a group, or ties make the result nondeterministic.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.values import sum_non_null
from tillbook.operators.joins import (
    MAX_BROADCAST_ROWS,
    join_null_safe,
    join_salted,
    split_by_key_bitmap,
)
from tillbook.sizing import partition_by, sized_for, repartition_large_splits
from tillbook.sources.scratch import materialize

Order = Sequence[Column | str]

MAX_GROUP_ROWS = 200_000
MAX_GROUP_ROWS_SETTING = "spark.tillbook.maxGroupRows"


class _Scan(NamedTuple):
    """A running `aggregate` (prefix scan) over sorted rows.

    `summarize` computes the same result from values and their positions, regardless of row order.
    `combine` merges the partial results of an earlier and a later range of rows.
    """

    aggregate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow


_SUM = _Scan(
    aggregate=F.sum,
    summarize=lambda value, position: F.sum(value),
    combine=lambda earlier, later: sum_non_null([earlier, later]),
)
_LAST = _Scan(
    aggregate=lambda value: F.last(value, ignorenulls=True),
    summarize=lambda value, position: F.max_by(
        value, F.when(value.isNotNull(), position)
    ),
    combine=lambda earlier, later: F.coalesce(later, earlier),
)


class Groups(ABC):
    """Window calculations over rows grouped by `keys`. Nulls are grouped like any other value."""

    def __init__(self, *keys: str):
        self.keys = keys

    @abstractmethod
    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""

    @abstractmethod
    def median(
        self, df: DataFrame, value_col: str, tiebreakers: Order, output_col: str
    ) -> DataFrame:
        """Add each group's exact median of `value_col`, which must be a non-null double."""

    @abstractmethod
    def lag(self, df: DataFrame, order_col: str, **values: Column) -> DataFrame:
        """Add the previous row's `values`, ordered by `order_col`. Values must not be null."""

    @abstractmethod
    def lead(self, df: DataFrame, order_col: str, **values: Column) -> DataFrame:
        """Add the next row's `values`, ordered by `order_col`. Values must not be null."""

    def rank(self, df: DataFrame, order: Order, output_col: str) -> DataFrame:
        """Number each group's rows from 1."""
        return self.running_totals(df, order, **{output_col: F.lit(1)})

    def running_totals(
        self, df: DataFrame, order: Order, **values: Column
    ) -> DataFrame:
        """Sum values from the start of the group up to and including each row."""
        return self._scan(df, order, values, _SUM)

    def carry_forward(self, df: DataFrame, order: Order, **values: Column) -> DataFrame:
        """Forward-fill with the last non-null values at or before each row."""
        return self._scan(df, order, values, _LAST)

    @abstractmethod
    def _scan(
        self, df: DataFrame, order: Order, values: dict, scan: _Scan
    ) -> DataFrame: ...


class SmallGroups(Groups):
    """Native window functions for groups that fit in one task. Chained calls share one shuffle."""

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: value.over(window) for name, value in aggregates.items()}
        )

    def median(
        self, df: DataFrame, value_col: str, tiebreakers: Order, output_col: str
    ) -> DataFrame:
        return self.totals(df, **{output_col: F.median(value_col)})

    def lag(self, df: DataFrame, order_col: str, **values: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(order_col)
        return df.withColumns(
            {name: F.lag(v).over(window) for name, v in values.items()}
        )

    def lead(self, df: DataFrame, order_col: str, **values: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(order_col)
        return df.withColumns(
            {name: F.lead(v).over(window) for name, v in values.items()}
        )

    def _scan(
        self, df: DataFrame, order: Order, values: dict, scan: _Scan
    ) -> DataFrame:
        window = _running_window(self.keys, order, scan.last_row)
        return df.withColumns(
            {name: scan.aggregate(v).over(window) for name, v in values.items()}
        )


class LargeGroups(Groups):
    """Distributed calculations for groups of any size. With no keys, the table is one group."""

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        if not self.keys:
            return df.withColumns(
                {name: df.agg(v).scalar() for name, v in aggregates.items()}
            )
        summary = df.groupBy(*self.keys).agg(
            *(v.alias(name) for name, v in aggregates.items())
        )
        return self._attach(df, summary)

    def median(
        self, df: DataFrame, value_col: str, tiebreakers: Order, output_col: str
    ) -> DataFrame:
        ranked = self.totals(
            self.rank(df, [value_col, *tiebreakers], "_rank"), _rows=F.count("*")
        )
        is_middle_row = (2 * F.col("_rank") - F.col("_rows")).between(0, 2)
        medians = (
            ranked.filter(is_middle_row)
            .groupBy(*self.keys)
            .agg(F.avg(value_col).alias(output_col))
        )
        return self._attach(df, medians)

    def lag(self, df: DataFrame, order_col: str, **values: Column) -> DataFrame:
        return self._scan(df, [F.asc(order_col)], values, _LAST._replace(last_row=-1))

    def lead(self, df: DataFrame, order_col: str, **values: Column) -> DataFrame:
        return self._scan(df, [F.desc(order_col)], values, _LAST._replace(last_row=-1))

    def _attach(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        return join_salted(
            df, summary, self.keys, F.struct(*df.columns), null_safe=True
        )

    def _scan(
        self, df: DataFrame, order: Order, values: dict, scan: _Scan
    ) -> DataFrame:
        # Range boundaries are sampled, so materialize to give both readers the same partitions.
        partitioned = materialize(
            df.repartitionByRange(*self.keys, *order)
            .sortWithinPartitions(*self.keys, *order)
            .withColumn("_group", F.struct(*self.keys) if self.keys else F.lit(0))
            .withColumn("_slice", F.spark_partition_id())
            .withColumn("_position", F.monotonically_increasing_id())
        )
        slice_keys = ["_group", "_slice"]
        prefix_cols = {name: f"_before_{name}" for name in values}
        prefix_window = _running_window(["_group"], ["_slice"], -1)
        prefix_aggregates = (
            partitioned.groupBy(*slice_keys)
            .agg(
                *(
                    scan.summarize(v, F.col("_position")).alias(n)
                    for n, v in values.items()
                )
            )
            .select(
                *slice_keys,
                F.count("*").over(prefix_window).alias("_earlier_slices"),
                *(
                    scan.aggregate(F.col(n)).over(prefix_window).alias(prefix_cols[n])
                    for n in values
                ),
            )
            .filter(F.col("_earlier_slices") > 0)
        )
        slice_window = _running_window(slice_keys, ["_position"], scan.last_row)
        results = {
            name: scan.combine(
                F.col(prefix_cols[name]), scan.aggregate(value).over(slice_window)
            )
            for name, value in values.items()
        }
        # Only a partition's first group can start earlier, so broadcast at most one row for each.
        return (
            partitioned.join(F.broadcast(prefix_aggregates), slice_keys, "left")
            .withColumns(results)
            .drop(*slice_keys, "_position", "_earlier_slices", *prefix_cols.values())
        )


def max_group_rows(spark: SparkSession) -> int:
    """Return the session's row limit for a group processed in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS)))


def groups_fit_tasks(df: DataFrame, *keys: Column | str) -> bool:
    """Return whether every group is within the row limit for a single task."""
    sizes = df.groupBy(*keys).count()
    return sizes.filter(F.col("count") > max_group_rows(df.sparkSession)).isEmpty()


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is known to be unique and duplicate candidates.

    The candidates include every row of each duplicate key. Only the keys are shuffled, so this is
    worthwhile when rows are wide and duplicates are rare.
    """
    keys_df = repartition_large_splits(df.select(*keys), *keys)
    duplicate_keys = (
        keys_df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )
    return split_by_key_bitmap(df, materialize(duplicate_keys), keys)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit in a task, partitioned by key, and large groups (or None)."""
    limit = max_group_rows(df.sparkSession)
    large_keys = materialize(
        df.groupBy(*keys).count().filter(F.col("count") > limit).select(*keys)
    )
    if not (num_large_keys := large_keys.count()):
        return partition_by(df, *keys), None
    if num_large_keys <= MAX_BROADCAST_ROWS:
        large_keys = F.broadcast(large_keys)
    small_df = join_null_safe(df, large_keys, keys, "left_anti")
    return partition_by(small_df, *keys), join_null_safe(
        df, large_keys, keys, "left_semi"
    )


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
) -> DataFrame:
    """Apply `transform` to the small and large groups separately and union the results."""
    small_df, large_df = split_by_group_size(df, keys)
    result = transform(small_df, SmallGroups(*keys))
    if large_df is None:
        return result
    with sized_for(df):
        return result.unionByName(
            materialize(transform(materialize(large_df), LargeGroups(*keys)))
        )


def _running_window(keys: Sequence[str], order: Order, frame_end: int) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
