"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import one_off_job
from tillbook.operators.joins import MAX_BROADCAST_ROWS, join_salted
from tillbook.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index in a partition.
_ROW_BITS = 33


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch folder and release its upstream shuffle files."""
    with one_off_job(df.sparkSession):
        return materialize(df)


def join_lookup(
    docs: DataFrame, lookup: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left join a narrow lookup: broadcast if small, to avoid shuffling the texts, else salted."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return docs.join(F.broadcast(lookup), key, "left")
    return join_salted(docs, lookup, [key], salt_by, "left")


def long_array(values: Iterable[int]) -> Column:
    """Build a non-empty array literal from one string, avoiding a JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def with_global_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add each row's zero-based `position` in a global, range-partitioned sort.

    Rows are numbered within each partition, and only partition sizes are collected to the driver.
    """
    ranked = settle(
        df.orderBy(*order_by).withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(ranked.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    local_idx = F.col("position").bitwiseAND((1 << _ROW_BITS) - 1)
    return ranked.withColumn("position", long_array(offsets)[partition_id] + local_idx)


def wrap(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct and add `columns`, avoiding name collisions."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct and append `results`, replacing any columns with the same name."""
    replaced = {name.lower() for name in results}
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in fields),
        *(column.alias(name) for name, column in results.items()),
    )
