"""Scale the task count with input size, so that partition sizes stay bounded as tables grow."""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import shuffle_partitions

# Kept small because fact rows are about 20x larger in memory than in Parquet.
TASK_BYTES = "4m"
TASK_BYTES_SETTING = "spark.tillbook.taskBytes"
# Size limits for file splits and coalesced shuffle partitions, as multiples of the target task
# size. Shuffled keys are as compact as stored facts, so coalescing further would undo the sizing.
_TASK_BYTES_MULTIPLIERS = {
    "spark.sql.files.maxPartitionBytes": 4,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
}
# Splits align to row groups. Only one above this multiple of the target size justifies a shuffle.
_MAX_TASK_BYTES_MULTIPLIER = 6
_UNKNOWN_SIZE = 2**63 - 1

_SETTINGS_LOCK = Lock()
_active_scopes: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def task_count(*tables: DataFrame) -> int:
    """Estimate the task count as one per `TASK_BYTES` of source files, without scanning rows."""
    sizes = set()
    for table in tables:
        leaves = table._jdf.queryExecution().analyzed().collectLeaves()
        sizes |= {
            int(str(leaves.apply(i).stats().sizeInBytes()))
            for i in range(leaves.size())
        }
    return math.ceil(sum(sizes - {_UNKNOWN_SIZE}) / _task_bytes(tables[0].sparkSession))


def partition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count to the input. Use for lazy results."""
    spark, num_tasks = df.sparkSession, task_count(df)
    if num_tasks <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(num_tasks, *keys)


def repartition_large_splits(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` if input splits are still oversized under `sized_for`.

    A Parquet row group is read by a single task regardless of split size. For large tables, this
    counts the rows per split and shuffles only if one is far above the target size.
    """
    if (num_tasks := task_count(df)) <= _MAX_TASK_BYTES_MULTIPLIER:
        return df
    with sized_for(df):
        split_counts = df.groupBy(F.spark_partition_id()).count()
        max_rows, total = split_counts.agg(F.max("count"), F.sum("count")).first()
    return (
        df.repartition(num_tasks, *keys)
        if total and max_rows * num_tasks > _MAX_TASK_BYTES_MULTIPLIER * total
        else df
    )


@contextmanager
def sized_for(*tables: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes and enable shuffle file cleanup after each action.

    Partition sizes never exceed the session's existing limits. Contexts may be nested or
    concurrent; the original settings are restored when the last one exits.
    """
    spark = tables[0].sparkSession
    num_tasks = task_count(*tables)
    with _SETTINGS_LOCK:
        caps = {
            key: factor * _task_bytes(spark)
            for key, factor in _TASK_BYTES_MULTIPLIERS.items()
        }
        settings = {
            "spark.sql.shuffle.partitions": max(num_tasks, shuffle_partitions(spark)),
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            **{
                key: min(cap, _as_bytes(spark, spark.conf.get(key)))
                for key, cap in caps.items()
            },
        }
        _original_settings.setdefault(
            spark, {key: spark.conf.get(key, None) for key in settings}
        )
        _apply_settings(spark, settings)
        _active_scopes[spark] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _active_scopes[spark] -= 1
            if not _active_scopes[spark]:
                del _active_scopes[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _apply_settings(spark: SparkSession, settings: dict) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, str(value))


def _task_bytes(spark: SparkSession) -> int:
    return _as_bytes(spark, spark.conf.get(TASK_BYTES_SETTING, TASK_BYTES))


def _as_bytes(spark: SparkSession, size: str) -> int:
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)
