"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.operators.groups import MAX_GROUP_ROWS_SETTING
from tillbook.schemas import SCHEMAS

# Treat groups of more than two rows as large, and keep small inputs in multiple partitions.
SMALL_TASK_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def to_arrow(records: Sequence[Sequence], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table. Decimals, dates and timestamps may be passed as strings."""
    arrow_schema = to_arrow_schema(schema)
    columns = [
        pa.array(
            [None if row[i] is None else str(row[i]) for row in records], pa.string()
        )
        for i in range(len(arrow_schema))
    ]
    return pa.table(columns, arrow_schema.names).cast(arrow_schema)


def create_df(spark: SparkSession, schema: str, *records: Sequence) -> DataFrame:
    """Create a small DataFrame. `schema` is a DDL string or a table name in `SCHEMAS`."""
    spark_schema = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow(records, spark_schema), spark_schema)


def write_tables(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write each table to Parquet with its declared schema and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(to_arrow(records, SCHEMAS[name]), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting decimals, dates and timestamps to strings."""

    def normalize_value(value):
        return (
            value
            if isinstance(value, (type(None), int, float, str, list))
            else str(value)
        )

    selected_df = df.select(*columns) if columns else df
    return [tuple(map(normalize_value, row)) for row in selected_df.collect()]


def rows(df: DataFrame, *columns: str) -> Counter:
    """Return `collect_rows` as a Counter, for order-insensitive comparison with `row_multiset`."""
    return Counter(collect_rows(df, *columns))


def row_multiset(*records: tuple) -> Counter:
    return Counter(records)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match. Only floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    if not ordered:
        sort_fields = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in sort_fields]
        actual = actual.sort_by(sort_keys)
        expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        expected_values = expected[field.name].to_pylist()
        if pa.types.is_floating(field.type):
            expected_values = [
                v if v is None else pytest.approx(v, rel=1e-9, abs=1e-9)
                for v in expected_values
            ]
        assert actual[field.name].to_pylist() == expected_values, field.name


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_executed_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the status store data for each of its stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def run_marker_stage() -> int:
        spark.range(0, 1, 1, 1).collect()
        context.listenerBus().waitUntilEmpty()
        return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)

    start_marker_id = run_marker_stage()
    action()
    stage_ids = filter(
        tracker.getStageInfo, range(start_marker_id + 1, run_marker_stage())
    )
    return list(map(context.statusStore().lastStageAttempt, stage_ids))


def count_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of records an action reads from files."""
    return sum(stage.inputRecords() for stage in get_executed_stages(spark, action))


def count_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle rows an action writes."""
    return sum(
        stage.shuffleWriteRecords() for stage in get_executed_stages(spark, action)
    )


def count_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes an action writes."""
    return sum(
        stage.shuffleWriteBytes() for stage in get_executed_stages(spark, action)
    )


def get_max_task_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the maximum number of shuffle rows read by any single task of an action."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in get_executed_stages(spark, action):
        if stage.shuffleReadRecords() > max_rows:
            tasks = status_store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            task_metrics = (
                tasks.apply(n).taskMetrics().get() for n in range(tasks.size())
            )
            max_rows = max(
                max_rows, *(m.shuffleReadMetrics().recordsRead() for m in task_metrics)
            )
    return max_rows


def get_peak_task_memory(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return an action's peak per-task execution memory (sorts, joins, aggregations) in bytes."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    peak_bytes = 0
    for stage in get_executed_stages(spark, action):
        if stage.peakExecutionMemory() > peak_bytes:
            tasks = status_store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            task_metrics = (
                tasks.apply(n).taskMetrics().get() for n in range(tasks.size())
            )
            peak_bytes = max(
                peak_bytes, *(m.peakExecutionMemory() for m in task_metrics)
            )
    return peak_bytes
