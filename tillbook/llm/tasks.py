"""Helpers for running NumPy functions on size-bounded blocks of text inside Spark tasks."""

import ctypes
import io
import math
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import shuffle_partitions
from tillbook.sources.files import Folder
from tillbook.sources.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

# Sized so that arrays with one entry per byte of a block fit in the CPU cache.
BLOCK_BYTES = 1 << 18
_ENTRIES_PER_CHUNK = 1 << 12
_PARTITIONS_PER_SUM = 16
_MAX_TASKS = 200_000
_TEMPORARY_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make Tillbook importable on the executors, once per application."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, scratch_folder(spark, "code"))
    spark.sparkContext.addPyFile(
        folder.write(f"{Path(folder.path).name}.zip", buffer.getvalue())
    )
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def one_off_job(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable small Arrow batches and shuffle file cleanup for the enclosed actions."""
    original_conf = {key: spark.conf.get(key) for key in _TEMPORARY_SETTINGS}
    try:
        for key, value in _TEMPORARY_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def task_count(spark: SparkSession, requested: float) -> int:
    """Clamp a shuffle's task count so that it uses all cores without overloading Spark."""
    return min(
        max(math.ceil(requested), spark.sparkContext.defaultParallelism), _MAX_TASKS
    )


def encode_utf8(text: Column | str) -> Column:
    """Cast text to binary so that invalid UTF-8 cannot fail a task. Nulls become empty bytes."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def decode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a column produced by `encode_utf8`, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `limit`. An oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        cutoff = cumulative_sizes[start] - sizes[start] + limit
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, cutoff, side="right"))
        )
        yield slice(start, stop)
        start = stop


def _text_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a column into blocks, adding 64 bytes of overhead per row to also cap the row count."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 64, BLOCK_BYTES
    )


def blocks(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split record batches into blocks with about `BLOCK_BYTES` of `text` each."""
    for batch in batches:
        for row_slice in _text_slices(batch["text"]):
            yield batch[row_slice]


def map_blocks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the blocks of each partition of `df`, which must have a `text` column."""
    ship_package(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        _release_unused_memory()
        return func(blocks(batches))

    return df.mapInArrow(process_partition, schema)


def _release_unused_memory() -> None:
    """Release allocator memory, since reused workers would retain an earlier task's peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: str,
) -> Column:
    """Apply `func` as an Arrow UDF to blocks of `encode_utf8(text)` and any extra columns."""
    ship_package(SparkSession.active())

    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_unused_memory()
        for batch in batches:
            columns = batch if extra_cols else (batch,)
            for row_slice in _text_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))

    # Marked nondeterministic only to stop the optimizer from re-evaluating it in a later filter.
    return F.arrow_udf(process_blocks, return_type).asNondeterministic()(
        encode_utf8(text), *extra_cols
    )


def sum_over_blocks(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Batches], None],
    shape: Sequence[int],
    dtype: type,
) -> np.ndarray:
    """Aggregate `df` into a fixed-shape array by summing per-task arrays.

    `accumulate(total, blocks)` adds a task's rows to that task's array in place. The arrays are
    split into chunks and summed on the executors, so the driver collects only the final total.
    """
    spark = df.sparkSession
    size = int(np.prod(shape))
    schema = "start long, slab binary"

    def iter_chunks(total: np.ndarray) -> Batches:
        for start in range(0, size, _ENTRIES_PER_CHUNK):
            if (chunk := total[start : start + _ENTRIES_PER_CHUNK]).any():
                yield pa.record_batch({"start": [start], "slab": [chunk.tobytes()]})

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        accumulate(total, batches)
        return iter_chunks(total.ravel())

    def sum_chunks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size, dtype)
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["slab"]):
                total[start : start + _ENTRIES_PER_CHUNK] += np.frombuffer(
                    chunk.as_buffer(), dtype
                )
        return total

    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = max(parallelism, shuffle_partitions(spark) // _PARTITIONS_PER_SUM)
    partial_sums = map_blocks(
        df.coalesce(num_tasks), sum_partition, schema
    ).repartition("start")
    totals = partial_sums.mapInArrow(
        lambda batches: iter_chunks(sum_chunks(batches)), schema
    )
    with one_off_job(spark):
        return sum_chunks(totals.toArrow().to_batches()).reshape(shape)
