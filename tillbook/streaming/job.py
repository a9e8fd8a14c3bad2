"""Shared checkpoint, trigger and restart handling for streaming jobs.

Corrections can arrive weeks late and must still be applied, so no job sets a watermark. State is
stored on disk in RocksDB instead. Each micro-batch writes only the affected keys and reads only the
buckets for its stores. Every write is tagged with its batch ID, so replaying a batch after a
failure is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.session import run_in_parallel, is_local
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.tables import Table

Writers = Mapping[str, DataStreamWriter]

# Applied at job start unless already set on the session.
DEFAULT_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Maximum batch size when processing a backlog. Limits how much must be reprocessed after a failure.
MAX_BATCH_BYTES = 100 * 2**30
# Number of store hash buckets for tables that micro-batches read back.
NUM_STORE_BUCKETS = 16
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for restartable streaming jobs with tables and checkpoints under `output`."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def writers(self) -> Writers:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def prepare(self) -> None:
        """Initialize any data required before the first batch. Called on every start."""

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start the queries with trigger interval `every` (e.g. "1 minute"), or `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        self.prepare()
        writers = self.writers()
        settings = dict(DEFAULT_STREAMING_CONF)
        if is_local(self.spark):
            # State partitions are never coalesced, and the default of 200 overloads one machine.
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        with _QUERY_START_LOCK, _temporary_conf_defaults(self.spark, settings):
            return [
                writer.option("checkpointLocation", f"{self.output}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        run_in_parallel(self.spark, *(query.awaitTermination for query in self.start()))

    def table(
        self, name: str, keys: Sequence[str] = (), store: str | None = None
    ) -> Table:
        """Return one of the job's tables, hash-partitioned by the `store` column if given."""
        bucket = F.pmod(F.xxhash64(store), F.lit(NUM_STORE_BUCKETS)) if store else None
        return Table(self.spark, f"{self.output}/{name}", keys, part=bucket)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a reader for files of any age (by default Spark skips those over a week behind)."""
    options = {"maxFileAge": "36500d", "maxBytesPerTrigger": MAX_BATCH_BYTES}
    return spark.readStream.schema(schema).options(**options)


def create_foreach_batch_writer(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that runs `write_batch` per micro-batch, then cleans up its scratch files."""

    def write_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch, batch_id)

    return stream.writeStream.outputMode(mode).foreachBatch(write_with_cleanup)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set missing config keys. Queries copy the config at start, so they keep them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
