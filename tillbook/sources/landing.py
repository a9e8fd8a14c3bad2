"""Ingest CSV files from the landing directory into typed raw tables, exactly once per file.

File names are prefixed with their kind: `stores_`, `sales_` or `features_`. A large file may arrive
as a directory of part files ordered by name, which is moved into place once complete.
Zero-byte files are treated as in-progress uploads and remain pending.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import join_salted, union_all
from tillbook.schemas import KEYS, SCHEMAS
from tillbook.session import cached, run_in_parallel
from tillbook.sources.csv_format import HEADER_LINE, parse_lines
from tillbook.sources.files import Folder, literal_path
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table

KINDS = ("stores", "sales", "features")
WRONG_HEADER = "wrong_header"
# Maximum files per commit. Limits how much must be reprocessed after a failure.
FILES_PER_BATCH = 10_000


def with_source_metadata(text: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with their source file metadata."""
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_block"),
        F.col("value").alias("line_text"),
    )


class FileLoader:
    """Loads files of one kind from a landing directory into three tables under `output`.

    - `raw_<kind>` holds well-formed lines from files with a valid header, including duplicates.
    - `quarantine/<kind>_lines` holds rejected lines with their file, reason and occurrence count.
    - `ledger/<kind>` holds one row per file and is the durable record of what has been loaded.

    The ledger is written last. A batch that fails before then is retried with the same batch ID,
    which overwrites any partial output.
    """

    def __init__(self, spark: SparkSession, landing: str, output: str, kind: str):
        table_name = f"raw_{kind}"
        self.pattern = f"{kind}_*"
        self.rows = Table(
            spark, f"{output}/{table_name}", KEYS[table_name], SCHEMAS[table_name]
        )
        self.quarantine = Table(spark, f"{output}/quarantine/{kind}_lines")
        self.ledger = Table(spark, f"{output}/ledger/{kind}")
        self._spark = spark
        self._kind = kind
        self._schema = SCHEMAS[table_name]
        self._landing = Folder(spark, landing)

    def load_pending(self) -> int:
        """Load all files not yet in the ledger and return the file count."""
        file_count = 0
        for file_names in self.pending_batches():
            self.load_files(file_names)
            file_count += len(file_names)
        if not self.ledger.exists():
            self.load_files([])
        return file_count

    def pending_batches(self) -> Iterator[list[str]]:
        """List files with Spark and yield sorted batches of the names not yet in the ledger."""
        if not self._landing.has(self.pattern):
            return
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load(f"{literal_path(self._landing.path)}/{self.pattern}")
        file_name = self._name_in_landing(F.col("_metadata.file_path")).alias(
            "file_name"
        )
        pending = self._not_in_ledger(files.select(file_name).distinct())
        while names := [
            row[0] for row in pending.orderBy("file_name").take(FILES_PER_BATCH)
        ]:
            yield names
            if len(names) < FILES_PER_BATCH:
                return
            pending = pending.filter(F.col("file_name") > names[-1])

    def load_files(self, file_names: list[str]) -> None:
        """Load pending files as one batch. An empty list only creates the empty tables."""
        paths = [literal_path(f"{self._landing.path}/{name}") for name in file_names]
        self.load_lines(with_source_metadata(self._spark.read.text(paths)))

    def load_lines(
        self, lines: DataFrame, on_rows: Callable[[DataFrame, int], None] | None = None
    ) -> None:
        """Load the lines of complete files as one batch, skipping files already in the ledger.

        `lines` is the output of `with_source_metadata`. `on_rows` is called before the ledger
        commit with the appended rows (including a `_file_name` column) and the batch ID.
        """
        batch_id = self.ledger.next_number()
        position = F.when(F.col("in_first_block"), F.monotonically_increasing_id())
        parsed = parse_lines(
            lines.withColumn("position", position), "line_text", self._schema
        )
        # Cache so header validation, loading and quarantining share a single read and parse.
        projected = parsed.select(
            *self._schema.names, "path", "position", "defect", "line_text"
        )
        with cached(projected):
            part_files = materialize(
                self._not_in_ledger(self._describe_parts(projected))
            )
            reject_reason = F.when(F.col("accepted"), F.col("defect")).otherwise(
                WRONG_HEADER
            )
            validated = join_salted(
                projected, part_files, ["path"], F.col("line_text")
            ).select(
                *self._schema.names,
                F.col("file_name").alias("_file_name"),
                reject_reason.alias("reason"),
                "line_text",
            )
            valid_rows = validated.filter(F.isnull("reason")).drop(
                "reason", "line_text"
            )
            appended, _ = run_in_parallel(
                self._spark,
                partial(self.rows.append, valid_rows, batch_id),
                partial(self.quarantine.append, _rejected_lines(validated), batch_id),
            )
        if on_rows:
            on_rows(appended, batch_id)
        self.ledger.append(self._ledger_rows(part_files, appended), batch_id)

    def _not_in_ledger(self, files: DataFrame) -> DataFrame:
        if not self.ledger.exists():
            return files
        return files.join(self.ledger.read(), "file_name", "left_anti")

    def _describe_parts(self, lines: DataFrame) -> DataFrame:
        """Return each physical file's line count and its logical file's name and header validity.

        Large files are split across tasks. The header is the first row read from the split at
        offset 0, so it can be found without sorting or reading a whole file in a single task.
        """
        has_header = F.min_by(F.col("defect").eqNullSafe(HEADER_LINE), "position")
        file_window = Window.partitionBy("file_name").orderBy("path")
        return (
            lines.groupBy("path")
            .agg(has_header.alias("accepted"), F.count("*").alias("lines"))
            .withColumn("file_name", self._name_in_landing(F.col("path")))
            .withColumn("accepted", F.first("accepted").over(file_window))
        )

    def _name_in_landing(self, uri: Column) -> Column:
        segment = F.get(
            F.split(F.parse_url(uri, F.lit("PATH")), "/"), self._landing.depth() + 1
        )
        return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))

    def _ledger_rows(self, parts: DataFrame, appended: DataFrame) -> DataFrame:
        files = parts.groupBy("file_name", "accepted").agg(
            (F.sum("lines") - 1).alias("data_lines")
        )
        row_counts = appended.groupBy(F.col("_file_name").alias("file_name")).count()
        rows_loaded = F.coalesce("count", F.lit(0))
        return files.join(row_counts, "file_name", "left").select(
            "file_name",
            F.lit(self._kind).alias("kind"),
            F.when(F.col("accepted"), "loaded").otherwise("refused").alias("status"),
            "data_lines",
            rows_loaded.alias("rows_loaded"),
            (F.col("data_lines") - rows_loaded).alias("rows_rejected"),
        )


def load_landing(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Load new files of every kind and return the combined ledger of all processed files."""
    loaders = [FileLoader(spark, landing, output, kind) for kind in KINDS]
    run_in_parallel(spark, *(loader.load_pending for loader in loaders))
    return union_all(loader.ledger.read() for loader in loaders)


def _rejected_lines(validated: DataFrame) -> DataFrame:
    # Each accepted file has a legitimate header on line 1. Only repeated headers are rejected.
    is_header_line = F.col("reason") == HEADER_LINE
    line_text = F.when(~is_header_line, F.col("line_text")).alias("line_text")
    return (
        validated.filter(F.isnotnull("reason"))
        .groupBy(F.col("_file_name").alias("file_name"), "reason", line_text)
        .agg((F.count("*") - is_header_line.cast("int")).alias("copies"))
        .filter(F.col("copies") > 0)
    )
