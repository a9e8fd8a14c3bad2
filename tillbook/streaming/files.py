"""Stream sales CSV files from the landing directory as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schemas import MONEY_TOTAL
from tillbook.session import create_literal_df
from tillbook.sources.files import literal_path
from tillbook.sources.landing import FileLoader, with_source_metadata
from tillbook.streaming.job import (
    StreamJob,
    Writers,
    create_foreach_batch_writer,
    create_file_stream_reader,
)

_CONTROL_TOTALS_SCHEMA = (
    "date date, files bigint, row_count bigint, total_sales decimal(28,2)"
)


class LandingStream(StreamJob):
    """Ingests each sales file exactly once via `FileLoader` and maintains weekly control totals."""

    def __init__(self, spark: SparkSession, landing: str, output: str):
        super().__init__(spark, output)
        self.loader = FileLoader(spark, landing, output, "sales")
        self.file_totals = self.table("sales_control_totals")
        self._files = f"{literal_path(landing)}/{self.loader.pattern}"

    def writers(self) -> Writers:
        lines = create_file_stream_reader(self.spark, "value string").text(self._files)
        return {
            "sales_files": create_foreach_batch_writer(
                with_source_metadata(lines), self._load
            )
        }

    def read(self) -> DataFrame:
        """Return file counts, row counts and sales totals by date for source reconciliation."""
        if not self.file_totals.exists():
            return create_literal_df(self.spark, [], _CONTROL_TOTALS_SCHEMA)
        return (
            self.file_totals.read()
            .groupBy("date")
            .agg(
                F.count("*").alias("files"),
                F.sum("row_count").alias("row_count"),
                F.sum("total_sales").cast(MONEY_TOTAL).alias("total_sales"),
            )
        )

    def _load(self, lines: DataFrame, _batch_id: int) -> None:
        # The ledger assigns batch IDs, so no file is loaded twice even if the checkpoint is lost.
        self.loader.load_lines(lines, on_rows=self._add_totals)

    def _add_totals(self, appended: DataFrame, batch_id: int) -> None:
        totals = appended.groupBy(F.col("_file_name").alias("file_name"), "date").agg(
            F.count("*").alias("row_count"), F.sum("weekly_sales").alias("total_sales")
        )
        self.file_totals.append(totals, batch_id)
