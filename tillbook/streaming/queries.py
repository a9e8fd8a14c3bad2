"""Run each streaming job over the archived feeds in a data directory and return its final table.

Input is replayed in increments. The job stops after each one and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.scd import with_end_as_text
from tillbook.sources.archive import unpack
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import scan_source
from tillbook.streaming.files import LandingStream
from tillbook.streaming.marts import EnrichedFacts, StoreDimUpdates, StoreWeekTotals
from tillbook.streaming.monitors import FeedHealth, StoreSilences
from tillbook.streaming.sales import SalesIngest, SalesUpsert
from tillbook.streaming.versions import SalesVersions, StoreVersions


def stream_landing_files(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Load sales CSV files as they land, and return the control totals per week."""
    work_dir = scratch_folder(spark, "stream")
    lines = scan_source(spark, data_dir, "landing_lines")
    landing_dir = f"{work_dir}/landing"
    for run_index in range(num_runs):
        unpack(
            lines.filter(F.pmod(F.hash("file_name"), F.lit(num_runs)) == run_index),
            "sales",
            landing_dir,
        )
        job = LandingStream(spark, landing_dir, work_dir)
        job.catch_up()
    return job.read()
