"""Dry-run loads of a data directory's archived delivery. These write only to scratch space."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.sources.archive import archived_name, unpack
from tillbook.sources.landing import KINDS, FileLoader, load_landing
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import scan_source


def unpack_delivery(
    spark: SparkSession, data_dir: str, work_dir: str, kinds: Iterable[str] = KINDS
) -> str:
    """Extract the files in the `landing_lines` table to `<work_dir>/landing`; return that path."""
    for kind in kinds:
        unpack(
            scan_source(spark, data_dir, "landing_lines"), kind, f"{work_dir}/landing"
        )
    return f"{work_dir}/landing"


def load_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery's sales files, quarantine invalid lines, and return the typed table."""
    return _load_raw_table(spark, data_dir, "sales")


def load_features_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery's store-week features. Missing values remain null."""
    return _load_raw_table(spark, data_dir, "features")


def load_stores_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery's store files without normalizing store types."""
    return _load_raw_table(spark, data_dir, "stores")


def load_landing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load and return the ledger, with one row per file.

    The first run stops after half of the sales files. The second resumes using only the ledger,
    and the third finds no new files.
    """
    work_dir = scratch_folder(spark, "load")
    landing = unpack_delivery(spark, data_dir, work_dir)
    interrupted_loader = FileLoader(spark, landing, work_dir, "sales")
    pending_files = next(interrupted_loader.pending_batches(), [])
    interrupted_loader.load_files(pending_files[: len(pending_files) // 2])
    load_landing(spark, landing, work_dir)
    ledger = load_landing(spark, landing, work_dir)
    return ledger.withColumn("file_name", archived_name(F.col("file_name")))


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery and count rejected lines by file and reason, for correction upstream."""
    work_dir = scratch_folder(spark, "load")
    landing = unpack_delivery(spark, data_dir, work_dir)
    load_landing(spark, landing, work_dir)
    return (
        union_all(
            FileLoader(spark, landing, work_dir, kind).quarantine.read()
            for kind in KINDS
        )
        .groupBy(archived_name(F.col("file_name")).alias("file_name"), "reason")
        .agg(F.sum("copies").alias("lines"))
    )


def _load_raw_table(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    work_dir = scratch_folder(spark, "load")
    landing = unpack_delivery(spark, data_dir, work_dir, [kind])
    loader = FileLoader(spark, landing, work_dir, kind)
    loader.load_pending()
    return loader.rows.read()
