"""History queries and maintenance jobs for the mart in a data folder.

The data folder is treated as read-only. Jobs write to `output`, or to a scratch folder.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.history import upkeep
from tillbook.operators.scd import END, START, current_versions, with_end_as_text
from tillbook.plans.queries import RUN_TIME
from tillbook.plans.staging import read_staged
from tillbook.plans.star import Mart, read_history
from tillbook.schemas import FACT_VALUE_SUPERTYPE, FACT_KEY, FACT_VALUES
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import scan_source


def close_audit_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair closed versions left with a stale `update_date` by an interrupted run."""
    return upkeep.repair_close_audit(
        read_history(spark, data_dir), _resolve_output_dir(spark, output)
    )


def compact_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the history without no-op versions and with contiguous validity intervals."""
    compacted = upkeep.compact_history(
        read_history(spark, data_dir), _resolve_output_dir(spark, output)
    )
    return with_end_as_text(compacted.drop("insert_date", "update_date"))


def rollback_last_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll back the latest run after a bad load and return the remaining versions."""
    restored = upkeep.roll_back_last_run(
        read_history(spark, data_dir), _resolve_output_dir(spark, output)
    )
    result = restored.select(
        *FACT_KEY, "store_weekly_sales", "update_date", START, END, "reopened"
    )
    return with_end_as_text(result)


def repair_fact_orphans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Add inferred dimension members for orphaned facts so that reports include those facts."""
    mart = Mart.read(spark, data_dir)
    return upkeep.infer_missing_members(
        mart, _resolve_output_dir(spark, output), run_time
    )


def split_store_dim(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the store-department dimension in two, and return the store dimension."""
    store_dim = scan_source(spark, data_dir, "mart_store_dim")
    stores, _ = upkeep.split_store_dim(store_dim, _resolve_output_dir(spark, output))
    return stores


def _resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or scratch_folder(spark, "upkeep")
