"""Entry points for running models and builds on the tables in a data directory.

The data directory is never modified. Builds and merges write to `output` or to scratch space.
"""

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.scd import (
    START,
    current_versions,
    is_current,
    scd1_changes,
    with_audit_columns,
    with_end_as_text,
)
from tillbook.operators.screening import accepted, validate_keys
from tillbook.plans import star
from tillbook.plans.end_to_end import apply_delivery, load_build_report
from tillbook.plans.staging import STAGED_KEYS, Extract, read_staged
from tillbook.plans.star import (
    read_facts,
    read_history,
    read_store_weeks,
    register_views,
)
from tillbook.schemas import FACT_KEY, FACT_VALUES, PAIR_KEY
from tillbook.sources.queries import unpack_delivery
from tillbook.sources.scratch import materialize, scratch_folder
from tillbook.sources.tables import scan_source

# A fixed default makes trial runs reproducible. Scheduled builds pass their own run time.
RUN_TIME = datetime(2024, 1, 1)


def stg_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stores with standard column names and normalized store types."""
    return read_staged(spark, data_dir, "stores")


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read department sales with standard column names, keeping returns as negative amounts."""
    return read_staged(spark, data_dir, "sales")


def stg_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read store-week features with standard column names. Missing values remain null."""
    return read_staged(spark, data_dir, "features")


def fact_source(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Enrich every raw sales row with store size, store-week features and audit columns."""
    features, stores = (
        accepted(_validate_staged_keys(spark, data_dir, name))
        for name in ("features", "stores")
    )
    return with_audit_columns(
        star.fact_source(stg_sales(spark, data_dir), features, stores), run_time
    )


def fact_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current facts with date and store attributes and register the `fact_current` view."""
    facts = read_facts(spark, data_dir)
    register_views({"fact_current": facts})
    return facts


def store_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current facts aggregated by store and week and register the `store_week` view."""
    store_weeks = read_store_weeks(spark, data_dir)
    register_views({"store_week": store_weeks})
    return store_weeks


def files_to_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the pipeline on the archived CSV delivery and return sales by store and holiday flag."""
    work_dir = scratch_folder(spark, "delivery")
    landing_dir = unpack_delivery(spark, data_dir, work_dir)
    return load_build_report(spark, landing_dir, f"{work_dir}/warehouse", run_time)


class _SimulatedFailure(Exception):
    """Raised to simulate a build failure."""


def _validate_staged_keys(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return materialize(
        validate_keys(read_staged(spark, data_dir, table), STAGED_KEYS[table])
    )


def _version_growth_per_store(before: DataFrame, after: DataFrame) -> DataFrame:
    totals = after.groupBy("store_id").agg(
        F.count("*").alias("versions"),
        F.count_if(is_current()).alias("current_versions"),
        F.sum(F.when(is_current(), F.col("store_weekly_sales"))).alias("current_sales"),
    )
    versions_added = F.col("versions") - F.coalesce("count", F.lit(0))
    return totals.join(before.groupBy("store_id").count(), "store_id", "left").select(
        "store_id",
        "versions",
        "current_versions",
        versions_added.alias("opened"),
        "current_sales",
    )
