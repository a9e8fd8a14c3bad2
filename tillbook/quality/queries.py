"""Tests, audits and profiles for a data directory. A check passes if it returns no rows."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.joins import union_with_label
from tillbook.plans.staging import Extract, read_staged
from tillbook.plans.star import Mart, read_facts, read_history
from tillbook.quality import mart_audits, profiles, sketches
from tillbook.schemas import FACT_KEY, HOLIDAY_FLAGS, STORE_TYPES
from tillbook.sizing import sized_for
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import scan_source


def check_one_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact keys that do not have exactly one current version."""
    return mart_audits.check_one_current_version(
        read_history(spark, data_dir), FACT_KEY
    )


def check_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact versions with a non-positive duration, or a gap or overlap with the next one."""
    return mart_audits.check_version_intervals(read_history(spark, data_dir), FACT_KEY)


def check_fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact versions excluded from reports by a missing store or date dimension row."""
    return mart_audits.check_fact_orphans(Mart.read(spark, data_dir))


def check_store_week_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-weeks where a value that should be constant differs between departments."""
    return mart_audits.check_store_week_constants(read_history(spark, data_dir))


def reconcile_source_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-weeks whose row count or sales differ between the extract and current facts."""
    facts = read_facts(spark, data_dir)
    return mart_audits.reconcile(read_staged(spark, data_dir, "sales"), facts)


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extract in one row: counts, dates, unmatched sales, flags, returns and nulls."""
    return profiles.profile_extract(Extract.read(spark, data_dir))


def profile_grain_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much yearly markdown totals are overcounted when summed over department rows."""
    return profiles.profile_grain_fanout(read_facts(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for every column of the extract."""
    tables = _raw_tables(spark, data_dir)
    return union_with_label(
        {name: sketches.column_profile(df) for name, df in tables.items()}
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly sales percentiles by department and year, for setting outlier thresholds."""
    return sketches.sales_quantiles(scan_source(spark, data_dir, "raw_sales"))


def approx_active_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active store and store-department counts over each week's trailing 13 weeks."""
    return sketches.active_pairs(scan_source(spark, data_dir, "raw_sales"))


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ("raw_stores", "raw_sales", "raw_features")
    return {name: scan_source(spark, data_dir, name) for name in names}
