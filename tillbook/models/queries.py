"""Query entry points that fit models to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import (
    forecast,
    recommend,
    regions,
    regression,
    smoothing,
    week_index,
)
from tillbook.models.markdown_effects import markdown_effects
from tillbook.models.segments import seasonal_profiles, segment_stores
from tillbook.operators.neighbours import nearest_neighbours
from tillbook.plans.star import read_facts, read_facts_by_pair, read_store_weeks
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import scan_source


def price_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer price regions from stores that report the same consumer price index."""
    return regions.price_regions(scan_source(spark, data_dir, "raw_features"))


def department_week_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly department sales indexes, adjusted for store openings, closures and gaps."""
    return week_index.department_week_index(read_facts(spark, data_dir))


def smoothed_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's store-department sales with exponential smoothing tuned per series."""
    return smoothing.smoothed_forecast(read_facts_by_pair(spark, data_dir))


def forecast_department_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a seasonal sales model, and backtest it on the last 13 weeks."""
    output = output or scratch_folder(spark, "forecast")
    return forecast.backtest(read_facts_by_pair(spark, data_dir), output)


def sales_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress store sales on weather, prices, unemployment, markdowns and holidays."""
    return regression.fit_sales_drivers(read_store_weeks(spark, data_dir))


def store_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster stores into four segments by seasonal sales profile."""
    profiles = seasonal_profiles(read_store_weeks(spark, data_dir, labels=False))
    return segment_stores(profiles, output or scratch_folder(spark, "segments"))


def similar_stores(
    spark: SparkSession, data_dir: str, k: int = 5, tolerance: float = 0.0
) -> DataFrame:
    """Find each store's nearest neighbours by seasonal profile, for use as peers or controls.

    The search is exact at any scale unless `tolerance` is positive, which trades accuracy for
    fewer comparisons.
    """
    profiles = seasonal_profiles(read_store_weeks(spark, data_dir, labels=False))
    return nearest_neighbours(profiles, "store_id", "profile", k, tolerance)


def recommend_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five new departments per store, with expected weekly sales."""
    return recommend.recommend_departments(read_facts_by_pair(spark, data_dir))


def markdown_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental sales per markdown dollar by department and markdown type."""
    return markdown_effects(read_facts(spark, data_dir))
