"""Exact profiles of an extract and of the mart's grain. Input rows are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.values import safe_divide, sum_or_zero, sum_non_null
from tillbook.operators.joins import concat_columns
from tillbook.plans.staging import Extract
from tillbook.plans.star import count_holiday_flags
from tillbook.quality.source_audits import flag_values
from tillbook.schemas import MARKDOWNS, PAIR_KEY, STORE_WEEK_KEY

PROFILE_COLUMNS = (
    "stores_rows",
    "sales_rows",
    "features_rows",
    "sales_first",
    "sales_last",
    "sales_weeks",
    "features_first",
    "features_last",
    "features_weeks",
    "features_after_sales",
    "sales_unmatched",
    "weeks_one_flag",
    "weeks_mixed_flags",
    "negative_rows",
    "negative_share",
    "negative_total",
    "pairs",
    "departments",
    "markdown_start",
    "cpi_nulls",
    "cpi_first_null",
    "unemployment_nulls",
    "unemployment_first_null",
)


def profile_extract(extract: Extract) -> DataFrame:
    """Combine all profile metrics for an extract into a single row."""
    sales, features = extract.sales, extract.features
    return concat_columns(
        extract.stores.agg(F.count("*").alias("stores_rows")),
        profile_sales(sales),
        profile_features(features, sales),
        profile_unmatched_sales(sales, features),
        profile_holiday_flags(sales, features),
        profile_store_departments(sales),
    ).select(*PROFILE_COLUMNS)


def profile_sales(sales: DataFrame) -> DataFrame:
    """Profile row count, date coverage, and the count, share and sum of negative sales."""
    negative_sales = F.when(F.col("weekly_sales") < 0, F.col("weekly_sales"))
    return sales.agg(
        *_size_and_date_aggregates("sales"),
        F.count(negative_sales).alias("negative_rows"),
        safe_divide(F.count(negative_sales), F.count("*")).alias("negative_share"),
        F.sum(negative_sales).alias("negative_total"),
    )


def profile_features(features: DataFrame, sales: DataFrame) -> DataFrame:
    """Profile row count, date coverage, first markdown date, and CPI and unemployment nulls."""
    date = F.col("store_date")
    null_metrics = []
    for name in ("cpi", "unemployment"):
        null_metrics.append(F.count_if(F.isnull(name)).alias(f"{name}_nulls"))
        null_metrics.append(
            F.min(F.when(F.isnull(name), date)).alias(f"{name}_first_null")
        )
    return features.withColumn(
        "after_sales", date > sales.agg(F.max(date)).scalar()
    ).agg(
        *_size_and_date_aggregates("features"),
        F.count_if("after_sales").alias("features_after_sales"),
        F.min(F.when(F.coalesce(*MARKDOWNS).isNotNull(), date)).alias("markdown_start"),
        *null_metrics,
    )


def profile_unmatched_sales(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Count sales rows with no matching features row. Null join keys never match."""
    feature_keys = features.select(*STORE_WEEK_KEY).distinct()
    return (
        sales.groupBy(*STORE_WEEK_KEY)
        .count()
        .join(feature_keys, list(STORE_WEEK_KEY), "left_anti")
        .agg(sum_or_zero("count").alias("sales_unmatched"))
    )


def profile_holiday_flags(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Count dates with consistent holiday flags and dates with conflicting ones."""
    flag_counts = count_holiday_flags(sales, features).filter(
        F.col("store_date").isNotNull()
    )
    return flag_counts.agg(
        F.count_if(flag_values() == 1).alias("weeks_one_flag"),
        F.count_if(flag_values() > 1).alias("weeks_mixed_flags"),
    )


def profile_store_departments(sales: DataFrame) -> DataFrame:
    """Count distinct store-department pairs and distinct departments."""
    per_department = sales.groupBy("dept_id").agg(
        F.count_distinct(*PAIR_KEY).alias("pairs")
    )
    return per_department.agg(
        sum_or_zero("pairs").alias("pairs"), F.count("dept_id").alias("departments")
    )


def profile_grain_fanout(facts: DataFrame) -> DataFrame:
    """Measure yearly markdown overcounting from summing at fact rather than store-week grain."""
    store_weeks = facts.groupBy(*STORE_WEEK_KEY).agg(
        F.count("*").alias("facts"),
        sum_non_null(map(F.sum, MARKDOWNS)).alias("every_fact"),
        sum_non_null(map(F.max, MARKDOWNS)).alias("once"),
    )
    fact_rows = F.sum("facts")
    total_by_fact = F.sum("every_fact")
    total_by_week = F.sum("once")
    return store_weeks.groupBy(F.year("store_date").alias("sales_year")).agg(
        fact_rows.alias("fact_rows"),
        F.count("*").alias("store_weeks"),
        F.max("facts").alias("max_rows"),
        safe_divide(fact_rows, F.count("*")).alias("rows_per_week"),
        total_by_fact.cast("double").alias("markdown_by_fact"),
        total_by_week.cast("double").alias("markdown_by_week"),
        safe_divide(total_by_fact, total_by_week).alias("inflation"),
    )


def _size_and_date_aggregates(table: str) -> list[Column]:
    return [
        F.count("*").alias(f"{table}_rows"),
        F.min("store_date").alias(f"{table}_first"),
        F.max("store_date").alias(f"{table}_last"),
        F.count_distinct("store_date").alias(f"{table}_weeks"),
    ]
