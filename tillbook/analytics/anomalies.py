"""Anomaly detection for raw sales time series: missing weeks and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.values import safe_divide
from tillbook.operators.groups import Groups, apply_by_group_size
from tillbook.schemas import RAW_SALES_KEY

SERIES_KEY = ("store", "dept")
# Outliers are more than this many median absolute deviations (MAD) from the series median.
# Series with fewer than MIN_OBSERVATIONS rows are skipped.
OUTLIER_DEVIATIONS = 5
MIN_OBSERVATIONS = 8


def find_sales_gaps(raw_sales: DataFrame) -> DataFrame:
    """Find gaps of one or more weeks between consecutive records of a store-department pair.

    Each pair is pre-aggregated to its distinct dates before the shuffle. The size of that set is
    bounded by the date range.
    """
    consecutive_dates = F.arrays_zip(
        F.col("dates").alias("last_before"),
        F.slice("dates", 2, F.size("dates")).alias("first_after"),
    )
    weeks_apart = F.floor(F.datediff("first_after", "last_before") / 7)
    return (
        raw_sales.dropna(subset=RAW_SALES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_set("date")).alias("dates"))
        .select(*SERIES_KEY, F.inline(consecutive_dates))
        .withColumn("missing_weeks", (weeks_apart - 1).cast("int"))
        .filter(F.col("missing_weeks") > 0)
    )


def sales_outliers(raw_sales: DataFrame) -> DataFrame:
    """Find sales outliers per store-department pair, scored in median absolute deviations.

    Uses the median because the outliers themselves would skew the mean.
    """
    non_null_df = raw_sales.select(*RAW_SALES_KEY, "weekly_sales").dropna()
    return apply_by_group_size(non_null_df, SERIES_KEY, _find_outliers)


def _find_outliers(sales: DataFrame, series: Groups) -> DataFrame:
    # Work in cents: doubles exactly represent integers and the halves and quarters medians produce.
    df = sales.distinct().withColumn(
        "cents", (F.col("weekly_sales") * 100).cast("double")
    )
    df = series.totals(df, observations=F.count("*"))
    df = df.filter(F.col("observations") >= MIN_OBSERVATIONS)
    tiebreakers = ["date", "weekly_sales"]
    residual = F.col("cents") - F.col("middle")
    mad = F.col("spread")
    df = series.median(df, "cents", tiebreakers, "middle").withColumn(
        "deviation", F.abs(residual)
    )
    return (
        series.median(df, "deviation", tiebreakers, "spread")
        .filter((mad > 0) & (F.col("deviation") > OUTLIER_DEVIATIONS * mad))
        .select(
            *sales.columns,
            (F.col("middle") / 100).alias("median_sales"),
            (mad / 100).alias("median_deviation"),
            safe_divide(residual, mad).alias("score"),
        )
    )
