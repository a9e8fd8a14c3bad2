"""Approximate profiles using mergeable sketches, which need one pass and minimal shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.values import any_null
from tillbook.schemas import MONEY, RAW_SALES_KEY

# 2^14 registers give distinct counts with a standard error of 0.8%.
HLL_PRECISION = 14
# A KLL sketch of this size has a normalized rank error below 0.1%.
KLL_SIZE = 4096

PERCENTILES = (1, 25, 50, 75, 99)
TRAILING_DAYS = 90


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row and null counts and an estimated distinct count."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.hll_sketch_estimate(_distinct_sketch(name)).alias("distinct_estimate"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def sales_quantiles(
    raw_sales: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate weekly sales percentiles by department and year.

    The sketch stores integer cents, so every result is an amount that occurs in the group.
    """
    cents = (F.col("weekly_sales") * 100).cast("bigint")
    ranks = F.array(*(F.lit(pct / 100) for pct in percentiles))
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint(cents, KLL_SIZE), ranks
    )
    return (
        raw_sales.dropna(subset=["dept", "date", "weekly_sales"])
        .groupBy("dept", F.year("date").alias("sales_year"))
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
        .select("*", F.posexplode("quantiles").alias("position", "cents"))
        .select(
            "dept",
            "sales_year",
            F.get(F.lit(list(percentiles)), "position").alias("pct"),
            "row_count",
            (F.col("cents").cast("decimal(19,0)") / 100).cast(MONEY).alias("amount"),
        )
    )


def active_pairs(raw_sales: DataFrame, trailing_days: int = TRAILING_DAYS) -> DataFrame:
    """Estimate active store and store-department counts over each sales date's trailing window.

    The window covers the date itself and the preceding `trailing_days` days. Rows are aggregated
    into two sketches per date first, so only the sketches are replicated to later dates.
    """
    date_sketches = (
        raw_sales.dropna(subset=RAW_SALES_KEY)
        .groupBy("date")
        .agg(
            _distinct_sketch("store").alias("stores"),
            _distinct_sketch("store", "dept").alias("pairs"),
        )
    )
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(trailing_days)))
    return (
        date_sketches.withColumn("days_later", day_offset)
        .withColumn("store_date", F.date_add("date", "days_later"))
        .join(
            date_sketches.select(F.col("date").alias("store_date")),
            "store_date",
            "left_semi",
        )
        .groupBy("store_date")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("stores")).alias("active_stores"),
            F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("active_pairs"),
        )
    )


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch of distinct value combinations, skipping any that contain a null."""
    return F.hll_sketch_agg(
        F.when(~any_null(columns), F.xxhash64(*columns)), HLL_PRECISION
    )
