"""Store trading conditions: forward-filling missing values and correlation with sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import join_salted
from tillbook.schemas import CONDITIONS, RAW_FEATURE_KEY, STORE_WEEK_KEY
from tillbook.sources.scratch import materialize

INDICATORS = ("cpi", "unemployment")


def fill_indicators_forward(
    raw_features: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Forward-fill missing indicators per store and add the age of each value in days.

    Duplicate keys are merged first, so each window partition has at most one row per date.
    """
    store_weeks = (
        raw_features.dropna(subset=RAW_FEATURE_KEY)
        .groupBy(*RAW_FEATURE_KEY)
        .agg(*(F.max(name).alias(name) for name in indicators))
    )
    window = (
        Window.partitionBy("store")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_cols = []
    for name in indicators:
        last_known_date = F.max(F.when(F.isnotnull(name), F.col("date"))).over(window)
        filled_cols.append(F.last(name, ignorenulls=True).over(window).alias(name))
        filled_cols.append(
            F.datediff("date", last_known_date).alias(f"{name}_age_days")
        )
    return store_weeks.select(*RAW_FEATURE_KEY, *filled_cols)


def sales_correlations(
    facts: DataFrame, conditions: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Compute the Pearson correlation between sales and each condition, per department.

    Only rows where both values are non-null are used. The result is null if either is constant.
    This is checked with min and max, because the floating-point variance of identical values may
    be nonzero. Each department's minimum is subtracted before casting to double to preserve
    precision for nearly constant values.
    """
    sales, value = F.col("sales"), F.col("value")
    facts = facts.withColumnRenamed("store_weekly_sales", "sales")
    measures = ["sales", *conditions]
    min_values = F.struct(*(F.min(name).alias(name) for name in measures)).alias(
        "least"
    )
    offsets = materialize(facts.groupBy("dept_id").agg(min_values))
    shifted_cols = (
        (F.col(name) - F.col("least")[name]).cast("double").alias(name)
        for name in measures
    )
    observations = (
        join_salted(facts, offsets, ["dept_id"], F.struct(*STORE_WEEK_KEY))
        .select("dept_id", *shifted_cols)
        .unpivot(["dept_id", "sales"], list(conditions), "condition_name", "value")
        .withColumns(
            {
                "sales": F.when(value.isNotNull(), sales),
                "value": F.when(sales.isNotNull(), value),
            }
        )
    )
    both_vary = (F.min(sales) < F.max(sales)) & (F.min(value) < F.max(value))
    pearson = F.try_divide(
        F.covar_pop(sales, value), F.stddev_pop(sales) * F.stddev_pop(value)
    )
    return observations.groupBy("dept_id", "condition_name").agg(
        F.count(sales).alias("observations"),
        F.when(both_vary, pearson).alias("correlation"),
    )
