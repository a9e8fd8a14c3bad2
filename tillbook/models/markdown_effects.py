"""Estimate incremental sales by department and markdown type.

Store size and seasonal demand drive both markdown spend and sales, so a naive regression overstates
the effect. This module uses difference-in-differences: a store's change in sales between two weeks,
relative to the change in other stores over the same period, is regressed on the same double
difference of its markdowns. The estimate is causal unless stores time their markdowns to
unobserved local demand.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.series import cells
from tillbook.functions.vectors import cross_products, dot, vector_sum
from tillbook.operators.joins import join_broadcast_or_salted
from tillbook.operators.kernels import invert_moments
from tillbook.plans.star import WEEK_LABELS, store_week
from tillbook.schemas import MARKDOWNS, PAIR_KEY, STORE_WEEK_KEY
from tillbook.sizing import sized_for
from tillbook.sources.scratch import materialize

# Standard errors are clustered by store and are unreliable unless stores outnumber coefficients.
MIN_STORES = len(MARKDOWNS) + 1
# Regressors: the markdown intensities, followed by their missing-value indicators.
_TERMS = (*MARKDOWNS, *(f"{name}_unrecorded" for name in MARKDOWNS))


def markdown_effects(facts: DataFrame) -> DataFrame:
    """Estimate markdown effects, returning one row per department and markdown type.

    - `sales_per_dollar`, `standard_error`: incremental department sales per dollar of store
      markdown spend. Null if there are too few comparable stores.
    - `spend`, `extra_sales`: total recorded spend and the incremental sales attributed to it.
    - `stores`, `comparisons`: sample sizes.

    A missing markdown is not treated as zero spend. A separate indicator absorbs the typical spend
    in those weeks, so each week still contributes to the estimates for its recorded markdowns.
    """
    with sized_for(facts):
        observations = materialize(_build_observations(facts))
        pair_moments = materialize(_pair_moments(_double_differences(observations)))
        fits = materialize(_fit_least_squares(pair_moments))
        variances = materialize(_cluster_robust_variances(pair_moments, fits))
    # Coefficients are in log sales per unit of intensity. These totals convert them to dollars.
    scales = observations.groupBy("dept_id").agg(
        F.array(*(F.sum(f"{name}_spend") for name in MARKDOWNS)).alias("spends"),
        F.flatten(cross_products(MARKDOWNS, ["sales"])).alias("exposures"),
    )

    def get_markdown_value(array_col: str) -> Column:
        return F.get(array_col, "position")

    per_dollar = F.try_divide(
        get_markdown_value("exposures"), get_markdown_value("spends")
    )
    return (
        facts.select("dept_id")
        .distinct()
        .join(scales, "dept_id", "left")
        .join(fits.join(variances, "dept_id"), "dept_id", "left")
        .select("*", F.posexplode(F.lit(list(MARKDOWNS))).alias("position", "markdown"))
        .select(
            "dept_id",
            "markdown",
            F.coalesce("stores", F.lit(0)).alias("stores"),
            F.coalesce("comparisons", F.lit(0)).alias("comparisons"),
            (get_markdown_value("coefficients") * per_dollar).alias("sales_per_dollar"),
            (F.sqrt(get_markdown_value("variances")) * F.abs(per_dollar)).alias(
                "standard_error"
            ),
            get_markdown_value("spends").alias("spend"),
            (
                get_markdown_value("coefficients") * get_markdown_value("exposures")
            ).alias("extra_sales"),
        )
    )


def _build_observations(facts: DataFrame) -> DataFrame:
    """Join cells with positive sales to markdown intensities (spend / mean weekly store sales)."""
    mean_sales = F.avg(F.col("weekly_sales").cast("double")).over(
        Window.partitionBy("store_id")
    )
    spending = (
        store_week(facts.drop(*WEEK_LABELS))
        .withColumn("usual_sales", mean_sales)
        .where(F.col("usual_sales") > 0)
        .select(
            *STORE_WEEK_KEY,
            *(F.col(name).cast("double").alias(f"{name}_spend") for name in MARKDOWNS),
            *(F.try_divide(name, "usual_sales").alias(name) for name in MARKDOWNS),
            *(
                F.isnull(name).cast("double").alias(f"{name}_unrecorded")
                for name in MARKDOWNS
            ),
        )
        .fillna(0.0, MARKDOWNS)
    )
    sales = cells(facts).withColumn("sales", F.col("weekly_sales").cast("double"))
    return (
        sales.where(F.col("sales") > 0)
        .drop("weekly_sales")
        .join(spending, list(STORE_WEEK_KEY))
    )


def _double_differences(observations: DataFrame) -> DataFrame:
    """Compute each pair's first differences minus the department mean for the same period."""
    variables = [*_TERMS, "log_sales"]
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("store_date")
    differences = (
        observations.withColumn("log_sales", F.log("sales"))
        .select(
            *PAIR_KEY,
            "store_date",
            F.lag("store_date").over(pair_window).alias("since"),
            *(
                (F.col(name) - F.lag(name).over(pair_window)).alias(name)
                for name in variables
            ),
        )
        .where(F.col("since").isNotNull())
    )
    # Joining only multi-store means usually avoids a shuffle, preserving partitioning by pair.
    period_keys = ["dept_id", "store_date", "since"]
    means = differences.groupBy(*period_keys).agg(
        F.count("*").alias("peers"),
        *(F.avg(name).alias(f"mean_{name}") for name in variables),
    )
    peer_means = materialize(means.where(F.col("peers") > 1))
    return join_broadcast_or_salted(
        differences, peer_means, period_keys, F.col("store_id")
    ).select(
        *PAIR_KEY,
        *((F.col(name) - F.col(f"mean_{name}")).alias(name) for name in variables),
    )


def _pair_moments(differences: DataFrame) -> DataFrame:
    """Aggregate the least-squares sufficient statistics (X'X, X'y) per store-department pair."""
    return differences.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("own_comparisons"),
        cross_products(_TERMS, _TERMS).alias("own_moments"),
        F.flatten(cross_products(_TERMS, ["log_sales"])).alias("own_targets"),
    )


def _fit_least_squares(pair_moments: DataFrame) -> DataFrame:
    """Solve the normal equations for each department's least-squares coefficients."""

    @F.pandas_udf("array<array<double>>")
    def invert_matrices(matrices: pd.Series) -> pd.Series:
        inverses = (
            invert_moments(np.stack(matrix), len(MARKDOWNS)) for matrix in matrices
        )
        return pd.Series(
            [None if inverse is None else inverse.tolist() for inverse in inverses]
        )

    size = len(_TERMS)
    normal_equations = pair_moments.groupBy("dept_id").agg(
        F.count("*").alias("stores"),
        F.sum("own_comparisons").alias("comparisons"),
        F.array(
            *(vector_sum(F.get("own_moments", i), size) for i in range(size))
        ).alias("moments"),
        vector_sum("own_targets", size).alias("targets"),
    )
    inverse = F.when(F.col("stores") >= MIN_STORES, invert_matrices("moments"))
    coefficients = F.transform("inverse", lambda row: dot(row, "targets"))
    return normal_equations.withColumn("inverse", inverse).withColumn(
        "coefficients", coefficients
    )


def _cluster_robust_variances(pair_moments: DataFrame, fits: DataFrame) -> DataFrame:
    """Compute coefficient variances that are robust to error correlation within a store."""
    scores = F.zip_with(
        "own_targets", "own_moments", lambda y, row: y - dot(row, "coefficients")
    )
    correction = F.try_divide("stores", F.col("stores") - 1)
    contributions = F.transform(
        "inverse", lambda row: correction * dot(row, "scores") ** 2
    )
    return (
        pair_moments.join(fits, "dept_id")
        .withColumn("scores", scores)
        .withColumn("shares", contributions)
        .groupBy("dept_id")
        .agg(vector_sum("shares", len(MARKDOWNS)).alias("variances"))
    )
