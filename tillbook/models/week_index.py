"""Weekly sales index per department, adjusted for store openings and closures."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.vectors import dot, total
from tillbook.operators.groups import split_by_group_size
from tillbook.operators.joins import prepare_for_skew_join
from tillbook.operators.kernels import fit_column_factors
from tillbook.schemas import CELL_KEY, PAIR_KEY
from tillbook.sources.scratch import materialize

ITERATIONS = 10


def department_week_index(facts: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Fit `sales = store-department level x department-week index` to cells with positive sales.

    Iterative proportional fitting alternately updates levels and indexes so that fitted totals
    match observed totals. Each department's indexes are normalized to a mean of 1.

    Departments are independent. Those small enough for one task are fitted in a single pass;
    larger ones use a distributed fit with one shuffle per iteration.
    """
    small, large = split_by_group_size(
        facts.select(*CELL_KEY, "store_weekly_sales"), ["dept_id"]
    )
    indexes = _fit_per_department(_positive_cells(small), iterations)
    if large is None:
        return indexes
    return indexes.unionByName(_fit_distributed(_positive_cells(large), iterations))


def _positive_cells(facts: DataFrame) -> DataFrame:
    sales = F.sum("store_weekly_sales").cast("double").alias("sales")
    return facts.groupBy(*CELL_KEY).agg(sales).filter(F.col("sales") > 0)


def _fit_per_department(cells: DataFrame, iterations: int) -> DataFrame:
    def fit_department(department: pa.Table) -> pa.Table:
        store_codes = (
            department["store_id"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        dates = department["store_date"].combine_chunks().dictionary_encode()
        week_codes = dates.indices.to_numpy()
        indexes = fit_column_factors(
            store_codes, week_codes, department["sales"].to_numpy(), iterations
        )
        return pa.table(
            {
                "dept_id": pa.repeat(department["dept_id"][0], len(indexes)),
                "store_date": dates.dictionary,
                "stores": np.bincount(week_codes),
                "week_index": indexes / indexes.mean(),
            }
        )

    schema = "dept_id bigint, store_date date, stores bigint, week_index double"
    return cells.groupBy("dept_id").applyInArrow(fit_department, schema)


def _fit_distributed(cells: DataFrame, iterations: int) -> DataFrame:
    """Fit the indexes using one row per pair and one per department, each with per-date arrays."""
    dated_sales = F.collect_list(F.struct("store_date", "sales"))
    series = materialize(cells.groupBy(*PAIR_KEY).agg(dated_sales.alias("cells")))
    weekly_totals = materialize(
        series.select("dept_id", F.inline("cells"))
        .groupBy("dept_id", "store_date")
        .agg(F.count("*").alias("stores"), F.sum("sales").alias("sales"))
        .groupBy("dept_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("store_date", "stores", "sales"))
            ).alias("weeks")
        )
    )
    pairs = materialize(_build_activity_masks(series, weekly_totals))

    fitted = weekly_totals.select(
        "dept_id",
        F.col("weeks.sales").alias("week_sales"),
        F.array_repeat(F.lit(1.0), F.size("weeks")).alias("indexes"),
    )
    for _ in range(iterations):
        fitted = _refit(fitted, pairs)
    return (
        weekly_totals.join(fitted, "dept_id")
        .withColumn("mean_index", total("indexes") / F.size("indexes"))
        .select("dept_id", "mean_index", F.inline(F.arrays_zip("weeks", "indexes")))
        .select(
            "dept_id",
            "weeks.store_date",
            "weeks.stores",
            (F.col("indexes") / F.col("mean_index")).alias("week_index"),
        )
    )


def _build_activity_masks(series: DataFrame, weekly_totals: DataFrame) -> DataFrame:
    """Return each pair's total sales and a 0/1 activity mask over its department's weeks."""
    dates = F.col("weeks.store_date")
    mask = F.transform(
        dates, lambda date: (~F.array_contains("missed", date)).cast("double")
    )
    return (
        series.join(weekly_totals, "dept_id")
        # Explode a one-element array so missing weeks are evaluated once per pair, not per date.
        .withColumn(
            "missed", F.explode(F.array(F.array_except(dates, "cells.store_date")))
        ).select(
            "dept_id", total("cells.sales").alias("pair_sales"), mask.alias("traded")
        )
    )


def _refit(fitted: DataFrame, pairs: DataFrame) -> DataFrame:
    level = F.col("pair_sales") / dot("traded", "indexes")
    week_levels = vector_to_array(
        Summarizer.sum(array_to_vector("traded"), F.col("level"))
    )
    indexes = F.zip_with(
        "week_sales", "week_levels", lambda sales, levels: sales / levels
    )
    return (
        pairs.join(prepare_for_skew_join(fitted), "dept_id")
        .withColumn("level", level)
        .groupBy("dept_id")
        .agg(
            F.first("week_sales").alias("week_sales"), week_levels.alias("week_levels")
        )
        .select("dept_id", "week_sales", indexes.alias("indexes"))
    )
