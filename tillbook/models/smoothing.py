"""Forecast next week's sales per store and department with simple exponential smoothing."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.series import cells
from tillbook.operators.kernels import fit_exponential_smoothing
from tillbook.schemas import PAIR_KEY
from tillbook.sizing import sized_for
from tillbook.sources.scratch import materialize

ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

_FIT_SCHEMA = "store_id bigint, dept_id bigint, weeks bigint, alpha double, forecast double, sse double"


def smoothed_forecast(facts: DataFrame, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Forecast each pair's series with the lowest-error alpha, choosing the smallest on ties.

    A series has at most one value per date, so it is safe to collect into an array. The recurrence
    is vectorized in NumPy over batches of series, because Spark would interpret it per element.
    """
    sorted_alphas = np.sort(alphas)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = fit_exponential_smoothing(
                batch["sales"].flatten().to_numpy(),
                batch["weeks"].to_numpy(),
                sorted_alphas,
            )
            pairs = batch.drop_columns("sales")
            names = [*pairs.column_names, "alpha", "forecast", "sse"]
            yield pa.record_batch([*pairs.columns, *fits], names)

    dated_sales = F.struct(
        "store_date", F.col("weekly_sales").cast("double").alias("sales")
    )
    forecasts = (
        cells(facts)
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("weeks"),
            F.sort_array(F.collect_list(dated_sales))["sales"].alias("sales"),
        )
        .mapInArrow(fit_batches, _FIT_SCHEMA)
        .withColumn("rmse", F.sqrt(F.try_divide("sse", F.col("weeks") - 1)))
        .drop("sse")
    )
    with sized_for(facts):
        return materialize(forecasts)
